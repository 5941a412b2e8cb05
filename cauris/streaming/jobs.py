"""Jobs that read the tables of a data directory as streams.

Each job processes the files that have arrived since its last run in the same `warehouse_dir`, then
returns the table it maintains. If the trigger interval `every` is set, e.g. "4 hours", it keeps
running instead. Streams over the transfers and rates also pick up every load into that warehouse.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from cauris.ingest.loads import RAW_RATES, RAW_TRANSFERS, bootstrap_raw_table
from cauris.ingest.transfers import LINEAGE_COLUMNS
from cauris.schemas import TRANSFER_COLUMNS
from cauris.sources.inputs import following, read_input_table, read_input_stream
from cauris.sources.warehouse import Warehouse
from cauris.streaming import conversion, load_quality, loads, monitors, status

# Split a large backlog into micro-batches so that an interruption loses at most one of them.
_MAX_FILES_PER_TRIGGER = 10_000


def stream_ingest_rates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest new rate responses into the raw rates table, adding the fixed XOF parity.

    If `warehouse_dir` is set, the table is first bootstrapped with the data directory's rates.
    Only ingested rows are returned.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir:
        bootstrap_raw_table(warehouse.table(RAW_RATES), data_dir)
    responses = read_input_stream(
        spark, data_dir, "rate_responses", _MAX_FILES_PER_TRIGGER
    )
    loads.start_rate_ingest(responses, warehouse, every).awaitTermination()
    return (
        warehouse.table(RAW_RATES)
        .read()
        .dropna(subset="response_id")
        .drop("response_id")
    )


def stream_ingest_transfers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Append new batches that match the schema to the raw transfers table, exactly once.

    Batches are read from the JSON Lines files in `landing_dir` if given, and otherwise from the
    `transfer_batches` table. If `warehouse_dir` is set, the raw table is first bootstrapped with
    the data directory's transfers. Only ingested rows are returned.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir:
        bootstrap_raw_table(warehouse.table(RAW_TRANSFERS), data_dir)
    if landing_dir:
        loads.start_landing_ingest(landing_dir, warehouse, every).awaitTermination()
    else:
        # Read all new files in one micro-batch, since a transfer batch may span several files.
        lines = read_input_stream(spark, data_dir, "transfer_batches")
        loads.start_transfer_ingest(lines, warehouse, every).awaitTermination()
    ingested = warehouse.table(RAW_TRANSFERS).read().dropna(subset="batch_id")
    return ingested.select(*LINEAGE_COLUMNS, *TRANSFER_COLUMNS)


def stream_dedup_transfers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate transfers from retried loads, emitting each distinct record exactly once."""
    warehouse = Warehouse(spark, warehouse_dir)
    with _open_raw_stream(
        warehouse, data_dir, "transferts", loads.DISTINCT_TRANSFERS
    ) as transfers:
        loads.start_deduplication(transfers, warehouse, every).awaitTermination()
    return warehouse.table(loads.DISTINCT_TRANSFERS).read()


def stream_current_rates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the daily rates as fetches and corrections arrive, always keeping the latest fetch."""
    warehouse = Warehouse(spark, warehouse_dir)
    with _open_raw_stream(
        warehouse, data_dir, "taux_change", monitors.LIVE_RATES
    ) as fetches:
        monitors.start_current_rates(fetches, warehouse, every).awaitTermination()
    return warehouse.table(monitors.LIVE_RATES).read()


def stream_corridor_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily counts, volume and fees per corridor."""
    warehouse = Warehouse(spark, warehouse_dir)
    with _open_raw_stream(
        warehouse, data_dir, "transferts", monitors.CORRIDOR_DAILY
    ) as transfers:
        monitors.start_corridor_daily(transfers, warehouse, every).awaitTermination()
    return warehouse.table(monitors.CORRIDOR_DAILY).read()


def stream_channel_health(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor each channel's failure rate over sliding 24-hour windows, and flag alerts."""
    warehouse = Warehouse(spark, warehouse_dir)
    with _open_raw_stream(
        warehouse, data_dir, "transferts", monitors.CHANNEL_HEALTH
    ) as transfers:
        monitors.start_channel_health(transfers, warehouse, every).awaitTermination()
    return warehouse.table(monitors.CHANNEL_HEALTH).read()


def stream_rate_feed_silences(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the rate feed for gaps that exceed the 26-hour and 48-hour freshness thresholds."""
    warehouse = Warehouse(spark, warehouse_dir)
    with _open_raw_stream(
        warehouse, data_dir, "taux_change", monitors.FEED_GAPS
    ) as fetches:
        monitors.start_feed_gap_monitor(fetches, warehouse, every).awaitTermination()
    return warehouse.table(monitors.FEED_GAPS).read()


def stream_transfer_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each transfer's current status, and maintain running totals per channel and status."""
    warehouse = Warehouse(spark, warehouse_dir)
    with _open_raw_stream(
        warehouse, data_dir, "transferts", status.STATUS_TOTALS
    ) as transfers:
        status.start_status_tracking(transfers, warehouse, every).awaitTermination()
    return warehouse.table(status.STATUS_TOTALS).read()


def stream_convert_transfers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
    grain: str = "day",
) -> DataFrame:
    """Convert transfers as they arrive, restating them when their rate arrives late or changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    table_name = conversion.CONVERTED_TRANSFERS
    with (
        _open_raw_stream(warehouse, data_dir, "transferts", table_name) as transfers,
        _open_raw_stream(warehouse, data_dir, "taux_change", table_name) as fetches,
    ):
        conversion.start_conversion(
            transfers, fetches, warehouse, every, grain
        ).awaitTermination()
    return warehouse.table(table_name).read().drop("net_xof")


def stream_load_quality(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count the raw transfers that will fail the data quality checks, per load date."""
    warehouse = Warehouse(spark, warehouse_dir)
    reference_keys = {
        "devise_cible": read_input_table(spark, data_dir, "ref_devises").select(
            "code_devise"
        ),
        "pays_cible": read_input_table(spark, data_dir, "ref_pays").select("pays"),
        "canal": read_input_table(spark, data_dir, "ref_canaux").select("canal"),
    }
    with _open_raw_stream(
        warehouse, data_dir, "transferts", load_quality.LOAD_QUALITY
    ) as transfers:
        load_quality.start_load_quality(
            transfers, reference_keys, warehouse, every
        ).awaitTermination()
    return warehouse.table(load_quality.LOAD_QUALITY).read()


def _open_raw_stream(
    warehouse: Warehouse, data_dir: str, name: str, consumer_name: str
) -> AbstractContextManager[DataFrame]:
    return following(
        warehouse.table(f"raw.{name}"), data_dir, consumer_name, _MAX_FILES_PER_TRIGGER
    )
