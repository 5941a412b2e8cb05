"""Streaming versions of the recurring loads, applying the same rules as the batch versions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cauris.ingest import loads, rates
from cauris.plans.staging import clean_transfers
from cauris.sources import files
from cauris.sources.inputs import create_file_stream_reader
from cauris.sources.warehouse import Warehouse
from cauris.streaming.changes import add_micro_batch_id
from cauris.streaming.runner import get_large_state_config, start_stream

DISTINCT_TRANSFERS = "current.distinct_transferts"


def start_rate_ingest(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid 'latest' responses to the raw rates table, and report the invalid ones."""
    table = warehouse.table(loads.RAW_RATES)
    loads.create_raw_table(table)

    def ingest_batch(batch_df: DataFrame, write_id: str) -> None:
        validated = loads.validate_and_audit_rates(
            warehouse, batch_df, rates.LATEST, write_id
        )
        table.append(rates.build_raw_rates(validated), write_id)

    return start_stream(responses, warehouse, loads.RAW_RATES, ingest_batch, every)


def start_transfer_ingest(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid transfer batches to the raw table. Each must arrive within one micro-batch."""
    loads.create_raw_table(warehouse.table(loads.RAW_TRANSFERS))
    ingest_batch = partial(loads.load_batches, warehouse)
    return start_stream(lines, warehouse, loads.RAW_TRANSFERS, ingest_batch, every)


def start_landing_ingest(
    landing_dir: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each valid JSON Lines file that arrives in `landing_dir` to the raw transfers table."""
    loads.create_raw_table(warehouse.table(loads.RAW_TRANSFERS))

    def ingest_batch(batch_df: DataFrame, write_id: str) -> None:
        loads.load_batches(warehouse, files.add_line_numbers(batch_df), write_id)

    lines = files.add_file_metadata(
        create_file_stream_reader(warehouse.spark).text(landing_dir)
    )
    return start_stream(
        lines, warehouse, f"{loads.RAW_TRANSFERS}.files", ingest_batch, every
    )


def start_deduplication(
    raw_transfers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each distinct transfer record once, however late its duplicates arrive.

    This requires keeping every record in state. The state store is on disk, so a micro-batch only
    looks up its own rows and never scans the table. An aggregation is used because `dropDuplicates`
    would shuffle all duplicates of a record to one task, whereas partial aggregation combines them
    before the shuffle.
    """
    records = clean_transfers(raw_transfers)
    table = warehouse.table(DISTINCT_TRANSFERS)
    table.create(records.schema, by="date_transfert")

    def append_batch(batch_df: DataFrame, write_id: str) -> None:
        if table.holds(write_id):
            # The rows are already written, but a replayed micro-batch must still run to update state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, write_id)

    new_records = (
        add_micro_batch_id(records)
        .groupBy(*records.columns)
        .agg((F.min("increment") == F.max("increment")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    config = get_large_state_config(warehouse.spark)
    return start_stream(
        new_records, warehouse, DISTINCT_TRANSFERS, append_batch, every, config=config
    )
