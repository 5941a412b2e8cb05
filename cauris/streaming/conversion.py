"""Currency conversion of a transfer stream using a rate stream, regardless of arrival order.

A stream-stream join cannot retract a row when its rate is corrected, and would have to hold every
transfer in its state. Instead, the stored table acts as the state and is restated on corrections.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cauris.functions.transfers import net_amount, received
from cauris.operators.joins import lookup
from cauris.plans import staging
from cauris.sources.scratch import materialize
from cauris.sources.warehouse import Warehouse
from cauris.streaming.runner import start_stream

CONVERTED_TRANSFERS = "current.converted_transferts"
CONVERSION_RATES = "current.conversion_rates"

_RATE_KEYS = ["date_transfert", "devise_cible"]
_TRANSFER_COLUMNS = ["transfert_id", *_RATE_KEYS, "net_xof"]
_RATE_COLUMNS = [*_RATE_KEYS, "recupere_le", "taux"]


def start_conversion(
    raw_transfers: DataFrame,
    raw_rates: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    grain: str = "day",
) -> StreamingQuery:
    """Start a stream that converts each successful transfer at the latest known rate for its date.

    The table is partitioned by `grain`. A micro-batch rewrites only partitions where a rate changed.
    """
    successful = staging.filter_successful_transfers(
        staging.clean_transfers(raw_transfers)
    )
    transfers = successful.withColumn("net_xof", net_amount()).select(
        *_TRANSFER_COLUMNS
    )
    fetches = staging.rate_fetches(raw_rates).withColumnRenamed(
        "date_taux", "date_transfert"
    )
    combined = transfers.unionByName(
        fetches.select(*_RATE_COLUMNS), allowMissingColumns=True
    )

    converted_table = warehouse.table(CONVERTED_TRANSFERS)
    rates_table = warehouse.table(CONVERSION_RATES)
    converted_table.create(
        _add_received_amount(combined).schema, by="date_transfert", grain=grain
    )
    rates_table.create(combined.select(*_RATE_COLUMNS).schema)

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        is_fetch = F.col("transfert_id").isNull()
        rates = materialize(
            _merge_latest_rates(rates_table.read(), batch_df.filter(is_fetch))
        )
        stale_partitions = set(
            converted_table.periods_of(rates.filter("changed"))
        ) & set(converted_table.periods())
        converted_table.replace_periods(
            _convert_transfers(converted_table.read(stale_partitions), rates),
            stale_partitions,
            f"{write_id}.old",
        )
        converted_table.append(
            _convert_transfers(batch_df.filter(~is_fetch), rates), f"{write_id}.new"
        )
        # Write the rates last so that a replay can still detect which of them changed.
        rates_table.replace(rates.select(*_RATE_COLUMNS), write_id)

    return start_stream(combined, warehouse, CONVERTED_TRANSFERS, process_batch, every)


def _merge_latest_rates(stored_rates: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per date and currency, and whether it `changed` the stored rate."""
    fetch = F.struct("recupere_le", "taux")
    return (
        stored_rates.withColumn("known_rate", F.col("taux"))
        .unionByName(fetches.select(*_RATE_COLUMNS), allowMissingColumns=True)
        .groupBy(*_RATE_KEYS)
        .agg(F.max(fetch).alias("newest"), F.max("known_rate").alias("known_rate"))
        .withColumn("changed", ~F.col("newest.taux").eqNullSafe(F.col("known_rate")))
        .select(*_RATE_KEYS, "newest.*", "changed")
    )


def _convert_transfers(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    with_rates = lookup(
        transfers.select(*_TRANSFER_COLUMNS),
        rates.select(*_RATE_KEYS, "taux"),
        _RATE_KEYS,
    )
    return _add_received_amount(with_rates)


def _add_received_amount(df: DataFrame) -> DataFrame:
    return df.select(
        *_TRANSFER_COLUMNS, "taux", received("net_xof", "taux").alias("received")
    )
