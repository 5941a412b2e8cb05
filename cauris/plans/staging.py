"""Staging layer: the minimal cleaning needed to join and aggregate the raw tables safely."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauris.functions.transfers import AMOUNT, failed, is_successful
from cauris.operators.latest import keep_first, keep_latest
from cauris.schemas import RATE_COLUMNS, TRANSFER_COLUMNS
from cauris.sources.inputs import read_input_table

RATE_KEY_COLUMNS = ("date_taux", "devise_cible")


def _uppercase_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: F.upper(column) for column in columns})


def identified_transfers(raw: DataFrame) -> DataFrame:
    """Drop transfers with a null ID and uppercase the currency codes."""
    transfers_with_id = raw.filter(F.col("transfert_id").isNotNull())
    return _uppercase_columns(transfers_with_id, "devise_source", "devise_cible")


def clean_transfers(raw: DataFrame) -> DataFrame:
    """Apply `identified_transfers` and drop the load metadata.

    Rows are not trimmed, repaired or deduplicated, so the data quality checks can report them.
    """
    return identified_transfers(raw).select(*TRANSFER_COLUMNS)


def filter_successful_transfers(transfers: DataFrame) -> DataFrame:
    """Return the successful transfers, which are the ones counted in reports."""
    return transfers.filter(is_successful())


def filter_settled_transfers(transfers: DataFrame) -> DataFrame:
    """Return transfers with a final status (successful or failed)."""
    return transfers.filter(is_successful() | failed())


def filter_paid_transfers(transfers: DataFrame) -> DataFrame:
    """Return successful transfers with a positive amount, which excludes reversals."""
    return filter_successful_transfers(transfers).filter(F.col(AMOUNT) > 0)


def rate_fetches(raw: DataFrame) -> DataFrame:
    """Drop fetches with a null rate and uppercase the currency codes."""
    non_null_rates = raw.filter(F.col("taux").isNotNull()).select(*RATE_COLUMNS)
    return _uppercase_columns(non_null_rates, "devise_base", "devise_cible")


def clean_rates(raw: DataFrame) -> DataFrame:
    """Deduplicate rates to the latest fetch per day and currency.

    This prevents a retried load from duplicating transfers in the rate join. Ties are broken by
    highest rate, then alphabetically by base currency.
    """
    sort_keys = [-F.unix_micros("recupere_le"), -F.col("taux"), "devise_base"]
    return keep_first(rate_fetches(raw), RATE_KEY_COLUMNS, sort_keys)


def daily_rates(raw: DataFrame) -> DataFrame:
    """Return the day, currency and rate of `clean_rates` without reading the base currency."""
    fetches = rate_fetches(raw).drop("devise_base")
    return keep_latest(fetches, RATE_KEY_COLUMNS, ["recupere_le", "taux"]).drop(
        "recupere_le"
    )


def get_rate_keys(raw: DataFrame) -> DataFrame:
    """Return the distinct (day, currency) keys that have a rate."""
    return rate_fetches(raw).select(*RATE_KEY_COLUMNS).distinct()


def read_transfers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read and stage the transfers from the warehouse, falling back to the data directory."""
    return clean_transfers(
        read_input_table(spark, data_dir, "transferts", warehouse_dir)
    )


def read_daily_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the daily rates from the warehouse, falling back to the data directory."""
    return daily_rates(read_input_table(spark, data_dir, "taux_change", warehouse_dir))
