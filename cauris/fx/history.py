"""Point-in-time rate history. Fetches per key are unbounded, so groups are split to limit skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauris.functions.clock import MICROS_PER_SECOND, SECONDS_PER_DAY
from cauris.functions.columns import ceil_div
from cauris.operators import ordered
from cauris.plans.staging import RATE_KEY_COLUMNS
from cauris.sources.scratch import materialize


def rate_revision_history(fetches: DataFrame) -> DataFrame:
    """Return each version of each quote with its validity interval (SCD Type 2)."""
    order_cols = ["recupere_le", "taux"]
    deduplicated = fetches.groupBy(*RATE_KEY_COLUMNS, "recupere_le").agg(
        F.max("taux").alias("taux")
    )
    blocks = ordered.split_hot_groups(
        materialize(deduplicated), RATE_KEY_COLUMNS, order_cols
    )
    flagged = ordered.with_previous(blocks, RATE_KEY_COLUMNS, order_cols).withColumn(
        "opens", ~F.col("taux").eqNullSafe(F.col("previous.taux"))
    )
    versioned = ordered.running_sums(
        flagged, RATE_KEY_COLUMNS, order_cols, own=F.col("opens").cast("long")
    )

    # A fetch that opens a version also closes the previous one, so emit a row for both versions.
    closes_previous = F.col("opens") & (F.col("own") > 1)
    affected_versions = F.sequence(
        F.col("own") - closes_previous.cast("long"), F.col("own")
    )
    is_own_version = F.col("version_no") == F.col("own")
    return (
        versioned.withColumn("version_no", F.explode(affected_versions))
        .groupBy(*RATE_KEY_COLUMNS, "version_no")
        .agg(
            F.max(F.when(is_own_version, F.col("taux"))).alias("taux"),
            F.min("recupere_le").alias("valid_from"),
            F.max(F.when(~is_own_version, F.col("recupere_le"))).alias("valid_to"),
            F.count_if(is_own_version).alias("fetches"),
        )
    )


def find_corrected_quotes(fetches: DataFrame) -> DataFrame:
    """Return quotes whose rate differs between the earliest and latest fetch."""
    fetched_at_micros = F.unix_micros("recupere_le")
    first_and_final_rates = fetches.groupBy(*RATE_KEY_COLUMNS).agg(
        F.max_by("taux", F.struct(-fetched_at_micros, "taux")).alias("first_rate"),
        F.max_by("taux", F.struct(fetched_at_micros, "taux")).alias("final_rate"),
    )
    return first_and_final_rates.filter(F.col("first_rate") != F.col("final_rate"))


def build_quote_history(fetches: DataFrame) -> DataFrame:
    """Return the fetches that updated a currency's latest known quote.

    Each row is effective from `known_from`, in epoch seconds. Quotes are ranked by rate date
    first, so a late-arriving fetch for an older date is ignored.
    """
    known_from = ceil_div(F.unix_micros("recupere_le"), MICROS_PER_SECOND).alias(
        "known_from"
    )
    quotes_per_second = fetches.groupBy("devise_cible", known_from).agg(
        F.max(F.struct("date_taux", "recupere_le", "taux")).alias("quote")
    )
    daily_blocks = ordered.split_by_span(
        quotes_per_second, "known_from", SECONDS_PER_DAY
    )
    with_running_max = ordered.running_max(
        daily_blocks, ["devise_cible"], ["known_from"], best="quote"
    )
    quote_updates = with_running_max.filter(F.col("quote") == F.col("best"))
    return quote_updates.select(
        "devise_cible", "known_from", ordered.BLOCK_COL, "quote.*"
    )
