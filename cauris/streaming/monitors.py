"""Streaming aggregations whose state size is bounded by the date range, not by the row count."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cauris.functions import clock
from cauris.functions.columns import floor_div
from cauris.functions.transfers import (
    CORRIDOR,
    activity_totals,
    failed,
    sent_epoch_second,
)
from cauris.plans.staging import (
    RATE_KEY_COLUMNS,
    clean_transfers,
    rate_fetches,
    filter_settled_transfers,
)
from cauris.quality.freshness import severity
from cauris.settings import FRESHNESS_ERROR, FRESHNESS_WARN
from cauris.sources.scratch import materialize
from cauris.sources.warehouse import Warehouse
from cauris.streaming.runner import get_small_state_config, start_stream, start_upserts

LIVE_RATES = "current.live_rates"
CORRIDOR_DAILY = "current.corridor_daily"
CHANNEL_HEALTH = "current.channel_health"
FEED_GAPS = "current.rate_feed_silences"


def start_current_rates(
    raw_rates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the most recently fetched rate per date and currency, regardless of arrival order."""
    latest_fetch = F.max(F.struct("recupere_le", "taux"))
    current_rates = (
        rate_fetches(raw_rates)
        .groupBy(*RATE_KEY_COLUMNS)
        .agg(latest_fetch.alias("newest"), F.count("*").alias("fetches"))
        .select(*RATE_KEY_COLUMNS, "newest.taux", "newest.recupere_le", "fetches")
    )
    return start_upserts(
        current_rates, warehouse, LIVE_RATES, RATE_KEY_COLUMNS, "date_taux", every
    )


def start_corridor_daily(
    raw_transfers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain daily counts, volume and fees per corridor."""
    keys = ["date_transfert", *CORRIDOR]
    totals = clean_transfers(raw_transfers).groupBy(*keys).agg(*activity_totals())
    return start_upserts(
        totals, warehouse, CORRIDOR_DAILY, keys, "date_transfert", every
    )


def start_channel_health(
    raw_transfers: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    min_attempts: int = 10,
    alert_threshold_pct: int = 25,
) -> StreamingQuery:
    """Count failures per channel over 24-hour windows that slide every 4 hours, and flag alerts."""
    attempts = F.col("attempts")
    failures = F.col("failures")
    alert = (attempts >= min_attempts) & (
        failures * 100 > attempts * alert_threshold_pct
    )
    windowed_counts = (
        filter_settled_transfers(clean_transfers(raw_transfers))
        .withColumn("sent_at", F.timestamp_seconds(sent_epoch_second()))
        .groupBy("canal", F.window("sent_at", "24 hours", "4 hours"))
        .agg(F.count("*").alias("attempts"), F.count_if(failed()).alias("failures"))
        .select(
            "canal",
            F.col("window.start").alias("window_start"),
            attempts,
            failures,
            alert.alias("alert"),
        )
    )
    keys = ["canal", "window_start"]
    return start_upserts(
        windowed_counts, warehouse, CHANNEL_HEALTH, keys, "window_start", every
    )


def start_feed_gap_monitor(
    raw_rates: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    warn_after: timedelta = FRESHNESS_WARN,
    error_after: timedelta = FRESHNESS_ERROR,
) -> StreamingQuery:
    """Maintain a table of the gaps between rate fetches that exceed the freshness thresholds.

    Fetches are grouped into time buckets as long as the warning threshold, so no reportable gap fits
    inside one and the state needs only each bucket's first and last fetch. The gaps are recomputed
    from all buckets in each micro-batch, so a late fetch can split or remove a gap reported earlier.
    """
    bucket = floor_div(F.unix_micros("recupere_le"), clock.to_micros(warn_after)).alias(
        "span"
    )
    buckets = raw_rates.groupBy(bucket).agg(
        F.min("recupere_le").alias("silent_until"),
        F.max("recupere_le").alias("last_fetch"),
    )
    gap_columns = "silent_from", "silent_until"
    table = warehouse.table(FEED_GAPS)

    def find_gaps(buckets: DataFrame) -> DataFrame:
        return (
            buckets.withColumn(
                "silent_from", F.lag("last_fetch").over(Window.orderBy("span"))
            )
            .select(
                *gap_columns,
                clock.seconds_between(*gap_columns).alias("silent_seconds"),
                severity(
                    clock.micros_between(*gap_columns), warn_after, error_after
                ).alias("severity"),
            )
            .filter(F.col("silent_from").isNotNull() & (F.col("severity") != "pass"))
        )

    def write_gaps(batch_df: DataFrame, write_id: str) -> None:
        table.replace(find_gaps(materialize(batch_df)), write_id)

    table.create(find_gaps(buckets).schema)
    config = get_small_state_config(warehouse.spark)
    return start_stream(
        buckets, warehouse, FEED_GAPS, write_gaps, every, "complete", config
    )
