"""Source freshness checks, at a single point in time or over a series of timestamps."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.errors import QualityError
from cauris.functions import clock
from cauris.functions.columns import ceil_div
from cauris.operators.ordered import running_max, split_by_span
from cauris.settings import FRESHNESS_ERROR, FRESHNESS_WARN

_CHECKS_PER_BLOCK = 100_000


def severity(
    age_micros: Column, warn_after: timedelta, error_after: timedelta
) -> Column:
    """Classify the data age as 'pass', 'warn' or 'error'. A null age is an error."""
    if warn_after > error_after:
        raise ValueError("the warning threshold cannot exceed the error threshold")
    return (
        F.when(age_micros <= clock.to_micros(warn_after), "pass")
        .when(age_micros <= clock.to_micros(error_after), "warn")
        .otherwise("error")
    )


def _with_freshness_status(
    checks_df: DataFrame, warn_after: timedelta, error_after: timedelta
) -> DataFrame:
    age_micros = clock.micros_between("last_fetch", "as_of")
    return checks_df.select(
        "as_of",
        "last_fetch",
        clock.seconds_between("last_fetch", "as_of").alias("age_seconds"),
        severity(age_micros, warn_after, error_after).alias("status"),
    )


def check_freshness(
    df: DataFrame,
    column: str,
    as_of: datetime | None = None,
    warn_after: timedelta = FRESHNESS_WARN,
    error_after: timedelta = FRESHNESS_ERROR,
) -> DataFrame:
    """Return one row with the age of the column's latest timestamp at `as_of` (default: now)."""
    check_time = clock.timestamp_literal(as_of) if as_of else F.current_timestamp()
    latest_df = df.filter(F.col(column) <= check_time).agg(
        F.max(column).alias("last_fetch")
    )
    return _with_freshness_status(
        latest_df.withColumn("as_of", check_time), warn_after, error_after
    )


def require_fresh(freshness_df: DataFrame) -> None:
    """Raise `QualityError` if the `check_freshness` result exceeds the error threshold."""
    age_seconds, status = freshness_df.select("age_seconds", "status").first()
    if status == "error":
        duration_text = (
            "at all" if age_seconds is None else f"for {timedelta(seconds=age_seconds)}"
        )
        raise QualityError(f"no rate was fetched {duration_text}")


def compute_freshness_history(
    df: DataFrame,
    column: str,
    first_check: datetime,
    last_check: datetime,
    interval: timedelta = timedelta(days=1),
    warn_after: timedelta = FRESHNESS_WARN,
    error_after: timedelta = FRESHNESS_ERROR,
) -> DataFrame:
    """Compute the `check_freshness` result at evenly spaced timestamps.

    Each row is bucketed into the first check at or after its timestamp, so one aggregation reduces
    the table to one row per check. A running maximum then forward-fills the empty buckets.
    """
    start = clock.epoch_micros(first_check)
    end = clock.epoch_micros(last_check)
    step = clock.to_micros(interval)
    if step <= 0 or start > end:
        raise ValueError(
            "checks need a positive spacing and a first one no later than the last"
        )
    check_count = (end - start) // step + 1

    check_index = F.greatest(ceil_div(F.unix_micros(column) - start, step), F.lit(0))
    bucketed_df = df.select(check_index.alias("id"), F.col(column).alias("fetched"))
    latest_per_check_df = (
        df.sparkSession.range(check_count)
        .select("id")
        .unionByName(
            bucketed_df.filter(F.col("id") < check_count), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.max("fetched").alias("fetched"))
    )
    blocks = split_by_span(latest_per_check_df, "id", _CHECKS_PER_BLOCK)
    checks_df = running_max(blocks, [], ["id"], last_fetch="fetched")
    as_of = F.timestamp_micros(F.col("id") * step + start)
    return _with_freshness_status(
        checks_df.withColumn("as_of", as_of), warn_after, error_after
    )
