"""The as-of join: for each row, the latest entry of a timeline at or before a given time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.functions.columns import ceil_div, floor_div
from cauris.operators.joins import lookup
from cauris.operators.ordered import BLOCK_COL, with_next
from cauris.sources.scratch import materialize

_MIN_BUCKETS = 16_384
_MAX_ENTRIES_PER_BUCKET = 32


def asof_lookup(
    df: DataFrame, timeline: DataFrame, keys: Sequence[str], at: Column, since: Column
) -> DataFrame:
    """Add the columns of the timeline entry in effect at each row's time, or nulls if none is.

    `at` is the row's time and `since` is the entry's start time, both integers in the same unit.
    Each key must have at most one entry per time. Split a timeline with large groups into blocks
    before passing it in.

    Each entry is replicated into the time buckets it covers, which turns the range join into an
    equi-join. There are about as many buckets as entries, so replication stays proportional to the
    timeline size. `df` is never sorted, and is not shuffled if the timeline can be broadcast.
    """
    entries = timeline.withColumn("_since", since.cast("long"))
    key_stats = entries.groupBy(*keys).agg(
        F.min("_since").alias("first"),
        F.max("_since").alias("last"),
        F.count("*").alias("entries"),
    )
    global_stats = key_stats.agg(
        F.min("first"), F.max("last"), F.sum("entries"), F.count("*")
    )
    min_time, max_time, entry_count, key_count = global_stats.fillna(0).first()
    bucket_width = (max_time - min_time) * key_count // max(
        entry_count, _MIN_BUCKETS
    ) + 1

    # A key's last entry is open-ended. Replicate it up to the last bucket and clamp later rows there.
    valid_until = F.coalesce(F.col("_next._since") - 1, F.lit(max_time))
    bucket_ids = F.sequence(
        floor_div("_since", bucket_width), floor_div("_until", bucket_width)
    )
    buckets = (
        with_next(entries, keys, ["_since"], "_next")
        .withColumn("_until", valid_until)
        .withColumn("_bucket", F.explode(bucket_ids))
        .drop("_next", BLOCK_COL)
    )
    probes = df.withColumn(
        "_at", F.when(at > max_time, max_time).otherwise(at).cast("long")
    )
    probes = probes.withColumn("_bucket", floor_div("_at", bucket_width))

    join_keys = [*keys, "_bucket"]
    if min(bucket_width, entry_count) > _MAX_ENTRIES_PER_BUCKET:
        probes, buckets = _split_skewed_buckets(
            probes, materialize(buckets), join_keys, bucket_width
        )
        join_keys.append("_slice")
    in_effect = F.col("_at").between(F.col("_since"), F.col("_until"))
    joined = lookup(probes, buckets, join_keys, where=in_effect)
    return joined.drop("_at", "_bucket", "_slice", "_since", "_until")


def _split_skewed_buckets(
    probes: DataFrame, buckets: DataFrame, join_keys: Sequence[str], bucket_width: int
) -> tuple[DataFrame, DataFrame]:
    """Split each skewed bucket into as many slices as it has entries; leave the others unsplit.

    Skew arises because entries come in bursts, and a single outlier time widens every bucket.
    After slicing, each row is compared with at most about sqrt(bucket_width) entries.
    """
    slice_widths = (
        buckets.groupBy(*join_keys)
        .count()
        .filter(F.col("count") > _MAX_ENTRIES_PER_BUCKET)
        .select(
            *join_keys, ceil_div(F.lit(bucket_width), F.col("count")).alias("_step")
        )
    )

    def slice_index(time_col: str) -> Column:
        offset = F.col(time_col) - F.col("_bucket") * bucket_width
        clamped_offset = F.least(F.greatest(offset, F.lit(0)), F.lit(bucket_width - 1))
        return floor_div(clamped_offset, F.coalesce("_step", F.lit(bucket_width)))

    slice_ids = F.sequence(slice_index("_since"), slice_index("_until"))
    return (
        lookup(probes, slice_widths, join_keys)
        .withColumn("_slice", slice_index("_at"))
        .drop("_step"),
        lookup(buckets, slice_widths, join_keys)
        .withColumn("_slice", F.explode(slice_ids))
        .drop("_step"),
    )
