"""Detecting hot keys that would overload a single task, and choosing their salt counts."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris import settings

_SAMPLED_ROWS_PER_HOT_KEY = 100

# Salts hash to arbitrary partitions, so many salts per partition are needed to balance the load.
_SALTS_PER_PARTITION = 16

_NARROW_PLAN_NODES = {"Project", "Filter", "Generate"}
_ORDERED_SOURCE_NODES = {"LogicalRelation", "LocalRelation", "Range"}


def _estimate_hot_key_loads(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot key's hash to the number of average-sized shuffle partitions it would fill.

    A hot key has more rows than the average partition, so the partition count bounds how many are
    collected to the driver. Counts come from a sample, which affects partitioning, never results.
    """
    spark = df.sparkSession
    num_partitions = settings.get_shuffle_partitions(spark)
    min_rows = settings.get_hot_key_threshold(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    top_counts = (
        df.select(F.xxhash64(*keys).alias("key"))
        .sample(fraction=fraction, seed=settings.SEED)
        .rollup("key")
        .count()
        .filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .take(num_partitions + 1)
    )
    key_counts = dict(top_counts)
    rows_per_partition = key_counts.pop(None, 0) / num_partitions
    return {
        key: count / rows_per_partition
        for key, count in key_counts.items()
        if count > rows_per_partition
    }


def hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the rows that have a hot key, or None if no key is hot."""
    loads = _estimate_hot_key_loads(df, keys)
    return F.xxhash64(*keys).isin(*loads) if loads else None


def salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salts for each key (1 unless it is hot), or None if no key is hot.

    Salt counts scale with each key's load, so they sum to a small multiple of the partition count.
    """
    keys_by_count = defaultdict(list)
    for key, load in _estimate_hot_key_loads(df, keys).items():
        keys_by_count[_SALTS_PER_PARTITION * 2 ** math.ceil(math.log2(load))].append(
            key
        )
    tiers = [
        F.when(F.xxhash64(*keys).isin(hashes), count)
        for count, hashes in keys_by_count.items()
    ]
    return F.coalesce(*tiers, F.lit(1)) if tiers else None


def deterministic_row_salt(df: DataFrame) -> Column:
    """Return a salt that varies even among duplicate rows and is stable across task retries.

    Rows read directly from files have a deterministic order, so their position is used. Shuffled
    rows may arrive in a different order on retry, so only their partition ID is reliable.
    """
    plan_node = df._jdf.queryExecution().optimizedPlan()
    while plan_node.nodeName() in _NARROW_PLAN_NODES:
        plan_node = plan_node.child()
    has_stable_order = plan_node.nodeName() in _ORDERED_SOURCE_NODES
    return F.xxhash64(
        F.monotonically_increasing_id() if has_stable_order else F.spark_partition_id()
    )
