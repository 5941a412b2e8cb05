"""Repartitioning small inputs that are expensive to process relative to their size.

Spark sizes tasks by bytes, so a daily increment gets a single task. That task would then parse
every JSON line, or write every monthly partition, sequentially. Repartitioning affects only
parallelism, never results.
"""

from pyspark.sql import DataFrame

from cauris import settings
from cauris.sources.scratch import estimate_size_bytes

# Beyond this, task startup overhead outweighs the gain on a few megabytes of data.
_MAX_PARTITIONS = 32


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the auto-broadcast threshold. Runs no job."""
    return estimate_size_bytes(df) <= settings.get_auto_broadcast_threshold(
        df.sparkSession
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a small DataFrame by `keys` across the cores; stable across task retries."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(num_cores, _MAX_PARTITIONS), *keys)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input by `keys`. A large one has enough tasks and is not shuffled."""
    return repartition_by_keys(df, *keys) if is_broadcastable(df) else df
