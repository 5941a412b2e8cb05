"""Deterministic hash-based sampling: results depend on the key and seed, never on row order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauris.operators.asof import asof_lookup
from cauris.settings import SEED, get_shuffle_partitions

_HASH_BITS = 48


def _draw(seed: int, *keys: str) -> Column:
    """Hash the seed and keys to a uniformly distributed integer in [0, 2^48)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - _HASH_BITS)


def assign_by_weight(
    df: DataFrame, key: str, weights: DataFrame, seed: int = SEED
) -> DataFrame:
    """Assign each row a category, with probability proportional to the category's weight.

    `weights` is a small table with two columns: category and weight. Each category with a positive
    weight gets a range of the hash space, and a row is assigned to the range that contains its
    key's hash. The result is empty if no category has a positive weight.
    """
    category, weight = weights.columns
    window = Window.orderBy(category)
    preceding_weight = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    hash_ranges = (
        weights.filter((F.col(weight) > 0) & ~F.isnan(weight))
        .select(
            category,
            F.floor(F.zeroifnull(preceding_weight) / total * 2**_HASH_BITS).alias(
                "_start"
            ),
        )
        .groupBy("_start")
        .agg(F.max(category).alias(category))
    )
    hashed = df.withColumn("_draw", _draw(seed, key))
    assigned = asof_lookup(
        hashed, hash_ranges, [], at=F.col("_draw"), since=F.col("_start")
    )
    return assigned.filter(F.col(category).isNotNull()).drop("_draw", "_start")


def audit_sample(transfers: DataFrame, size: int = 50, seed: int = SEED) -> DataFrame:
    """Sample up to `size` ids uniformly from each destination and channel.

    The sample consists of the ids with the lowest hashes. Spark applies the limit to each partition
    before the window shuffle, so a large stratum is never sent to a single task. That optimisation
    applies only up to `windowGroupLimitThreshold`; for a larger `size`, each stratum is salted and
    limited per bucket first.
    """
    stratum_key = ["pays_cible", "canal"]
    population = transfers.select(*stratum_key, "transfert_id").distinct()
    sizes = population.groupBy(*stratum_key).agg(
        F.count("transfert_id").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))

    def take_bottom_k(df: DataFrame, *salt_cols: Column) -> DataFrame:
        window = Window.partitionBy(*stratum_key, *salt_cols).orderBy(
            "draw", "transfert_id"
        )
        return df.withColumn("place", F.row_number().over(window)).filter(
            F.col("place") <= size
        )

    hashed = population.withColumn("draw", _draw(seed, *stratum_key, "transfert_id"))
    spark = transfers.sparkSession
    if size > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        hashed = take_bottom_k(hashed, F.col("draw") % get_shuffle_partitions(spark))
    return (
        take_bottom_k(hashed)
        .join(sizes, stratum_key)
        .select(*stratum_key, "transfert_id", "stratum_size", weight.alias("weight"))
    )
