"""Shard records with weighted rendezvous hashing, which minimizes data movement on resharding."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.functions.columns import ColumnLike, as_column
from cauris.operators.ordered import running_sums, split_evenly
from cauris.operators.skew import deterministic_row_salt

ShardWeights = Mapping[int, float]


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to num_shards - 1."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: ColumnLike, weights: ShardWeights) -> Column:
    """Return the shard with the highest rendezvous score for the key.

    A shard's score is weight / -ln(u), where u is a uniform hash of the key and shard, so it is
    independent of the other shards. Each shard therefore receives keys in proportion to its
    weight, adding a shard moves keys only to that shard, and removing one moves only its own keys.
    Keys are hashed as strings, and null is a valid key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("give at least one shard, and every shard a positive weight")

    def score_shard(shard: Column, weight: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(as_column(key).cast("string"), shard), 12
        )
        uniform = (hash_bits + 0.5) / float(2**52)
        return F.struct((weight / -F.log(uniform)).alias("bid"), shard.alias("shard"))

    scores = F.zip_with(
        F.lit(list(weights)), F.lit(list(map(float, weights.values()))), score_shard
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    df: DataFrame, weights: ShardWeights, key: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, the zero-based row number within the shard in key order.

    Rows are numbered in blocks, so a shard does not have to fit in one task. Rows with equal keys,
    including duplicates, share a shard and get consecutive slots; null keys sort first. Existing
    `shard` and `slot` columns are replaced and all others kept. Empty input gives an empty result.
    """
    sharded_df = df.select(
        F.struct("*").alias("row"),
        shard_for_key(key, weights).alias("shard"),
        F.col(key).alias("key"),
        deterministic_row_salt(df).alias("tie"),
    )
    order_by = ["key", "tie"]
    numbered_df = running_sums(
        split_evenly(sharded_df, ["shard"], order_by),
        ["shard"],
        order_by,
        seen=F.lit(1),
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("seen") - 1)
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def find_reassigned_rows(
    df: DataFrame,
    old_weights: ShardWeights,
    new_weights: ShardWeights,
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows whose shard changes on resharding, with `from_shard` and `to_shard`."""
    shard_columns = {
        "from_shard": shard_for_key(key, old_weights),
        "to_shard": shard_for_key(key, new_weights),
    }
    return df.withColumns(shard_columns).filter(
        F.col("from_shard") != F.col("to_shard")
    )


def write_shards(
    df: DataFrame, path: str, weights: ShardWeights, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard. Large shards span multiple files."""
    sharded_df = df.withColumn("shard", shard_for_key(key, weights))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
