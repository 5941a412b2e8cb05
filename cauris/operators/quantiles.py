"""Exact quantiles of groups of any size, without sorting or shuffling their rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauris.functions.columns import ceil_div
from cauris.functions.stats import log_bin
from cauris.operators.joins import lookup
from cauris.operators.ordered import running_sums, split_evenly


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, **fractions: Fraction
) -> DataFrame:
    """Return each named quantile per group: the value at rank ceil(fraction * n) of its n values.

    The first pass builds a coarse histogram to find the bin containing each target rank.
    The second pass counts each distinct value in those bins only. Null values are ignored.
    """
    binned = (
        df.filter(F.col(column).isNotNull())
        .select(*keys, column)
        .withColumn("_bin", log_bin(column, per_doubling=128))
    )
    group_window = Window.partitionBy(*keys)
    positions = (
        F.struct(
            F.lit(name).alias("_name"),
            F.greatest(
                ceil_div(F.col("_size") * fraction.numerator, fraction.denominator),
                F.lit(1),
            ).alias("_position"),
        )
        for name, fraction in fractions.items()
    )
    target_bins = (
        binned.groupBy(*keys, "_bin")
        .count()
        .withColumn(
            "_below", F.sum("count").over(group_window.orderBy("_bin")) - F.col("count")
        )
        .withColumn("_size", F.sum("count").over(group_window))
        .select("*", F.inline(F.array(*positions)))
        .withColumn("_rank", F.col("_position") - F.col("_below"))
        .filter(F.col("_rank").between(1, F.col("count")))
        .select(*keys, "_bin", "_name", "_rank")
    )

    quantile_keys = [*keys, "_name"]
    candidates = lookup(binned, target_bins, [*keys, "_bin"], "inner", match_nulls=True)
    counts = split_evenly(
        candidates.groupBy(*quantile_keys, "_rank", column).count(),
        quantile_keys,
        [column],
    )
    ranked = running_sums(counts, quantile_keys, [column], _reached="count")
    quantile_cols = (
        F.min(F.when(F.col("_name") == name, F.col(column))).alias(name)
        for name in fractions
    )
    return (
        ranked.filter(F.col("_reached") >= F.col("_rank"))
        .groupBy(*keys)
        .agg(*quantile_cols)
    )
