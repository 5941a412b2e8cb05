"""Single-pass, fixed-size sketches. Only the sketches are shuffled, never the transfer rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.functions.clock import utc_date
from cauris.functions.columns import any_of
from cauris.functions.transfers import AMOUNT, CORRIDOR
from cauris.operators.joins import lookup
from cauris.plans.staging import identified_transfers, filter_successful_transfers
from cauris.schemas import MONEY
from cauris.sources.scratch import materialize

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Below this value, doubles are well under 10^-9 apart, so each maps to a single decimal amount.
_MAX_SAFE_AMOUNT = 2**22

# 2^16 registers give a standard error of 0.4% with a 32 KB sketch.
_HLL_LG_CONFIG_K = 16

# Mergeable sketches are pre-aggregated into this many buckets before the final merge.
_MERGE_BUCKETS = 1_024

# An autoscaling cluster may have few cores at planning time.
_MIN_TASKS = 1_024


def _coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size, since a group's sketches all merge in one task."""
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, _MIN_TASKS))


def approx_amount_quantiles(
    transfers: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per corridor, each within `rank_error` of its true rank."""
    amounts = filter_successful_transfers(transfers).select(*CORRIDOR, AMOUNT)
    as_double = F.col(AMOUNT).cast("double")
    quantiles = F.percentile_approx(
        as_double, list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    estimates = materialize(
        _coalesce_to_cores(amounts)
        .groupBy(*CORRIDOR)
        .agg(
            F.count("*").alias("transferts"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
    if estimates.filter(
        any_of(F.abs(name) >= _MAX_SAFE_AMOUNT for name in _QUANTILES)
    ).isEmpty():
        return estimates.withColumns(
            {name: F.col(name).cast(MONEY) for name in _QUANTILES}
        )

    # The sketch stores doubles, so very large values lose precision. Join back for exact amounts.
    def recover_exact_amount(name: str) -> Column:
        return F.min(F.when(as_double == F.col(name), F.col(AMOUNT))).alias(name)

    joined = lookup(amounts, estimates, CORRIDOR, "inner")
    return joined.groupBy(*CORRIDOR, "transferts").agg(
        *map(recover_exact_amount, _QUANTILES)
    )


def monthly_id_sketches(raw_df: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of transfer ids for each load month."""
    month = F.trunc(utc_date("charge_le"), "month").alias("month_start")
    return (
        identified_transfers(raw_df)
        .withColumn("merger", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(month, "merger")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("transfert_id"), _HLL_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
        .groupBy("month_start")
        .agg(
            F.sum("rows").alias("rows_loaded"),
            F.hll_union_agg("sketch").alias("id_sketch"),
        )
    )


def estimate_distinct_ids_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches to row counts and estimated distinct ids by month, year and overall."""
    month = F.col("month_start")
    year = F.format_string("%04d", F.year(month))
    periods = F.array(
        F.format_string("%s-%02d", year, F.month(month)), year, F.lit("all")
    )
    row_count = F.sum("rows_loaded")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("id_sketch"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            row_count.alias("rows_loaded"),
            F.least(estimate, row_count).alias("distinct_ids"),
        )
    )


def frequent_amounts(transfers: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every amount that exceeds `share` of a channel's rows, and none below `share / 2`.

    A frequent-items sketch that tracks m items has a count error of at most 3.5 / m of the rows. It
    is sized for an error of `share / 10`, and the threshold is set midway between the two bounds.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(35 / share)
    return (
        _coalesce_to_cores(filter_successful_transfers(transfers))
        .groupBy("canal")
        .agg(
            F.count("*").alias("channel_transferts"),
            F.expr(f"approx_top_k({AMOUNT}, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
        )
        .select(
            "canal",
            F.inline("top").alias(AMOUNT, "estimated_count"),
            "channel_transferts",
        )
        .filter(F.col("estimated_count") >= F.col("channel_transferts") * share * 0.75)
    )
