"""Corridor reports. Each pre-aggregates transfers to keep its window partitions small."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauris.functions import money
from cauris.functions.clock import month_start, year_of
from cauris.functions.transfers import (
    AMOUNT,
    CORRIDOR,
    FEE,
    activity_totals,
    count_and_volume,
    net_amount,
)
from cauris.operators.joins import lookup
from cauris.plans.staging import filter_paid_transfers, filter_successful_transfers
from cauris.settings import COST_RATE

_CUBE_DIMENSIONS = ("annee", *CORRIDOR, "canal")
_TOTAL_COLUMNS = ("transferts_total", "transferts_reussis", "volume_xof", "frais_xof")


def transfer_cube(transfers: DataFrame) -> DataFrame:
    """Aggregate totals for every combination of year, source, destination and channel.

    `rollup_level` is the grouping ID: a bitmask with 8, 4, 2 and 1 set when the respective
    dimension is rolled up. The cube runs on daily totals, so its 16x row expansion applies to
    aggregates rather than individual transfers.
    """
    daily = transfers.groupBy("date_transfert", *CORRIDOR, "canal").agg(
        *activity_totals()
    )
    active_day = F.when(F.col("transferts_reussis") > 0, F.col("date_transfert"))
    return (
        daily.select("*", year_of("date_transfert"))
        .cube(*_CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("long").alias("rollup_level"),
            *(F.sum(column).alias(column) for column in _TOTAL_COLUMNS),
            F.count_distinct(active_day).alias("active_days"),
        )
        .select("rollup_level", *_CUBE_DIMENSIONS, *_TOTAL_COLUMNS, "active_days")
    )


def corridor_monthly_trend(transfers: DataFrame) -> DataFrame:
    """Compute each corridor's monthly volume, rank, share, and MoM and YoY growth."""
    month_window = Window.partitionBy("month_start")
    month_index = F.year("month_start") * 12 + F.month("month_start")
    corridor_window = Window.partitionBy(*CORRIDOR).orderBy(month_index)

    def growth_pct(lag_months: int) -> Column:
        prior_volume = F.max("volume_xof").over(
            corridor_window.rangeBetween(-lag_months, -lag_months)
        )
        return (
            money.ratio(money.difference("volume_xof", prior_volume), prior_volume)
            * 100
        )

    return (
        filter_successful_transfers(transfers)
        .groupBy(*CORRIDOR, month_start("date_transfert"))
        .agg(*count_and_volume())
        .select(
            "*",
            F.rank()
            .over(month_window.orderBy(F.desc("volume_xof")))
            .cast("long")
            .alias("volume_rank"),
            (
                money.ratio("volume_xof", F.sum("volume_xof").over(month_window)) * 100
            ).alias("share_pct"),
            growth_pct(1).alias("mom_pct"),
            growth_pct(12).alias("yoy_pct"),
        )
    )


def cheapest_channel(
    transfers: DataFrame,
    channels: DataFrame,
    band_thresholds: Sequence[int] = (25_000, 100_000),
    cost_rate: Decimal = COST_RATE,
) -> DataFrame:
    """Rank the channels listed in `channels` by effective cost, per corridor and size band."""
    medium_threshold, large_threshold = band_thresholds
    size_band = (
        F.when(F.col(AMOUNT) < medium_threshold, "small")
        .when(F.col(AMOUNT) < large_threshold, "medium")
        .otherwise("large")
    )
    # Cross-multiply by integers so that rounding cannot push a fee across the threshold.
    rate_numerator, rate_denominator = cost_rate.as_integer_ratio()
    is_below_cost = money.multiply(FEE, rate_denominator) < money.multiply(
        AMOUNT, rate_numerator
    )
    costs = (
        filter_paid_transfers(transfers)
        .groupBy(*CORRIDOR, size_band.alias("size_band"), "canal")
        .agg(
            F.count("*").alias("transferts"),
            (money.ratio(F.sum(FEE), F.sum(AMOUNT)) * 100).alias("cost_pct"),
            F.count_if(is_below_cost).alias("below_cost"),
        )
    )
    cost_window = Window.partitionBy(*CORRIDOR, "size_band").orderBy(
        "cost_pct", "canal"
    )
    matched_costs = lookup(costs, channels.select("canal"), ["canal"], "left_semi")
    return matched_costs.withColumn(
        "cost_rank", F.row_number().over(cost_window).cast("long")
    )


def net_bilateral_flows(transfers: DataFrame) -> DataFrame:
    """Compute the daily flow in each direction and the net position for each country pair."""
    source, destination = map(F.col, CORRIDOR)
    a_to_b = money.zero_if_null(F.sum(F.when(source < destination, net_amount())))
    b_to_a = money.zero_if_null(F.sum(F.when(source > destination, net_amount())))
    return (
        filter_successful_transfers(transfers)
        .filter(source != destination)
        .groupBy(
            "date_transfert",
            F.least(source, destination).alias("country_a"),
            F.greatest(source, destination).alias("country_b"),
        )
        .agg(
            F.count("*").alias("transferts"),
            a_to_b.alias("a_to_b_xof"),
            b_to_a.alias("b_to_a_xof"),
            money.difference(a_to_b, b_to_a).alias("net_xof"),
        )
    )


def top_transfers_per_corridor(transfers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest distinct successful transfers per corridor and year.

    The `top_n` largest daily maxima come from distinct transfers, so the smallest of them is a
    lower bound for the result. Only the few rows that meet it are deduplicated and sorted.
    """
    group_keys = [*CORRIDOR, "annee"]
    successful = filter_successful_transfers(transfers).select(
        *CORRIDOR, year_of("date_transfert"), "transfert_id", "date_transfert", AMOUNT
    )
    daily_max_window = Window.partitionBy(*group_keys).orderBy(F.desc("bar"))
    thresholds = (
        successful.groupBy(*group_keys, "date_transfert")
        .agg(F.max(AMOUNT).alias("bar"))
        .withColumn("place", F.row_number().over(daily_max_window))
        .filter(F.col("place") == top_n)
        .select(*group_keys, "bar")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc(AMOUNT), "date_transfert", "transfert_id"
    )
    return (
        lookup(successful, thresholds, group_keys)
        .filter(F.col("bar").isNull() | (F.col(AMOUNT) >= F.col("bar")))
        .distinct()
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            *group_keys,
            F.col("position").cast("long"),
            "transfert_id",
            "date_transfert",
            AMOUNT,
        )
    )
