"""Time series statistics for daily exchange rates.

The input has at most one row per currency and day, regardless of the number of fetches, so
a window partitioned by currency is bounded by the number of calendar days.
"""

from collections.abc import Sequence
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cauris.functions import money
from cauris.functions.clock import year_of
from cauris.operators.latest import keep_first
from cauris.settings import FLOATING_CURRENCIES


def filter_positive_rates(
    rates: DataFrame, currencies: Sequence[str] | None = None
) -> DataFrame:
    """Keep positive rates, as required to compute returns, optionally filtering by currency."""
    positive_rates = rates.where(F.col("taux") > 0)
    return (
        positive_rates.where(F.col("devise_cible").isin(*currencies))
        if currencies
        else positive_rates
    )


def _log_return(rate_col: str, window: WindowSpec) -> Column:
    return F.log(money.rate_ratio(rate_col, F.lag(rate_col).over(window)))


def with_log_return(rates: DataFrame) -> DataFrame:
    """Add the log return since the currency's previous quote, regardless of date gaps."""
    currency_window = Window.partitionBy("devise_cible").orderBy("date_taux")
    return rates.withColumn("log_return", _log_return("taux", currency_window))


def downsample_quotes(
    rates: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Compute each currency's mean, min, max, first and last rate by week, month, quarter or year."""
    if unknown_periods := set(periods) - {"week", "month", "quarter", "year"}:
        raise ValueError(f"unknown periods: {sorted(unknown_periods)}")
    return (
        rates.withColumn("period", F.explode(F.lit(list(periods))))
        .groupBy(
            "devise_cible", "period", F.expr("trunc(date_taux, period) AS period_start")
        )
        .agg(
            F.count("*").alias("quote_days"),
            money.mean("taux").alias("mean_rate"),
            F.min("taux").alias("min_rate"),
            F.max("taux").alias("max_rate"),
            F.min_by("taux", "date_taux").alias("first_rate"),
            F.max_by("taux", "date_taux").alias("last_rate"),
        )
    )


def rolling_rate_volatility(rates: DataFrame, days: int = 30) -> DataFrame:
    """Compute log returns, with the rolling mean rate and volatility over the last `days` days."""
    rolling_window = (
        Window.partitionBy("devise_cible")
        .orderBy(F.unix_date("date_taux"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    quote_count = F.count("*").over(rolling_window)
    return with_log_return(filter_positive_rates(rates)).select(
        "devise_cible",
        "date_taux",
        "taux",
        "log_return",
        quote_count.alias(f"quotes_{days}d"),
        money.ratio(F.sum("taux").over(rolling_window), quote_count).alias(
            f"mean_rate_{days}d"
        ),
        F.stddev_samp("log_return").over(rolling_window).alias(f"volatility_{days}d"),
    )


def smoothed_rate_volatility(
    rates: DataFrame, decay: float = 0.94, shock_multiple: float = 4.0
) -> DataFrame:
    """Compute EWMA volatility and flag absolute returns above `shock_multiple` times its prior value."""

    def compute_ewma_volatility(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date_taux")
        volatility = (
            pdf["log_return"].pow(2).ewm(alpha=1 - decay, adjust=False).mean().pow(0.5)
        )
        is_shock = pdf["log_return"].abs() > shock_multiple * volatility.shift()
        return pdf.assign(volatility=volatility, shock=is_shock)

    returns = (
        with_log_return(filter_positive_rates(rates, FLOATING_CURRENCIES))
        .where(F.col("log_return").isNotNull())
        .select("devise_cible", "date_taux", "log_return")
    )
    schema = f"{returns.schema.toDDL()}, volatility double, shock boolean"
    return returns.groupBy("devise_cible").applyInPandas(
        compute_ewma_volatility, schema
    )


def rate_drawdowns(rates: DataFrame) -> DataFrame:
    """Compute the maximum drawdown and run-up per floating currency and year.

    The largest drawdown ending on a given day starts at the highest earlier rate, and the largest
    run-up at the lowest, so a running max and min avoid comparing every pair of days.
    """
    preceding_window = (
        Window.partitionBy("devise_cible", "annee")
        .orderBy("date_taux")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def find_move_start(direction: str, sort_key: Column) -> Column:
        start = F.struct(
            F.lit(direction).alias("direction"),
            F.col("date_taux").alias("start_date"),
            F.col("taux").alias("start_rate"),
        )
        return F.min_by(start, F.struct(sort_key, "date_taux")).over(preceding_window)

    change_pct = (
        money.rate_ratio(money.difference("taux", "start_rate"), "start_rate") * 100
    )
    moves = (
        filter_positive_rates(rates, FLOATING_CURRENCIES)
        .select("*", year_of("date_taux"))
        .withColumn("fall", find_move_start("fall", -F.col("taux")))
        .withColumn("rise", find_move_start("rise", F.col("taux")))
        .select("*", F.inline(F.array("fall", "rise")))
        .select(
            "devise_cible",
            "annee",
            "direction",
            "start_date",
            F.col("date_taux").alias("end_date"),
            "start_rate",
            F.col("taux").alias("end_rate"),
            change_pct.alias("change_pct"),
        )
    )
    magnitude = F.col("change_pct") * F.when(
        F.col("direction") == "fall", -1
    ).otherwise(1)
    keys = ["devise_cible", "annee", "direction"]
    return keep_first(
        moves.where(magnitude > 0), keys, [-magnitude, "end_date", "start_date"]
    )


def currency_correlation(
    rates: DataFrame, currencies: Sequence[str] = FLOATING_CURRENCIES
) -> DataFrame:
    """Compute the quarterly Pearson correlation of log returns for each currency pair."""
    codes = sorted(currencies)
    pivoted_rates = (
        filter_positive_rates(rates, codes)
        .groupBy("date_taux")
        .agg(
            *(
                F.max(F.when(F.col("devise_cible") == c, F.col("taux"))).alias(c)
                for c in codes
            )
        )
    )
    pair_structs = (
        F.struct(
            F.lit(a).alias("currency_a"),
            F.lit(b).alias("currency_b"),
            F.col(a).alias("rate_a"),
            F.col(b).alias("rate_b"),
        )
        for a, b in combinations(codes, 2)
    )
    pair_window = Window.partitionBy("currency_a", "currency_b").orderBy("date_taux")
    returns = (
        pivoted_rates.select("date_taux", F.inline(F.array(*pair_structs)))
        .dropna()
        .withColumn("a", _log_return("rate_a", pair_window))
        .withColumn("b", _log_return("rate_b", pair_window))
        .dropna()
    )
    is_defined = (
        (F.count("*") >= 3) & (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    )
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    quarter = F.trunc("date_taux", "quarter").alias("quarter_start")
    return returns.groupBy("currency_a", "currency_b", quarter).agg(
        F.count("*").alias("observations"),
        F.when(is_defined, pearson).alias("correlation"),
    )
