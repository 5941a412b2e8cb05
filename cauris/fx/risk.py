"""Value at risk and forecasts for future payouts, based on historical rate moves."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauris.functions import money
from cauris.functions.columns import ceil_div
from cauris.functions.transfers import AMOUNT, FEE, net_amount
from cauris.fx.series import filter_positive_rates, with_log_return
from cauris.operators.joins import lookup
from cauris.operators.reports import create_literal_table
from cauris.plans.staging import filter_settled_transfers
from cauris.settings import (
    COMPARISON_AMOUNT_XOF,
    FLOATING_CURRENCIES,
    FLOATING_PAYOUT_CURRENCIES,
    PENDING,
    XOF_PER_EUR,
)
from cauris.sources.scratch import materialize

_SCENARIO_KEY = ["devise_cible", "horizon_days"]


def compute_historical_moves(rates: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute `move`, the end-to-start rate ratio, for each quote pair exactly one horizon apart."""
    start_rates = rates.select(
        "devise_cible",
        "date_taux",
        F.col("taux").alias("start_rate"),
        F.explode(F.lit(list(horizons))).alias("days"),
    )
    shifted_rates = start_rates.withColumn("date_taux", F.date_add("date_taux", "days"))
    return shifted_rates.join(rates, ["devise_cible", "date_taux"]).select(
        "devise_cible",
        F.col("days").cast("long").alias("horizon_days"),
        money.rate_ratio("taux", "start_rate").alias("move"),
    )


def compute_pending_exposure(
    transfers: DataFrame, currencies: Sequence[str]
) -> DataFrame:
    """Sum the net XOF amount of pending transfers with no settled record, per target currency."""
    join_keys = ["transfert_id"]
    pending = materialize(
        transfers.filter(
            (F.col("statut") == PENDING) & F.col("devise_cible").isin(*currencies)
        )
        .select("transfert_id", "devise_cible", AMOUNT, FEE)
        .distinct()
    )
    settled_ids = filter_settled_transfers(transfers).select(*join_keys)
    settled_pending_ids = lookup(
        settled_ids, pending.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    unsettled = lookup(pending, settled_pending_ids.distinct(), join_keys, "left_anti")
    return unsettled.groupBy("devise_cible").agg(
        F.sum(net_amount()).alias("exposure_xof")
    )


def pending_value_at_risk(
    transfers: DataFrame,
    rates: DataFrame,
    horizons: Sequence[int] = (1, 7, 28),
    currencies: Sequence[str] = FLOATING_PAYOUT_CURRENCIES,
) -> DataFrame:
    """Compute the historical 95% value at risk and expected shortfall of pending transfers."""
    scenario_window = Window.partitionBy(*_SCENARIO_KEY)
    tail_losses = (
        compute_historical_moves(filter_positive_rates(rates, currencies), horizons)
        .withColumn("loss", 1 - F.col("move"))
        .withColumn("position", F.row_number().over(scenario_window.orderBy("loss")))
        .withColumn("scenarios", F.count("*").over(scenario_window))
        .filter(F.col("position") >= ceil_div(F.col("scenarios") * 95, 100))
        .groupBy(*_SCENARIO_KEY, "scenarios")
        .agg(F.min("loss").alias("loss_95"), F.avg("loss").alias("shortfall_95"))
    )
    currency_horizons = create_literal_table(
        transfers.sparkSession,
        [(currency, horizon) for currency in currencies for horizon in horizons],
        "devise_cible string, horizon_days bigint",
    )
    exposure = money.zero_if_null("exposure_xof")
    return (
        currency_horizons.join(
            compute_pending_exposure(transfers, currencies), "devise_cible", "left"
        )
        .join(tail_losses, _SCENARIO_KEY, "left")
        .select(
            *_SCENARIO_KEY,
            exposure.alias("exposure_xof"),
            F.zeroifnull("scenarios").alias("scenarios"),
            "loss_95",
            "shortfall_95",
            (exposure.cast("double") * F.col("loss_95")).alias("at_risk_xof"),
        )
    )


def forecast_received_range(
    rates: DataFrame,
    days: int = 30,
    coverage: float = 0.9,
    amount_xof: int = COMPARISON_AMOUNT_XOF,
    currencies: Sequence[str] = FLOATING_CURRENCIES,
    method: str = "normal",
) -> DataFrame:
    """Forecast prediction intervals for converting `amount_xof`, up to `days` after the last quote.

    Exchange rates are close to random walks, so the point forecast uses the last rate. With
    `method` "normal", the interval assumes a random walk with the currency's volatility. With
    "historical", which needs a long history, it uses the `coverage` quantile of past absolute
    log returns over the same horizon. The interval never narrows as the horizon grows.
    """
    if method not in ("normal", "historical"):
        raise ValueError(f"the method is 'normal' or 'historical', not {method!r}")
    if days < 1 or not 0 < coverage < 1:
        raise ValueError(
            "the forecast needs at least one day and a coverage between 0 and 1"
        )
    positive_rates = filter_positive_rates(rates, currencies)
    elapsed_days = F.datediff(F.max("date_taux"), F.min("date_taux"))
    forecast_origins = (
        with_log_return(positive_rates)
        .groupBy("devise_cible")
        .agg(
            F.max("date_taux").alias("last_quote_date"),
            F.max_by("taux", "date_taux").alias("last_rate"),
            F.try_divide(F.sum(F.col("log_return") ** 2), elapsed_days).alias(
                "daily_variance"
            ),
        )
        .withColumn(
            "horizon_days", F.explode(F.sequence(F.lit(1), F.lit(days).cast("long")))
        )
    )
    historical_quantiles = (
        compute_historical_moves(positive_rates, range(1, days + 1))
        .groupBy(*_SCENARIO_KEY)
        .agg(
            F.count("*").alias("scenarios"),
            F.percentile(F.abs(F.log("move")), coverage).alias("observed_reach"),
        )
    )
    normal_half_width = NormalDist().inv_cdf((1 + coverage) / 2) * F.sqrt(
        F.col("daily_variance") * F.col("horizon_days")
    )
    raw_half_width = (
        normal_half_width if method == "normal" else F.col("observed_reach")
    )
    half_width = F.max(raw_half_width).over(
        Window.partitionBy("devise_cible").orderBy("horizon_days")
    )
    point_forecast = F.col("last_rate").cast("double") * (
        amount_xof / float(XOF_PER_EUR)
    )
    return forecast_origins.join(historical_quantiles, _SCENARIO_KEY, "left").select(
        *_SCENARIO_KEY,
        F.date_add("last_quote_date", F.col("horizon_days").cast("int")).alias(
            "forecast_date"
        ),
        "last_quote_date",
        "last_rate",
        F.zeroifnull("scenarios").alias("scenarios"),
        (point_forecast * F.exp(-half_width)).alias("received_low"),
        point_forecast.alias("received_central"),
        (point_forecast * F.exp(half_width)).alias("received_high"),
    )
