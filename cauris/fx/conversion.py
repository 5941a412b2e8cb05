"""Convert transfers at alternatives to their final daily rate and measure the impact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauris.functions import money
from cauris.functions.clock import month_start
from cauris.functions.transfers import (
    AMOUNT,
    FEE,
    net_amount,
    received,
    sent_epoch_second,
)
from cauris.fx.history import build_quote_history, find_corrected_quotes
from cauris.operators.asof import asof_lookup
from cauris.operators.joins import lookup
from cauris.plans.marts import attach_base_rate
from cauris.plans.staging import filter_successful_transfers
from cauris.settings import FLOATING_PAYOUT_CURRENCIES
from cauris.sources.scratch import materialize


def _join_daily_quotes(transfers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Inner join transfers to quotes on date and target currency."""
    daily_quotes = quotes.withColumnRenamed("date_taux", "date_transfert")
    return lookup(transfers, daily_quotes, ["date_transfert", "devise_cible"], "inner")


def _aggregate_monthly(
    transfers: DataFrame, quotes: DataFrame, *agg_exprs: Column
) -> DataFrame:
    convertible = filter_successful_transfers(transfers).filter(
        F.col(AMOUNT) > F.col(FEE)
    )
    return (
        _join_daily_quotes(convertible.withColumn("net", net_amount()), quotes)
        .groupBy("devise_cible", month_start("date_transfert"))
        .agg(F.count("*").alias("transferts"), *agg_exprs)
    )


def with_asof_rate(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `date_taux` and `taux` from the currency's latest quote as of each transfer date."""
    sent_day = F.unix_date("date_transfert")
    quote_day = F.unix_date("date_taux")
    return asof_lookup(
        transfers, materialize(rates), ["devise_cible"], at=sent_day, since=quote_day
    )


def transfers_asof_rate(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each transfer at the latest rate as of its date, and report the rate's age."""
    return with_asof_rate(transfers, rates).select(
        "transfert_id",
        "date_transfert",
        "devise_cible",
        F.col("date_taux").alias("rate_date"),
        F.datediff("date_transfert", "date_taux").cast("long").alias("age_days"),
        "taux",
        received(net_amount(), "taux").alias("received"),
    )


def transfers_rate_known_at_send(transfers: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join each transfer to the latest quote available at its send time (point-in-time join)."""
    joined = asof_lookup(
        transfers.withColumn("sent", sent_epoch_second()),
        materialize(build_quote_history(fetches)),
        ["devise_cible"],
        at=F.col("sent"),
        since=F.col("known_from"),
    )
    sent_at = F.timestamp_seconds("sent").alias("sent_at")
    return joined.select(
        "transfert_id", sent_at, "devise_cible", "date_taux", "taux", "recupere_le"
    )


def restate_received_amounts(transfers: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return original and restated received amounts for successful transfers with a corrected rate."""
    restated = _join_daily_quotes(
        filter_successful_transfers(transfers), find_corrected_quotes(fetches)
    ).select(
        "transfert_id",
        "date_transfert",
        "devise_cible",
        "first_rate",
        "final_rate",
        received(net_amount(), "first_rate").alias("first_received"),
        received(net_amount(), "final_rate").alias("final_received"),
    )
    return restated.withColumn(
        "difference", money.difference("final_received", "first_received")
    )


def constant_currency_effect(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare monthly received amounts at actual rates and at each currency's first quote."""
    monthly_totals = _aggregate_monthly(
        transfers,
        attach_base_rate(rates),
        F.sum("net").alias("net_xof"),
        F.sum(received("net", "taux")).alias("received"),
        F.sum(received("net", "base_rate")).alias("received_at_base"),
    )
    return monthly_totals.withColumn(
        "fx_effect", money.difference("received", "received_at_base")
    )


def fx_timing_regret(
    transfers: DataFrame,
    rates: DataFrame,
    wait_days: int = 7,
    currencies: Sequence[str] = FLOATING_PAYOUT_CURRENCIES,
) -> DataFrame:
    """Compute recipients' monthly opportunity cost against the best rate within `wait_days` days."""
    lookahead_window = (
        Window.partitionBy("devise_cible")
        .orderBy(F.unix_date("date_taux"))
        .rangeBetween(Window.currentRow, wait_days)
    )
    floating_rates = rates.filter(F.col("devise_cible").isin(*currencies))
    monthly_totals = _aggregate_monthly(
        transfers,
        floating_rates.withColumn("best_rate", F.max("taux").over(lookahead_window)),
        F.count_if(F.col("best_rate") > F.col("taux")).alias("improvable"),
        F.sum(received("net", "taux")).alias("received"),
        F.sum(received("net", "best_rate")).alias("best_received"),
    )
    return monthly_totals.withColumn(
        "missed", money.difference("best_received", "received")
    )
