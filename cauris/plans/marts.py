"""The five aggregate marts behind the dashboard. Each scans its input once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauris.functions import money
from cauris.functions.columns import ColumnLike, as_column
from cauris.functions.transfers import (
    AMOUNT,
    CORRIDOR,
    FEE,
    count_and_volume,
    is_successful,
)
from cauris.plans.staging import filter_successful_transfers
from cauris.plans.star import with_currency
from cauris.settings import COMPARISON_AMOUNT_XOF, FX_RISK, INDEXED_CURRENCIES


def _rounded_mean(column: str, decimals: int) -> Column:
    return money.round_to(money.mean(column), decimals)


def corridor_volumes(wide: DataFrame) -> DataFrame:
    """Aggregate the volume and fees of successful transfers by corridor.

    The mean fee is the mean of per-transfer percentages, not total fees divided by total volume.
    """
    return (
        filter_successful_transfers(wide)
        .groupBy(*CORRIDOR, "zone_cible", "type_corridor", "devise_cible")
        .agg(
            *count_and_volume(),
            money.difference(F.sum(AMOUNT), F.sum(FEE)).alias("volume_net_xof"),
            F.sum(FEE).alias("frais_xof"),
            _rounded_mean(AMOUNT, 0).alias("montant_moyen_xof"),
            _rounded_mean("taux_frais_pct", 2).alias("frais_moyen_pct"),
        )
    )


def channel_costs(wide: DataFrame) -> DataFrame:
    """Aggregate volume, fees and margin by payment channel, corridor type and destination zone."""
    return (
        filter_successful_transfers(wide)
        .groupBy("canal", "libelle_canal", "type_corridor", "zone_cible")
        .agg(
            *count_and_volume(),
            _rounded_mean("taux_frais_pct", 2).alias("frais_moyen_pct"),
            _rounded_mean(FEE, 0).alias("frais_moyen_xof"),
            _rounded_mean("marge_estimee_xof", 0).alias("marge_moyenne_xof"),
        )
    )


def filter_convertible_transfers(wide: DataFrame) -> DataFrame:
    """Return successful transfers with a market rate and a positive net amount."""
    is_convertible = F.col("taux_marche_eur").isNotNull() & (
        F.col("montant_net_xof") > 0
    )
    return filter_successful_transfers(wide).filter(is_convertible)


def with_received_per_base(
    wide: DataFrame, base: int = COMPARISON_AMOUNT_XOF
) -> DataFrame:
    """Add the amount received per `base` XOF net, which normalizes for transfer size."""
    received_per_xof = money.divide("montant_recu_devise_cible", "montant_net_xof")
    return wide.withColumn("delivered", money.multiply(received_per_xof, base))


def fx_impact(wide: DataFrame, base: int = COMPARISON_AMOUNT_XOF) -> DataFrame:
    """Compute the min, mean, max and spread of the amount received per `base` XOF net, by currency."""
    min_received = F.min("delivered")
    max_received = F.max("delivered")
    spread_pct = money.percentage(
        money.difference(max_received, min_received), min_received
    )
    return (
        with_received_per_base(filter_convertible_transfers(wide), base)
        .groupBy("type_corridor", "devise_cible", "nom_devise", "parite_fixe_eur")
        .agg(
            F.count("*").alias("transferts"),
            money.round_to(min_received, 0).alias("recu_pire_jour"),
            _rounded_mean("delivered", 0).alias("recu_moyen"),
            money.round_to(max_received, 0).alias("recu_meilleur_jour"),
            money.round_to(spread_pct, 1).alias("ecart_max_pct"),
        )
    )


def conditional_share(condition: Column, weight: ColumnLike) -> Column:
    """Aggregate the percentage of total `weight` in rows matching `condition`; null if none match."""
    matching_weight = F.sum(F.when(condition, as_column(weight)))
    return money.round_to(money.percentage(matching_weight, F.sum(weight)), 1)


def count_corridors(condition: Column) -> Column:
    """Count the distinct (source, destination) country pairs in rows matching `condition`."""
    return F.count_distinct(
        *(F.when(condition, F.col(country_col)) for country_col in CORRIDOR)
    )


def global_kpis(wide: DataFrame) -> DataFrame:
    """Compute the headline KPIs. Always returns one row, even for empty input."""

    def when_successful(column: str) -> Column:
        return F.when(is_successful(), F.col(column))

    corridor_totals = wide.groupBy(*CORRIDOR, "type_corridor").agg(
        F.count("*").alias("transfers"),
        F.count_if(is_successful()).alias("successes"),
        F.sum(when_successful(AMOUNT)).alias("volume"),
        F.sum(when_successful(FEE)).alias("fees"),
        F.sum(when_successful("taux_frais_pct")).alias("fee_pct_sum"),
        F.count(when_successful("taux_frais_pct")).alias("fee_pct_count"),
    )
    success_pct = money.percentage(F.sum("successes"), F.sum("transfers"))
    mean_fee_pct = money.divide(F.sum("fee_pct_sum"), F.sum("fee_pct_count"))
    has_fx_risk = F.col("type_corridor") == FX_RISK
    return corridor_totals.agg(
        F.zeroifnull(F.sum("transfers")).alias("transferts_total"),
        F.zeroifnull(F.sum("successes")).alias("transferts_reussis"),
        money.round_to(success_pct, 1).cast("double").alias("taux_succes_pct"),
        F.sum("volume").alias("volume_total_xof"),
        F.sum("fees").alias("frais_total_xof"),
        money.round_to(mean_fee_pct, 2).alias("frais_moyen_pct"),
        count_corridors(F.col("successes") > 0).alias("nb_corridors"),
        conditional_share(has_fx_risk, "volume").alias("part_volume_a_risque_pct"),
    )


def filter_tracked_currencies(
    rates: DataFrame, currency_codes: Sequence[str] = INDEXED_CURRENCIES
) -> DataFrame:
    """Return the daily rates for the given currencies, with `date_taux` renamed to `date_id`."""
    tracked_rates = rates.filter(F.col("devise_cible").isin(*currency_codes))
    return tracked_rates.select(
        F.col("date_taux").alias("date_id"), "devise_cible", "taux"
    )


def get_base_rates(rates: DataFrame) -> DataFrame:
    """Return each currency's earliest rate as `base_rate`."""
    return rates.groupBy("devise_cible").agg(
        F.min_by("taux", "date_taux").alias("base_rate")
    )


def attach_base_rate(rates: DataFrame, date_col: str = "date_taux") -> DataFrame:
    """Add each currency's earliest rate as `base_rate`. Window size is bounded by the day count."""
    currency_window = Window.partitionBy("devise_cible").orderBy(date_col)
    return rates.withColumn("base_rate", F.first("taux").over(currency_window))


def rebase_rates(
    rates: DataFrame, currency_codes: Sequence[str] = INDEXED_CURRENCIES
) -> DataFrame:
    """Rebase each currency to 100 at its earliest rate, so all can be plotted on one axis."""
    rates_with_base = attach_base_rate(
        filter_tracked_currencies(rates, currency_codes), "date_id"
    )
    index = money.round_to(money.percentage("taux", "base_rate"), 2)
    return rates_with_base.withColumn("indice_base_100", index).drop("base_rate")


def rate_index(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return the rebased rate series with each currency's name and peg flag."""
    return with_currency(rebase_rates(rates), currencies).select(
        "date_id",
        "devise_cible",
        "nom_devise",
        "parite_fixe_eur",
        "taux",
        "indice_base_100",
    )
