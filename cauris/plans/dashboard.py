"""The data behind each chart and table of the dashboard, derived from the aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauris.functions import money
from cauris.operators.reports import select_report_columns, with_position

_FX_RANKING_LABELS = {
    "devise_cible": "devise",
    "nom_devise": "nom",
    "type_corridor": "corridor",
    "transferts": "transferts",
    "recu_pire_jour": "pire_jour",
    "recu_moyen": "moyen",
    "recu_meilleur_jour": "meilleur_jour",
    "ecart_max_pct": "ecart_max_pct",
}


def ordered_series(rate_index: DataFrame) -> DataFrame:
    """Number each currency's points by date and flag the last one for the chart label."""
    currency_window = Window.partitionBy("devise_cible").orderBy("date_id")
    return rate_index.select(
        "devise_cible",
        F.row_number().over(currency_window).cast("long").alias("position"),
        "date_id",
        "indice_base_100",
        F.lead("date_id").over(currency_window).isNull().alias("is_last"),
    )


def series_endpoints(rate_index: DataFrame) -> DataFrame:
    """Return each currency's latest date and its index value on that date."""
    return rate_index.groupBy("devise_cible").agg(
        F.max("date_id").alias("date_id"),
        F.max_by("indice_base_100", "date_id").alias("indice_base_100"),
    )


def rank_fx_impact(impact: DataFrame) -> DataFrame:
    """Rank currencies by the spread between their best and worst day, descending."""
    report = select_report_columns(impact, _FX_RANKING_LABELS)
    return with_position(report, F.desc_nulls_last("ecart_max_pct"), "devise")


def destination_volumes(corridors: DataFrame) -> DataFrame:
    """Return the total volume sent to each destination, by corridor type."""
    by_destination = corridors.groupBy("pays_cible", "type_corridor")
    return by_destination.agg(F.sum("volume_xof").alias("volume_xof"))


def rank_destinations(volumes: DataFrame) -> DataFrame:
    """Rank destinations by ascending volume, because the chart draws bars from the bottom up."""
    return with_position(volumes, "volume_xof", "pays_cible", "type_corridor")


def channel_fee_means(costs: DataFrame) -> DataFrame:
    """Return the mean fee per labelled channel and corridor type, weighting zones equally."""
    return (
        costs.filter(F.col("libelle_canal").isNotNull())
        .groupBy("libelle_canal", "type_corridor")
        .agg(money.mean("frais_moyen_pct").alias("frais_moyen_pct"))
    )


def channel_detail(costs: DataFrame) -> DataFrame:
    """Return the detail table shown below the fee chart."""
    return costs.drop("canal", "volume_xof")
