"""Benchmarks of transfer fees and volumes against published indicators for each destination."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauris.functions.clock import year_of
from cauris.functions.transfers import count_and_volume, unrounded_fee_pct
from cauris.fx.conversion import with_asof_rate
from cauris.fx.series import filter_positive_rates
from cauris.plans.staging import filter_paid_transfers, filter_successful_transfers
from cauris.settings import XOF_PER_EUR


def _join_published_asof(
    yearly: DataFrame,
    indicators: DataFrame,
    indicator_col: str,
    value_alias: str,
    year_alias: str,
) -> DataFrame:
    """As-of join the destination's latest non-null indicator for each row's year or earlier."""
    next_year = F.lead("annee").over(Window.partitionBy("pays").orderBy("annee"))
    published = indicators.filter(F.col(indicator_col).isNotNull()).select(
        "pays",
        F.col(indicator_col).alias(value_alias),
        F.col("annee").alias(year_alias),
        next_year.alias("next_year"),
    )
    join_conditions = [
        F.col("pays_cible") == F.col("pays"),
        F.col(year_alias) <= F.col("annee"),
        F.col("next_year").isNull() | (F.col("annee") < F.col("next_year")),
    ]
    return yearly.join(published, join_conditions, "left").drop("pays", "next_year")


def fees_vs_published_cost(transfers: DataFrame, indicators: DataFrame) -> DataFrame:
    """Compare the mean fee percentage per destination and year with the published sending cost."""
    yearly_fees = (
        filter_paid_transfers(transfers)
        .groupBy("pays_cible", year_of("date_transfert"))
        .agg(
            F.count("*").alias("transferts"),
            F.avg(unrounded_fee_pct()).alias("mean_fee_pct"),
        )
    )
    joined = _join_published_asof(
        yearly_fees,
        indicators,
        "cout_envoi_vers_pct",
        "published_pct",
        "published_year",
    )
    return joined.withColumn(
        "gap_points", F.col("mean_fee_pct") - F.col("published_pct")
    )


def remittance_market_share(
    transfers: DataFrame, rates: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Compute yearly cross-border USD volume as a share of each destination's remittances."""
    daily = (
        filter_successful_transfers(transfers)
        .filter(F.col("pays_source") != F.col("pays_cible"))
        .groupBy("pays_cible", "date_transfert")
        .agg(*count_and_volume())
        .withColumn("devise_cible", F.lit("USD"))
    )
    volume_usd = (
        F.col("volume_xof").cast("double")
        / float(XOF_PER_EUR)
        * F.col("taux").cast("double")
    )
    unconverted_count = F.when(F.col("taux").isNull(), F.col("transferts")).otherwise(0)
    yearly = (
        with_asof_rate(daily, filter_positive_rates(rates, ["USD"]))
        .groupBy("pays_cible", year_of("date_transfert"))
        .agg(
            F.sum("transferts").alias("transferts"),
            F.sum(unconverted_count).alias("unconverted"),
            F.sum(volume_usd).alias("volume_usd"),
        )
    )
    joined = _join_published_asof(
        yearly, indicators, "remises_recues_usd", "official_usd", "official_year"
    )
    return joined.withColumn(
        "share_pct", F.try_divide("volume_usd", "official_usd") * 100
    )
