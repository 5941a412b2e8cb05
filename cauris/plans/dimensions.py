"""The four dimensions. Three come from reference tables; the calendar is generated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauris.functions.clock import year_of
from cauris.settings import CALENDAR_END, CALENDAR_START


def build_currency_dimension(currencies: DataFrame) -> DataFrame:
    """Return one row per currency, with its name and whether it is pegged to the euro."""
    return currencies.select("code_devise", "nom", "parite_fixe_eur")


def build_country_dimension(countries: DataFrame) -> DataFrame:
    """Return one row per country, with its monetary zone."""
    return countries.select("pays", "zone")


def build_channel_dimension(channels: DataFrame) -> DataFrame:
    """Return one row per payment channel, with its label."""
    return channels.select("canal", "libelle")


def build_calendar_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return one row per day from `start` to `end` inclusive. Day of week starts at Sunday = 1."""
    if start > end:
        raise ValueError(
            f"the calendar cannot start on {start}, after its end on {end}"
        )
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    days = offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_id")
    )
    return days.select(
        "date_id",
        F.dayofweek("date_id").cast("long").alias("jour_semaine"),
        F.month("date_id").cast("long").alias("mois"),
        F.quarter("date_id").cast("long").alias("trimestre"),
        year_of("date_id"),
    )
