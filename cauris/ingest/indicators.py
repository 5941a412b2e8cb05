"""Transform paginated statistics API responses into one row of indicators per country and year."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.functions import strict_json
from cauris.functions.columns import with_pushdown_barrier
from cauris.ingest.responses import (
    is_successful_response,
    rejection_reason,
    filter_valid_responses,
)
from cauris.operators.joins import lookup
from cauris.operators.latest import keep_latest, latest_non_null_value
from cauris.operators.reports import select_report_columns, with_share_of_total
from cauris.session import apply_required_config
from cauris.settings import INDICATOR_COLUMNS

MEASURES = tuple(INDICATOR_COLUMNS.values())

_OBSERVATIONS_SCHEMA = (
    "array<struct<countryiso3code: string, date: string, value: variant>>"
)


def validate_indicator_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with its parsed `observations` and add a rejection `reason` (null if valid).

    The body is a JSON array of pagination metadata and observations. Empty pages are valid,
    as are pages with duplicate JSON keys, for which the last value is used.
    """
    apply_required_config(responses.sparkSession)
    envelope = strict_json.parse_array("body")
    observations = F.when(
        is_successful_response(),
        F.try_variant_get(F.get(envelope, 1), "$", _OBSERVATIONS_SCHEMA),
    )
    reason = rejection_reason(
        F.col("observations").isNotNull(), F.lit("no_observations")
    )
    decoded = responses.withColumn("observations", with_pushdown_barrier(observations))
    return decoded.withColumn("reason", with_pushdown_barrier(reason)).drop("body")


def decode_indicator_payloads(validated_responses: DataFrame) -> DataFrame:
    """Return the latest non-null value per indicator, country code and year across all pages."""
    exploded = filter_valid_responses(validated_responses).select(
        "indicator",
        "fetched_at",
        "response_id",
        F.posexplode("observations").alias("at", "seen"),
    )
    year = F.col("seen.date")
    observations = exploded.select(
        "indicator",
        F.col("seen.countryiso3code").alias("pays_iso3"),
        F.when(year.rlike(r"\A\d{4}\z"), year.try_cast("long")).alias("annee"),
        strict_json.as_number(F.col("seen.value"), "double").alias("value"),
        F.struct("fetched_at", "response_id", "at").alias("recency"),
    )
    keys = ["indicator", "pays_iso3", "annee"]
    return keep_latest(
        observations.dropna(subset=[*keys, "value"]), keys, ["recency"]
    ).drop("recency")


def with_canonical_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the canonical name for each country code and drop unsupported countries."""
    return lookup(df, countries.select("pays_iso3", "pays"), ["pays_iso3"], "inner")


def drop_empty_observations(
    df: DataFrame, measures: Iterable[str] = MEASURES
) -> DataFrame:
    """Drop rows where all measures are null. Remaining nulls are not filled."""
    return df.dropna(how="all", subset=list(measures))


def pivot_indicators(
    observations: DataFrame,
    countries: DataFrame,
    first_year: int,
    last_year: int,
    as_of: Column,
) -> DataFrame:
    """Pivot the four indicators into one row per country and year, timestamped with `as_of`."""
    pivot_exprs = (
        F.max(F.when(F.col("indicator") == code, F.col("value"))).alias(column)
        for code, column in INDICATOR_COLUMNS.items()
    )
    in_range = observations.filter(F.col("annee").between(first_year, last_year))
    pivoted = drop_empty_observations(
        in_range.groupBy("pays_iso3", "annee").agg(*pivot_exprs)
    )
    return with_canonical_country(pivoted, countries).select(
        "pays_iso3", "pays", "annee", *MEASURES, as_of.alias("recupere_le")
    )


def build_yearly_indicators(
    validated_responses: DataFrame,
    countries: DataFrame,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Build the country indicator table from validated responses, timestamped with the latest fetch."""
    as_of = validated_responses.agg(F.max("fetched_at")).scalar()
    observations = decode_indicator_payloads(validated_responses)
    return pivot_indicators(observations, countries, first_year, last_year, as_of)


def find_indicator_revisions(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Return the values added, removed or revised between two versions of the indicator table."""
    old_values, new_values = (
        table.unpivot(["pays", "annee"], list(MEASURES), "measure", value_col)
        for table, value_col in ((stored, "old_value"), (refreshed, "new_value"))
    )
    change_type = (
        F.when(F.col("old_value").isNull(), "added")
        .when(F.col("new_value").isNull(), "removed")
        .otherwise("revised")
    )
    joined = old_values.join(new_values, ["pays", "annee", "measure"], "full")
    changed = joined.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changed.withColumn("change_type", change_type)


def get_latest_volumes(indicators: DataFrame) -> DataFrame:
    """Return each country's latest published `volume` of remittances received and its `annee`."""
    latest = latest_non_null_value(indicators, "pays", "annee", "remises_recues_usd")
    return latest.withColumnRenamed("remises_recues_usd", "volume")


def build_calibration_table(indicators: DataFrame) -> DataFrame:
    """Return each country's latest published share of remittances received and sending cost.

    The cost is a fraction. The two series end in different years, so each has its own year column.
    Raises `DataError` if there is no volume to compute shares from.
    """
    shares = with_share_of_total(
        get_latest_volumes(indicators), "volume", "poids_cible"
    )
    weights = select_report_columns(
        shares, {"pays": "pays", "poids_cible": "poids_cible", "annee": "annee_volume"}
    )
    costs = latest_non_null_value(
        indicators, "pays", "annee", "cout_envoi_vers_pct"
    ).select(
        "pays",
        (F.col("cout_envoi_vers_pct") / 100).alias("cout_pct"),
        F.col("annee").alias("annee_cout"),
    )
    return weights.join(costs, "pays", "full")
