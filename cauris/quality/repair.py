"""Clean raw transfers for a validated build: correct labels, deduplicate and quarantine rejects."""

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.functions.columns import any_of
from cauris.operators.joins import lookup
from cauris.operators.reports import create_literal_table
from cauris.schemas import TABLE_SCHEMAS
from cauris.session import run_concurrently
from cauris.settings import CALENDAR_END, CALENDAR_START, PENDING, STATUSES
from cauris.sources.scratch import materialize, temporary_results
from cauris.sources.warehouse import Warehouse

REPAIRED_TRANSFERS = "current.repaired_transferts"
QUARANTINED_TRANSFERS = "audit.quarantined_transferts"
OUTCOME_KEPT = "kept"

_TRANSFER_COLUMNS = TABLE_SCHEMAS["transferts"].fieldNames()


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return accented letters and their base letters as aligned strings for `F.translate`."""
    decomposed = {
        chr(code): unicodedata.normalize("NFD", chr(code))
        for code in range(0xC0, 0x2200)
    }
    base_letters = {
        char: parts[0]
        for char, parts in decomposed.items()
        if char.isalpha() and parts[1:]
    }
    return "".join(base_letters), "".join(base_letters.values())


def normalize_label(column: str) -> Column:
    """Lowercase a label column and strip accents, spaces and underscores."""
    stripped = F.regexp_replace(column, r"[ _\p{Mn}]+", "")
    return F.lower(F.translate(stripped, *_build_accent_mapping()))


def repair_labels(raw: DataFrame, lists: dict[str, DataFrame]) -> DataFrame:
    """Replace each label with its reference value if exactly one matches after normalization.

    `lists` maps each column to repair to a single-column DataFrame of valid values. Adds `original`
    (the unmodified row), `repaired`, and `listed_<column>` (whether the value is now valid).
    """
    df = raw.withColumn("original", F.struct(*_TRANSFER_COLUMNS))
    for column, reference_df in lists.items():
        spellings_df = (
            reference_df.toDF("value")
            .groupBy(normalize_label("value").alias("key"))
            .agg(F.collect_set("value").alias("spellings"))
        )
        corrected_label = F.when(
            F.size("spellings") == 1, F.col("spellings")[0]
        ).otherwise(F.col(column))
        df = (
            lookup(df.withColumn("key", normalize_label(column)), spellings_df, ["key"])
            .withColumn(column, corrected_label)
            .withColumn(
                f"listed_{column}", F.array_contains("spellings", F.col(column))
            )
            .drop("key", "spellings")
        )
    changed_flags = (
        ~F.col(column).eqNullSafe(F.col("original")[column]) for column in lists
    )
    return df.withColumn("repaired", any_of(changed_flags))


def validate_transfers(
    raw: DataFrame,
    countries_df: DataFrame,
    currencies_df: DataFrame,
    channels_df: DataFrame,
) -> DataFrame:
    """Return all transfers after repair, with a `repaired` flag and the first matching `outcome`.

    The latest loaded row per ID is current. Ties prefer a non-PENDING status, then the greater
    original row, then one arbitrary copy. Only rows with duplicate IDs are compared.
    """
    reference_values = {
        **dict.fromkeys(["pays_source", "pays_cible"], countries_df.select("pays")),
        **dict.fromkeys(
            ["devise_source", "devise_cible"], currencies_df.select("code_devise")
        ),
        "canal": channels_df.select("canal"),
        "statut": create_literal_table(
            raw.sparkSession, zip(STATUSES), "statut string"
        ),
    }
    indexed_df = materialize(
        raw.select(*_TRANSFER_COLUMNS, F.monotonically_increasing_id().alias("row"))
    )
    repaired_df = repair_labels(indexed_df, reference_values)
    id_counts_df = (
        indexed_df.dropna(subset="transfert_id").groupBy("transfert_id").count()
    )
    precedence = F.struct("charge_le", F.col("statut") != PENDING, "original", "row")
    latest_df = (
        lookup(
            repaired_df,
            id_counts_df.filter(F.col("count") > 1),
            ["transfert_id"],
            "left_semi",
        )
        .groupBy("transfert_id")
        .agg(F.max(precedence)["row"].alias("current_row"))
    )

    def has_invalid_label(*columns: str) -> Column:
        return any_of(~F.col(f"listed_{column}").eqNullSafe(True) for column in columns)

    in_calendar = F.col("date_transfert").between(CALENDAR_START, CALENDAR_END)
    outcome = (
        F.when(F.col("transfert_id").isNull(), "no_id")
        .when(F.col("row") != F.col("current_row"), "superseded")
        .when(has_invalid_label("statut"), "bad_status")
        .when(has_invalid_label("pays_cible", "devise_cible", "canal"), "unknown_label")
        .when(~in_calendar.eqNullSafe(True), "bad_date")
        .otherwise(OUTCOME_KEPT)
    )
    joined_df = lookup(repaired_df, materialize(latest_df), ["transfert_id"])
    return joined_df.select(*_TRANSFER_COLUMNS, "repaired", outcome.alias("outcome"))


@temporary_results()
def store_repaired(
    warehouse: Warehouse, raw: DataFrame, *lists: DataFrame
) -> DataFrame:
    """Overwrite the repaired and quarantined transfer tables and return their union."""
    validated_df = materialize(validate_transfers(raw, *lists))
    repaired_table = warehouse.table(REPAIRED_TRANSFERS)
    quarantine_table = warehouse.table(QUARANTINED_TRANSFERS)
    is_valid = F.col("outcome") == OUTCOME_KEPT
    writes = [
        lambda: repaired_table.replace(
            validated_df.filter(is_valid), by="date_transfert"
        ),
        lambda: quarantine_table.replace(validated_df.filter(~is_valid)),
    ]
    run_concurrently(warehouse.spark, writes)
    return repaired_table.read().unionByName(quarantine_table.read())
