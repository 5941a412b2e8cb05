"""Upserts into a partitioned table with one row per key, rewriting only the affected partitions.

Changes are detected by comparing only keys and versions, and new keys are appended. Existing rows
are therefore not shuffled, as long as the updated keys are small enough to broadcast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauris.operators.joins import lookup
from cauris.sources.scratch import materialize
from cauris.sources.tables import StoredTable


def upsert_rows(
    table: StoredTable,
    source_df: DataFrame,
    keys: Sequence[str],
    label: str | None = None,
    periods: Sequence[date] | None = None,
) -> None:
    """Upsert `source_df` into the table, replacing existing rows with matching keys.

    If a row can move between partitions, `periods` must include both its old and new partition.
    """
    periods = table.periods_of(source_df) if periods is None else periods
    target_df = table.read(periods)
    unchanged_df = lookup(target_df, source_df.select(*keys), keys, "left_anti")
    table.replace_periods(
        unchanged_df.unionByName(source_df).select(*target_df.columns), periods, label
    )


def upsert_if_newer(
    table: StoredTable,
    source_df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Insert source rows with new keys, and update existing rows if the source `version` is newer.

    Returns the merged table with each row's `action`: 'inserted', 'updated' or 'kept'. An update
    requires a strictly greater version, so the merge is idempotent. Updates and inserts are
    committed separately; after an interruption, a rerun applies the remaining changes.
    """
    keys, date_col = list(keys), table.date_column
    source_df = materialize(source_df)
    existing_versions_df = (
        table.read()
        .select(
            *keys, F.struct(*version).alias("_version"), F.col(date_col).alias("_day")
        )
        .transform(lookup, source_df.select(*keys), keys, "left_semi")
    )
    is_new = F.col("_version").isNull()
    changes_df = materialize(
        source_df.join(existing_versions_df, keys, "left")
        .filter(is_new | (F.struct(*version) > F.col("_version")))
        .withColumn("action", F.when(is_new, "inserted").otherwise("updated"))
        .drop("_version")
    )
    updates_df = changes_df.filter(F.col("action") == "updated")
    affected_dates = F.explode(F.array(date_col, F.coalesce("_day", date_col))).alias(
        date_col
    )
    periods = table.periods_of(updates_df.select(affected_dates))
    upsert_rows(table, updates_df.select(*source_df.columns), keys, periods=periods)

    target_df = table.read()
    with_action_df = lookup(target_df, updates_df.select(*keys, "action"), keys)
    merged_df = with_action_df.select(
        *target_df.columns, F.coalesce("action", F.lit("kept")).alias("action")
    )
    inserts_df = changes_df.filter(F.col("action") == "inserted").select(
        *target_df.columns
    )
    if inserts_df.isEmpty():
        return merged_df
    appended_df = table.written(table.append(inserts_df))
    return merged_df.unionByName(appended_df.withColumn("action", F.lit("inserted")))
