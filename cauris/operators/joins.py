"""Many-to-one joins that broadcast when the size allows it and salt hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from cauris import settings
from cauris.operators.skew import deterministic_row_salt, salt_counts
from cauris.sources.scratch import estimate_size_bytes, materialize

_BYTES_PER_FIELD = 16
_SALT_COL = "_salt"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows` on `keys` to a lookup `table` that has few rows per join key.

    If the table's estimated size is within the auto-broadcast threshold, Spark plans the join.
    Otherwise the table is materialized and measured, since an aggregate of huge files is often
    tiny, and is broadcast if it fits `spark.cauris.broadcastBytes`. In both cases `rows` is not
    shuffled. Larger tables fall back to `salted_lookup`.

    `how` is "left", "inner", "left_semi" or "left_anti"; `where` is an additional join condition.
    """
    spark = rows.sparkSession
    if estimate_size_bytes(table) > settings.get_auto_broadcast_threshold(spark):
        table = materialize(table)
        if _measure_size_bytes(table) > settings.get_max_broadcast_bytes(spark):
            return salted_lookup(rows, table, keys, how, where, match_nulls)
        table = F.broadcast(table)
    return _join_on_keys(rows, table, keys, how, where, match_nulls)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Run `lookup` as a shuffle join with salted hot keys, for tables that grow with the data."""
    num_salts = salt_counts(rows, keys)
    if num_salts is None:
        return _join_on_keys(rows, table, keys, how, where, match_nulls)
    salted = rows.withColumn(
        _SALT_COL, F.pmod(deterministic_row_salt(rows), num_salts).cast("int")
    )
    # Hot keys are identified by hash, which depends on the data type, so align the key types.
    aligned = table.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    replicated = aligned.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join_on_keys(
        salted, replicated, [*keys, _SALT_COL], how, where, match_nulls
    ).drop(_SALT_COL)


def lookup_dimension(
    facts: DataFrame, dimension: DataFrame, on: dict[str, str], columns: dict[str, str]
) -> DataFrame:
    """Left join a dimension's attributes onto the facts; unmatched facts get nulls.

    `on` and `columns` both map a fact-side column name to a dimension column.
    """
    projection = (F.col(source).alias(name) for name, source in (on | columns).items())
    return lookup(facts, dimension.select(*projection), list(on))


def _join_on_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
    match_nulls: bool,
) -> DataFrame:
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _measure_size_bytes(table: DataFrame) -> int:
    row_bytes = F.lit(_BYTES_PER_FIELD * (len(table.columns) + 1)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_bytes += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return table.agg(F.sum(row_bytes)).first()[0] or 0
