"""Deduplication by key, using an aggregate so that hot keys are reduced before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.functions.columns import ColumnLike


def keep_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the last row for each key when ordered by the `order` columns, nulls first."""
    return _keep_one_per_key(df, keys, order, F.max)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row for each key when ordered by the `order` columns, nulls first."""
    return _keep_one_per_key(df, keys, order, F.min)


def latest_non_null_value(
    df: DataFrame, key: str, order: str, column: str
) -> DataFrame:
    """Return each key's latest non-null `column` value and its `order`, ignoring newer nulls."""
    non_null_df = df.filter(F.col(column).isNotNull()).select(key, order, column)
    return keep_latest(non_null_df, [key], [order, column])


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    """Select one row per key. Each column is shuffled once; those not in `order` break ties."""
    key_and_order_cols = {*keys, *(col for col in order if isinstance(col, str))}
    sort_cols = (
        col if isinstance(col, str) else col.alias(f"_rank_{i}")
        for i, col in enumerate(order)
    )
    row_struct = F.struct(
        *sort_cols, *(name for name in df.columns if name not in key_and_order_cols)
    )
    deduplicated = df.groupBy(*keys).agg(agg_fn(row_struct).alias("_row"))
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
