"""Running aggregates and lag/lead within ordered groups of any size.

A window function sorts each group in a single task. To avoid that, groups are first split into
consecutive blocks. The window runs within each block, and the values carried over from other
blocks are computed from a summary with one row per block.

Split the groups with one of the three `split_*` functions, then apply any number of the other
functions. Unsplit rows use a regular window.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cauris.functions import money
from cauris.functions.columns import ColumnLike, as_column, floor_div
from cauris.operators.joins import lookup
from cauris.operators.skew import hot_key_predicate
from cauris.sources.scratch import materialize

BLOCK_COL = "_block"


def split_by_span(rows: DataFrame, order: ColumnLike, span: int) -> DataFrame:
    """Split at each multiple of `span`. `order` must be an integer, unique within each group."""
    return rows.withColumn(BLOCK_COL, floor_div(order, span))


def split_evenly(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Split into blocks of similar size, regardless of how the `order` values are distributed.

    Range boundaries are sampled, so the result is materialized to give all readers the same blocks.
    """
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(BLOCK_COL, F.spark_partition_id()))


def split_hot_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    copies_matter: bool = True,
) -> DataFrame:
    """Split only the groups that would overload a task, for data where most groups are small.

    Duplicate rows cannot be split across blocks. If the caller ignores duplicates anyway, pass
    `copies_matter=False` to deduplicate the hot groups first.
    """
    is_hot = hot_key_predicate(rows, keys)
    if is_hot is None:
        return rows
    hot_rows = rows.filter(is_hot) if copies_matter else rows.filter(is_hot).distinct()
    blocks = split_evenly(hot_rows, keys, order)
    return rows.filter(~is_hot).unionByName(blocks, allowMissingColumns=True)


def running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **values: ColumnLike
) -> DataFrame:
    """Add a column per named value with its cumulative sum in the group, current row included.

    Intended for counts and doubles; use `running_amounts` for monetary amounts.
    """
    return _scan(
        rows,
        keys,
        order,
        values,
        _cumulative_window_fn(F.sum),
        F.sum,
        _null_safe_combiner(operator.add),
    )


def running_amounts(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **values: ColumnLike
) -> DataFrame:
    """Compute `running_sums` for monetary amounts, with exact decimal precision."""
    return _scan(
        rows,
        keys,
        order,
        values,
        _cumulative_window_fn(F.sum),
        F.sum,
        _null_safe_combiner(money.total),
    )


def running_max(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **values: ColumnLike
) -> DataFrame:
    """Add a column per named value with its running maximum in the group, current row included."""
    return _scan(
        rows, keys, order, values, _cumulative_window_fn(F.max), F.max, F.greatest
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "previous"
) -> DataFrame:
    """Add a struct of the `order` columns of the group's previous row; null on its first row."""
    values = {name: F.struct(*order)}
    return _scan(rows, keys, order, values, _offset_window_fn(F.lag), F.max, F.coalesce)


def with_next(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "next"
) -> DataFrame:
    """Add a struct of the `order` columns of the group's next row; null on its last row."""
    values = {name: F.struct(*order)}
    return _scan(
        rows,
        keys,
        order,
        values,
        _offset_window_fn(F.lead),
        F.min,
        F.coalesce,
        ahead=True,
    )


_BlockWindowFn = Callable[[Column, WindowSpec], Column]
_CombineFn = Callable[[Column, Column], Column]


def _null_safe_combiner(add_fn: _CombineFn) -> _CombineFn:
    return lambda left, right: F.coalesce(add_fn(left, right), left, right)


def _cumulative_window_fn(agg_fn: Callable[[Column], Column]) -> _BlockWindowFn:
    return lambda value, window: agg_fn(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _offset_window_fn(offset_fn: Callable[[Column], Column]) -> _BlockWindowFn:
    return lambda value, window: offset_fn(value).over(window)


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, ColumnLike],
    window_fn: _BlockWindowFn,
    agg_fn: Callable[[ColumnLike], Column],
    combine_fn: _CombineFn,
    ahead: bool = False,
) -> DataFrame:
    is_split = BLOCK_COL in rows.columns
    block_keys = [*keys, BLOCK_COL] if is_split else list(keys)
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    windowed = rows.withColumns(
        {
            name: window_fn(as_column(value), block_window)
            for name, value in values.items()
        }
    )
    if not is_split:
        return windowed

    carry_cols = {name: f"_outside_{name}" for name in values}
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(BLOCK_COL) if ahead else F.asc(BLOCK_COL))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        rows.filter(F.col(BLOCK_COL).isNotNull())
        .groupBy(*block_keys)
        .agg(*(agg_fn(value).alias(carry_cols[name]) for name, value in values.items()))
        .withColumns(
            {name: agg_fn(name).over(carry_window) for name in carry_cols.values()}
        )
    )
    joined = lookup(windowed, carry_df, block_keys, match_nulls=True)
    combined = {
        name: combine_fn(F.col(name), F.col(carry))
        for name, carry in carry_cols.items()
    }
    return joined.withColumns(combined).drop(*carry_cols.values())
