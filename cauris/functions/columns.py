"""Shared helpers for building column expressions."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: ColumnLike, divisor: Column | int) -> Column:
    """Perform integer floor division without casting to double."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def ceil_div(value: ColumnLike, divisor: Column | int) -> Column:
    """Perform integer ceiling division without casting to double."""
    return -floor_div(-as_column(value), divisor)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive `select` expression so that predicate pushdown cannot duplicate it.

    Spark pushes a filter below a projection by inlining the projected expression into the filter.
    It cannot do so through a generator, so the value is wrapped in a single-row explode.
    """
    return F.explode(F.array(expr))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def collect_matching(cases: Sequence[tuple[Column, Column]]) -> Column:
    """Build an array of the values from the (condition, value) pairs whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, value) for condition, value in cases))
    )
