"""Formatting helpers for report tables, which hold one row per label rather than per transfer."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cauris.errors import DataError
from cauris.functions.columns import ColumnLike


def with_position(report: DataFrame, *order: ColumnLike) -> DataFrame:
    """Prepend a `position` column with the 1-based row number in the given order."""
    position = F.row_number().over(Window.orderBy(*order)).cast("long")
    return report.select(position.alias("position"), "*")


def select_report_columns(report: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Select the columns listed in `labels`, in order, and alias each to its label."""
    return report.select(*(F.col(name).alias(label) for name, label in labels.items()))


def with_share_of_total(report: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add each value's share of the column total. Raise `DataError` on a zero or null total."""
    total = report.agg(F.sum(column)).first()[0]
    if not total:
        raise DataError(f"{column} has no values, or they add up to zero")
    return report.withColumn(output_col, F.col(column) / F.lit(total))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which gives it a known size and avoids Python tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
