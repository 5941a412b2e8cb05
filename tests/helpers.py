"""Helpers for comparing DataFrames with expected results from DuckDB or plain Python."""

import math
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cauris import settings
from cauris.schemas import TABLE_SCHEMAS

# Forces the large-data code paths on small tables: no broadcast joins, hot keys, many partitions.
LARGE_DATA_CONFIG = {
    settings.BROADCAST_BYTES_KEY: "0",
    settings.HOT_KEY_ROWS_KEY: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(tuple(record.values()) for record in collect_dicts(selected_df))


def run_sql(
    query: str, data_dir: str | Path, tables: Iterable[str] = TABLE_SCHEMAS
) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(query))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order: doubles to nine digits, everything else exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame,
    query: str,
    data_dir: str | Path,
    tables: Iterable[str] = TABLE_SCHEMAS,
) -> None:
    """Assert that the DataFrame matches the query's column names and order, type families and rows."""
    expected = run_sql(query, data_dir, tables)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    actual = df.toArrow()
    for got, wanted in zip(actual.schema, expected.schema):
        assert _get_type_family(got.type) == _get_type_family(
            wanted.type
        ), f"{got} != {wanted}"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_result(df: DataFrame, schema_ddl: str, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the given DDL schema and the expected rows."""
    assert df.schema.simpleString() == StructType.fromDDL(schema_ddl).simpleString()
    assert_same_rows(collect_tuples(df), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _get_type_family(data_type: pa.DataType) -> str:
    """Describe a type without its width, since DuckDB infers widths by its own rules."""
    if pa.types.is_integer(data_type) or pa.types.is_decimal(data_type):
        return f"exact number with {getattr(data_type, 'scale', 0)} decimals"
    return str(data_type).split("[")[0]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing doubles last since they may have rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (0,) if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, Decimal) and isinstance(wanted, float):
        return False
    return got == wanted
