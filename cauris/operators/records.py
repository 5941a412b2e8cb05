"""Parsing JSON lines into typed records and reporting the schema violations of invalid lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, StructField, StructType

from cauris.functions import strict_json
from cauris.functions.clock import parse_iso_date
from cauris.functions.columns import any_of, with_pushdown_barrier, collect_matching


def enforce_schema(
    df: DataFrame, schema: StructType, json_col: str = "payload"
) -> DataFrame:
    """Replace a column of JSON lines with the schema's fields, `is_valid` and `violations`.

    Spark's JSON reader does not enforce required fields and is too permissive, so validation is
    done here. A line that is not exactly one JSON object is 'malformed'. Otherwise a required field
    that is absent or null is 'missing', and a value that does not fit its type is a 'bad_type'.
    Numbers may be quoted, and extra fields are ignored. `violations` is null on a valid line.
    """
    fields_ddl = ", ".join(f"`{field.name}`: {_json_type(field)}" for field in schema)
    passthrough_cols = [name for name in df.columns if name != json_col]
    numeric_fields = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    quoted_json = strict_json.quote_inexact_numbers(json_col, numeric_fields)
    record = with_pushdown_barrier(strict_json.parse_object(quoted_json, fields_ddl))
    raw_df = df.select(*passthrough_cols, record.alias("_record")).select(
        *passthrough_cols,
        F.col("_record").isNotNull().alias("_is_object"),
        *(
            F.col("_record")[field.name].cast("string").alias(_raw_column_name(field))
            for field in schema
        ),
    )
    typed_df = raw_df.withColumns({field.name: _cast_field(field) for field in schema})

    checks = [(~F.col("_is_object"), _violation_struct(json_col, "malformed"))]
    for field in schema:
        is_present = F.col(_raw_column_name(field)).isNotNull()
        if not field.nullable:
            checks.append(
                (
                    F.col("_is_object") & ~is_present,
                    _violation_struct(field.name, "missing"),
                )
            )
        if not isinstance(field.dataType, StringType):
            checks.append(
                (
                    is_present & F.col(field.name).isNull(),
                    _violation_struct(field.name, "bad_type"),
                )
            )
    is_invalid = any_of(condition for condition, _ in checks)
    return typed_df.select(
        *passthrough_cols,
        *schema.fieldNames(),
        (~is_invalid).alias("is_valid"),
        F.when(is_invalid, collect_matching(checks)).alias("violations"),
    )


def _json_type(field: StructField) -> str:
    return "variant" if isinstance(field.dataType, NumericType) else "string"


def _raw_column_name(field: StructField) -> str:
    return f"_text_{field.name}"


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(_raw_column_name(field))
    if isinstance(field.dataType, NumericType):
        return strict_json.parse_number(raw_value, field.dataType.simpleString())
    if isinstance(field.dataType, DateType):
        return parse_iso_date(raw_value)
    return raw_value.try_cast(field.dataType)


def _violation_struct(column: str, problem: str) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem"))
