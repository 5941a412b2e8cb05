"""Text file I/O: JSON Lines ingestion and CSV export."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructType

from cauris.errors import DataError
from cauris.operators.joins import lookup
from cauris.operators.records import enforce_schema
from cauris.sources.drafts import StagedDirectory
from cauris.sources.inputs import read_input_table
from cauris.sources.scratch import materialize

# RFC 4180: embedded quotes are doubled; backslashes and whitespace have no special meaning.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CURRENT_EXPORT = "current"


def read_landing_jsonl(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a directory of JSON Lines files into the `transfer_batches` schema."""
    return add_line_numbers(add_file_metadata(spark.read.text(landing_dir)))


def read_landing_lines(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    """Read raw lines from `landing_dir` if given, otherwise from the `transfer_batches` table."""
    if landing_dir:
        return read_landing_jsonl(spark, landing_dir)
    return read_input_table(spark, data_dir, "transfer_batches")


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Tag lines with a batch ID (file path hash), split offset and landing time (file mtime)."""
    return text_df.select(
        F.xxhash64("_metadata.file_path").alias("batch_id"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("payload"),
    )


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Number each file's lines from 1 without shuffling them, even across multiple input splits."""
    # Materialize because a second scan could split the files differently.
    lines_df = materialize(df.withColumn("read_order", F.monotonically_increasing_id()))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("batch_id").orderBy("piece")
    )
    offsets_df = (
        lines_df.groupBy("batch_id", "piece")
        .agg(F.count("*").alias("lines"), F.max("read_order").alias("last_read"))
        .select(
            "batch_id", "piece", (cumulative_lines - F.col("last_read")).alias("offset")
        )
    )
    line_no = (F.col("read_order") + F.col("offset")).cast("int")
    joined_df = lookup(lines_df, offsets_df, ["batch_id", "piece"])
    return joined_df.select(
        "batch_id", line_no.alias("line_no"), "landed_at", "payload"
    )


def read_typed_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files with an explicit schema, raising `DataError` on any invalid line."""
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("value").alias("payload")
    )
    records_df = validate_records(enforce_schema(lines_df, schema), F.col("_file"))
    return records_df.select(*schema.fieldNames())


def validate_records(records_df: DataFrame, origin: Column) -> DataFrame:
    """Return the records, materialized to avoid reparsing; raise `DataError` if any is invalid."""
    records_df = materialize(records_df)
    invalid_df = records_df.filter(~F.col("is_valid"))
    if violation := invalid_df.select(
        origin.alias("origin"), F.inline("violations")
    ).first():
        raise DataError(
            f"{violation.origin}: {violation.column_name} is {violation.problem}"
        )
    return records_df


def export_csv(df: DataFrame, export_dir: str) -> str:
    """Write CSV to `export_dir/current`, replacing the previous export, and return that path.

    The files are swapped in only once all are complete, so readers never see a partial export and
    a failed write leaves the previous one in place.
    """
    export_root = StagedDirectory(df.sparkSession, export_dir)
    # The CSV writer formats a decimal zero as 0E-9; casting to string avoids scientific notation.
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    csv_df = df.withColumns(
        {column: F.col(column).try_cast("string") for column in decimal_cols}
    )
    with export_root.drafting() as staging_dir:
        csv_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(
            f"{export_root.path}/{staging_dir}"
        )
        export_root.publish(staging_dir, _CURRENT_EXPORT, replacing=True)
    return f"{export_root.path}/{_CURRENT_EXPORT}"


def read_csv_export(
    spark: SparkSession, export_dir: str, schema: StructType
) -> DataFrame:
    """Read the current export. Empty strings become null, as CSV cannot distinguish the two."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST"
    )
    string_cols = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    df = reader.csv(f"{export_dir}/{_CURRENT_EXPORT}")
    return df.withColumns({name: F.nullif(name, F.lit("")) for name in string_cols})
