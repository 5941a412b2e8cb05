"""Batch and streaming readers for input tables, stored as NAME.parquet (a file or directory)."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cauris.operators.reports import create_literal_table
from cauris.schemas import TABLE_SCHEMAS
from cauris.session import apply_required_config
from cauris.sources.folders import Folder
from cauris.sources.standard_lists import REFERENCE_DATA
from cauris.sources.tables import StoredTable

# By default Spark skips files a week older than the newest, which can drop moved or restored files.
_MAX_FILE_AGE = "36500d"


def read_input_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Read a full input table with its declared schema.

    If the table has been ingested into the warehouse, it is read from there, including its history
    and all later loads. `data_dir` may itself be the warehouse. A missing country, currency or
    channel table falls back to the default reference data.
    """
    apply_required_config(spark)
    for root in filter(None, (warehouse_dir, data_dir)):
        raw_table = StoredTable(spark, f"{root}/raw/{table_name}")
        if raw_table.exists():
            return raw_table.read().select(*TABLE_SCHEMAS[table_name].fieldNames())
    if table_name in REFERENCE_DATA and not input_table_exists(
        spark, data_dir, table_name
    ):
        return create_literal_table(
            spark, REFERENCE_DATA[table_name], TABLE_SCHEMAS[table_name].toDDL()
        )
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def input_table_exists(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether `<table_name>.parquet` exists in `data_dir`."""
    return Folder(spark, data_dir).has(f"{table_name}.parquet")


def read_input_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_input_table(spark, data_dir, table_name) for table_name in table_names]


def create_file_stream_reader(
    spark: SparkSession, files_per_increment: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes each file once, regardless of modification time."""
    apply_required_config(spark)
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    return reader


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Read an input table as a stream, processing each file once."""
    reader = create_file_stream_reader(spark, files_per_increment).schema(
        TABLE_SCHEMAS[table_name]
    )
    # File streams need a directory or glob. The braces form a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


@contextmanager
def following(
    raw: StoredTable,
    data_dir: str,
    follower: str,
    files_per_increment: int | None = None,
) -> Iterator[DataFrame]:
    """Yield a stream of a raw table's initial snapshot and later appends. Run it inside the block.

    The snapshot is the table's contents when the consumer `follower` first started, or the input
    table in `data_dir` if the raw table did not exist yet. Compaction neither duplicates nor drops
    rows in the stream.
    """

    def read_parquet_stream(path_glob: str) -> DataFrame:
        reader = create_file_stream_reader(raw.spark, files_per_increment).schema(
            TABLE_SCHEMAS[raw.name]
        )
        return reader.parquet(path_glob, recursiveFileLookup=True)

    start = raw.follow(follower)
    current_version = raw.version
    if start.version:
        snapshot_df = read_parquet_stream(start.parts)
    else:
        snapshot_df = read_input_stream(
            raw.spark, data_dir, raw.name, files_per_increment
        )
    file_version = F.regexp_extract("_metadata.file_path", r".*/(\d+)-append/", 1).cast(
        "long"
    )
    yield snapshot_df.union(
        read_parquet_stream(raw.pattern(["*-append"])).filter(
            file_version > start.version
        )
    )
    raw.acknowledge(follower, current_version)
