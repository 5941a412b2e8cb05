"""Read WARC files in parallel byte ranges, ignoring records embedded in payloads.

A task that starts mid-file cannot distinguish a real record from one quoted inside a page. Each
task therefore emits only candidates: every offset that parses as a record, with the offset of its
successor. Real records are those reachable along the chain from offset 0. They are found by pointer
jumping, first within each range and then across ranges in a logarithmic number of joins.

Spark lists the files and tasks read them with PyArrow, which supports local and mounted paths,
HDFS, S3, GCS and Azure. Records may be uncompressed or individually gzipped, as in .warc.gz files.
"""

import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauris.errors import DataError
from cauris.llm.warc_records import find_candidate_offsets, read_record_at
from cauris.session import register_pickle_by_value
from cauris.sources.scratch import materialize, stored_result

register_pickle_by_value(__name__)

_RANGES_PER_TASK = 8

_RECORD_SCHEMA = "file string, offset long, headers map<string, string>, payload binary"
_ARROW_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 8 * 2**20
) -> DataFrame:
    """Return one row per record under `path`: file, offset, headers (lowercase names) and payload.

    The payload of an HTTP record is its body, which is empty for revisit records. Empty files and
    directories yield no records. Raises `DataError` if a file's record chain does not end exactly
    at the end of the file.
    """
    listing_df = spark.read.format("binaryFile").load(path).filter(F.col("length") > 0)
    files = listing_df.select(F.col("_metadata.file_path").alias("file"), "length")
    ranges_df = _resolve_range_offsets(files, range_bytes)
    return _repartition_ranges(ranges_df, "file", "offset").mapInArrow(
        _read_records, _RECORD_SCHEMA
    )


def _repartition_ranges(ranges_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition byte ranges by row count, since each row is tiny but represents a large read."""
    parallelism = ranges_df.sparkSession.sparkContext.defaultParallelism
    return ranges_df.repartition(
        max(2 * parallelism, ranges_df.count() // _RANGES_PER_TASK), *partition_cols
    )


@stored_result
def _resolve_range_offsets(files: DataFrame, range_bytes: int) -> DataFrame:
    """Find each range's first real record (`offset`) and the first one past the range (`exit`)."""
    range_starts = F.sequence(
        F.lit(0), F.col("length") - 1, F.lit(range_bytes).cast("long")
    )
    ranges_df = files.withColumn("start", F.explode(range_starts)).withColumn(
        "size", F.lit(range_bytes)
    )
    candidates_df = materialize(
        _repartition_ranges(ranges_df, "file", "start").mapInArrow(
            _scan_candidate_offsets, "file string, length long, offset long, exit long"
        )
    )
    reachable_df = files.select("file", F.lit(0).cast("long").alias("offset"))
    entry_offsets_df = (
        candidates_df.select("file", "exit")
        .union(reachable_df)
        .toDF("file", "offset")
        .distinct()
    )
    entries_df = materialize(
        candidates_df.join(entry_offsets_df, ["file", "offset"], "left_semi")
    )

    jumps_df = entries_df.select("file", "offset", "exit")
    max_file_bytes = files.agg(F.max("length")).first()[0] or 1
    for iteration in range(((max_file_bytes - 1) // range_bytes).bit_length()):
        if iteration:
            two_hop_df = jumps_df.join(
                jumps_df.toDF("file", "exit", "further"), ["file", "exit"]
            )
            jumps_df = materialize(
                two_hop_df.select("file", "offset", F.col("further").alias("exit"))
            )
        targets_df = jumps_df.join(
            reachable_df, ["file", "offset"], "left_semi"
        ).select("file", "exit")
        reachable_df = materialize(reachable_df.union(targets_df))

    verified_df = materialize(
        entries_df.join(reachable_df, ["file", "offset"], "left_semi")
    )
    complete_df = verified_df.filter(F.col("exit") == F.col("length"))
    if corrupt_file := files.join(complete_df, "file", "left_anti").first():
        raise DataError(
            f"the records of {corrupt_file.file} do not lead from its start to its end"
        )
    return verified_df


def _open_stream(uri: str) -> BinaryIO:
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return io.BufferedReader(filesystem.open_input_file(path), 2**20)


def _find_exit_offsets(offsets: np.ndarray, next_offsets: np.ndarray) -> np.ndarray:
    """Use pointer jumping to find the first offset in each chain that is not in `offsets`."""
    next_indices = np.minimum(np.searchsorted(offsets, next_offsets), len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == next_offsets, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return next_offsets[pointers]


def _rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in columns))


def _scan_candidate_offsets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for file, length, start, size in _rows(batches, "file", "length", "start", "size"):
        with _open_stream(file) as stream:
            links = [
                (offset, record.successor)
                for offset in find_candidate_offsets(stream, start, size)
                if (record := read_record_at(stream, offset, length, skip_block=True))
            ]
        if links:
            offsets, next_offsets = np.array(links).T
            yield pa.record_batch(
                {
                    "file": pa.repeat(file, len(links)),
                    "length": pa.repeat(length, len(links)),
                    "offset": offsets,
                    "exit": _find_exit_offsets(offsets, next_offsets),
                }
            )


def _read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, length, offset, end in _rows(batches, "file", "length", "offset", "exit"):
        rows = []
        with _open_stream(file) as stream:
            while offset < end:
                record = read_record_at(stream, offset, length)
                values = file, offset, record.fields, record.payload
                rows.append(dict(zip(_ARROW_RECORD_SCHEMA.names, values)))
                offset = record.successor
        yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORD_SCHEMA)
