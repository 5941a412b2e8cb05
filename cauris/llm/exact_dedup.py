"""Exact deduplication against a persistent index of every text seen so far."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauris.llm.corpus import text_or_empty
from cauris.sources.folders import Folder
from cauris.sources.scratch import materialize

# Matches any run of ASCII whitespace that is not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

_LAYOUT = "_LAYOUT"
_COMMIT_MARKER = "_PUBLISHED"


def text_digests(docs: DataFrame) -> DataFrame:
    """Return (doc_id, digest), the SHA-256 of each text with whitespace runs collapsed to a space.

    Null text is treated as empty. Text is not trimmed, and digests are case-sensitive.
    """
    normalised = F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")
    digest = F.unhex(F.sha2(normalised, 256)).alias("digest")
    return docs.select(F.col("doc_id").cast("long"), digest)


class DigestIndex:
    """A persistent index of one (digest, keep_id) per distinct text, bucketed and sorted by digest.

    Joins against the index shuffle only the new data. Each append writes a segment that is visible
    only once its commit marker exists, so appends are atomic and idempotent. The folder stores its
    own metadata and can be opened from any session, but supports only one writer at a time.
    `buckets` applies only to a new index; allow one bucket per few tens of millions of texts.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.folder = Folder(spark, path)
        if not self.folder.has(_LAYOUT):
            self.folder.write_text(_LAYOUT, json.dumps({"buckets": buckets}))
        self.buckets = int(json.loads(self.folder.read_text(_LAYOUT))["buckets"])

    @contextmanager
    def opened(self) -> Iterator[str]:
        """Yield the name of an external table over the committed segments, dropping it on exit."""
        table = f"digest_index_{uuid.uuid4().hex}"
        location = self.folder.uri.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT, segment STRING) USING parquet "
            "PARTITIONED BY (segment) CLUSTERED BY (digest) SORTED BY (digest) "
            f"INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            if partition_specs := [
                f"PARTITION (segment = '{name}')" for name in self._segments()
            ]:
                self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_specs)}")
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def unseen(self, digests: DataFrame, table: str) -> DataFrame:
        """Return (digest, keep_id) for texts not in the index table, via a sort-merge anti-join."""
        distinct_digests = digests.groupBy("digest").agg(
            F.min("doc_id").alias("keep_id")
        )
        repartitioned = distinct_digests.repartition(self.buckets, "digest")
        # Without this aggregate, Spark would join before the repartition and shuffle the index.
        incoming = repartitioned.groupBy("digest").agg(
            F.min("keep_id").alias("keep_id")
        )
        return incoming.join(
            self.spark.table(table).hint("merge"), "digest", "left_anti"
        )

    def append(self, digests: DataFrame) -> None:
        """Append digests that are not yet indexed, each with its minimum doc_id as keep_id.

        Each task writes one file per bucket it holds, so rows are repartitioned by bucket first.
        This gives each segment one sorted file per bucket, regardless of the join plan.
        """
        segment = uuid.uuid4().hex
        with self.opened() as table:
            new_digests = self.unseen(digests, table).repartition(
                F.pmod(F.hash("digest"), self.buckets)
            )
            new_digests.withColumn("segment", F.lit(segment)).write.insertInto(table)
        if self.folder.has(f"segment={segment}"):
            self.folder.write_text(f"segment={segment}/{_COMMIT_MARKER}", "")

    def resolve(self, digests: DataFrame) -> DataFrame:
        """Add keep_id and group_size (the digest's count in `digests`) to already indexed rows.

        The index is joined with one row per digest. The input rows are then joined to the
        materialized result, where adaptive query execution can split skewed partitions.
        """
        group_sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
        with self.opened() as table:
            index_df = self.spark.table(table).drop("segment").hint("merge")
            groups = materialize(
                group_sizes.repartition(self.buckets, "digest").join(index_df, "digest")
            )
        return digests.join(groups, "digest")

    def _segments(self) -> list[str]:
        segment_dirs = (
            name for name in self.folder.names() if name.startswith("segment=")
        )
        committed = (
            name for name in segment_dirs if self.folder.has(f"{name}/{_COMMIT_MARKER}")
        )
        return [name.removeprefix("segment=") for name in committed]


def deduplicate(
    docs: DataFrame, index: DigestIndex, num_increments: int = 1
) -> DataFrame:
    """Append the documents to the index; return doc_id, keep_id, group_size, kept and digest.

    Already indexed texts retain their keep_id, and new texts use their minimum doc_id. A large load
    can be split into `num_increments` ascending id ranges, each committed separately, without
    changing the result.

    The output has one row per input row. Null and empty texts are treated as equal. Duplicate rows
    all count towards `group_size` and get the same result. A row with a null id is kept only if no
    duplicate has a non-null id. Empty input yields an empty result, and other columns are ignored.
    """
    pending = digests = materialize(text_digests(docs))
    quantiles = [step / num_increments for step in range(1, num_increments)]
    for upper_bound in (
        digests.approxQuantile("doc_id", quantiles, 0.01) if quantiles else []
    ):
        is_in_range = F.coalesce(F.col("doc_id") <= upper_bound, F.lit(False))
        index.append(pending.filter(is_in_range))
        pending = digests.filter(~is_in_range)
    index.append(pending)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return index.resolve(digests).select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )
