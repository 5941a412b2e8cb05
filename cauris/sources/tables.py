"""Versioned Parquet tables with atomic, idempotent writes.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode
duplicates rows when a job is retried. Here every write is staged and then renamed to the next
numbered commit directory, with a manifest of the parts (data directories) that make up the table:

    fct_transferts/_data/00000001-replace/period=2024-01-01/part-0.parquet
    fct_transferts/_data/00000002-patch/period=2024-01-01/part-0.parquet

As a result, failed writes are never visible, a job can read the table it is rewriting, and
repeating a write with the same label (its idempotency key) is a no-op. Replaced parts are retained
for one more commit, for in-flight readers, and are then deleted or archived. The underscore in
`_data` stops a plain Parquet read of the table directory from mixing versions. Concurrent writers
are not supported.
"""

import json
import logging
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from cauris.errors import DataError
from cauris.functions.clock import utc_date
from cauris.operators.skew import deterministic_row_salt
from cauris.operators.spread import is_broadcastable, repartition_by_keys
from cauris.settings import get_table_codec
from cauris.sources.drafts import StagedDirectory
from cauris.sources.scratch import estimate_source_bytes

log = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 1_000_000

_DATA = "_data"
_STATE = "_STATE"
_FOLLOWERS = "_followers"
_PERIOD = "period"
_NULL_DATE_PARTITION = date(9999, 12, 1)
_MOST_PARTS_PER_PERIOD = 48
_MAX_RETAINED_LABELS = 10_000
_MOST_GATHERED_BYTES = 10 * 2**20
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_MOST_OPEN_FILES = "64"


class _TableState(NamedTuple):
    schema: dict
    date_column: str | None
    grain: str
    parts: list[str]
    labels: dict[str, str]
    notes: dict
    version: int = 0
    replaced_at: int = 0


class StreamStartPosition(NamedTuple):
    """The table version at which a stream started, and a glob matching that version's parts."""

    version: int
    parts: str


def _parse_period(part: str) -> date:
    return date.fromisoformat(part.rsplit("=", 1)[-1])


def _parse_version(part: str) -> int:
    return int(part.split("-", 1)[0])


class StoredTable:
    """A versioned Parquet table, optionally partitioned by the day or month of a date column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_change: Callable[["StoredTable"], None] = lambda table: None,
    ):
        self.spark = spark
        self.folder = StagedDirectory(spark, path)
        self.name = self.folder.path.rsplit("/", 1)[-1]
        self._on_change = on_change

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version > 0

    @property
    def version(self) -> int:
        """The latest commit number, or 0 if the table does not exist."""
        return max(map(_parse_version, self._writes()), default=0)

    @property
    def date_column(self) -> str | None:
        """The column that the table is partitioned on, if any."""
        return self._state().date_column

    @property
    def notes(self) -> dict:
        """Custom metadata committed with the data, such as a high-water mark."""
        return self._state().notes

    def holds(self, label: str) -> bool:
        """Return whether one of the last 10,000 commits used this label."""
        return self.exists() and label in self._state().labels

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that contain the given days."""
        state = self._state()
        return self._scan(
            state, state.parts if days is None else self._parts_on(state, days)
        )

    def written(self, label: str) -> DataFrame:
        """Read the rows committed under this label, available until their files are cleaned up."""
        state = self._state()
        return self._scan(state, {state.labels[label]} & set(self._writes()))

    def written_after(self, version: int) -> DataFrame | None:
        """Read a superset of the rows added after `version`; None if since fully overwritten."""
        state = self._state()
        newer_parts = (part for part in state.parts if _parse_version(part) > version)
        return None if state.replaced_at > version else self._scan(state, newer_parts)

    def as_sql(self) -> str:
        """Return SQL that reads the current snapshot in any Spark session, without this library."""
        state = self._state()
        schema = StructType.fromJson(state.schema)
        if not state.parts:
            null_cols = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema
            )
            return f"SELECT {', '.join(null_cols)} WHERE false"
        return f"SELECT * FROM parquet.`{self.pattern(state.parts).replace('`', '``')}`"

    def pattern(self, parts: Iterable[str]) -> str:
        """Build a single path glob matching the given parts, which may themselves be globs."""
        return f"{self.folder.uri}/{_DATA}/{{{','.join(parts) or 'nothing'}}}"

    def periods(self) -> list[date]:
        """Return the start date of each non-empty partition."""
        return sorted(set(map(_parse_period, self._state().parts)))

    def periods_of(self, df: DataFrame) -> list[date]:
        """Collect the distinct partition values for `df`: at most one per calendar day."""
        periods_df = df.select(self._period(self._state())).distinct()
        return sorted(row[0] for row in periods_df.collect())

    def create(
        self, schema: StructType, by: str | None = None, grain: str = "month"
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._write(None, "create", None, self._emptied(schema, by, grain))

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        by: str | None = None,
        grain: str = "month",
        notes: dict | None = None,
    ) -> str:
        """Overwrite the table with `df` and return the commit label.

        `by` is the date or timestamp column to partition on; `grain` is "day" or "month".
        """
        state = self._emptied(df.schema, by, grain)
        state = state._replace(notes=notes or {}, replaced_at=state.version + 1)
        return self._write(self._writer(df, state), "replace", label, state)

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        by: str | None = None,
        kind: str = "append",
    ) -> str:
        """Append `df` and return the commit label. A new table is partitioned monthly on `by`.

        Partitions fragmented by many appends are compacted, which bounds the directory count.
        """
        state = (
            self._state() if self.exists() else self._emptied(df.schema, by, "month")
        )
        label = self._write(self._writer(df, state), kind, label, state)
        if state.date_column:
            part_counts = Counter(map(_parse_period, self._state().parts))
            if fragmented := [
                day for day in part_counts if part_counts[day] > _MOST_PARTS_PER_PERIOD
            ]:
                self._rewrite(
                    {stats.period: stats.rows for stats in self._sizes(fragmented)}
                )
        return label

    def replace_periods(
        self,
        df: DataFrame,
        days: Iterable[date],
        label: str | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite the partitions containing `days` with `df`, leaving the others unchanged."""
        if days := list(days):
            state = self._without(days)
            state = state._replace(notes=notes or state.notes)
            self._write(self._writer(df, state), "patch", label, state)

    def compact(self, max_file_rows: int = MAX_ROWS_PER_FILE) -> list[date]:
        """Rewrite partitions that have an oversized file or at least twice the files they need.

        Replaced files are cleaned up immediately. Returns the rewritten partitions.
        """
        row_counts = {
            stats.period: stats.rows
            for stats in self._sizes(self.periods())
            if stats.fullest > max_file_rows
            or stats.files >= 2 * math.ceil(stats.rows / max_file_rows)
        }
        if row_counts:
            self._rewrite(row_counts, max_file_rows)
        self._retire_all_but(self._state().parts)
        return sorted(row_counts)

    def follow(self, consumer_id: str) -> StreamStartPosition:
        """Register or resume a stream consumer. Parts it has not yet read are retained."""
        state = (
            self._state()
            if self.exists()
            else self._emptied(StructType(), None, "month")
        )
        if consumer_id not in self._followers():
            start_json = json.dumps([state.version, state.parts])
            self.folder.write_text(f"{_FOLLOWERS}/{consumer_id}@0", start_json)
        start_version, parts = self._start(consumer_id)
        if state.replaced_at > start_version:
            raise DataError(f"{self.name} was replaced, so {consumer_id} cannot go on")
        return StreamStartPosition(start_version, self.pattern(parts))

    def acknowledge(self, consumer_id: str, version: int) -> None:
        """Record that a stream consumer has processed every commit up to `version`."""
        if version > (acked_version := self._followers()[consumer_id]):
            self.folder.rename(
                *(f"{_FOLLOWERS}/{consumer_id}@{v}" for v in (acked_version, version))
            )

    def _writes(self) -> list[str]:
        return [
            name
            for name in self.folder.names(_DATA)
            if re.fullmatch(r"\d{8}-[a-z]+", name)
        ]

    def _state(self) -> _TableState:
        if not (commits := self._writes()):
            raise FileNotFoundError(f"no table is stored at {self.folder.path}")
        return _TableState(
            **json.loads(self.folder.read_text(f"{_DATA}/{commits[-1]}/{_STATE}"))
        )

    def _emptied(
        self, schema: StructType, date_column: str | None, grain: str
    ) -> _TableState:
        if grain not in ("day", "month"):
            raise ValueError(f"the grain is 'day' or 'month', not {grain!r}")
        labels = self._state().labels if self.exists() else {}
        return _TableState(
            schema.jsonValue(), date_column, grain, [], labels, {}, self.version
        )

    def _without(self, days: Iterable[date]) -> _TableState:
        state = self._state()
        return state._replace(
            parts=sorted(set(state.parts) - set(self._parts_on(state, days)))
        )

    @staticmethod
    def _parts_on(state: _TableState, days: Iterable[date]) -> list[str]:
        periods = {day if state.grain == "day" else day.replace(day=1) for day in days}
        return [part for part in state.parts if _parse_period(part) in periods]

    @staticmethod
    def _period(state: _TableState) -> Column:
        field = StructType.fromJson(state.schema)[state.date_column]
        day = (
            F.col(field.name) if field.dataType == DateType() else utc_date(field.name)
        )
        period = day if state.grain == "day" else F.trunc(day, "month")
        return F.coalesce(period, F.lit(_NULL_DATE_PARTITION)).alias(_PERIOD)

    def _scan(self, state: _TableState, parts: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(state.schema))
        paths = (f"{self.folder.path}/{_DATA}/{part}" for part in parts)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _sizes(self, periods: list[date]) -> list:
        by_file = self.read(periods).groupBy(
            self._period(self._state()), "_metadata.file_path"
        )
        aggregations = F.sum("count"), F.count("*"), F.max("count")
        stats_df = by_file.count().groupBy(_PERIOD).agg(*aggregations)
        return stats_df.toDF(_PERIOD, "rows", "files", "fullest").collect()

    def _rewrite(
        self, row_counts: dict[date, int], max_file_rows: int = MAX_ROWS_PER_FILE
    ) -> None:
        """Salt each partition needing k files across k dedicated tasks, writing under 2k files."""
        df = self.read(row_counts)
        state = self._without(row_counts)
        file_counts = [
            math.ceil(count / max_file_rows) for count in row_counts.values()
        ]
        num_files, task_offset = (
            F.map_from_arrays(F.lit(list(row_counts)), F.lit(values))[F.col(_PERIOD)]
            for values in (file_counts, [0, *accumulate(file_counts[:-1])])
        )
        repartitioned_df = (
            df.select("*", self._period(state))
            .withColumn(
                "_task",
                (task_offset + F.pmod(deterministic_row_salt(df), num_files)).cast(
                    "int"
                ),
            )
            .repartitionById(sum(file_counts), "_task")
            .drop("_task")
            .sortWithinPartitions(_PERIOD, state.date_column)
        )
        writer = repartitioned_df.write.option(
            "maxRecordsPerFile", max_file_rows
        ).partitionBy(_PERIOD)
        self._write(writer, "compact", None, state)

    def _writer(self, df: DataFrame, state: _TableState) -> DataFrameWriter:
        expected_schema = StructType.fromJson(state.schema).simpleString()
        if df.schema.simpleString() != expected_schema:
            raise ValueError(
                f"{self.name} holds {expected_schema}, not {df.schema.simpleString()}"
            )
        if not state.date_column:
            return df.write
        with_period_df = df.select("*", self._period(state))
        if state.grain == "month" and estimate_source_bytes(df) > _MOST_GATHERED_BYTES:
            # There are few monthly partitions, so each task keeps a writer open per month, avoiding
            # a shuffle and sort. The config is not restored, as other writes may be in progress.
            self.spark.conf.set(
                _OPEN_FILES, self.spark.conf.get(_OPEN_FILES, _MOST_OPEN_FILES)
            )
            return with_period_df.write.partitionBy(_PERIOD)
        # Rebalancing produces few files per partition and splits large partitions, but it would
        # coalesce all the partitions of a small write into a single task.
        repartitioned_df = (
            repartition_by_keys(with_period_df, _PERIOD)
            if is_broadcastable(df)
            else with_period_df.hint("rebalance", _PERIOD)
        )
        return repartitioned_df.write.partitionBy(_PERIOD)

    def _write(
        self,
        writer: DataFrameWriter | None,
        kind: str,
        label: str | None,
        base_state: _TableState,
    ) -> str:
        """Commit the writer's output together with the parts retained in `base_state`."""
        label = label or uuid.uuid4().hex[:12]
        if not re.fullmatch(r"[\w.-]+", label, flags=re.ASCII):
            raise ValueError(
                f"a label holds letters, digits, '_', '.' and '-' only: {label!r}"
            )
        previous_parts = self._state().parts if base_state.version else []
        if label in base_state.labels:
            log.warning(
                "%s already holds the write %s, so nothing is written", self.name, label
            )
            self._on_change(self)
            return label
        commit = f"{base_state.version + 1:08d}-{kind}"
        with self.folder.drafting() as staging_dir:
            new_parts = []
            if writer:
                writer.parquet(
                    f"{self.folder.path}/{staging_dir}",
                    compression=get_table_codec(self.spark),
                )
                partition_dirs = [
                    f"{commit}/{name}" for name in self._period_names(staging_dir)
                ]
                new_parts = partition_dirs if base_state.date_column else [commit]
            labels = dict(
                [*base_state.labels.items(), (label, commit)][-_MAX_RETAINED_LABELS:]
            )
            state = base_state._replace(
                parts=base_state.parts + new_parts,
                labels=labels,
                version=base_state.version + 1,
            )
            self._publish(staging_dir, commit, state)
        self._on_change(self)
        self._retire_all_but(previous_parts + state.parts)
        return label

    def _publish(self, staging_dir: str, commit: str, state: _TableState) -> None:
        if self.version >= state.version:
            raise OSError(f"{self.name} was changed by another writer in the meantime")
        self.folder.write_text(f"{staging_dir}/{_STATE}", json.dumps(state._asdict()))
        self.folder.publish(staging_dir, f"{_DATA}/{commit}")

    def _period_names(self, relative_path: str) -> list[str]:
        return [
            name
            for name in self.folder.names(relative_path)
            if name.startswith(f"{_PERIOD}=")
        ]

    def _retire_all_but(self, parts: list[str]) -> None:
        older_commits = self._writes()[:-1]
        retained_parts = {*parts, *self._awaited(older_commits)}
        referenced_commits = {part.split("/")[0] for part in retained_parts}
        for commit in older_commits:
            if commit not in referenced_commits:
                self.folder.retire(f"{_DATA}/{commit}")
            elif commit not in retained_parts:
                for name in self._period_names(f"{_DATA}/{commit}"):
                    if f"{commit}/{name}" not in retained_parts:
                        self.folder.retire(f"{_DATA}/{commit}", name)

    def _followers(self) -> dict[str, int]:
        matches = (
            re.fullmatch(r"(.+)@(\d+)", name) for name in self.folder.names(_FOLLOWERS)
        )
        return {match[1]: int(match[2]) for match in matches if match}

    def _start(self, consumer_id: str) -> tuple[int, list[str]]:
        offset_file = f"{_FOLLOWERS}/{consumer_id}@{self._followers()[consumer_id]}"
        return json.loads(self.folder.read_text(offset_file))

    def _awaited(self, commits: list[str]) -> Iterator[str]:
        for consumer_id, acked_version in self._followers().items():
            start_version, parts = self._start(consumer_id)
            if acked_version < start_version:
                yield from parts
            appends = (commit for commit in commits if commit.endswith("-append"))
            yield from (
                commit
                for commit in appends
                if _parse_version(commit) > max(acked_version, start_version)
            )
