"""Tests for stored tables, scratch storage and text file I/O."""

import csv
import math
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cauris import settings
from cauris.errors import DataError
from cauris.operators.reports import create_literal_table
from cauris.schemas import TRANSFER_SCHEMA
from cauris.session import run_concurrently, session_settings
from cauris.sources import drafts, files
from cauris.sources.scratch import materialize, new_scratch_path, temporary_results
from cauris.sources.tables import StoredTable
from cauris.sources.upserts import upsert_if_newer
from cauris.sources.warehouse import Warehouse
from tests.helpers import get_physical_plan, collect_tuples
from tests.rows import day, payload, make_transfer

JANUARY = day("2024-01-01")
FEBRUARY = day("2024-02-01")
MARCH = day("2024-03-01")


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "some place" / "things"))


def list_stored_files(table: StoredTable) -> list[Path]:
    return list(Path(table.folder.path).rglob("part-*.parquet"))


def list_active_files(table: StoredTable) -> list[Path]:
    return [Path(unquote(urlparse(uri).path)) for uri in table.read().inputFiles()]


@pytest.fixture
def later_run(monkeypatch):
    """Return a callable that simulates a new run, so existing files belong to a previous one."""
    return lambda: monkeypatch.setattr(drafts, "_MADE_IN_THIS_RUN", "_RUN-later")


@pytest.fixture
def things(spark):
    return lambda *rows: create_literal_table(
        spark, rows, "id string, on date, version int"
    )


def test_append_adds_rows_and_replace_overwrites_them(table, things):
    assert not table.exists()
    table.append(things(("a", JANUARY, 1)))
    label = table.append(things(("b", JANUARY, 1)))
    assert collect_tuples(table.written(label), "id") == [("b",)]
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("version", F.col("version") + 1))
    assert collect_tuples(table.read(), "id", "version") == [("a", 2), ("b", 2)]
    assert collect_tuples(snapshot_df, "id", "version") == [("a", 1), ("b", 1)]


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.append])
def test_failed_write_leaves_table_unchanged_and_retry_is_idempotent(
    spark, table, write
):
    table.replace(spark.range(3))
    df = spark.range(10, 18, numPartitions=4)
    with pytest.raises(PySparkException):
        write(table, df.filter(F.assert_true(F.col("id") < 17).isNull()), "load-1")
    assert table.read().count() == 3
    for _ in range(2):
        write(table, df, "load-1")
        assert table.read().filter("id >= 10").count() == 8


def test_replace_periods_does_not_rewrite_other_partitions(table, things):
    table.replace(
        things(("a", JANUARY, 1), ("b", FEBRUARY, 1), ("c", MARCH, 1)), by="on"
    )
    march_files = table.read([MARCH]).inputFiles()
    table.replace_periods(things(("a", day("2024-01-31"), 2)), [JANUARY, FEBRUARY])
    table.append(things(("d", JANUARY, 1)))
    assert collect_tuples(table.read(), "id", "version") == [
        ("a", 2),
        ("c", 1),
        ("d", 1),
    ]
    assert table.read([MARCH]).inputFiles() == march_files
    assert table.periods() == [JANUARY, MARCH]
    assert set(list_stored_files(table)) == set(list_active_files(table))


def test_compaction_preserves_rows_and_write_labels(table, things):
    table.create(things().schema, by="on")
    for label in "abc":
        table.append(things((label, JANUARY, 1)), label)
    assert table.compact(max_file_rows=2) == []
    assert len(table.read().inputFiles()) == 3
    assert table.compact() == [JANUARY]
    assert list_stored_files(table) == list_active_files(table)
    table.append(things(("c", JANUARY, 1)), "c")
    assert len(table.read([JANUARY]).inputFiles()) == 1
    assert collect_tuples(table.read(), "id") == [("a",), ("b",), ("c",)]


@pytest.mark.parametrize("rows, limit", [(10, 10), (11, 10), (95, 10), (7, 1)])
def test_compaction_splits_large_partitions_and_skips_compact_ones(
    table, things, rows, limit
):
    table.replace(things(*[("copy", JANUARY, 1)] * rows, ("alone", MARCH, 1)), by="on")
    original_rows = collect_tuples(table.read())
    march_files = table.read([MARCH]).inputFiles()
    table.compact(limit)
    rows_per_file = collect_tuples(
        table.read([JANUARY]).groupBy("_metadata.file_path").count(), "count"
    )
    min_files = math.ceil(rows / limit)
    assert min_files <= len(rows_per_file) < 2 * min_files and max(rows_per_file) <= (
        limit,
    )
    assert (
        collect_tuples(table.read()) == original_rows
        and table.read([MARCH]).inputFiles() == march_files
    )
    assert table.compact(limit) == []


def test_compaction_uses_one_task_per_output_file(table, things):
    for row_id in "ab":
        table.append(
            things(*[(row_id, JANUARY.replace(month=n), 1) for n in range(1, 13)]),
            by="on",
        )
    table.compact()
    task_ids = [int(file.name.split("-")[1]) for file in list_active_files(table)]
    assert sorted(task_ids) == list(range(12))


def test_materialize_by_column_enables_partition_pruning(things):
    materialized_df = materialize(
        things(("a", JANUARY, 1), ("b", MARCH, 1), ("c", None, 1)), by="on"
    )
    for value, row_id in [(MARCH, "b"), (None, "c")]:
        filtered_df = materialized_df.filter(F.col("on").eqNullSafe(value))
        assert "PartitionFilters: []" not in get_physical_plan(filtered_df)
        assert collect_tuples(filtered_df) == [(row_id, value, 1)]


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    table, things, stopping_at, after
):
    for row_id in "abc":
        table.append(things((row_id, JANUARY, 1)), by="on")
    with stopping_at(1, after):
        table.compact()
    assert collect_tuples(table.read(), "id") == [("a",), ("b",), ("c",)]
    table.compact()
    assert len(list_stored_files(table)) == 1 and table.read().count() == 3


def test_data_directory_count_stays_bounded_across_appends(table, things, monkeypatch):
    monkeypatch.setattr("cauris.sources.tables._MOST_PARTS_PER_PERIOD", 3)
    for version in [*range(12), *range(12)]:
        table.append(things(("a", JANUARY, version)), f"increment-{version}", by="on")
        assert len(table.folder.names("_data")) <= 5
    assert collect_tuples(table.read(), "version") == [
        (version,) for version in range(12)
    ]


def test_compression_defaults_to_zstd_unless_session_overrides_it(spark, table, things):
    table.replace(things(("a", JANUARY, 1)), by="on")
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        table.append(things(("b", JANUARY, 1)))
    assert [file.suffixes[-2] for file in sorted(list_active_files(table))] == [
        ".zstd",
        ".snappy",
    ]
    assert collect_tuples(table.read(), "id") == [("a",), ("b",)]


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, table):
    for _ in range(2):
        table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        spark.read.parquet(table.folder.path, recursiveFileLookup=True)


def test_cleanup_archives_previous_run_and_external_files(spark, table, later_run):
    table.replace(spark.range(1, numPartitions=1))
    (previous_run_file,) = list_active_files(table)
    later_run()
    table.replace(spark.range(2, numPartitions=1))
    (list_active_files(table)[0].parent / "notes.txt").write_text("mine")
    for row_count in (3, 4):
        table.replace(spark.range(row_count))
    archived_names = {
        file.name for file in Path(table.folder.path, drafts.RETIRED_DIR).rglob("*")
    }
    assert {previous_run_file.name, "notes.txt"} <= archived_names
    assert len(table.folder.names("_data")) == 2 and table.read().count() == 4


def test_append_rejects_schema_mismatch_and_unsafe_label(spark, table, things):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(things())
    with pytest.raises(ValueError, match="holds struct"):
        table.append(spark.range(1))
    with pytest.raises(ValueError, match="label"):
        table.append(things(), "../elsewhere")


def test_upsert_moves_updated_row_to_new_partition(table, things):
    table.replace(things(("moved", JANUARY, 1), ("fresh", MARCH, 5)), by="on")
    updates_df = things(
        ("moved", FEBRUARY, 2), ("fresh", JANUARY, 5), ("new", MARCH, 1)
    )
    assert collect_tuples(upsert_if_newer(table, updates_df, ["id"], ["version"])) == [
        ("fresh", MARCH, 5, "kept"),
        ("moved", FEBRUARY, 2, "updated"),
        ("new", MARCH, 1, "inserted"),
    ]
    rerun_df = upsert_if_newer(table, updates_df, ["id"], ["version"])
    assert collect_tuples(rerun_df, "action") == [("kept",)] * 3


def test_upsert_of_many_new_keys_does_not_shuffle_or_rewrite_existing_rows(
    spark, table, things
):
    table.replace(things(("old", JANUARY, 1), ("stale", MARCH, 1)), by="on")
    january_files = set(table.read([JANUARY]).inputFiles())
    new_rows = [(f"new {n:03d}", JANUARY, 1) for n in range(200)]
    low_broadcast_config = {
        settings.BROADCAST_BYTES_KEY: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, low_broadcast_config):
        merged_df = upsert_if_newer(
            table, things(*new_rows, ("stale", MARCH, 2)), ["id"], ["version"]
        )
        assert "Exchange hashpartitioning" not in get_physical_plan(merged_df)
    assert collect_tuples(merged_df) == [
        *((*row, "inserted") for row in new_rows),
        ("old", JANUARY, 1, "kept"),
        ("stale", MARCH, 2, "updated"),
    ]
    assert collect_tuples(table.read()) == collect_tuples(merged_df.drop("action"))
    assert january_files < set(table.read([JANUARY]).inputFiles())


@pytest.mark.parametrize("nth", [1, 2])
def test_interrupted_upsert_completes_on_rerun(table, things, stopping_at, nth):
    table.replace(things(("a", JANUARY, 1)), by="on")
    updates_df = things(("a", MARCH, 2), ("b", JANUARY, 1))
    with stopping_at(nth, after=True):
        upsert_if_newer(table, updates_df, ["id"], ["version"])
    upsert_if_newer(table, updates_df, ["id"], ["version"])
    assert collect_tuples(table.read()) == collect_tuples(updates_df)


def test_catalog_points_to_latest_published_version(spark, tmp_path, things):
    warehouse = Warehouse(spark, str(tmp_path / "some place"))
    with session_settings(spark, {settings.DATABASE_KEY: "reporting"}):
        for version in (1, 2):
            warehouse.publish_model(things(("a", JANUARY, version)), "things")
    assert collect_tuples(spark.newSession().table("reporting.things")) == [
        ("a", JANUARY, 2)
    ]


def test_temporary_results_deletes_only_files_created_in_its_scope(spark):
    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_file(materialize(spark.range(3)))
    with temporary_results():
        (concurrent_df,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3))]
        )
        scoped_files = [
            get_first_file(concurrent_df),
            get_first_file(materialize(spark.range(3))),
        ]
        assert all(file.exists() for file in scoped_files)
    assert outer_file.exists() and not any(file.exists() for file in scoped_files)
    assert outer_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "stage")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    variable_length_lines = [f"{n:0{n % 40}d}" for n in range(2_000)]
    lines_by_file = {"long.jsonl": variable_length_lines, "short.jsonl": ["a", "", "c"]}
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        landing_rows = collect_tuples(files.read_landing_jsonl(spark, str(tmp_path)))
    assert len({batch_id for batch_id, *_ in landing_rows}) == 2
    expected = [
        line for lines in lines_by_file.values() for line in enumerate(lines, start=1)
    ]
    assert sorted((line_no, text) for _, line_no, _, text in landing_rows) == sorted(
        expected
    )


def test_read_typed_json_fails_on_any_invalid_record(spark, tmp_path):
    (tmp_path / "good.jsonl").write_text(payload("t1") + "\n")
    typed_df = files.read_typed_json(spark, str(tmp_path), TRANSFER_SCHEMA)
    assert collect_tuples(typed_df) == [make_transfer("t1")[:-1]]
    (tmp_path / "bad.jsonl").write_text(payload("t2", without="canal") + "\n")
    with pytest.raises(DataError, match="bad.jsonl: canal is missing"):
        files.read_typed_json(spark, str(tmp_path), TRANSFER_SCHEMA)


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    # Build synthetic strings from every character that needs special handling in CSV.
    fragments = ["", "a", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "é", "﻿"]
    texts = sorted(
        {a + b + c for a in fragments for b in fragments for c in fragments} - {""}
    )
    texts += ["first", "null", "\\N", "x" * 50_000]
    df = create_literal_table(
        spark, [(text, text) for text in texts], "first string, last string"
    )
    export_dir = Path(files.export_csv(df, str(tmp_path)))
    assert collect_tuples(
        files.read_csv_export(spark, str(tmp_path), df.schema)
    ) == collect_tuples(df)

    csv_reader_rows = []
    for part_file in export_dir.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == df.columns
        csv_reader_rows += map(tuple, records)
    assert sorted(csv_reader_rows) == collect_tuples(df)


def test_csv_export_writes_decimals_and_dates_in_plain_notation(spark, tmp_path):
    values = [(JANUARY, Decimal(0), Decimal("-0.000000025"))]
    df = create_literal_table(
        spark, values, "on date, a decimal(38,9), b decimal(38,9)"
    )
    (part_file,) = Path(files.export_csv(df, str(tmp_path))).glob("*.csv")
    assert part_file.read_text() == "on,a,b\n2024-01-01,0.000000000,-0.000000025\n"


def test_csv_export_replaces_previous_export_only_on_success(spark, tmp_path):
    df = spark.range(4).select("id")
    files.export_csv(df, str(tmp_path))
    with pytest.raises(PySparkException):
        files.export_csv(
            df.filter(F.assert_true(F.col("id") < 3).isNull()), str(tmp_path)
        )
    assert files.read_csv_export(spark, str(tmp_path), df.schema).count() == 4
    files.export_csv(df.limit(1), str(tmp_path))
    assert files.read_csv_export(spark, str(tmp_path), df.schema).count() == 1


def test_csv_export_has_stable_path_and_no_duplicates_for_external_readers(
    spark, tmp_path, later_run
):
    def read_exported_ids(directory: Path) -> list[str]:
        lines_per_file = (
            part_file.read_text().splitlines() for part_file in directory.rglob("*.csv")
        )
        return sorted(
            row["id"] for lines in lines_per_file for row in csv.DictReader(lines)
        )

    paths = {
        files.export_csv(spark.range(row_count), str(tmp_path)) for row_count in (3, 2)
    }
    assert read_exported_ids(tmp_path) == ["0", "1"]
    later_run()
    (path,) = paths | {files.export_csv(spark.range(1), str(tmp_path))}
    assert read_exported_ids(Path(path)) == ["0"]


def test_csv_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    (tmp_path / "current" / "mine.csv").write_text("id\n7\n")
    with pytest.raises(OSError):
        files.export_csv(spark.range(1), str(tmp_path))
    assert [file.name for file in tmp_path.rglob("*.csv")] == ["mine.csv"]
