"""Test that streams converge to the batch result despite out-of-order data and interruptions."""

import random
from datetime import timedelta

import pytest

from cauris.errors import DataError
from cauris.ingest import jobs as ingest
from cauris.ingest import loads
from cauris.sources.inputs import read_input_stream
from cauris.sources.tables import StoredTable
from cauris.sources.warehouse import Warehouse
from cauris.streaming import jobs, monitors
from tests.helpers import assert_matches_sql, collect_tuples
from tests.odd_tables import make_edge_case_tables
from tests.rows import (
    backdate_file,
    batch,
    day,
    make_rate_fetch,
    parse_utc_timestamp,
    write_input_file,
    payload,
    quote,
    response,
    make_transfer,
)
from tests.statements import REFERENCE_SQL

ONE_YEAR = timedelta(days=365)

WRITES_PER_MICRO_BATCH = {
    jobs.stream_ingest_rates: 2,
    jobs.stream_ingest_transfers: 2,
    jobs.stream_dedup_transfers: 1,
    jobs.stream_current_rates: 1,
    jobs.stream_corridor_daily: 1,
    jobs.stream_channel_health: 1,
    jobs.stream_rate_feed_silences: 1,
    jobs.stream_transfer_status: 2,
    jobs.stream_convert_transfers: 3,
    jobs.stream_load_quality: 2,
}


def make_shuffled_deliveries(count: int) -> list[dict[str, list[tuple]]]:
    """Randomly split the edge-case tables into deliveries, keeping each transfer batch intact."""
    rng = random.Random(5)
    tables = make_edge_case_tables()
    deliveries = [{name: [] for name in tables} for _ in range(count)]
    for name, rows in tables.items():
        for row in rows:
            delivery_index = (
                row[0] % count if name == "transfer_batches" else rng.randrange(count)
            )
            deliveries[delivery_index][name].append(row)
    return deliveries


@pytest.mark.parametrize("job", WRITES_PER_MICRO_BATCH, ids=lambda job: job.__name__)
def test_output_is_exactly_once_when_interrupted_at_any_write(
    spark, make_data, warehouse_dir, stopping_at, job
):
    """Later files are backdated by a year to simulate moved files that keep an old mtime."""
    num_writes = WRITES_PER_MICRO_BATCH[job]
    failure_points = [(nth, False) for nth in range(1, num_writes + 1)] + [
        (num_writes, True)
    ]
    first_delivery, *later_deliveries = make_shuffled_deliveries(
        len(failure_points) + 1
    )
    data = make_data(**first_delivery)
    assert_matches_sql(job(spark, data, warehouse_dir), REFERENCE_SQL[job], data)
    for delivery, failure_point in zip(later_deliveries, failure_points):
        for name, rows in delivery.items():
            write_input_file(data, name, rows, age=ONE_YEAR)
        with stopping_at(*failure_point):
            job(spark, data, warehouse_dir)
        assert_matches_sql(job(spark, data, warehouse_dir), REFERENCE_SQL[job], data)
    assert_matches_sql(job(spark, data, warehouse_dir), REFERENCE_SQL[job], data)


def test_running_stream_picks_up_new_files(spark, make_data):
    data = make_data(transferts=[make_transfer(f"t{n}") for n in range(3)])
    warehouse = Warehouse(spark)
    transfers_df = read_input_stream(spark, data, "transferts", files_per_increment=1)
    query = monitors.start_corridor_daily(
        transfers_df, warehouse, every="100 milliseconds"
    )
    try:
        for expected in (3, 4):
            query.processAllAvailable()
            totals_df = warehouse.table(monitors.CORRIDOR_DAILY).read()
            assert collect_tuples(totals_df, "transferts_total") == [(expected,)]
            write_input_file(data, "transferts", [make_transfer("late")])
    finally:
        query.stop()


def test_landing_files_are_ingested_exactly_once(
    spark, tmp_path, warehouse_dir, stopping_at
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_and_collect():
        transfers_df = jobs.stream_ingest_transfers(
            spark, "", warehouse_dir, landing_dir=str(landing_dir)
        )
        return collect_tuples(transfers_df, "transfert_id", "line_no")

    (landing_dir / "first.jsonl").write_text(f"{payload('a')}\n{payload('b')}\n")
    (landing_dir / "broken.jsonl").write_text(f"{payload('c')}\n{{\n")
    assert ingest_and_collect() == [("a", 1), ("b", 2)]
    (landing_dir / "second.jsonl").write_text(payload("d"))
    backdate_file(landing_dir / "second.jsonl", ONE_YEAR)
    with stopping_at(2, after=True):
        ingest_and_collect()
    assert ingest_and_collect() == [("a", 1), ("b", 2), ("d", 1)]


def test_status_change_retracts_transfer_from_previous_total(
    spark, make_data, warehouse_dir
):
    data = make_data(transferts=[make_transfer("t1", status="PENDING")])
    totals_df = jobs.stream_transfer_status(spark, data, warehouse_dir)
    assert collect_tuples(totals_df) == [("mobile_money", "PENDING", 1, 10_000)]
    write_input_file(data, "transferts", [make_transfer("t1", amount=9_000)])
    write_input_file(
        data,
        "transferts",
        [make_transfer("t1", status="FAILED", loaded="2024-01-01 00:00")],
    )
    totals_df = jobs.stream_transfer_status(spark, data, warehouse_dir)
    assert collect_tuples(totals_df) == [("mobile_money", "SUCCESS", 1, 9_000)]


def test_late_fetches_split_then_close_feed_gap(spark, make_data, warehouse_dir):
    data = make_data(
        taux_change=[
            make_rate_fetch("2024-01-01", "NGN", 1),
            make_rate_fetch("2024-01-04", "NGN", 1),
        ]
    )

    def detect_feed_gaps():
        alerts_df = jobs.stream_rate_feed_silences(spark, data, warehouse_dir)
        return collect_tuples(alerts_df, "silent_from", "severity")

    assert detect_feed_gaps() == [(parse_utc_timestamp("2024-01-01 07:00"), "error")]
    write_input_file(data, "taux_change", [make_rate_fetch("2024-01-02", "NGN", None)])
    assert detect_feed_gaps() == [(parse_utc_timestamp("2024-01-02 07:00"), "warn")]
    write_input_file(data, "taux_change", [make_rate_fetch("2024-01-03", "NGN", 1)])
    assert detect_feed_gaps() == []


def test_transfer_is_restated_when_rate_arrives_or_changes(
    spark, make_data, warehouse_dir
):
    data = make_data(transferts=[make_transfer("t1", amount="1311.914", fee=0)])
    unconverted_df = jobs.stream_convert_transfers(spark, data, warehouse_dir)
    assert collect_tuples(unconverted_df, "received") == [(None,)]
    for rate, fetch_time, expected_amount in [
        (10, "07:00", 20),
        (11, "09:00", 22),
        (12, "08:00", 22),
    ]:
        write_input_file(
            data,
            "taux_change",
            [make_rate_fetch("2024-01-02", "NGN", rate, f"2024-01-02 {fetch_time}")],
        )
        converted_df = jobs.stream_convert_transfers(spark, data, warehouse_dir)
        assert collect_tuples(converted_df, "received") == [(expected_amount,)]


def test_rejected_inputs_are_reported_without_failing_stream(
    spark, make_data, warehouse_dir
):
    data = make_data(
        rate_responses=[response(1, [quote()]), response(2, [quote()], status=503)],
        transfer_batches=batch(1, payload()) + batch(2, payload(), ""),
    )
    assert jobs.stream_ingest_rates(spark, data, warehouse_dir).count() == 2
    assert jobs.stream_ingest_transfers(spark, data, warehouse_dir).count() == 1
    warehouse = Warehouse(spark, warehouse_dir)
    rejected_df = warehouse.table(loads.REJECTED_RESPONSES).read()
    assert collect_tuples(rejected_df, "response_id", "reason") == [(2, "http_error")]
    batch_validation_df = (
        warehouse.table(loads.BATCH_VERDICTS).read().drop("reported_at")
    )
    assert collect_tuples(batch_validation_df) == [(1, 1, 0, True), (2, 2, 1, False)]


@pytest.mark.parametrize("starts_before_any_load", [True, False])
def test_monitor_counts_historical_and_ingested_rows_once_across_compactions(
    spark, make_data, warehouse_dir, starts_before_any_load
):
    data = make_data(transferts=[make_transfer(f"t{n}") for n in range(5)])

    def load_and_compact(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            write_input_file(
                data, "transfer_batches", batch(batch_id, payload(f"landed {batch_id}"))
            )
            ingest.ingest_transfer_batches(spark, data, warehouse_dir)
        ingest.compact_raw_transfers(spark, data, warehouse_dir)

    def collect_transfer_counts():
        return collect_tuples(
            jobs.stream_corridor_daily(spark, data, warehouse_dir), "transferts_total"
        )

    if starts_before_any_load:
        assert collect_transfer_counts() == [(5,)]
    write_input_file(data, "transfer_batches", batch(1, payload("landed 1")))
    ingest.ingest_transfer_batches(spark, data, warehouse_dir)
    assert collect_transfer_counts() == [(6,)]
    load_and_compact(2, 3)
    assert collect_transfer_counts() == [(8,)]
    load_and_compact()
    raw_table = Warehouse(spark, warehouse_dir).table(loads.RAW_TRANSFERS)
    assert len(raw_table.folder.names("_data")) == 1
    assert collect_transfer_counts() == [(8,)]


def test_monitor_fails_after_source_table_is_replaced(spark, make_data, warehouse_dir):
    data = make_data(rate_responses=[response(1, [quote()], "range")])
    jobs.stream_current_rates(spark, data, warehouse_dir)
    ingest.backfill_rates(spark, data, warehouse_dir)
    with pytest.raises(DataError, match="was replaced"):
        jobs.stream_current_rates(spark, data, warehouse_dir)


def test_late_arriving_first_load_reclassifies_existing_rows_as_duplicates(
    spark, make_data, warehouse_dir
):
    invalid_transfer = make_transfer(
        "t1", "2024-01-05", status="?", to="Atlantis", channel=""
    )
    data = make_data(transferts=[invalid_transfer])
    earlier_date = day("2024-01-02")
    later_date = day("2024-01-05")
    counts_df = jobs.stream_load_quality(spark, data, warehouse_dir)
    assert collect_tuples(counts_df) == [(later_date, 1, 0, 0, 1, 1)]
    write_input_file(
        data,
        "transferts",
        [make_transfer("t1", "2024-01-02"), make_transfer(None, status="?")],
    )
    counts_df = jobs.stream_load_quality(spark, data, warehouse_dir)
    assert collect_tuples(counts_df) == [
        (earlier_date, 2, 1, 0, 0, 0),
        (later_date, 1, 0, 1, 1, 1),
    ]


def test_new_ids_do_not_scan_change_log(spark, make_data, warehouse_dir, monkeypatch):
    data = make_data(transferts=[make_transfer("t1")])
    jobs.stream_transfer_status(spark, data, warehouse_dir)
    original_read, files_read = StoredTable.read, []

    def spy_read(table, *args):
        df = original_read(table, *args)
        files_read.extend(df.inputFiles() if table.name == "status_changes" else [])
        return df

    monkeypatch.setattr(StoredTable, "read", spy_read)
    write_input_file(data, "transferts", [make_transfer("t1"), make_transfer("t2")])
    assert collect_tuples(
        jobs.stream_transfer_status(spark, data, warehouse_dir), "transferts"
    ) == [(2,)]
    assert not files_read
