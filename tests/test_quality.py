"""Test each data quality check on invalid rows, and the check failures that can abort a run."""

from datetime import timedelta

import pytest

from cauris.errors import DataError, QualityError
from cauris.operators.reports import create_literal_table
from cauris.plans.jobs import build_warehouse
from cauris.quality import jobs
from cauris.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from cauris.quality.freshness import check_freshness, compute_freshness_history
from tests.helpers import collect_tuples
from tests.rows import make_rate_fetch, parse_utc_timestamp, make_transfer, write_tables

FETCHED_AT = parse_utc_timestamp("2024-01-01 00:00")


def test_each_check_type_counts_violations(spark):
    values = ["a", "a", "a", "b", "x", "x", "y", "z", None, None, None, None, None]
    models = {
        "child": create_literal_table(
            spark, [(value, 1) for value in values], "code string, n int"
        ),
        "parent": create_literal_table(
            spark, [("a",), ("a",), ("b",), (None,)], "key string"
        ),
    }
    expected = {
        NotNull("child", "code"): 5,
        NotNull("child", "n"): 0,
        Unique("child", "code"): 2,
        Unique("parent", "key"): 1,
        AcceptedValues("child", "code", ("a", "b")): 3,
        Relationship("child", "code", "parent", "key"): 4,
    }
    results = run_checks(models, list(expected))
    assert results.failures == expected
    assert {check: check.offenders(models).count() for check in expected} == expected
    with pytest.raises(QualityError, match="5 data checks failed"):
        results.require_passed()


def test_failed_checks_raise_unless_report_only(spark, make_data):
    data = make_data(transferts=[make_transfer("t1", status="success")])
    with pytest.raises(QualityError, match="2 data checks failed"):
        jobs.quality_report(spark, data, report_only=False)


def test_unknown_destination_raises_unless_report_only(spark, make_data):
    data = make_data(
        transferts=[make_transfer("t1"), make_transfer("t2", to="Atlantis")]
    )
    with pytest.raises(DataError, match="Atlantis"):
        jobs.currency_for_country(spark, data, report_only=False)


@pytest.mark.parametrize(
    "age, status",
    [
        (timedelta(microseconds=-1), "error"),
        (timedelta(hours=26), "pass"),
        (timedelta(hours=26, microseconds=1), "warn"),
        (timedelta(hours=48), "warn"),
        (timedelta(hours=48, microseconds=1), "error"),
    ],
)
def test_freshness_status_changes_just_after_each_threshold(spark, age, status):
    fetches_df = create_literal_table(spark, [(FETCHED_AT,)], "at timestamp")
    assert collect_tuples(
        check_freshness(fetches_df, "at", FETCHED_AT + age), "status"
    ) == [(status,)]


def test_stale_feed_raises_unless_report_only(spark, make_data):
    data = make_data(
        taux_change=[make_rate_fetch("2024-01-01", "NGN", 1)],
        transferts=[make_transfer("t1", "2024-01-03")],
    )
    assert collect_tuples(
        jobs.check_freshness(spark, data, parse_utc_timestamp("2024-01-03 20:00"))
    ) == [
        (
            parse_utc_timestamp("2024-01-03 20:00"),
            parse_utc_timestamp("2024-01-01 07:00"),
            61 * 3_600,
            "error",
        )
    ]
    with pytest.raises(QualityError, match="no rate was fetched"):
        jobs.check_freshness(spark, data, report_only=False)
    earlier_df = jobs.check_freshness(
        spark, data, parse_utc_timestamp("2024-01-03 00:00"), report_only=False
    )
    assert collect_tuples(earlier_df, "status") == [("warn",)]


def test_freshness_history_matches_individual_checks(spark):
    fetch_rows = [(FETCHED_AT + timedelta(hours=hours),) for hours in (-1, 5, 5.5, 40)]
    fetches_df = create_literal_table(spark, fetch_rows, "at timestamp")
    step = timedelta(hours=5)
    thresholds = (timedelta(hours=4), timedelta(hours=10))
    check_times = [FETCHED_AT + n * step for n in range(6)]
    history_df = compute_freshness_history(
        fetches_df, "at", check_times[0], check_times[-1], step, *thresholds
    )
    expected = [
        collect_tuples(check_freshness(fetches_df, "at", ts, *thresholds))[0]
        for ts in check_times
    ]
    assert collect_tuples(history_df) == expected
    assert {status for *_, status in expected} == {"pass", "warn", "error"}


def test_repair_normalizes_labels_deduplicates_and_passes_checks(
    spark, make_data, warehouse_dir, tmp_path
):
    raw_labels = dict(
        source="Se\u0301ne\u0301gal", to="CÔTE D'IVOIRE", channel="Mobile Money"
    )
    rows = [
        make_transfer("mended", currency=" xof", status="success ", **raw_labels),
        *[make_transfer("copied")] * 2,
        make_transfer("settled", status="pending"),
        make_transfer("settled", status="FAILED"),
        make_transfer("cancelled"),
        make_transfer(
            "cancelled", status="CANCELLED", to="Atlantis", loaded="2024-02-01 00:00"
        ),
        make_transfer("lost", "2029-01-01", to="Atlantis"),
        make_transfer("early", "2023-12-31"),
        make_transfer("odd sender", source="Atlantis"),
        make_transfer(None, status="failed"),
    ]
    data = make_data(transferts=rows)
    result_df = jobs.repair_transfers(spark, data, warehouse_dir)
    assert collect_tuples(
        result_df, "transfert_id", "statut", "repaired", "outcome"
    ) == [
        (None, "FAILED", True, "no_id"),
        ("cancelled", "CANCELLED", False, "bad_status"),
        ("cancelled", "SUCCESS", False, "superseded"),
        ("copied", "SUCCESS", False, "kept"),
        ("copied", "SUCCESS", False, "superseded"),
        ("early", "SUCCESS", False, "bad_date"),
        ("lost", "SUCCESS", False, "unknown_label"),
        ("mended", "SUCCESS", True, "kept"),
        ("odd sender", "SUCCESS", False, "kept"),
        ("settled", "FAILED", False, "kept"),
        ("settled", "PENDING", True, "superseded"),
    ]
    build_report_df = build_warehouse(
        spark, data, warehouse_dir, report_only=False, repaired=True
    )
    assert ("fct_transferts", "table", 4) in collect_tuples(build_report_df)

    valid_rows = collect_tuples(
        result_df.filter("outcome = 'kept'").drop("repaired", "outcome")
    )
    assert make_transfer("mended", to="Cote d'Ivoire", currency="XOF") in valid_rows
    rerun_df = jobs.repair_transfers(
        spark, write_tables(tmp_path / "kept", transferts=valid_rows)
    )
    assert collect_tuples(rerun_df) == [(*row, False, "kept") for row in valid_rows]


def test_repair_leaves_ambiguous_label_unchanged(spark, make_data):
    data = make_data(
        transferts=[
            make_transfer("vague", channel="CASH"),
            make_transfer("listed", channel="Cash"),
        ],
        ref_canaux=[("cash", "Notes"), ("Cash", "Coins")],
    )
    actual = collect_tuples(
        jobs.repair_transfers(spark, data), "canal", "repaired", "outcome"
    )
    assert actual == [("CASH", False, "unknown_label"), ("Cash", False, "kept")]
