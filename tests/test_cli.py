"""Tests for the command-line interface."""

import pytest

from cauris.cli import discover_jobs, main
from cauris.functions.clock import today
from cauris.session import session_settings
from tests.helpers import collect_tuples
from tests.rows import make_rate_fetch, quote, response, make_transfer


@pytest.fixture(autouse=True)
def keep_session_zone(spark):
    timezone_key = "spark.sql.session.timeZone"
    with session_settings(spark, {timezone_key: spark.conf.get(timezone_key)}):
        yield


@pytest.mark.parametrize(
    "arguments", [[], *([name] for name in discover_jobs())], ids=" ".join
)
def test_help_prints_usage_for_every_job(capsys, arguments):
    with pytest.raises(SystemExit, match="0"):
        main([*arguments, "--help"])
    assert "usage: cauris" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_output(spark, make_data, tmp_path):
    data_dir = make_data(taux_change=[make_rate_fetch("2024-01-01", "NGN", 1)])
    output_dir = str(tmp_path / "out")
    time_range_args = [
        "--first-check",
        "2024-01-01T08:00",
        "--last-check",
        "2024-01-01T10:00",
    ]
    threshold_args = ["--every", "1", "--warn-after", "1.5", "--error-after", "2"]
    assert (
        main(
            [
                "rate_freshness",
                data_dir,
                *time_range_args,
                *threshold_args,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    checks = collect_tuples(spark.read.parquet(output_dir), "age_seconds", "status")
    assert checks == [(3_600, "pass"), (7_200, "warn"), (10_800, "error")]


def test_invalid_data_exits_nonzero_unless_report_only(make_data, capsys):
    data_dir = make_data(transferts=[make_transfer("t1", to="Atlantis")])
    assert main(["currency_for_country", data_dir]) == 1
    assert "Atlantis" in capsys.readouterr().err
    assert main(["currency_for_country", data_dir, "--report-only"]) == 0
    assert "unknown_country" in capsys.readouterr().out


def test_backfill_end_date_defaults_to_today(spark, make_data, tmp_path):
    data_dir = make_data(
        rate_responses=[response(1, [quote(today().isoformat())], "range")]
    )
    assert main(["backfill_rates", data_dir, "--output", str(tmp_path / "out")]) == 0
    assert (
        collect_tuples(spark.read.parquet(str(tmp_path / "out")), "date_taux")
        == [(today(),)] * 2
    )


def test_freshness_check_fails_when_all_sources_are_stale(make_data):
    data_dir = make_data(
        taux_change=[make_rate_fetch("2024-01-02", "NGN", 1)],
        transferts=[make_transfer("t1")],
    )
    assert main(["check_freshness", data_dir]) == 1
