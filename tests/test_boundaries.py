"""Tests for tie-breaking and boundary conditions in reports, with hand-computed expected results."""

from decimal import Decimal

import pytest

from cauris.flows import jobs as flows
from cauris.fx import jobs as fx
from cauris.plans import jobs as plans
from cauris.quality import jobs as quality
from tests.helpers import collect_tuples
from tests.rows import day, make_rate_fetch, parse_utc_timestamp, make_transfer


def test_double_send_requires_different_id_within_two_minutes(spark, make_data):
    rows = [
        make_transfer("a", "2024-01-01", "23:59:00"),
        *[make_transfer("b", at="00:01:00")] * 2,
        make_transfer("c", at="00:03:01"),
        make_transfer("c", at="00:03:05"),
        make_transfer("d", at="00:03:05", status="FAILED"),
        make_transfer("other amount", at="00:03:06", amount=10_001),
        make_transfer("no time", at=None),
    ]
    double_sends_df = flows.suspected_double_sends(spark, make_data(transferts=rows))
    expected = [("b", "a", 120), ("d", "c", 0)]
    assert (
        collect_tuples(double_sends_df, "transfert_id", "previous_id", "gap_seconds")
        == expected
    )


def test_rolling_window_excludes_payout_exactly_24_hours_old(spark, make_data):
    rows = [
        make_transfer("a", "2024-01-01", None, amount=1, fee=0),
        make_transfer("b", "2024-01-01", "00:00:01", amount=10, fee=0),
        make_transfer("c", "2024-01-02", "00:00:00", amount=100, fee=0),
        make_transfer("d", "2024-01-02", "24:00:00", amount=0, fee=1_000),
    ]
    ledger_df = flows.running_destination_payout(spark, make_data(transferts=rows))
    assert collect_tuples(
        ledger_df, "transfert_id", "running_net_xof", "last_24h_net_xof"
    ) == [
        ("a", 1, 1),
        ("b", 11, 11),
        ("c", -889, -890),
        ("d", -889, -890),
    ]


def test_resolution_requires_outcome_at_or_after_pending_status(spark, make_data):
    def make_status_update(transfer_id: str, status: str, load_time: str) -> tuple:
        return make_transfer(
            transfer_id, status=status, loaded=f"2024-01-02 {load_time}"
        )

    rows = [
        make_status_update(transfer_id, "PENDING", "12:00:00")
        for transfer_id in ("tied", "earlier", "slow")
    ]
    rows += [
        make_status_update("tied", "FAILED", "12:00:00"),
        make_status_update("tied", "SUCCESS", "12:00:00"),
    ]
    rows += [
        make_status_update("earlier", "SUCCESS", "11:59:59"),
        make_status_update("earlier", "success", "13:00:00"),
    ]
    rows += [
        make_status_update("slow", "FAILED", "12:00:01.999999"),
        make_status_update("slow", "SUCCESS", "12:00:02"),
    ]
    resolved_df = flows.pending_resolution(spark, make_data(transferts=rows))
    assert collect_tuples(resolved_df, "transfert_id", "outcome", "wait_seconds") == [
        ("earlier", "OPEN", None),
        ("slow", "FAILED", 1),
        ("tied", "SUCCESS", 0),
    ]


@pytest.mark.parametrize(
    "on, failures, spike",
    [("2024-01-29", 3, False), ("2024-01-29", 4, True), ("2024-01-30", 4, False)],
)
def test_failure_spike_must_exceed_three_times_28_day_baseline(
    spark, make_data, on, failures, spike
):
    def make_attempts(transfer_date: str, num_failed: int) -> list[tuple]:
        return [
            make_transfer(
                "t", transfer_date, status="FAILED" if n < num_failed else "SUCCESS"
            )
            for n in range(10)
        ]

    data_dir = make_data(
        transferts=make_attempts("2024-01-01", 1) + make_attempts(on, failures)
    )
    daily_flags = collect_tuples(
        flows.channel_failure_spikes(spark, data_dir), "date_transfert", "spike"
    )
    assert daily_flags == [(day("2024-01-01"), False), (day(on), spike)]


def test_fee_equal_to_iqr_threshold_is_not_an_outlier(spark, make_data):
    fees = [100, 100, 200, 200, 200, 200, 500, 501]
    data_dir = make_data(transferts=[make_transfer(str(fee), fee=fee) for fee in fees])
    outliers_df = flows.fee_outliers(spark, data_dir)
    assert collect_tuples(outliers_df, "taux_frais_pct", "q1", "q3") == [
        (Decimal("5.01"), 1, 2)
    ]


def test_tied_amounts_can_fall_in_different_percentile_bands(spark, make_data):
    data_dir = make_data(
        transferts=[make_transfer("t", amount=amount) for amount in (10, 10, 80, 0)]
    )
    bands_df = flows.volume_concentration(spark, data_dir).select(
        "band", "volume_xof", "cumulative_share"
    )
    assert collect_tuples(bands_df) == [(34, 10, 0.1), (67, 10, 0.2), (100, 80, 1.0)]


def test_at_risk_share_is_null_when_no_volume_is_at_risk(spark, make_data):
    data_dir = make_data(
        transferts=[
            make_transfer("a", currency="xof"),
            make_transfer("b", status="FAILED"),
        ]
    )
    kpis_df = plans.global_kpis(spark, data_dir)
    assert collect_tuples(kpis_df, "taux_succes_pct", "part_volume_a_risque_pct") == [
        (50.0, None)
    ]


def test_rate_known_at_send_ignores_future_fetches_and_older_rate_dates(
    spark, make_data
):
    fetches = [
        make_rate_fetch("2024-01-01", "NGN", 1, "2024-01-02 10:00:00"),
        make_rate_fetch("2024-01-02", "NGN", 2, "2024-01-02 10:00:00.000001"),
        make_rate_fetch("2024-01-01", "NGN", 3, "2024-01-02 11:00:00"),
    ]
    expected = {"09:59:59": None, "10:00:00": 1, "10:00:01": 2, "12:00:00": 2}
    data_dir = make_data(
        taux_change=fetches,
        transferts=[make_transfer(sent_at, at=sent_at) for sent_at in expected],
    )
    rated_df = fx.transfers_rate_known_at_send(spark, data_dir)
    assert dict(collect_tuples(rated_df, "transfert_id", "taux")) == expected


def test_reverting_to_earlier_rate_creates_new_version(spark, make_data):
    hourly_rates = [
        ("07", 10),
        ("08", 10),
        ("09", 9),
        ("09", 11),
        ("10", None),
        ("11", 10),
    ]
    fetches = [
        make_rate_fetch("2024-01-02", "NGN", rate, f"2024-01-02 {hour}:00")
        for hour, rate in hourly_rates
    ]
    history_df = fx.rate_revision_history(spark, make_data(taux_change=fetches))
    assert collect_tuples(history_df, "version_no", "taux", "valid_to", "fetches") == [
        (1, 10, parse_utc_timestamp("2024-01-02 09:00"), 2),
        (2, 11, parse_utc_timestamp("2024-01-02 11:00"), 1),
        (3, 10, None, 1),
    ]


def test_drawdowns_break_ties_by_earliest_date(spark, make_data):
    rates = ["1.1", "1.1", "1.21", "1.0", "1.1"]
    fetches = [
        make_rate_fetch(f"2024-01-0{n}", "USD", rate)
        for n, rate in enumerate(rates, start=1)
    ]
    drawdowns_df = fx.rate_drawdowns(spark, make_data(taux_change=fetches))
    assert collect_tuples(drawdowns_df, "direction", "start_date", "end_date") == [
        ("fall", day("2024-01-03"), day("2024-01-04")),
        ("rise", day("2024-01-01"), day("2024-01-03")),
    ]


def test_rate_gaps_are_reported_only_between_two_quotes(spark, make_data):
    rates_by_day = {"02": 1, "03": 0, "04": None, "06": 1}
    data_dir = make_data(
        taux_change=[
            make_rate_fetch(f"2024-01-{day_no}", "NGN", rate)
            for day_no, rate in rates_by_day.items()
        ],
        transferts=[make_transfer("t", f"2024-01-0{n}") for n in range(1, 9)],
    )
    expected = "NGN", day("2024-01-04"), day("2024-01-05"), 2, 2, 20_000
    assert collect_tuples(quality.rate_gaps(spark, data_dir)) == [expected]
