"""Test rate regimes against brute-force search and the range forecast against holdout data."""

import math
import random
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate, combinations

import numpy as np
import pytest

from cauris.fx import jobs, risk
from cauris.operators.reports import create_literal_table
from tests.helpers import collect_dicts, collect_tuples
from tests.rows import day, make_rate_fetch

START_DATE = day("2024-01-01")


def segmentation_cost(log_rates: np.ndarray, breakpoints) -> float:
    return sum(
        segment.var() * len(segment) for segment in np.split(log_rates, breakpoints)
    )


def test_regimes_match_brute_force_optimum(spark, make_data):
    rng = random.Random(8)
    rates = [round(1_000 * math.exp(rng.gauss(n // 6, 0.6) / 10)) for n in range(22)]
    days = [START_DATE + timedelta(days=3 * n) for n in range(len(rates))]
    fetches = [
        make_rate_fetch(str(rate_date), "ngn", rate)
        for rate_date, rate in zip(days, rates)
    ]
    fetches += [
        make_rate_fetch("2024-01-02", "NGN", 0),
        make_rate_fetch("2024-01-03", "NGN", None),
    ]
    fetches += [
        make_rate_fetch(str(rate_date), currency, 13)
        for rate_date in days[:3]
        for currency in ("GHS", "USD")
    ]
    regimes = collect_tuples(jobs.rate_regimes(spark, make_data(taux_change=fetches)))

    assert regimes[:3] == [("GHS", n + 1, days[n], days[n], 1, 13.0) for n in range(3)]
    ends = list(accumulate(row[4] for row in regimes[3:]))
    assert regimes[3:] == [
        (
            "NGN",
            regime_no,
            days[start],
            days[end - 1],
            end - start,
            pytest.approx(np.mean(rates[start:end])),
        )
        for regime_no, start, end in zip(
            range(1, 6), [0, *ends], [*ends[:-1], len(rates)]
        )
    ]
    log_rates = np.log(rates)
    min_cost = min(
        segmentation_cost(log_rates, breakpoints)
        for breakpoints in combinations(range(1, len(rates)), 4)
    )
    assert segmentation_cost(log_rates, ends[:-1]) == pytest.approx(min_cost)


@pytest.mark.parametrize(
    "history_days, method", [(60, "normal"), (500, "normal"), (500, "historical")]
)
def test_forecast_interval_has_nominal_coverage_on_holdout(spark, history_days, method):
    rng = np.random.default_rng(9)
    log_returns = rng.normal(0, 0.01, (150, history_days + 30))
    random_walks = {
        f"C{n}": 900 * np.exp(returns.cumsum()) for n, returns in enumerate(log_returns)
    }
    history = [
        (START_DATE + timedelta(days=n), currency, Decimal(f"{rate:.6f}"))
        for currency, walk in random_walks.items()
        for n, rate in enumerate(walk[:history_days])
    ]
    rates_df = create_literal_table(
        spark, history, "date_taux date, devise_cible string, taux decimal(38,9)"
    )
    forecast = collect_dicts(
        risk.forecast_received_range(
            rates_df, currencies=list(random_walks), method=method
        )
    )
    assert len(forecast) == 30 * len(random_walks)

    def is_within_interval(row: dict) -> bool:
        rate = random_walks[row["devise_cible"]][
            (row["forecast_date"] - START_DATE).days
        ]
        return row["received_low"] <= 100_000 / 655.957 * rate <= row["received_high"]

    assert np.mean([is_within_interval(row) for row in forecast]) == pytest.approx(
        0.9, abs=0.05
    )


def test_forecast_starts_from_latest_positive_quote(spark, make_data):
    fetches = [make_rate_fetch(f"2024-01-0{n}", "NGN", "1311.914") for n in (1, 2, 5)]
    fetches += [
        make_rate_fetch("2024-01-08", *currency_rate)
        for currency_rate in (("NGN", 0), ("GHS", 13), ("XOF", 1))
    ]
    forecast_df = jobs.forecast_received_range(
        spark, make_data(taux_change=fetches), days=1
    )
    assert collect_tuples(
        forecast_df, "devise_cible", "forecast_date", "received_low", "received_high"
    ) == [
        ("GHS", day("2024-01-09"), None, None),
        ("NGN", day("2024-01-06"), pytest.approx(200_000), pytest.approx(200_000)),
    ]
