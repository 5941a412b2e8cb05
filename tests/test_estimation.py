"""Test sketches, samples and fits against brute force, and forecasts and scores on holdout data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cauris.errors import ConvergenceError
from cauris.estimation import demand, fees, jobs
from cauris.estimation.segments import segment_transfers
from cauris.plans.staging import read_transfers
from cauris.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples
from tests.odd_tables import make_edge_case_tables
from tests.rows import (
    day,
    make_remittance,
    write_input_file,
    make_transfer,
    write_tables,
)

AMOUNT = "montant_source_xof"
FEE = "frais_transaction_xof"


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd", "empty"])
def data(request, sample_data, tmp_path_factory) -> str:
    if request.param.startswith("sf"):
        return str(sample_data / request.param)
    tables = make_edge_case_tables() if request.param == "odd" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


def read(data: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data}/{name}.parquet").to_pandas()


def read_transfers_with_id(data: str) -> pd.DataFrame:
    return read(data, "transferts").dropna(subset="transfert_id")


def successes(data: str) -> pd.DataFrame:
    return read_transfers_with_id(data).query("statut == 'SUCCESS'")


def paid(data: str) -> pd.DataFrame:
    return successes(data).astype({AMOUNT: float, FEE: float}).query(f"{AMOUNT} > 0")


def get_remittance_weights(data: str) -> pd.Series:
    latest = read(data, "wb_remittances").sort_values("annee").groupby("pays").last()
    return latest["remises_recues_usd"].loc[lambda volume: volume > 0]


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data):
    corridors = (
        successes(data).groupby(["pays_source", "pays_cible"])[AMOUNT].agg(sorted)
    )
    estimates = collect_tuples(jobs.approx_amount_quantiles(spark, data))
    assert len(estimates) == len(corridors)
    for source, destination, count, *quantiles in estimates:
        amounts = corridors[source, destination]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * count <= max_rank + tolerance
            )


def test_distinct_ids_are_estimated_from_stored_sketches(spark, data, warehouse_dir):
    transfers = read_transfers_with_id(data)
    labels = (transfers["charge_le"].dt.strftime(fmt) for fmt in ("%Y-%m", "%Y", "all"))
    periods = pd.concat(transfers.assign(period=label) for label in labels)
    exact_counts = periods.groupby("period")["transfert_id"].agg(["size", "nunique"])
    estimates = collect_tuples(
        jobs.approx_distinct_transfers(spark, data, warehouse_dir)
    )
    assert [row[:2] for row in estimates] == list(exact_counts["size"].items())
    for period, _, estimate in estimates:
        assert estimate == pytest.approx(
            exact_counts["nunique"][period], rel=0.03, abs=3
        )
    sketches_df = (
        Warehouse(spark, warehouse_dir).table("marts.monthly_id_sketches").read()
    )
    assert sketches_df.count() == sum("-" in period for period in exact_counts.index)


def assert_valid_frequent_amounts(spark, data):
    estimates = {
        row[:2]: row[2:] for row in collect_tuples(jobs.frequent_amounts(spark, data))
    }
    transfers = successes(data)
    counts = Counter(zip(transfers["canal"], transfers[AMOUNT]))
    totals = Counter(transfers["canal"])
    assert all(
        key in estimates
        for key, count in counts.items()
        if count > 0.01 * totals[key[0]]
    )
    for (channel, amount), (estimate, total) in estimates.items():
        assert total == totals[channel] and counts[channel, amount] >= 0.005 * total
        assert abs(estimate - counts[channel, amount]) <= 0.005 * total


def test_frequent_amounts(spark, data):
    assert_valid_frequent_amounts(spark, data)


def test_frequent_amounts_when_cardinality_exceeds_sketch_capacity(spark, make_data):
    amounts = [*range(10_000, 69_000), *[5] * 610, *[6] * 290]
    random.Random(6).shuffle(amounts)
    rows = [make_transfer("t", amount=amount) for amount in amounts]
    assert_valid_frequent_amounts(spark, make_data(transferts=rows))


def test_audit_sample_draws_distinct_ids_from_each_stratum(spark, data):
    strata = (
        read_transfers_with_id(data)
        .groupby(["pays_cible", "canal"])["transfert_id"]
        .agg(set)
    )
    sample = collect_tuples(jobs.audit_sample(spark, data))
    assert len(set(sample)) == len(sample)
    assert Counter(row[:2] for row in sample) == {
        k: min(50, len(v)) for k, v in strata.items()
    }
    for destination, channel, transfer_id, size, weight in sample:
        stratum_ids = strata[destination, channel]
        assert transfer_id in stratum_ids and (size, weight) == (
            len(stratum_ids),
            size / min(50, size),
        )


def test_sampling_and_assignment_ignore_row_order_and_duplicates(spark, tmp_path):
    rows = [make_transfer(f"t{n:03d}") for n in range(400)]
    weights = [make_remittance("Mali", 2020, 1.0), make_remittance("Togo", 2020, 3.0)]
    base_dir = write_tables(tmp_path / "plain", transferts=rows, wb_remittances=weights)
    reordered_dir = write_tables(
        tmp_path / "mixed",
        transferts=rows[::-1] + rows[:5] * 100,
        wb_remittances=weights[::-1],
    )
    for job in (jobs.audit_sample, jobs.assign_by_weight):
        expected = collect_tuples(job(spark, base_dir))
        assert (
            collect_tuples(job(spark, reordered_dir))
            == expected
            != collect_tuples(job(spark, base_dir, seed=7))
        )
    sampled = [
        int(transfer_id[1:])
        for (transfer_id,) in collect_tuples(
            jobs.audit_sample(spark, base_dir), "transfert_id"
        )
    ]
    assert 150 < np.mean(sampled) < 250
    write_input_file(
        reordered_dir, "transferts", [make_transfer(f"other{n}") for n in range(50)]
    )
    assert set(expected) < set(
        collect_tuples(jobs.assign_by_weight(spark, reordered_dir))
    )


def test_ids_are_assigned_in_proportion_to_weights(spark, data):
    ids = set(read_transfers_with_id(data)["transfert_id"])
    weights = get_remittance_weights(data)
    assigned = collect_tuples(jobs.assign_by_weight(spark, data))
    assert [transfer_id for transfer_id, _ in assigned] == sorted(ids)
    counts = Counter(country for _, country in assigned)
    assert set(counts) <= set(weights.index)
    for country, share in (weights / weights.sum()).items():
        stddev = math.sqrt(len(ids) * share * (1 - share))
        assert abs(counts[country] - len(ids) * share) <= 5 * stddev + 1


def test_assignment_is_empty_without_positive_weights(spark, make_data):
    weights = [
        make_remittance("Mali", 2019, 5.0),
        make_remittance("Mali", 2020, 0.0),
        make_remittance("Togo", 2020, -1.0),
    ]
    data = make_data(transferts=[make_transfer("t1")], wb_remittances=weights)
    assert jobs.assign_by_weight(spark, data).isEmpty()


def test_raking_matches_reference_iterative_proportional_fitting(spark, data):
    weights = get_remittance_weights(data)
    transfers = paid(data)
    is_known_source = transfers["pays_source"].isin(read(data, "ref_pays")["pays"])
    transfers = transfers[is_known_source & transfers["pays_cible"].isin(weights.index)]
    observed = transfers.groupby(["pays_source", "pays_cible"])[AMOUNT].sum()
    matrix = observed.unstack()
    row_totals = matrix.sum(axis=1)
    shares = weights[matrix.columns] / weights[matrix.columns].sum()
    for _ in range(1_000):
        matrix = matrix.mul(row_totals / matrix.sum(axis=1), axis=0)
        matrix *= shares * row_totals.sum() / matrix.sum()
        if (abs(matrix.sum(axis=1) / row_totals - 1) <= 1e-10).all():
            break
    expected = [
        (*cell, matrix.at[cell], matrix.at[cell] / volume)
        for cell, volume in observed.items()
    ]
    assert_same_rows(
        collect_tuples(jobs.rake_corridor_volumes(spark, data).drop("volume_xof")),
        expected,
    )


@pytest.mark.parametrize("large", [False, True])
def test_log_normal_fit_matches_numpy_reference(spark, data, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    expected = []
    for channel, amounts in paid(data).groupby("canal")[AMOUNT]:
        logs, count = np.log(np.sort(amounts)), len(amounts)
        if amounts.nunique() == 1:
            expected.append((channel, count, logs[0], 0.0, None))
            continue
        distribution = NormalDist(logs.mean(), logs.std())
        cdf_diffs = np.arange(1, count + 1) / count - [
            distribution.cdf(value) for value in logs
        ]
        ks_distance = max(cdf_diffs.max(), (1 / count - cdf_diffs).max())
        expected.append((channel, count, logs.mean(), logs.std(), ks_distance))
    assert_same_rows(
        collect_tuples(jobs.fit_amount_distribution(spark, data)), expected
    )


def test_constant_amounts_have_zero_stddev_and_null_ks_distance(spark, make_data):
    data = make_data(transferts=[make_transfer(f"t{n}", amount=7) for n in range(49)])
    fitted = collect_tuples(jobs.fit_amount_distribution(spark, data))
    assert fitted == [("mobile_money", 49, pytest.approx(math.log(7)), 0.0, None)]


def min_absolute_error(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum mean absolute error of a linear fit.

    At least one optimal line passes through two of the points, so checking every pair is enough.
    """
    errors = (
        np.abs(y - y1 - (y2 - y1) / (x2 - x1) * (x - x1)).mean()
        for (x1, y1), (x2, y2) in combinations(set(zip(x, y)), 2)
        if x1 != x2
    )
    return min(errors)


def test_fee_schedule_fit_is_within_one_percent_of_min_absolute_error(spark, make_data):
    rng = random.Random(7)
    amounts = [round(rng.lognormvariate(10, 2)) + 1 for _ in range(150)]
    fee_cases = {
        "exact": [(x, f"{250 + x * 0.015:.3f}") for x in amounts],
        "waived": [(x, rng.choice([0, x, *[500 + x // 50] * 8])) for x in amounts],
        "noisy": [(x, round(x * rng.uniform(0.01, 0.045))) for x in amounts],
        "falling": [(x, round(900 - x / 1e4 + rng.gauss(0, 5))) for x in amounts],
        "two_tariffs": [(x, rng.choice([x // 100, 2_000 + x // 20])) for x in amounts],
        "narrow": [
            (10**8 + n % 40, 1_000 * (n % 40) + rng.randint(0, 99)) for n in range(120)
        ],
        "one_giant": [(1_000 + n, 20 + n % 3) for n in range(99)] + [(900_000_000, 5)],
        "two_amounts": [(5_000 + n % 2, rng.randint(0, 9)) for n in range(30)],
    }
    skipped_cases = {
        "few": fee_cases["noisy"][:29],
        "one_amount": [(5_000, n) for n in range(40)],
    }
    rows = [
        make_transfer("t", channel=channel, amount=amount, fee=fee)
        for channel, points in (fee_cases | skipped_cases).items()
        for amount, fee in [*points, (0, 77), (-5, 77)]
    ]
    fitted = collect_tuples(jobs.fit_fee_schedule(spark, make_data(transferts=rows)))
    assert [channel for channel, *_ in fitted] == sorted(fee_cases)
    for channel, _, count, fixed_fee, fee_pct, error in fitted:
        x, y = np.array(fee_cases[channel], dtype=float).T
        assert count == len(x)
        assert error == pytest.approx(
            np.abs(y - fixed_fee - x * fee_pct / 100).mean(), 1e-6, 1e-6
        )
        assert error <= 1.01 * min_absolute_error(x, y) + 0.01, channel


def roc_auc(scores: pd.Series, failed: pd.Series) -> float:
    return (scores.rank()[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()


def log_loss(probabilities, failed: pd.Series) -> float:
    return -np.log(np.where(failed, probabilities, 1 - probabilities)).mean()


def test_failure_model_beats_base_rates_on_holdout(spark, sample_data):
    data = str(sample_data / "sf0.01")
    transfers = read_transfers_with_id(data).query("statut in ('SUCCESS', 'FAILED')")
    transfers = transfers.assign(failed=transfers["statut"] == "FAILED")
    is_train = transfers["date_transfert"] < day("2026-01-01")
    train = transfers[is_train]
    holdout = transfers[~is_train]
    channel_baseline = (
        holdout["canal"].map(train.groupby("canal")["failed"].mean()).fillna(0)
    )

    scored = jobs.predict_transfer_failure(spark, data).toPandas()
    scores_and_labels = scored["failure_probability"], scored["failed"]
    assert roc_auc(*scores_and_labels) > max(
        0.6, roc_auc(channel_baseline, holdout["failed"])
    )
    assert log_loss(*scores_and_labels) < log_loss(
        train["failed"].mean(), holdout["failed"]
    )


def test_every_settled_holdout_transfer_gets_a_probability(spark, data):
    transfers = read_transfers_with_id(data).query("statut in ('SUCCESS', 'FAILED')")
    holdout = transfers[transfers["date_transfert"] >= day("2026-01-01")]
    scored = collect_tuples(jobs.predict_transfer_failure(spark, data))
    expected = zip(
        holdout["transfert_id"],
        holdout["date_transfert"],
        holdout["statut"] == "FAILED",
    )
    assert [row[:3] for row in scored] == sorted(expected)
    assert all(0 < row[3] < 1 for row in scored)


def test_scores_and_forecasts_do_not_leak_future_data(spark, make_data):
    data = make_data(**make_edge_case_tables())
    scores = collect_tuples(jobs.predict_transfer_failure(spark, data))
    forecasts = collect_tuples(
        jobs.forecast_destination_demand(spark, data).drop("actual")
    )
    future_rows = [
        make_transfer("later", "2026-11-01", status=status)
        for status in ("SUCCESS", "FAILED")
    ]
    write_input_file(data, "transferts", future_rows * 500)
    rescored_df = jobs.predict_transfer_failure(spark, data).where(
        "transfert_id != 'later'"
    )
    assert_same_rows(collect_tuples(rescored_df), scores)
    reforecast_df = jobs.forecast_destination_demand(spark, data).drop("actual")
    assert_same_rows(collect_tuples(reforecast_df), forecasts)


def test_demand_forecast_covers_every_day_and_beats_seasonal_naive_baseline(
    spark, data
):
    transfers = successes(data)
    counts = Counter(zip(transfers["pays_cible"], transfers["date_transfert"]))
    forecast = collect_tuples(jobs.forecast_destination_demand(spark, data))
    start, week = day("2026-11-01"), timedelta(days=7)
    assert [row[:4] for row in forecast] == [
        (
            country,
            date,
            counts[country, date],
            counts[country, start - week + (date - start) % week],
        )
        for country in sorted(read(data, "ref_pays")["pays"])
        for date in (start + timedelta(days=n) for n in range(61))
    ]
    actual, baseline, predicted = np.array([row[2:] for row in forecast]).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if actual.sum() >= 1_000:
        assert np.abs(predicted - actual).sum() <= 0.9 * np.abs(baseline - actual).sum()


def test_forecast_stays_bounded_with_short_history(spark, make_data):
    daily_counts = {"2026-10-29": 300, "2026-10-30": 900, "2026-10-31": 2_700}
    rows = [
        make_transfer("t", date)
        for date, count in daily_counts.items()
        for _ in range(count)
    ]
    forecast_df = jobs.forecast_destination_demand(spark, make_data(transferts=rows))
    assert max(collect_tuples(forecast_df, "forecast")) < (2 * 2_700,)


def test_outlier_days_are_included_in_training_without_distorting_forecast(
    spark, make_data, monkeypatch
):
    steady = [
        make_transfer("t", str(day("2026-10-31") - timedelta(days=n)))
        for n in range(120)
    ] * 20
    outliers = [
        make_transfer("t", "2019-05-05"),
        *[make_transfer("t", "2026-09-09")] * 2_000,
    ]
    original_fit = demand.Pipeline.fit
    training_counts = []

    def spy_fit(pipeline, train_df):
        training_counts.extend(
            collect_tuples(train_df.where("pays_cible = 'Nigeria'"), "actual")
        )
        return original_fit(pipeline, train_df)

    monkeypatch.setattr(demand.Pipeline, "fit", spy_fit)
    forecast_df = jobs.forecast_destination_demand(
        spark, make_data(transferts=steady + outliers)
    )
    assert (len(training_counts), np.sum(training_counts)) == (
        121,
        len(steady + outliers),
    )
    predicted = collect_tuples(forecast_df.where("pays_cible = 'Nigeria'"), "forecast")
    assert np.ravel(predicted) == pytest.approx(20, rel=0.05)


def test_fit_raises_when_not_converged_within_max_passes(spark, sample_data):
    transfers_df = read_transfers(spark, str(sample_data / "sf0.001"))
    with pytest.raises(ConvergenceError):
        fees.fit_fee_schedule(
            transfers_df.withColumn("type_corridor", F.lit("any")), max_passes=1
        )
    with pytest.raises(ConvergenceError):
        segment_transfers(transfers_df, max_passes=0)


def assert_valid_segments(spark, data, expected_segments):
    eligible = paid(data).query(f"{FEE} >= 0")
    segmented = (
        jobs.segment_transfers(spark, data)
        .toPandas()
        .astype({AMOUNT: float, FEE: float})
    )
    columns = ["transfert_id", AMOUNT, FEE]
    assert sorted(segmented[columns].values.tolist()) == sorted(
        eligible[columns].values.tolist()
    )
    assert sorted(segmented["segment"].unique()) == list(
        range(1, expected_segments + 1)
    )
    if expected_segments < 2:
        return
    assert (segmented.groupby([AMOUNT, FEE])["segment"].nunique() == 1).all()
    fee_pct = 100 * segmented[FEE] / segmented[AMOUNT]
    points = pd.DataFrame({"x": np.log(segmented[AMOUNT]), "y": np.log1p(fee_pct)})
    points = ((points - points.mean()) / points.std(ddof=0)).loc[
        :, points.nunique() > 1
    ]
    centroids = points.groupby(segmented["segment"]).mean()
    assert centroids["x"].is_monotonic_increasing
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(segmented)), segmented["segment"] - 1]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert assigned_distances.sum() <= 0.4 * (points**2).sum().sum()


def test_segments_are_compact_and_ordered_by_amount(spark, data):
    assert_valid_segments(spark, data, 5 if len(paid(data)) else 0)


@pytest.mark.parametrize(
    "amounts, segments",
    [
        ([500] * 3, 1),
        ([500, 900, 900], 2),
        ([10, 10**6, 10**6 + 1, 10**6 + 2, 10**6 + 4], 5),
    ],
)
def test_few_or_nearly_equal_points_produce_no_empty_segments(
    spark, make_data, amounts, segments
):
    rows = [make_transfer("t", amount=amount, fee=0) for amount in amounts]
    assert_valid_segments(spark, make_data(transferts=rows), segments)


def test_every_transfer_is_ranked_by_anomaly_score(spark, data):
    ranked = jobs.score_unusual_transfers(spark, data).toPandas()
    assert sorted(ranked["transfert_id"]) == sorted(
        read_transfers_with_id(data)["transfert_id"]
    )
    assert (
        ranked["unusual_rank"] == ranked["score"].rank(method="min", ascending=False)
    ).all()


def test_injected_anomalies_rank_first_with_correct_reason(spark, make_data):
    anomalies = {
        "corridor": make_transfer("corridor", source="Togo"),
        "channel": make_transfer("channel", channel="carte"),
        "hour": make_transfer("hour", at="03:00:00"),
        "amount": make_transfer("amount", amount=50_000_000, fee=1_000_000),
        "fee": make_transfer("fee", fee=9_000),
    }
    normal_rows = [
        make_transfer(f"t{n}", at=f"{9 + n % 4:02d}:00:00") for n in range(512)
    ]
    data = make_data(transferts=[*normal_rows, *anomalies.values()])
    ranked = collect_dicts(jobs.score_unusual_transfers(spark, data))
    top = {
        row["transfert_id"]: row
        for row in ranked
        if row["unusual_rank"] <= len(anomalies)
    }
    assert {name: row["main_reason"] for name, row in top.items()} == {
        n: n for n in anomalies
    }
    assert top["fee"]["score"] == pytest.approx(math.log2(514), abs=0.01)
