"""Mean fee confidence intervals and fee schedule estimation for each channel."""

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauris.errors import ConvergenceError
from cauris.functions.stats import log_bin
from cauris.functions.transfers import AMOUNT, FEE, unrounded_fee_pct
from cauris.operators.joins import lookup
from cauris.operators.latest import keep_first
from cauris.operators.reports import union_all
from cauris.plans.staging import filter_paid_transfers, filter_successful_transfers
from cauris.session import register_pickle_by_value
from cauris.sources.scratch import materialize

register_pickle_by_value(__name__)

_TARIFF_KEY = ["canal", "type_corridor"]
_MIN_BIN_WIDTH_XOF = 0.005
_FIT_STATE_SCHEMA = """
    canal string, type_corridor string, transferts bigint, varied boolean,
    tried_fixed double, tried_slope double, error double, least_error double,
    fixed double, slope double, pivot double
"""


def fee_confidence_intervals(
    transfers: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Return the mean fee percentage and normal confidence interval by channel and corridor type."""
    mean = F.avg("fee_pct")
    standard_error = F.stddev_samp("fee_pct") / F.sqrt(F.count("*"))
    margin = standard_error * NormalDist().inv_cdf((1 + confidence) / 2)
    return (
        filter_successful_transfers(transfers)
        .where(F.col(AMOUNT) != 0)
        .withColumn("fee_pct", unrounded_fee_pct())
        .groupBy(*_TARIFF_KEY)
        .agg(
            F.count("*").alias("transferts"),
            mean.alias("mean_fee_pct"),
            (mean - margin).alias("lower_pct"),
            (mean + margin).alias("upper_pct"),
        )
    )


def fit_fee_schedule(
    transfers: DataFrame,
    min_rows: int = 30,
    tolerance: float = 0.005,
    max_passes: int = 12,
) -> DataFrame:
    """Fit each tariff's fixed fee and percentage by least absolute deviations (LAD) regression.

    LAD is robust to outlier fees. Each pass bins the transfers into grid cells by amount and by
    residual from the candidate line, keeping each cell's count and centroid. No cell straddles
    that line, so the cells give its exact error. For any other line they can only underestimate
    the error, so the best fit to the centroids provides both the next candidate and a lower bound
    on the optimal error. A tariff converges when its error is within `tolerance` of that bound,
    usually on the second pass. Raises `ConvergenceError` if any tariff has not converged after
    `max_passes`.
    """
    points = filter_paid_transfers(transfers).select(
        *_TARIFF_KEY,
        F.col(AMOUNT).cast("double").alias("x"),
        F.col(FEE).cast("double").alias("y"),
    )
    active_points = points.withColumns(
        dict.fromkeys(("fixed", "slope", "pivot"), F.lit(0.0))
    )
    fit_history = []
    for _ in range(max_passes):
        evaluated = (
            _bin_points(active_points)
            .groupBy(*_TARIFF_KEY)
            .applyInPandas(_evaluate_and_refit, _FIT_STATE_SCHEMA)
        )
        fits = materialize(
            evaluated.where(F.col("varied") & (F.col("transferts") >= min_rows))
        )
        fit_history.append(fits)
        above_tolerance = (
            F.col("error") > F.col("least_error") * (1 + tolerance) + _MIN_BIN_WIDTH_XOF
        )
        unconverged = fits.where(above_tolerance).select(
            *_TARIFF_KEY, "fixed", "slope", "pivot"
        )
        if unconverged.isEmpty():
            break
        active_points = lookup(points, unconverged, _TARIFF_KEY, "inner")
    else:
        raise ConvergenceError(
            f"some tariffs are not within tolerance after {max_passes} passes"
        )
    return keep_first(union_all(fit_history), _TARIFF_KEY, ["error"]).select(
        *_TARIFF_KEY,
        "transferts",
        F.col("tried_fixed").alias("fixed_fee_xof"),
        (F.col("tried_slope") * 100).alias("variable_pct"),
        F.col("error").alias("mean_abs_error"),
    )


def _bin_points(points: DataFrame) -> DataFrame:
    """Aggregate points into log-scale bins by amount and residual.

    Bins are narrowest near the candidate line and the median amount, where the fit is most
    sensitive.
    """
    residual = F.col("y") - F.col("fixed") - F.col("slope") * F.col("x")
    return points.groupBy(
        *_TARIFF_KEY,
        "fixed",
        "slope",
        log_bin(
            F.col("x") - F.col("pivot"), per_doubling=3, unit=_MIN_BIN_WIDTH_XOF
        ).alias("column"),
        log_bin(residual, per_doubling=6, unit=_MIN_BIN_WIDTH_XOF).alias("row"),
    ).agg(
        F.count("*").alias("weight"),
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.min("x").alias("least_x"),
        F.max("x").alias("greatest_x"),
    )


def _evaluate_and_refit(tariff: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values(["column", "row"])
    x, y, weights = (cells[name].to_numpy() for name in ("x", "y", "weight"))
    current_fit = cells["fixed"].iat[0], cells["slope"].iat[0]
    best_fit = _fit_lad_line(x, y, weights)
    errors = [
        np.average(np.abs(y - a - b * x), weights=weights)
        for a, b in (current_fit, best_fit)
    ]
    x_varies = cells["least_x"].min() < cells["greatest_x"].max()
    pivot = _weighted_median(x, weights)
    return pd.DataFrame(
        [(*tariff, weights.sum(), x_varies, *current_fit, *errors, *best_fit, pivot)]
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return values[
        order[np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
    ]


def _fit_lad_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the intercept and slope of the weighted LAD line, using golden-section search.

    The loss is convex in the slope, given the optimal intercept for each slope. The search runs
    over asinh(slope), so a single bracket covers every feasible slope.
    """

    def get_coefficients(asinh_slope: float) -> tuple[float, float]:
        return _weighted_median(y - np.sinh(asinh_slope) * x, weights), np.sinh(
            asinh_slope
        )

    def compute_loss(asinh_slope: float) -> float:
        intercept, slope = get_coefficients(asinh_slope)
        return np.sum(weights * np.abs(y - slope * x - intercept))

    if np.ptp(x) == 0:
        return get_coefficients(0.0)
    near_bound = -40.0
    far_bound = 40.0
    golden_fraction = (3 - 5**0.5) / 2
    best = near_bound + golden_fraction * (far_bound - near_bound)
    best_loss = compute_loss(best)
    for _ in range(80):
        probe = best + golden_fraction * (far_bound - best)
        if (probe_loss := compute_loss(probe)) < best_loss:
            near_bound = best
            best = probe
            best_loss = probe_loss
        else:
            near_bound, far_bound = probe, near_bound
    return get_coefficients(best)
