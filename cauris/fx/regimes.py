"""Exchange rate regime detection by optimal piecewise-constant segmentation."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauris.fx.series import filter_positive_rates
from cauris.session import register_pickle_by_value
from cauris.settings import FLOATING_PAYOUT_CURRENCIES

register_pickle_by_value(__name__)


def rate_regimes(
    rates: DataFrame,
    num_regimes: int = 5,
    currencies: Sequence[str] = FLOATING_PAYOUT_CURRENCIES,
) -> DataFrame:
    """Segment each currency's daily log rates into regimes that minimise squared error.

    Each currency is processed in a single task, whose input is bounded at one row per day.
    """

    def assign_regimes(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date_taux")
        return pdf.assign(
            regime_no=_find_optimal_segmentation(
                np.log(pdf["rate"].to_numpy()), num_regimes
            )
        )

    daily_rates = filter_positive_rates(rates, currencies).select(
        "devise_cible", "date_taux", F.col("taux").cast("double").alias("rate")
    )
    return (
        daily_rates.groupBy("devise_cible")
        .applyInPandas(
            assign_regimes, f"{daily_rates.schema.toDDL()}, regime_no bigint"
        )
        .groupBy("devise_cible", "regime_no")
        .agg(
            F.min("date_taux").alias("start_date"),
            F.max("date_taux").alias("end_date"),
            F.count("*").alias("quote_days"),
            F.avg("rate").alias("mean_rate"),
        )
    )


def _find_optimal_segmentation(log_rates: np.ndarray, num_regimes: int) -> np.ndarray:
    """Return each day's 1-based regime label, using dynamic programming (Fisher, 1958)."""
    num_days = len(log_rates)
    num_segments = min(num_regimes, len(log_rates))
    centred = log_rates - log_rates.mean()
    cum_sum, cum_sum_sq = (
        np.concatenate([[0.0], np.cumsum(centred**power)]) for power in (1, 2)
    )

    # cost[k, end] is the minimum squared error for k regimes over the first `end` days.
    cost = np.full((num_segments + 1, num_days + 1), np.inf)
    cost[0, 0] = 0.0
    last_start = np.zeros((num_segments + 1, num_days + 1), dtype=int)
    for end in range(1, num_days + 1):
        lengths = end - np.arange(end)
        segment_cost = (
            cum_sum_sq[end]
            - cum_sum_sq[:end]
            - (cum_sum[end] - cum_sum[:end]) ** 2 / lengths
        )
        total_costs = cost[:-1, :end] + segment_cost
        cost[1:, end], last_start[1:, end] = total_costs.min(
            axis=1
        ), total_costs.argmin(axis=1)

    labels = np.empty(num_days, dtype=np.int64)
    end = num_days
    for label in range(num_segments, 0, -1):
        start = last_start[label, end]
        labels[start:end] = label
        end = start
    return labels
