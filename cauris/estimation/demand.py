"""Daily payout demand forecasting by destination country."""

from collections.abc import Iterable
from datetime import date, timedelta

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.errors import ConvergenceError
from cauris.functions.clock import is_in_dates
from cauris.operators.joins import lookup
from cauris.plans.staging import filter_successful_transfers
from cauris.sources.scratch import materialize

_DATE_COLUMN = "date_transfert"
_COUNTRY_DATE_KEY = ["pays_cible", _DATE_COLUMN]
_MAX_ITERATIONS = 100


def forecast_destination_demand(
    transfers: DataFrame,
    countries: DataFrame,
    start: date,
    end: date,
    one_off_multiple: float = 4,
    stray_share: float = 0.1,
) -> DataFrame:
    """Forecast daily successful transfers per country from `start` to `end`, using earlier data.

    The model is a Poisson regression with a per-country intercept and shared trend, weekday,
    day-of-month and month effects. The output also includes the actual count and a seasonal naive
    baseline: the count on the same weekday of the last week before `start`.

    All observed days before `start` are used for training. Two indicator features keep outliers
    from biasing the forecast: one for spikes above `one_off_multiple` times the 90th percentile,
    such as promotions, and one for pre-launch days, when the daily rate was below `stray_share` of
    the post-launch rate. Missing days are zero-filled only from the launch date onward. Counts on
    a spike day are normalised by its total, so it carries the weight of one day whatever its size.
    """
    if start > end:
        raise ValueError(
            f"the forecast cannot start on {start}, after its end on {end}"
        )
    destinations = countries.select(F.col("pays").alias("pays_cible"))
    counts = materialize(
        filter_successful_transfers(transfers)
        .groupBy(*_COUNTRY_DATE_KEY)
        .agg(F.count("*").alias("actual"))
        .transform(lookup, destinations, ["pays_cible"], "left_semi")
    )

    def densify_counts(days: Column) -> DataFrame:
        grid = destinations.withColumn(_DATE_COLUMN, F.explode(days))
        return lookup(grid, counts, _COUNTRY_DATE_KEY).fillna(0, ["actual"])

    horizon = densify_counts(F.sequence(F.lit(start), F.lit(end)))
    totals_df = (
        counts.filter(F.col(_DATE_COLUMN) < start)
        .groupBy(_DATE_COLUMN)
        .agg(F.sum("actual"))
    )
    if totals := dict(sorted(totals_df.collect())):
        p90 = float(np.percentile(list(totals.values()), 90))
        spike_threshold = p90 * one_off_multiple
        spikes = {
            day: total / p90 for day, total in totals.items() if total > spike_threshold
        }
        launch_date = _detect_launch_date(totals, start, spike_threshold, stray_share)
        prelaunch_days = F.lit([day for day in totals if day < launch_date]).cast(
            "array<date>"
        )
        days = F.concat(
            prelaunch_days,
            F.sequence(F.lit(launch_date), F.lit(start - timedelta(days=1))),
        )
        scale_factors = (
            F.when(F.col(_DATE_COLUMN) == day, scale) for day, scale in spikes.items()
        )
        demand = F.col("actual") / F.coalesce(*scale_factors, F.lit(1.0))
        calendar = _build_calendar_features(launch_date, spikes)
        train_df = materialize(
            densify_counts(days).withColumns({"demand": demand, "calendar": calendar})
        )
        horizon = _fit_poisson_model(train_df).transform(
            horizon.withColumn("calendar", calendar)
        )
    else:
        horizon = horizon.withColumn("forecast", F.lit(0.0))

    baseline_date = F.date_add(
        F.lit(start), F.datediff(_DATE_COLUMN, F.lit(start)) % 7 - 7
    )
    baseline_df = counts.withColumnsRenamed(
        {_DATE_COLUMN: "compared_day", "actual": "baseline"}
    )
    return (
        horizon.withColumn("compared_day", baseline_date)
        .transform(lookup, baseline_df, ["pays_cible", "compared_day"])
        .select(
            *_COUNTRY_DATE_KEY,
            "actual",
            F.zeroifnull("baseline").alias("baseline"),
            "forecast",
        )
    )


def _detect_launch_date(
    totals: dict[date, int], end: date, cap: float, max_rate_ratio: float
) -> date:
    """Return the most likely change point from a low to a full rate, or the first day if none."""
    days = list(totals)
    counts = np.minimum(list(totals.values()), cap)
    elapsed = np.array([(day - days[0]).days for day in days[1:]])
    count_before = np.cumsum(counts)[:-1]
    count_after = counts.sum() - count_before
    rate_before = count_before / elapsed
    rate_after = count_after / ((end - days[0]).days - elapsed)
    log_likelihood = count_before * np.log(rate_before) + count_after * np.log(
        rate_after
    )
    candidates = np.flatnonzero(rate_before < rate_after * max_rate_ratio)
    return (
        days[1 + candidates[log_likelihood[candidates].argmax()]]
        if len(candidates)
        else days[0]
    )


def _build_calendar_features(launch_date: date, spike_dates: Iterable[date]) -> Column:
    """Build the feature vector of trend, seasonality and outlier indicators.

    Pre-launch dates are unreliable, so they are clamped to `launch_date` and distinguished only by
    their indicator.
    """
    day = F.greatest(_DATE_COLUMN, F.lit(launch_date))
    seasonalities = ((F.dayofweek(day), 7), (F.dayofmonth(day), 31), (F.month(day), 12))
    flags = [
        date_part == n
        for date_part, period in seasonalities
        for n in range(1, period + 1)
    ]
    flags += [
        F.col(_DATE_COLUMN) < launch_date,
        is_in_dates(_DATE_COLUMN, list(spike_dates)),
    ]
    years_since_launch = F.datediff(day, F.lit(launch_date)) / 365.25
    return array_to_vector(
        F.array(years_since_launch, *(flag.cast("double") for flag in flags))
    )


def _fit_poisson_model(train_df: DataFrame) -> PipelineModel:
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="demand",
        predictionCol="forecast",
        regParam=1e-3,
        tol=1e-3,
    )
    model = Pipeline(
        stages=[
            StringIndexer(inputCol="pays_cible", outputCol="country_no"),
            OneHotEncoder(inputCol="country_no", outputCol="country", dropLast=False),
            VectorAssembler(inputCols=["country", "calendar"], outputCol="features"),
            regression.setMaxIter(_MAX_ITERATIONS),
        ]
    ).fit(train_df)
    if model.stages[-1].summary.numIterations >= _MAX_ITERATIONS:
        raise ConvergenceError(
            f"the demand model did not settle in {_MAX_ITERATIONS} steps"
        )
    return model
