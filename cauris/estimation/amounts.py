"""Log-normal distribution fitting and goodness of fit for transfer amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauris.functions.stats import normal_cdf
from cauris.functions.transfers import AMOUNT
from cauris.operators import ordered
from cauris.operators.joins import lookup
from cauris.plans.staging import filter_paid_transfers

_CHANNEL_KEY = ["canal"]


def fit_amount_distribution(transfers: DataFrame) -> DataFrame:
    """Fit a log-normal distribution per channel and compute its exact Kolmogorov-Smirnov distance.

    Transfers are scanned once to count each distinct amount; all statistics use those counts.
    """
    counts = filter_paid_transfers(transfers).groupBy(*_CHANNEL_KEY, AMOUNT).count()
    amounts = ordered.split_evenly(counts, _CHANNEL_KEY, [AMOUNT])
    count = F.col("count")
    log_amount = F.log(F.col(AMOUNT).cast("double"))

    means = amounts.groupBy(*_CHANNEL_KEY).agg(
        F.sum(count).alias("transferts"),
        (F.sum(count * log_amount) / F.sum(count)).alias("mu"),
    )
    stddev = F.sqrt(F.sum(count * (log_amount - F.col("mu")) ** 2) / F.sum(count))
    fitted_params = (
        lookup(amounts, means, _CHANNEL_KEY)
        .groupBy(*means.columns)
        .agg(F.when(F.count("*") > 1, stddev).otherwise(0.0).alias("sigma"))
    )

    ecdf = F.col("reached") / F.col("transferts")
    ecdf_left_limit = (F.col("reached") - count) / F.col("transferts")
    distance = F.greatest(ecdf - F.col("expected"), F.col("expected") - ecdf_left_limit)
    return (
        ordered.running_sums(amounts, _CHANNEL_KEY, [AMOUNT], reached=count)
        .transform(lookup, fitted_params, _CHANNEL_KEY)
        .withColumn("z", F.try_divide(log_amount - F.col("mu"), F.col("sigma")))
        .withColumn("expected", normal_cdf("z"))
        .groupBy(*fitted_params.columns)
        .agg(F.max(distance).alias("ks_distance"))
    )
