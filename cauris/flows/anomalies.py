"""Anomaly detection rules for fee outliers, double sends and channel failure spikes."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauris.functions import clock, money
from cauris.functions.columns import floor_div
from cauris.functions.transfers import AMOUNT, CORRIDOR, failed, fee_pct
from cauris.operators import ordered
from cauris.operators.joins import lookup
from cauris.operators.quantiles import exact_quantiles
from cauris.plans.staging import filter_paid_transfers, filter_settled_transfers

_WINDOWS_PER_BUCKET = 30


def fee_outliers(transfers: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return successful transfers whose fee percentage exceeds the upper Tukey fence.

    The fence is Q3 + `iqr_multiplier` * IQR, using exact quartiles per channel and destination.
    """
    group_keys = ["canal", "pays_cible"]
    fees = filter_paid_transfers(transfers).select(
        "transfert_id", *group_keys, AMOUNT, fee_pct().alias("taux_frais_pct")
    )
    quartiles = exact_quantiles(
        fees, group_keys, "taux_frais_pct", q1=Fraction(1, 4), q3=Fraction(3, 4)
    )
    upper_fence = money.total(
        "q3", money.multiply(money.difference("q3", "q1"), iqr_multiplier)
    )
    is_outlier = F.col("taux_frais_pct") > F.col("fence")
    return lookup(
        fees,
        quartiles.withColumn("fence", upper_fence),
        group_keys,
        "inner",
        is_outlier,
    ).drop("fence")


def suspected_double_sends(
    transfers: DataFrame, within_seconds: int = 120
) -> DataFrame:
    """Return transfers sent within `within_seconds` after a matching one with a different ID.

    Transfers match on corridor, channel and amount, and are compared within time buckets. Rows
    near the end of a bucket are replicated into the next. Deduplication is unnecessary: each
    duplicate follows a row with the same ID, so only the first occurrence can match.
    """
    match_keys = [*CORRIDOR, "canal", AMOUNT]
    bucket_seconds = max(within_seconds, 1) * _WINDOWS_PER_BUCKET
    primary_bucket = floor_div("second", bucket_seconds)
    buckets = F.sequence(
        primary_bucket, floor_div(F.col("second") + within_seconds, bucket_seconds)
    )
    sent_second = clock.epoch_second(
        "date_transfert", clock.parse_second_of_day("heure_transfert")
    )
    # Transfers without a valid time have no buckets, so explode drops them.
    bucketed = transfers.select(
        "transfert_id", *match_keys, sent_second.alias("second")
    ).withColumn("slot", F.explode(buckets))

    partition_keys = [*match_keys, "slot"]
    order_by = ["second", "transfert_id"]
    blocks = ordered.split_hot_groups(
        bucketed, partition_keys, order_by, copies_matter=False
    )
    gap_seconds = F.col("second") - F.col("previous.second")
    previous_id = F.col("previous.transfert_id")
    return (
        ordered.with_previous(blocks, partition_keys, order_by)
        .filter((F.col("slot") == primary_bucket) & (gap_seconds <= within_seconds))
        .filter(previous_id != F.col("transfert_id"))
        .select(
            "transfert_id",
            F.timestamp_seconds("second").alias("sent_at"),
            *match_keys,
            previous_id.alias("previous_id"),
            gap_seconds.alias("gap_seconds"),
        )
    )


def channel_failure_spikes(
    transfers: DataFrame,
    baseline_days: int = 28,
    spike_multiplier: int = 3,
    min_failures: int = 3,
) -> DataFrame:
    """Compute each channel's daily failure rate and flag spikes against a trailing baseline."""
    baseline_window = (
        Window.partitionBy("canal")
        .orderBy(F.unix_date("date_transfert"))
        .rangeBetween(-baseline_days, -1)
    )
    attempts = F.col("attempts")
    failures = F.col("failures")
    # Compare rates by cross-multiplying. Use decimals because the products can overflow a bigint.
    baseline_attempts = F.sum(attempts).over(baseline_window).cast("decimal(18,0)")
    baseline_failures = F.sum(failures).over(baseline_window).cast("decimal(18,0)")
    exceeds_threshold = failures * baseline_attempts > baseline_failures * (
        attempts * spike_multiplier
    )
    return (
        filter_settled_transfers(transfers)
        .groupBy("canal", "date_transfert")
        .agg(F.count("*").alias("attempts"), F.count_if(failed()).alias("failures"))
        .select(
            "*",
            (failures / attempts).alias("failure_share"),
            money.ratio(baseline_failures, baseline_attempts).alias("baseline_share"),
            ((failures >= min_failures) & exceeds_threshold)
            .eqNullSafe(True)
            .alias("spike"),
        )
    )
