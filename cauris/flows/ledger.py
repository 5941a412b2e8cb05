"""Ledger reports: running payouts, pending transfer resolution and volume concentration."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauris.functions import money
from cauris.functions.clock import SECONDS_PER_DAY, seconds_between
from cauris.functions.columns import ceil_div, floor_div
from cauris.functions.transfers import AMOUNT, failed, net_amount, sent_epoch_second
from cauris.operators import ordered
from cauris.operators.joins import lookup, salted_lookup
from cauris.plans.staging import (
    identified_transfers,
    filter_paid_transfers,
    filter_settled_transfers,
    filter_successful_transfers,
)
from cauris.settings import PENDING
from cauris.sources.scratch import materialize


def running_destination_payout(
    transfers: DataFrame, window_hours: int = 24
) -> DataFrame:
    """Return each successful transfer with its destination's running and rolling net totals.

    Totals are aggregated per second, which bounds the rows per day, and joined back, so transfers
    with the same timestamp share them. Each per-second amount emits a payment event and an expiry
    event `window_hours` later. The rolling total is cumulative payments minus cumulative expiries.
    """
    payouts = filter_successful_transfers(transfers).select(
        "transfert_id",
        "pays_cible",
        sent_epoch_second().alias("second"),
        net_amount().alias("net_xof"),
    )
    join_keys = ["pays_cible", "second"]
    net_per_second = materialize(
        payouts.groupBy(*join_keys).agg(F.sum("net_xof").alias("net"))
    )

    def build_event(delay: timedelta) -> Column:
        event_second = F.col("second") + int(delay.total_seconds())
        return F.struct(
            event_second.alias("second"), F.lit(not delay).alias("is_payment")
        )

    events = net_per_second.select(
        "pays_cible",
        "net",
        F.inline(
            F.array(
                build_event(timedelta(0)), build_event(timedelta(hours=window_hours))
            )
        ),
    )
    running_totals = ordered.running_amounts(
        ordered.split_by_span(events, "second", SECONDS_PER_DAY),
        ["pays_cible"],
        ["second", "is_payment"],
        paid=F.when(F.col("is_payment"), F.col("net")),
        aged=F.when(~F.col("is_payment"), F.col("net")),
    )
    payment_totals = running_totals.filter("is_payment").select(
        *join_keys, "paid", "aged"
    )
    return salted_lookup(payouts, payment_totals, join_keys).select(
        "transfert_id",
        "pays_cible",
        F.timestamp_seconds("second").alias("sent_at"),
        "net_xof",
        F.col("paid").alias("running_net_xof"),
        money.difference("paid", money.zero_if_null("aged")).alias(
            f"last_{window_hours}h_net_xof"
        ),
    )


def pending_resolution(raw_transfers: DataFrame) -> DataFrame:
    """Return the first subsequent outcome and wait time of each transfer that was ever pending."""
    status_history = identified_transfers(raw_transfers).select(
        "transfert_id", "statut", "charge_le"
    )
    pending = materialize(
        status_history.filter(F.col("statut") == PENDING)
        .groupBy("transfert_id")
        .agg(F.min("charge_le").alias("pending_since"))
    )
    loaded_since_pending = F.col("charge_le") >= F.col("pending_since")
    outcomes = (
        lookup(
            filter_settled_transfers(status_history),
            pending,
            ["transfert_id"],
            "left_semi",
            loaded_since_pending,
        )
        .groupBy("transfert_id")
        .agg(F.min(F.struct("charge_le", failed(), "statut")).alias("first"))
    )
    return pending.join(outcomes, "transfert_id", "left").select(
        "transfert_id",
        "pending_since",
        F.coalesce("first.statut", F.lit("OPEN")).alias("outcome"),
        F.col("first.charge_le").alias("resolved_at"),
        seconds_between("pending_since", "first.charge_le").alias("wait_seconds"),
    )


def volume_concentration(transfers: DataFrame, num_bands: int = 100) -> DataFrame:
    """Split transfers into quantile bands by amount, with each band's cumulative volume share.

    Ranks are exact and computed on distinct amounts. Each amount covers a range of ranks, and its
    transfers are allocated across the bands that this range overlaps.
    """
    amount_counts = ordered.split_evenly(
        filter_paid_transfers(transfers).groupBy(AMOUNT).count(), [], [AMOUNT]
    )
    total_count = F.lit(amount_counts.agg(F.sum("count")).first()[0] or 1).cast("long")
    first_rank = F.col("last") - F.col("count") + 1
    last_rank = F.col("last")
    overlapping_bands = F.sequence(
        ceil_div(first_rank * num_bands, total_count),
        ceil_div(last_rank * num_bands, total_count),
    )
    band_start = floor_div((F.col("band") - 1) * total_count, num_bands) + 1
    band_end = floor_div(F.col("band") * total_count, num_bands)
    band_totals = (
        ordered.running_sums(amount_counts, [], [AMOUNT], last="count")
        .withColumn("band", F.explode(overlapping_bands))
        .withColumn(
            "members",
            F.least(last_rank, band_end) - F.greatest(first_rank, band_start) + 1,
        )
        .filter(F.col("members") > 0)
        .groupBy("band")
        .agg(
            F.sum("members").alias("transferts"),
            F.min(AMOUNT).alias("min_amount"),
            F.max(AMOUNT).alias("max_amount"),
            F.sum(money.multiply_by_count(AMOUNT, "members")).alias("volume_xof"),
        )
    )
    running_window = Window.orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = money.ratio(
        F.sum("volume_xof").over(running_window), F.sum("volume_xof").over(full_window)
    )
    return band_totals.withColumn("cumulative_share", share)
