"""Shared column expressions for transfer metrics and predicates."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cauris.functions import clock, money
from cauris.functions.columns import ColumnLike
from cauris.settings import FAILED, SUCCESS, XOF_PER_EUR

AMOUNT = "montant_source_xof"
FEE = "frais_transaction_xof"
CORRIDOR = ("pays_source", "pays_cible")


def is_successful() -> Column:
    """Return whether the status is exactly SUCCESS."""
    return F.col("statut") == SUCCESS


def failed() -> Column:
    """Return whether the status is exactly FAILED."""
    return F.col("statut") == FAILED


def net_amount() -> Column:
    """Return the transfer amount minus the fee."""
    return money.difference(AMOUNT, FEE)


def fee_pct() -> Column:
    """Return the fee as an exact decimal percentage of the amount, or null if the amount is 0."""
    return money.percentage(FEE, AMOUNT)


def unrounded_fee_pct() -> Column:
    """Return the fee as a percentage of the amount (double), or null if the amount is 0."""
    return money.ratio(FEE, AMOUNT) * 100


def received(
    net_xof: ColumnLike, rate: ColumnLike, peg: Decimal = XOF_PER_EUR
) -> Column:
    """Convert a net XOF amount to EUR at the peg, then to the target currency at `rate`."""
    return money.multiply(money.divide(net_xof, peg), rate)


def sent_epoch_second() -> Column:
    """Return the send time in epoch seconds. Missing or malformed times default to midnight."""
    second_of_day = F.coalesce(clock.parse_second_of_day("heure_transfert"), F.lit(0))
    return clock.epoch_second("date_transfert", second_of_day)


def sent_hour() -> Column:
    """Return the send hour (0-23), or -1 if the time is missing or malformed."""
    hour = F.floor(
        clock.parse_second_of_day("heure_transfert") / clock.SECONDS_PER_HOUR
    )
    return F.coalesce(hour, F.lit(-1))


def count_and_volume() -> list[Column]:
    """Return aggregate expressions for the transfer count and the exact total amount."""
    return [F.count("*").alias("transferts"), F.sum(AMOUNT).alias("volume_xof")]


def activity_totals() -> list[Column]:
    """Return aggregates for the total count and the successful count, volume and fees."""
    return [
        F.count("*").alias("transferts_total"),
        F.count_if(is_successful()).alias("transferts_reussis"),
        money.zero_if_null(F.sum(F.when(is_successful(), F.col(AMOUNT)))).alias(
            "volume_xof"
        ),
        money.zero_if_null(F.sum(F.when(is_successful(), F.col(FEE)))).alias(
            "frais_xof"
        ),
    ]
