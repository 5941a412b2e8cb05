"""The fact table and the denormalized wide table built from the star schema.

Every step preserves one row per transfer. Transfers are not shuffled as long as the rates and
dimensions are small enough to broadcast.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauris.functions import money
from cauris.functions.transfers import AMOUNT, FEE, fee_pct, net_amount, received
from cauris.operators.joins import lookup_dimension
from cauris.settings import COST_RATE, FX_RISK, NO_FX_RISK, XOF_PER_EUR

RATE_JOIN_KEYS = {"date_transfert": "date_taux", "devise_cible": "devise_cible"}
_CALENDAR_PARTS = ("annee", "trimestre", "mois", "jour_semaine")


def attach_daily_rate(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the payout currency's rate on the transfer date. Missing rates are not forward-filled."""
    return lookup_dimension(
        transfers, rates, RATE_JOIN_KEYS, {"taux_marche_eur": "taux"}
    )


def with_margin(transfers: DataFrame, cost_rate: Decimal = COST_RATE) -> DataFrame:
    """Add the estimated margin (fee minus assumed cost), which may be negative."""
    cost = money.multiply(AMOUNT, cost_rate)
    return transfers.withColumn("marge_estimee_xof", money.difference(FEE, cost))


def with_net_amount(transfers: DataFrame) -> DataFrame:
    """Add the net amount (amount minus fee)."""
    return transfers.withColumn("montant_net_xof", net_amount())


def with_fee_pct(transfers: DataFrame) -> DataFrame:
    """Add the fee as a percentage of the amount."""
    return transfers.withColumn("taux_frais_pct", fee_pct())


def convert_via_peg(transfers: DataFrame, peg: Decimal = XOF_PER_EUR) -> DataFrame:
    """Add the net amount converted to the payout currency; null if the rate is missing."""
    received_amount = received("montant_net_xof", "taux_marche_eur", peg)
    return transfers.withColumn("montant_recu_devise_cible", received_amount)


def classify_fx_risk(transfers: DataFrame) -> DataFrame:
    """Add the corridor type. A false or null peg flag is classified as FX risk."""
    corridor_type = F.when(F.col("parite_fixe_eur"), NO_FX_RISK).otherwise(FX_RISK)
    return transfers.withColumn("type_corridor", corridor_type)


def with_currency(rows: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add the payout currency's name and peg flag, and the corridor type derived from the flag."""
    attributes = {"nom_devise": "nom", "parite_fixe_eur": "parite_fixe_eur"}
    enriched_df = lookup_dimension(
        rows, currencies, {"devise_cible": "code_devise"}, attributes
    )
    return classify_fx_risk(enriched_df)


def with_zone(transfers: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the destination's monetary zone."""
    return lookup_dimension(
        transfers, countries, {"pays_cible": "pays"}, {"zone_cible": "zone"}
    )


def with_channel(transfers: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the channel's label."""
    return lookup_dimension(
        transfers, channels, {"canal": "canal"}, {"libelle_canal": "libelle"}
    )


def with_calendar(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the date parts; they are null for dates outside the calendar dimension."""
    attributes = {column: column for column in _CALENDAR_PARTS}
    return lookup_dimension(facts, calendar, {"date_id": "date_id"}, attributes)


def build_transfer_facts(transfers_with_rates: DataFrame) -> DataFrame:
    """Build the fact table: transfers of every status, with their daily rate and margin."""
    return with_margin(transfers_with_rates).select(
        "transfert_id",
        F.col("date_transfert").alias("date_id"),
        "pays_source",
        "pays_cible",
        "devise_source",
        "devise_cible",
        "canal",
        AMOUNT,
        FEE,
        "taux_marche_eur",
        "statut",
        "marge_estimee_xof",
    )


def build_wide_transfers(
    facts: DataFrame,
    currencies: DataFrame,
    countries: DataFrame,
    channels: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Denormalize the facts with dimension attributes and measures, for tools that cannot join."""
    denormalized_df = (
        facts.transform(with_currency, currencies)
        .transform(with_zone, countries)
        .transform(with_channel, channels)
        .transform(with_calendar, calendar)
        .transform(with_net_amount)
        .transform(with_fee_pct)
        .transform(convert_via_peg)
    )
    return denormalized_df.select(
        "transfert_id",
        "date_id",
        *_CALENDAR_PARTS,
        "pays_source",
        "pays_cible",
        "zone_cible",
        "devise_cible",
        "nom_devise",
        "parite_fixe_eur",
        "type_corridor",
        "canal",
        "libelle_canal",
        "statut",
        AMOUNT,
        FEE,
        "marge_estimee_xof",
        "montant_net_xof",
        "taux_frais_pct",
        "taux_marche_eur",
        "montant_recu_devise_cible",
    )
