"""Spark SQL view definitions for the staging and intermediate models, as stored in the warehouse.

They return the same rows as `staging.clean_transfers`, `staging.clean_rates` and
`star.attach_daily_rate`, but do not depend on a run's intermediate results, so they remain valid
at any data size and in any session.
"""

from pyspark.sql import DataFrame

RAW_SOURCES = {"transferts": "raw.transferts", "taux_change": "raw.taux_change"}

STAGING_VIEWS = {
    "stg_transferts": """
        SELECT transfert_id, date_transfert, heure_transfert, pays_source, pays_cible,
               upper(devise_source) AS devise_source, upper(devise_cible) AS devise_cible,
               canal, montant_source_xof, frais_transaction_xof, statut
        FROM {transferts} WHERE transfert_id IS NOT NULL
    """,
    "stg_taux_change": """
        SELECT date_taux, newest.devise_base, devise_cible, newest.taux, newest.recupere_le
        FROM (SELECT date_taux, upper(devise_cible) AS devise_cible,
                     min(struct(-unix_micros(recupere_le), -taux,
                                upper(devise_base) AS devise_base, taux, recupere_le)) AS newest
              FROM {taux_change} WHERE taux IS NOT NULL
              GROUP BY date_taux, upper(devise_cible))
    """,
    "int_transferts_avec_taux": """
        SELECT sent.*, quoted.taux AS taux_marche_eur
        FROM {stg_transferts} sent LEFT JOIN {stg_taux_change} quoted
          ON quoted.date_taux = sent.date_transfert AND quoted.devise_cible = sent.devise_cible
    """,
}


def build_transfers_with_rates_view(
    transfers: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build the intermediate view from the given staged transfers and daily rates."""
    query = STAGING_VIEWS["int_transferts_avec_taux"]
    return transfers.sparkSession.sql(
        query, stg_transferts=transfers, stg_taux_change=rates
    )
