"""DuckDB SQL reference implementations of the warehouse models, used to test the jobs."""

from cauris.functions.sql import (
    FEE_PCT,
    NET_AMOUNT,
    mean,
    multiply,
    divide,
    received,
    round_to,
)
from cauris.ingest.sql import with_recurring_loads

CLEAN_TRANSFERS = """
    SELECT * EXCLUDE (charge_le)
             REPLACE (upper(devise_source) AS devise_source, upper(devise_cible) AS devise_cible)
    FROM transferts WHERE transfert_id IS NOT NULL
"""

SUCCESSES = f"{CLEAN_TRANSFERS} AND statut = 'SUCCESS'"

RATE_FETCHES = """
    SELECT * REPLACE (upper(devise_base) AS devise_base, upper(devise_cible) AS devise_cible)
    FROM taux_change WHERE taux IS NOT NULL
"""

CLEAN_RATES = f"""
    SELECT DISTINCT ON (date_taux, devise_cible) * FROM ({RATE_FETCHES})
    ORDER BY recupere_le DESC, taux DESC, devise_base
"""

RATED_TRANSFERS = f"""
    FROM ({CLEAN_TRANSFERS})
    NATURAL LEFT JOIN (SELECT date_taux AS date_transfert, devise_cible, taux AS taux_marche_eur
                       FROM ({CLEAN_RATES}))
"""

TRANSFER_FACTS = f"""
    SELECT transfert_id, date_transfert AS date_id, COLUMNS('^(pays|devise)_|canal|_xof$'),
           taux_marche_eur, statut,
           frais_transaction_xof - {multiply("montant_source_xof", "0.02")} AS marge_estimee_xof
    FROM ({RATED_TRANSFERS})
"""

WIDE_TRANSFERS = f"""
    SELECT transfert_id, date_id, year(known_day) AS annee, quarter(known_day) AS trimestre,
           month(known_day) AS mois, dayofweek(known_day) + 1 AS jour_semaine,
           pays_source, pays_cible, zone AS zone_cible, devise_cible, nom AS nom_devise,
           parite_fixe_eur,
           if(parite_fixe_eur, 'Sans risque de change', 'Avec risque de change') AS type_corridor,
           canal, libelle AS libelle_canal, statut, montant_source_xof, frais_transaction_xof,
           marge_estimee_xof, {NET_AMOUNT} AS montant_net_xof, {FEE_PCT} AS taux_frais_pct,
           taux_marche_eur, {received(NET_AMOUNT, "taux_marche_eur")} AS montant_recu_devise_cible
    FROM (SELECT *, if(year(date_id) BETWEEN 2024 AND 2027, date_id, NULL) AS known_day
          FROM ({TRANSFER_FACTS}))
    LEFT JOIN ref_pays ON pays = pays_cible
    LEFT JOIN ref_devises ON code_devise = devise_cible
    LEFT JOIN ref_canaux USING (canal)
"""

WIDE_SUCCESSES = f"{WIDE_TRANSFERS} WHERE statut = 'SUCCESS'"

_MEAN_FEE_PCT = round_to(mean("taux_frais_pct"), 2)

CORRIDOR_VOLUMES = f"""
    SELECT pays_source, pays_cible, zone_cible, type_corridor, devise_cible,
           count(*) AS transferts, sum(montant_source_xof) AS volume_xof,
           sum({NET_AMOUNT}) AS volume_net_xof, sum(frais_transaction_xof) AS frais_xof,
           {round_to(mean("montant_source_xof"), 0)} AS montant_moyen_xof,
           {_MEAN_FEE_PCT} AS frais_moyen_pct
    FROM ({WIDE_SUCCESSES}) GROUP BY ALL
"""

CHANNEL_COSTS = f"""
    SELECT canal, libelle_canal, type_corridor, zone_cible,
           count(*) AS transferts, sum(montant_source_xof) AS volume_xof,
           {_MEAN_FEE_PCT} AS frais_moyen_pct,
           {round_to(mean("frais_transaction_xof"), 0)} AS frais_moyen_xof,
           {round_to(mean("marge_estimee_xof"), 0)} AS marge_moyenne_xof
    FROM ({WIDE_SUCCESSES}) GROUP BY ALL
"""

_DELIVERED = divide("montant_recu_devise_cible", "montant_net_xof") + " * 100000"
_SPREAD_PCT = divide("max(x) - min(x)", "min(x)") + " * 100"

FX_IMPACT = f"""
    SELECT type_corridor, devise_cible, nom_devise, parite_fixe_eur, count(*) AS transferts,
           {round_to("min(x)", 0)} AS recu_pire_jour, {round_to(mean("x"), 0)} AS recu_moyen,
           {round_to("max(x)", 0)} AS recu_meilleur_jour, {round_to(_SPREAD_PCT, 1)} AS ecart_max_pct
    FROM (SELECT *, {_DELIVERED} AS x FROM ({WIDE_SUCCESSES}) WHERE montant_net_xof > 0)
    WHERE x IS NOT NULL GROUP BY ALL
"""

_EXPOSED_VOLUME = "sum(montant_source_xof) FILTER (parite_fixe_eur IS NOT TRUE)"
_EXPOSED_PCT = divide(_EXPOSED_VOLUME, "sum(montant_source_xof)") + " * 100"

GLOBAL_KPIS = f"""
    SELECT transferts_total, transferts_reussis,
           round({divide("transferts_reussis", "transferts_total")} * 100, 1)::DOUBLE
               AS taux_succes_pct,
           * EXCLUDE (transferts_total, transferts_reussis)
    FROM (SELECT (SELECT count(transfert_id) FROM transferts) AS transferts_total,
                 count(*) AS transferts_reussis, sum(montant_source_xof) AS volume_total_xof,
                 sum(frais_transaction_xof) AS frais_total_xof, {_MEAN_FEE_PCT} AS frais_moyen_pct,
                 count(DISTINCT (pays_source, pays_cible)) AS nb_corridors,
                 {round_to(_EXPOSED_PCT, 1)} AS part_volume_a_risque_pct
          FROM ({WIDE_SUCCESSES}))
"""

FIRST_QUOTES = f"""
    SELECT devise_cible, first(taux ORDER BY date_taux) AS base_rate
    FROM ({CLEAN_RATES}) GROUP BY ALL
"""

RATE_INDEX = f"""
    SELECT date_taux AS date_id, devise_cible, nom AS nom_devise, parite_fixe_eur, taux,
           {round_to(divide("taux", "base_rate") + " * 100", 2)} AS indice_base_100
    FROM (SELECT *, first(taux) OVER (PARTITION BY devise_cible ORDER BY date_taux) AS base_rate
          FROM ({CLEAN_RATES}))
    LEFT JOIN ref_devises ON code_devise = devise_cible
    WHERE devise_cible IN ('NGN', 'GHS', 'XOF')
"""

MODEL_INVENTORY = f"""
    SELECT * FROM (VALUES
        ('stg_transferts', 'view', (SELECT count(*) FROM ({CLEAN_TRANSFERS}))),
        ('stg_taux_change', 'view', (SELECT count(*) FROM ({CLEAN_RATES}))),
        ('int_transferts_avec_taux', 'view', (SELECT count(*) FROM ({RATED_TRANSFERS}))),
        ('fct_transferts', 'table', (SELECT count(*) FROM ({TRANSFER_FACTS}))),
        ('dim_devises', 'table', (SELECT count(*) FROM ref_devises)),
        ('dim_corridor', 'table', (SELECT count(*) FROM ref_pays)),
        ('dim_canaux', 'table', (SELECT count(*) FROM ref_canaux)),
        ('dim_temps', 'table', DATE '2028-01-01' - DATE '2024-01-01'),
        ('obt_transferts', 'table', (SELECT count(*) FROM ({WIDE_TRANSFERS}))),
        ('agg_taux_journalier', 'table', (SELECT count(*) FROM ({RATE_INDEX}))),
        ('agg_corridors', 'table', (SELECT count(*) FROM ({CORRIDOR_VOLUMES}))),
        ('agg_couts_canal', 'table', (SELECT count(*) FROM ({CHANNEL_COSTS}))),
        ('agg_impact_change', 'table', (SELECT count(*) FROM ({FX_IMPACT}))),
        ('agg_kpi_global', 'table', 1)) models (model, kind, row_count)
"""

DAILY_CONTROL_TOTALS = f"""
    SELECT date_id, count(*) AS transferts, count(*) - count(taux_marche_eur) AS without_rate,
           sum(montant_source_xof) AS volume_xof, sum(marge_estimee_xof) AS marge_xof,
           sum(taux_marche_eur) AS rate_total,
           date_id IN (SELECT date_transfert FROM transferts
                       WHERE transfert_id IS NOT NULL AND charge_le >= '2026-07-01 00:00:00+00'
                       UNION
                       SELECT date_taux FROM taux_change
                       WHERE taux IS NOT NULL AND recupere_le >= '2026-07-01 00:00:00+00'
                      ) AS changed
    FROM ({TRANSFER_FACTS}) GROUP BY date_id
"""

RATE_CURVES = f"""
    SELECT devise_cible, row_number() OVER (curve ORDER BY date_id) AS position, date_id,
           indice_base_100, date_id = max(date_id) OVER curve AS is_last
    FROM ({RATE_INDEX}) WINDOW curve AS (PARTITION BY devise_cible)
"""

SERIES_ENDPOINTS = f"""
    SELECT devise_cible, date_id, indice_base_100 FROM ({RATE_CURVES}) WHERE is_last
"""

FX_RANKING = f"""
    SELECT row_number() OVER (ORDER BY ecart_max_pct DESC NULLS LAST, devise_cible) AS position,
           devise_cible AS devise, nom_devise AS nom, type_corridor AS corridor, transferts,
           recu_pire_jour AS pire_jour, recu_moyen AS moyen, recu_meilleur_jour AS meilleur_jour,
           ecart_max_pct
    FROM ({FX_IMPACT})
"""

DESTINATION_RANKING = f"""
    SELECT row_number() OVER (ORDER BY volume_xof, pays_cible, type_corridor) AS position, *
    FROM (SELECT pays_cible, type_corridor, sum(montant_source_xof) AS volume_xof
          FROM ({WIDE_SUCCESSES}) GROUP BY ALL)
"""

CHANNEL_FEE_MEANS = f"""
    SELECT libelle_canal, type_corridor, {mean("costs.frais_moyen_pct")} AS frais_moyen_pct
    FROM ({CHANNEL_COSTS}) costs WHERE libelle_canal IS NOT NULL GROUP BY ALL
"""

_CONTROLLED = {
    "transferts": ("FROM transferts", "montant_source_xof"),
    "taux_change": ("FROM taux_change", "taux"),
    "stg_transferts": (CLEAN_TRANSFERS, "montant_source_xof"),
    "stg_taux_change": (CLEAN_RATES, "taux"),
    "int_transferts_avec_taux": (RATED_TRANSFERS, "taux_marche_eur"),
    "fct_transferts": (TRANSFER_FACTS, "taux_marche_eur"),
    "obt_transferts": (WIDE_TRANSFERS, "montant_recu_devise_cible"),
    "dim_devises": ("FROM ref_devises", "NULL"),
    "dim_corridor": ("FROM ref_pays", "NULL"),
    "dim_canaux": ("FROM ref_canaux", "NULL"),
    "dim_temps": ("FROM range(1461)", "NULL"),
    "agg_taux_journalier": (RATE_INDEX, "taux"),
    "agg_corridors": (CORRIDOR_VOLUMES, "volume_xof"),
    "agg_couts_canal": (CHANNEL_COSTS, "volume_xof"),
    "agg_impact_change": (FX_IMPACT, "recu_moyen"),
    "agg_kpi_global": (GLOBAL_KPIS, "volume_total_xof"),
}

CONTROL_TOTALS_AFTER_LOADS = with_recurring_loads(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, count(*) AS row_count,
                   sum({column}::DECIMAL(38, 9)) AS control_total FROM ({query})"""
        for name, (query, column) in _CONTROLLED.items()
    )
)
