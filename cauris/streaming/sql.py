"""DuckDB reference queries for the expected final contents of each stream's table, used in tests."""

from cauris.flows.sql import ACTIVITY_TOTALS
from cauris.functions.sql import SENT_AT, micros_between, utc_date
from cauris.plans.sql import CLEAN_TRANSFERS, RATE_FETCHES, WIDE_SUCCESSES

DISTINCT_TRANSFERS = f"SELECT DISTINCT * FROM ({CLEAN_TRANSFERS})"

CURRENT_RATES = f"""
    SELECT date_taux, devise_cible, last(taux ORDER BY recupere_le, taux) AS taux,
           max(recupere_le) AS recupere_le, count(*) AS fetches
    FROM ({RATE_FETCHES}) GROUP BY ALL
"""

CORRIDOR_DAILY = f"""
    SELECT date_transfert, pays_source, pays_cible, {ACTIVITY_TOTALS}
    FROM ({CLEAN_TRANSFERS}) GROUP BY ALL
"""

CHANNEL_HEALTH = f"""
    SELECT canal, to_timestamp((epoch({SENT_AT})::BIGINT // 14400 - back) * 14400) AS window_start,
           count(*) AS attempts, count(*) FILTER (statut = 'FAILED') AS failures,
           attempts >= 10 AND failures * 4 > attempts AS alert
    FROM (SELECT *, unnest(range(6)) AS back
          FROM ({CLEAN_TRANSFERS} AND statut IN ('SUCCESS', 'FAILED')))
    GROUP BY canal, window_start
"""

FEED_GAPS = f"""
    SELECT silent_from, silent_until, gap // 1000000 AS silent_seconds,
           if(gap > 48 * 3600e6, 'error', 'warn') AS severity
    FROM (SELECT lag(recupere_le) OVER (ORDER BY recupere_le) AS silent_from,
                 recupere_le AS silent_until, {micros_between("silent_from", "silent_until")} AS gap
          FROM taux_change)
    WHERE gap > 26 * 3600e6
"""

STATUS_TOTALS = """
    SELECT canal, statut, count(*) AS transferts, sum(montant_source_xof) AS volume_xof
    FROM (SELECT DISTINCT ON (transfert_id) * FROM transferts WHERE transfert_id IS NOT NULL
          ORDER BY charge_le DESC, statut = 'PENDING', statut DESC, canal DESC,
                   montant_source_xof DESC)
    GROUP BY ALL
"""

CONVERTED_TRANSFERS = f"""
    SELECT transfert_id, date_id AS date_transfert, devise_cible, taux_marche_eur AS taux,
           montant_recu_devise_cible AS received
    FROM ({WIDE_SUCCESSES})
"""

LOAD_QUALITY = f"""
    SELECT {utc_date("charge_le")} AS load_date, count(*) AS rows_loaded,
           count(*) - count(transfert_id) AS null_ids,
           count(transfert_id) FILTER (turn > 1) AS repeated_rows,
           count(transfert_id) FILTER (statut NOT IN ('SUCCESS', 'FAILED', 'PENDING'))
               AS bad_statuses,
           count(transfert_id) FILTER (
               upper(devise_cible) NOT IN (SELECT code_devise FROM ref_devises)
               OR pays_cible NOT IN (SELECT pays FROM ref_pays)
               OR canal NOT IN (SELECT canal FROM ref_canaux)
               OR year(date_transfert) NOT BETWEEN 2024 AND 2027) AS orphan_rows
    FROM (SELECT *, row_number() OVER (PARTITION BY transfert_id ORDER BY charge_le) AS turn
          FROM transferts)
    GROUP BY load_date
"""
