"""DuckDB reference queries that the tests use to validate the money flow jobs."""

from cauris.functions.sql import (
    FEE_PCT,
    HAS_TIME,
    MONTH_START,
    NET_AMOUNT,
    SENT_AT,
    micros_between,
)
from cauris.plans.sql import CLEAN_RATES, CLEAN_TRANSFERS, SUCCESSES

_POSITIVE_SUCCESSES = f"{SUCCESSES} AND montant_source_xof > 0"

ACTIVITY_TOTALS = """
    count(*) AS transferts_total, count(*) FILTER (statut = 'SUCCESS') AS transferts_reussis,
    coalesce(sum(montant_source_xof) FILTER (statut = 'SUCCESS'), 0) AS volume_xof,
    coalesce(sum(frais_transaction_xof) FILTER (statut = 'SUCCESS'), 0) AS frais_xof
"""

TRANSFER_CUBE = f"""
    SELECT grouping(annee, pays_source, pays_cible, canal) AS rollup_level,
           annee, pays_source, pays_cible, canal, {ACTIVITY_TOTALS},
           count(DISTINCT date_transfert) FILTER (statut = 'SUCCESS') AS active_days
    FROM (SELECT *, year(date_transfert) AS annee FROM ({CLEAN_TRANSFERS}))
    GROUP BY CUBE (annee, pays_source, pays_cible, canal) HAVING count(*) > 0
"""

CORRIDOR_MONTHLY_TREND = f"""
    WITH months AS (
        SELECT pays_source, pays_cible, {MONTH_START} AS month_start, count(*) AS transferts,
               sum(montant_source_xof) AS volume_xof
        FROM ({SUCCESSES}) GROUP BY ALL)
    SELECT months.*, rank() OVER (month ORDER BY volume_xof DESC) AS volume_rank,
           volume_xof / nullif(sum(volume_xof) OVER month, 0) * 100 AS share_pct,
           (volume_xof - month_before) / nullif(month_before, 0) * 100 AS mom_pct,
           (volume_xof - year_before) / nullif(year_before, 0) * 100 AS yoy_pct
    FROM months
    NATURAL LEFT JOIN (SELECT pays_source, pays_cible, volume_xof AS month_before,
                              (month_start + INTERVAL 1 MONTH)::DATE AS month_start FROM months)
    NATURAL LEFT JOIN (SELECT pays_source, pays_cible, volume_xof AS year_before,
                              (month_start + INTERVAL 1 YEAR)::DATE AS month_start FROM months)
    WINDOW month AS (PARTITION BY month_start)
"""

CHEAPEST_CHANNEL = f"""
    SELECT *, row_number() OVER (PARTITION BY pays_source, pays_cible, size_band
                                 ORDER BY cost_pct, canal) AS cost_rank
    FROM (SELECT pays_source, pays_cible,
                 CASE WHEN montant_source_xof < 25000 THEN 'small'
                      WHEN montant_source_xof < 100000 THEN 'medium' ELSE 'large' END AS size_band,
                 canal, count(*) AS transferts,
                 sum(frais_transaction_xof) / sum(montant_source_xof) * 100 AS cost_pct,
                 count(*) FILTER (frais_transaction_xof * 50 < montant_source_xof) AS below_cost
          FROM ({_POSITIVE_SUCCESSES}) SEMI JOIN ref_canaux USING (canal) GROUP BY ALL)
"""

NET_BILATERAL_FLOWS = f"""
    SELECT *, a_to_b_xof - b_to_a_xof AS net_xof
    FROM (SELECT date_transfert, least(pays_source, pays_cible) AS country_a,
                 greatest(pays_source, pays_cible) AS country_b, count(*) AS transferts,
                 sum(if(pays_source < pays_cible, {NET_AMOUNT}, 0)) AS a_to_b_xof,
                 sum(if(pays_source > pays_cible, {NET_AMOUNT}, 0)) AS b_to_a_xof
          FROM ({SUCCESSES} AND pays_source <> pays_cible) GROUP BY ALL)
"""

TOP_TRANSFERS = f"""
    SELECT pays_source, pays_cible, year(date_transfert) AS annee,
           row_number() OVER (PARTITION BY pays_source, pays_cible, annee
                              ORDER BY montant_source_xof DESC, date_transfert, transfert_id)
               AS position,
           transfert_id, date_transfert, montant_source_xof
    FROM (SELECT DISTINCT transfert_id, date_transfert, pays_source, pays_cible, montant_source_xof
          FROM ({SUCCESSES}))
    QUALIFY position <= 10
"""

PAYOUT_LEDGER = f"""
    SELECT *, sum(net_xof) OVER history AS running_net_xof,
           sum(net_xof) OVER (history RANGE 86399999999 PRECEDING) AS last_24h_net_xof
    FROM (SELECT transfert_id, pays_cible, {SENT_AT} AS sent_at, {NET_AMOUNT} AS net_xof
          FROM ({SUCCESSES}))
    WINDOW history AS (PARTITION BY pays_cible ORDER BY epoch_us(sent_at))
"""

PENDING_RESOLUTION = f"""
    SELECT DISTINCT ON (pending.transfert_id)
           pending.transfert_id, pending_since, coalesce(statut, 'OPEN') AS outcome,
           charge_le AS resolved_at,
           {micros_between("pending_since", "charge_le")} // 1000000 AS wait_seconds
    FROM (SELECT transfert_id, min(charge_le) AS pending_since FROM transferts
          WHERE statut = 'PENDING' AND transfert_id IS NOT NULL GROUP BY ALL) pending
    LEFT JOIN (FROM transferts WHERE statut IN ('SUCCESS', 'FAILED')) settled
      ON settled.transfert_id = pending.transfert_id AND charge_le >= pending_since
    ORDER BY charge_le, statut DESC
"""

VOLUME_CONCENTRATION = f"""
    SELECT band, count(*) AS transferts, min(amount) AS min_amount, max(amount) AS max_amount,
           sum(amount) AS volume_xof,
           sum(volume_xof) OVER (ORDER BY band) / sum(volume_xof) OVER () AS cumulative_share
    FROM (SELECT montant_source_xof AS amount,
                 (100 * row_number() OVER (ORDER BY amount) - 1) // count(*) OVER () + 1 AS band
          FROM ({_POSITIVE_SUCCESSES}))
    GROUP BY band
"""

FEE_OUTLIERS = f"""
    WITH fees AS (
        SELECT transfert_id, canal, pays_cible, montant_source_xof, {FEE_PCT} AS taux_frais_pct
        FROM ({_POSITIVE_SUCCESSES}))
    FROM fees
    NATURAL JOIN (SELECT canal, pays_cible,
                         list_sort(list(taux_frais_pct))[(count(*) + 3) // 4] AS q1,
                         list_sort(list(taux_frais_pct))[(3 * count(*) + 3) // 4] AS q3
                  FROM fees GROUP BY ALL)
    WHERE taux_frais_pct > q3 + 3 * (q3 - q1)
"""

DOUBLE_SENDS = f"""
    SELECT *, lag(transfert_id) OVER alike AS previous_id,
           {micros_between("lag(sent_at) OVER alike", "sent_at")} // 1000000 AS gap_seconds
    FROM (SELECT DISTINCT transfert_id, {SENT_AT} AS sent_at, pays_source, pays_cible, canal,
                 montant_source_xof
          FROM ({CLEAN_TRANSFERS} AND {HAS_TIME}))
    WINDOW alike AS (PARTITION BY pays_source, pays_cible, canal, montant_source_xof
                     ORDER BY sent_at, transfert_id)
    QUALIFY previous_id <> transfert_id AND gap_seconds <= 120
"""

FAILURE_SPIKES = f"""
    SELECT *, failures / attempts AS failure_share,
           sum(failures) OVER past / sum(attempts) OVER past AS baseline_share,
           coalesce(failures >= 3 AND failures * sum(attempts) OVER past
                                      > 3 * attempts * sum(failures) OVER past, false) AS spike
    FROM (SELECT canal, date_transfert, count(*) AS attempts,
                 count(*) FILTER (statut = 'FAILED') AS failures
          FROM ({CLEAN_TRANSFERS} AND statut IN ('SUCCESS', 'FAILED')) GROUP BY ALL)
    WINDOW past AS (PARTITION BY canal ORDER BY date_transfert
                    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

FEES_VS_PUBLISHED_COST = f"""
    SELECT charged.*, cout_envoi_vers_pct AS published_pct, published.annee AS published_year,
           mean_fee_pct - published_pct AS gap_points
    FROM (SELECT pays_cible, year(date_transfert) AS annee, count(*) AS transferts,
                 avg(frais_transaction_xof / montant_source_xof * 100) AS mean_fee_pct
          FROM ({_POSITIVE_SUCCESSES}) GROUP BY ALL) charged
    ASOF LEFT JOIN (FROM wb_remittances WHERE cout_envoi_vers_pct IS NOT NULL) published
      ON pays = pays_cible AND charged.annee >= published.annee
"""

MARKET_SHARE = f"""
    SELECT sent.*, remises_recues_usd AS official_usd, published.annee AS official_year,
           volume_usd / nullif(official_usd, 0) * 100 AS share_pct
    FROM (SELECT pays_cible, year(date_transfert) AS annee, count(*) AS transferts,
                 count(*) - count(taux) AS unconverted,
                 sum(montant_source_xof / 655.957 * taux) AS volume_usd
          FROM ({SUCCESSES} AND pays_source <> pays_cible)
          ASOF LEFT JOIN (FROM ({CLEAN_RATES}) WHERE devise_cible = 'USD' AND taux > 0)
            ON date_transfert >= date_taux
          GROUP BY ALL) sent
    ASOF LEFT JOIN (FROM wb_remittances WHERE remises_recues_usd IS NOT NULL) published
      ON pays = pays_cible AND sent.annee >= published.annee
"""
