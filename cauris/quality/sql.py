"""DuckDB reference queries for the checks and audits, used by tests to verify job output."""

from cauris.functions.sql import MONTH_START, NET_AMOUNT, micros_between, utc_date
from cauris.ingest.sql import ACCEPTED_TRANSFERS, BACKFILLED_RATES
from cauris.plans.sql import (
    CLEAN_RATES,
    CLEAN_TRANSFERS,
    FX_IMPACT,
    GLOBAL_KPIS,
    SUCCESSES,
)

DUPLICATE_TRANSFER_IDS = f"""
    SELECT transfert_id, count(*) AS occurrences, any_value(versions) AS versions,
           min(charge_le) AS first_loaded, max(charge_le) AS last_loaded
    FROM transferts
    JOIN (SELECT transfert_id, count(*) AS versions
          FROM (SELECT DISTINCT * FROM ({CLEAN_TRANSFERS})) GROUP BY ALL) USING (transfert_id)
    GROUP BY transfert_id HAVING count(*) > 1
"""

INVALID_STATUSES = f"""
    SELECT statut, count(*) AS transferts, sum(montant_source_xof) AS volume_xof,
           min(date_transfert) AS first_date, max(date_transfert) AS last_date
    FROM ({CLEAN_TRANSFERS}) WHERE statut NOT IN ('SUCCESS', 'FAILED', 'PENDING') GROUP BY ALL
"""

ORPHAN_FACTS = f"""
    WITH facts AS ({CLEAN_TRANSFERS})
    SELECT transfert_id, 'devise_cible' AS column_name, devise_cible AS bad_value
    FROM facts ANTI JOIN ref_devises ON code_devise = devise_cible
    UNION ALL
    SELECT transfert_id, 'pays_cible', pays_cible FROM facts ANTI JOIN ref_pays ON pays = pays_cible
    UNION ALL
    SELECT transfert_id, 'canal', canal FROM facts ANTI JOIN ref_canaux USING (canal)
    UNION ALL
    SELECT transfert_id, 'date_id', date_transfert::VARCHAR
    FROM facts WHERE year(date_transfert) NOT BETWEEN 2024 AND 2027
"""

# Checks hardcoded to 0 cannot fail if the inputs have their required columns and unique keys.
QUALITY_REPORT = f"""
    WITH orphans AS ({ORPHAN_FACTS}),
    outcomes (models, column_names, check_names, failures) AS (VALUES
        (['stg_transferts', 'fct_transferts', 'obt_transferts'], ['transfert_id'], ['unique'],
         (SELECT count(*) FROM ({DUPLICATE_TRANSFER_IDS}))),
        (['stg_transferts', 'fct_transferts'], ['statut'], ['accepted_values'],
         (SELECT count(*) FROM ({INVALID_STATUSES}))),
        (['obt_transferts'], ['zone_cible'], ['not_null'],
         (SELECT count(*) FROM orphans WHERE column_name = 'pays_cible')),
        (['stg_transferts', 'fct_transferts', 'obt_transferts'], ['transfert_id'], ['not_null'], 0),
        (['stg_taux_change'], ['devise_cible', 'taux'], ['not_null'], 0),
        (['fct_transferts'], ['date_id'], ['not_null'], 0),
        (['obt_transferts'], ['type_corridor', 'zone_cible'], ['accepted_values'], 0),
        (['dim_devises'], ['code_devise'], ['not_null', 'unique'], 0),
        (['dim_corridor'], ['pays'], ['not_null', 'unique'], 0),
        (['dim_canaux'], ['canal'], ['not_null', 'unique'], 0),
        (['dim_temps'], ['date_id'], ['not_null', 'unique'], 0),
        (['agg_impact_change'], ['devise_cible'], ['not_null', 'unique'], 0),
        (['agg_corridors'], ['pays_source', 'transferts'], ['not_null'], 0),
        (['agg_taux_journalier'], ['date_id', 'taux'], ['not_null'], 0),
        (['agg_couts_canal'], ['canal'], ['not_null'], 0)),
    checks AS (
        SELECT model, column_name, check_name, failures
        FROM outcomes, unnest(models) m (model), unnest(column_names) c (column_name),
             unnest(check_names) k (check_name)
        UNION ALL
        SELECT 'fct_transferts', column_name, 'relationships', count(bad_value)
        FROM unnest(['devise_cible', 'date_id', 'pays_cible', 'canal']) c (column_name)
        LEFT JOIN orphans USING (column_name) GROUP BY column_name)
    SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM checks
"""

END_TO_END_HEADLINE = f"""
    WITH transferts AS MATERIALIZED (
        SELECT * EXCLUDE (batch_id, line_no), NULL::TIMESTAMPTZ AS charge_le
        FROM ({ACCEPTED_TRANSFERS})),
    taux_change AS MATERIALIZED ({BACKFILLED_RATES})
    SELECT *, (SELECT max(ecart_max_pct) FROM ({FX_IMPACT})) AS ecart_max_pct,
           (SELECT count(*) FROM ({QUALITY_REPORT}) WHERE status = 'fail') AS checks_failed
    FROM ({GLOBAL_KPIS})
"""

RATE_FRESHNESS = f"""
    SELECT as_of, recupere_le AS last_fetch, age // 1000000 AS age_seconds,
           CASE WHEN age <= 26 * 3600e6 THEN 'pass'
                WHEN age <= 48 * 3600e6 THEN 'warn' ELSE 'error' END AS status
    FROM (SELECT as_of, recupere_le, {micros_between("recupere_le", "as_of")} AS age
          FROM (SELECT timezone('UTC', noon) AS as_of
                FROM generate_series(TIMESTAMP '2024-01-01 12:00:00',
                                     TIMESTAMP '2027-01-07 12:00:00', INTERVAL 1 DAY) days (noon))
          ASOF LEFT JOIN taux_change ON as_of >= recupere_le)
"""

PAYOUT_CURRENCY_VALIDATION = f"""
    SELECT pays_cible, devise_cible, devise AS expected_currency,
           CASE WHEN devise = devise_cible THEN 'ok'
                WHEN devise <> devise_cible THEN 'mismatch' ELSE 'unknown_country' END AS verdict,
           count(*) AS transferts, sum(montant_source_xof) AS volume_xof
    FROM ({CLEAN_TRANSFERS}) LEFT JOIN ref_pays ON pays = pays_cible GROUP BY ALL
"""

TRANSFER_RECONCILIATION = f"""
    SELECT {MONTH_START} AS month_start,
           CASE WHEN transfert_id IS NULL THEN 'no_id'
                WHEN statut <> 'SUCCESS' THEN 'not_success'
                WHEN taux IS NULL THEN 'no_rate'
                WHEN {NET_AMOUNT} <= 0 THEN 'no_net_amount' ELSE 'converted' END AS outcome,
           count(*) AS transferts, sum(montant_source_xof) AS volume_xof
    FROM transferts sent LEFT JOIN ({CLEAN_RATES}) rates
      ON date_taux = date_transfert AND rates.devise_cible = upper(sent.devise_cible)
    GROUP BY ALL
"""

CALENDAR_COVERAGE = f"""
    WITH rates AS ({CLEAN_RATES}), sent AS ({CLEAN_TRANSFERS}),
    unrated AS (
        FROM sent ANTI JOIN rates
          ON date_taux = date_transfert AND rates.devise_cible = sent.devise_cible)
    SELECT date_id, dayofweek(date_id) + 1 AS jour_semaine, month(date_id) AS mois,
           quarter(date_id) AS trimestre, year(date_id) AS annee,
           (SELECT count(*) FROM rates WHERE date_taux = date_id) AS currencies_quoted,
           (SELECT count(*) FROM sent WHERE date_transfert = date_id) AS transferts,
           (SELECT count(*) FROM unrated WHERE date_transfert = date_id) AS without_rate
    FROM (SELECT DATE '2024-01-01' + days::INTEGER AS date_id FROM range(1461) offsets (days))
"""

RATE_GAPS = f"""
    SELECT gaps.devise_cible, gap_start, gap_end, gap_end - gap_start + 1 AS gap_days,
           count(transfert_id) AS transferts, coalesce(sum(montant_source_xof), 0) AS volume_xof
    FROM (SELECT devise_cible, date_taux + 1 AS gap_start,
                 lead(date_taux) OVER (PARTITION BY devise_cible ORDER BY date_taux) - 1 AS gap_end
          FROM ({CLEAN_RATES})) gaps
    LEFT JOIN ({SUCCESSES}) sent
      ON sent.devise_cible = gaps.devise_cible AND date_transfert BETWEEN gap_start AND gap_end
    WHERE gap_start <= gap_end GROUP BY ALL
"""

LOAD_LATENESS = f"""
    SELECT load_date, count(*) AS rows_loaded, count(*) FILTER (delay > 1) AS late_rows,
           count(DISTINCT date_transfert) AS dates_touched,
           list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay_days,
           max(delay) AS max_delay_days
    FROM (SELECT date_transfert, {utc_date("charge_le")} AS load_date,
                 load_date - date_transfert AS delay
          FROM transferts)
    GROUP BY load_date
"""


def _repair_label_sql(column: str, reference_query: str) -> str:
    def normalize(expr: str) -> str:
        return f"translate(lower(strip_accents({expr})), ' _', '')"

    match_clause = f"FROM ({reference_query}) known (value) WHERE {normalize('value')} = {normalize(f'raw.{column}')}"
    return f"coalesce((SELECT min(value) {match_clause} HAVING count(*) = 1), raw.{column}) AS {column}"


_VALID_STATUSES = "VALUES ('SUCCESS'), ('FAILED'), ('PENDING')"

VALIDATED_TRANSFERS = f"""
    WITH mended AS (
        SELECT raw AS original, raw.* REPLACE (
            {_repair_label_sql("pays_source", "SELECT pays FROM ref_pays")},
            {_repair_label_sql("pays_cible", "SELECT pays FROM ref_pays")},
            {_repair_label_sql("devise_source", "SELECT code_devise FROM ref_devises")},
            {_repair_label_sql("devise_cible", "SELECT code_devise FROM ref_devises")},
            {_repair_label_sql("canal", "SELECT canal FROM ref_canaux")},
            {_repair_label_sql("statut", _VALID_STATUSES)})
        FROM transferts raw)
    SELECT * EXCLUDE (original),
           [pays_source, pays_cible, devise_source, devise_cible, canal, statut] <> [
               original.pays_source, original.pays_cible, original.devise_source,
               original.devise_cible, original.canal, original.statut] AS repaired,
           CASE WHEN transfert_id IS NULL THEN 'no_id'
                WHEN row_number() OVER (
                    PARTITION BY transfert_id
                    ORDER BY charge_le DESC, statut = 'PENDING', date_transfert DESC,
                             heure_transfert DESC NULLS LAST, original DESC) > 1 THEN 'superseded'
                WHEN statut NOT IN ({_VALID_STATUSES}) THEN 'bad_status'
                WHEN pays_cible NOT IN (SELECT pays FROM ref_pays)
                  OR devise_cible NOT IN (SELECT code_devise FROM ref_devises)
                  OR canal NOT IN (SELECT canal FROM ref_canaux) THEN 'unknown_label'
                WHEN year(date_transfert) NOT BETWEEN 2024 AND 2027 THEN 'bad_date'
                ELSE 'kept' END AS outcome
    FROM mended
"""
