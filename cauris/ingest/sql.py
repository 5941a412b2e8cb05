"""DuckDB reference queries that give the tests the expected output of the ingestion jobs."""

from cauris.functions.sql import parse_iso_date, parse_json_number

_TRANSFER_FIELDS = """
    transfert_id, date_transfert, heure_transfert, pays_source, pays_cible, devise_source,
    devise_cible, canal, montant_source_xof, frais_transaction_xof, statut
"""

_COMMON_REJECTION_CASES = """
    WHEN status IS NULL THEN 'no_answer'
    WHEN status >= 400 THEN 'http_error'
    WHEN doc IS NULL THEN 'not_json'
    WHEN json_type(doc) <> 'ARRAY' THEN 'not_a_list'
"""

_RATE_DOCUMENTS = (
    "SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM rate_responses"
)

_RATE_ELEMENTS = f"""
    SELECT response_id,
           {parse_iso_date("(element ->> 'date')")} AS date_taux,
           if(json_type(element, 'base') = 'VARCHAR', element ->> 'base', NULL) AS devise_base,
           if(json_type(element, 'quote') = 'VARCHAR', element ->> 'quote', NULL) AS devise_cible,
           {parse_json_number("json_extract(element, 'rate')::VARCHAR")} AS taux,
           fetched_at AS recupere_le
    FROM (SELECT response_id, fetched_at, unnest(json_extract(doc, '$[*]')) AS element
          FROM ({_RATE_DOCUMENTS}))
"""

_RATE_VALIDATION_RESULTS = f"""
    SELECT response_id, kind, status, fetched_at,
           CASE {_COMMON_REJECTION_CASES}
                WHEN json_array_length(doc) = 0 THEN 'empty'
                WHEN response_id IN (
                    SELECT response_id FROM ({_RATE_ELEMENTS})
                    WHERE date_taux IS NULL OR devise_base IS NULL
                       OR devise_cible IS NULL OR taux IS NULL) THEN 'bad_quote'
           END AS reason
    FROM ({_RATE_DOCUMENTS})
"""

DECODED_QUOTES = f"""
    SELECT * FROM ({_RATE_ELEMENTS})
    WHERE response_id IN (SELECT response_id FROM ({_RATE_VALIDATION_RESULTS}) WHERE reason IS NULL)
"""

LATEST_QUOTES = f"""
    SELECT devise_base, devise_cible, date_taux, taux, recupere_le FROM ({DECODED_QUOTES})
    QUALIFY row_number() OVER (PARTITION BY devise_base, devise_cible
                               ORDER BY date_taux DESC, recupere_le DESC, taux DESC) = 1
"""

_LOADABLE_RATES = f"""
    WITH wanted AS (
        SELECT quotes.*, kind FROM ({DECODED_QUOTES}) quotes JOIN rate_responses USING (response_id)
        WHERE devise_base = 'EUR' AND devise_cible IN ('NGN', 'GHS', 'USD'))
    SELECT kind, date_taux, devise_base, devise_cible, taux, recupere_le FROM wanted
    UNION ALL
    SELECT kind, date_taux, 'EUR', 'XOF', 655.957, recupere_le FROM wanted
    GROUP BY response_id, kind, date_taux, recupere_le
"""

SELECTED_QUOTES = f"SELECT * EXCLUDE (kind) FROM ({_LOADABLE_RATES})"

DAILY_RATE_LOAD = f"{SELECTED_QUOTES} WHERE kind = 'latest'"

RATES_AFTER_DAILY_LOAD = f"SELECT * FROM taux_change UNION ALL {DAILY_RATE_LOAD}"

BACKFILLED_RATES = f"""
    {SELECTED_QUOTES} WHERE kind = 'range' AND date_taux BETWEEN '2024-01-01' AND '2026-12-31'
"""

MERGED_RATES = f"""
    WITH rivals AS (
        SELECT date_taux, upper(devise_base) AS devise_base, upper(devise_cible) AS devise_cible,
               taux, recupere_le, true AS was_stored
        FROM taux_change WHERE taux IS NOT NULL
        UNION ALL SELECT *, false FROM ({DAILY_RATE_LOAD}))
    SELECT * EXCLUDE (was_stored),
           CASE WHEN was_stored THEN 'kept'
                WHEN bool_or(was_stored) OVER quote THEN 'updated'
                ELSE 'inserted' END AS action
    FROM rivals
    WINDOW quote AS (PARTITION BY date_taux, devise_cible)
    QUALIFY row_number() OVER (
        quote ORDER BY recupere_le DESC, taux DESC, was_stored DESC, devise_base) = 1
"""

_PARSED_LINES = f"""
    SELECT batch_id, line_no, landed_at, doc,
           doc ->> 'transfert_id' AS transfert_id,
           {parse_iso_date("(doc ->> 'date_transfert')")} AS date_transfert,
           doc ->> 'heure_transfert' AS heure_transfert,
           doc ->> 'pays_source' AS pays_source,
           doc ->> 'pays_cible' AS pays_cible,
           doc ->> 'devise_source' AS devise_source,
           doc ->> 'devise_cible' AS devise_cible,
           doc ->> 'canal' AS canal,
           {parse_json_number("(doc ->> 'montant_source_xof')")} AS montant_source_xof,
           {parse_json_number("(doc ->> 'frais_transaction_xof')")} AS frais_transaction_xof,
           doc ->> 'statut' AS statut
    FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS doc FROM transfer_batches)
"""

_VIOLATIONS = f"""
    WITH lines AS ({_PARSED_LINES}),
    fields AS (
        SELECT batch_id, line_no, doc, COLUMNS(* EXCLUDE (batch_id, line_no, doc))::VARCHAR
        FROM (SELECT * EXCLUDE (landed_at, heure_transfert) FROM lines)
        WHERE json_type(doc) = 'OBJECT')
    SELECT batch_id, line_no, 'payload' AS column_name, 'malformed' AS problem
    FROM lines WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT batch_id, line_no, column_name, if((doc ->> column_name) IS NULL, 'missing', 'bad_type')
    FROM fields
    UNPIVOT INCLUDE NULLS (typed FOR column_name IN (COLUMNS(* EXCLUDE (batch_id, line_no, doc))))
    WHERE typed IS NULL
"""

SCHEMA_VIOLATIONS = f"""
    SELECT column_name, problem, count(*) AS bad_lines, count(DISTINCT batch_id) AS batches,
           min(batch_id) AS first_batch_id
    FROM ({_VIOLATIONS}) GROUP BY ALL
"""

_ACCEPTED_LINES = (
    f"SELECT * FROM ({_PARSED_LINES}) ANTI JOIN ({_VIOLATIONS}) USING (batch_id)"
)

ACCEPTED_TRANSFERS = (
    f"SELECT batch_id, line_no, {_TRANSFER_FIELDS} FROM ({_ACCEPTED_LINES})"
)

BATCH_REPORT = f"""
    SELECT batch_id, count(*) AS line_count, count(is_bad) AS bad_lines, bad_lines = 0 AS accepted,
           if(accepted, line_count, 0) AS rows_loaded,
           if(accepted, sum(montant_source_xof), NULL) AS volume_xof
    FROM ({_PARSED_LINES})
    LEFT JOIN (SELECT DISTINCT batch_id, line_no, true AS is_bad FROM ({_VIOLATIONS}))
    USING (batch_id, line_no)
    GROUP BY batch_id
"""

RAW_LOAD_AUDIT = f"""
    SELECT 'taux_change' AS table_name, count(*) AS rows_loaded, count(*) AS rows_in_table,
           min(date_taux) AS first_date, max(date_taux) AS last_date, sum(taux) AS control_total
    FROM ({BACKFILLED_RATES})
    UNION ALL
    SELECT 'transferts', count(*), count(*), min(date_transfert), max(date_transfert),
           sum(montant_source_xof)
    FROM ({ACCEPTED_TRANSFERS})
"""

MERGED_TRANSFERS = f"""
    WITH held AS (
        SELECT * FROM transferts WHERE transfert_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY transfert_id
            ORDER BY charge_le DESC, statut = 'PENDING', date_transfert DESC,
                     heure_transfert DESC NULLS LAST, pays_source DESC, pays_cible DESC,
                     devise_source DESC, devise_cible DESC, canal DESC, montant_source_xof DESC,
                     frais_transaction_xof DESC, statut DESC) = 1),
    landed AS (
        SELECT {_TRANSFER_FIELDS}, landed_at FROM ({_ACCEPTED_LINES})
        QUALIFY row_number() OVER (
            PARTITION BY transfert_id ORDER BY landed_at DESC, batch_id DESC, line_no DESC) = 1)
    SELECT * EXCLUDE (was_stored),
           CASE WHEN was_stored THEN 'kept'
                WHEN count(*) OVER id = 2 THEN 'updated'
                ELSE 'inserted' END AS action
    FROM (SELECT *, true AS was_stored FROM held UNION ALL SELECT *, false FROM landed)
    WINDOW id AS (PARTITION BY transfert_id)
    QUALIFY row_number() OVER (id ORDER BY charge_le DESC, was_stored DESC) = 1
"""

EXPORTED_TRANSFERS = f"""
    SELECT {_TRANSFER_FIELDS}
    FROM (SELECT date_transfert, montant_source_xof, frais_transaction_xof,
                 nullif(COLUMNS('_id|heure|pays|devise|canal|statut'), '')
          FROM transferts)
"""

_PAGE_VALIDATION_RESULTS = f"""
    SELECT *,
           CASE {_COMMON_REJECTION_CASES}
                WHEN json_type(doc, '$[1]') IS DISTINCT FROM 'ARRAY' THEN 'no_observations'
           END AS reason
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM indicator_responses)
"""

BAD_RESPONSES = f"""
    SELECT 'rates' AS feed, response_id, status, fetched_at, reason
    FROM ({_RATE_VALIDATION_RESULTS}) WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'indicators', response_id, status, fetched_at, reason
    FROM ({_PAGE_VALIDATION_RESULTS}) WHERE reason IS NOT NULL
"""

DECODED_INDICATORS = rf"""
    WITH observations AS (
        SELECT indicator, fetched_at, response_id, unnest(listed) AS seen,
               generate_subscripts(listed, 1) AS place
        FROM (SELECT *, json_extract(doc, '$[1][*]') AS listed
              FROM ({_PAGE_VALIDATION_RESULTS}) WHERE reason IS NULL))
    SELECT indicator, seen ->> 'countryiso3code' AS pays_iso3,
           try_cast(seen ->> 'date' AS BIGINT) AS annee,
           try_cast(seen ->> 'value' AS DOUBLE) AS value
    FROM observations
    WHERE regexp_full_match(seen ->> 'date', '\d{{4}}') AND pays_iso3 IS NOT NULL
      AND json_type(seen, 'value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    QUALIFY row_number() OVER (PARTITION BY indicator, pays_iso3, annee
                               ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
"""

YEARLY_INDICATORS = f"""
    SELECT pays_iso3, pays, annee,
           max(value) FILTER (indicator = 'BX.TRF.PWKR.CD.DT') AS remises_recues_usd,
           max(value) FILTER (indicator = 'BM.TRF.PWKR.CD.DT') AS remises_envoyees_usd,
           max(value) FILTER (indicator = 'SI.RMT.COST.IB.ZS') AS cout_envoi_vers_pct,
           max(value) FILTER (indicator = 'SI.RMT.COST.OB.ZS') AS cout_envoi_depuis_pct,
           (SELECT max(fetched_at) FROM indicator_responses) AS recupere_le
    FROM ({DECODED_INDICATORS}) JOIN ref_pays USING (pays_iso3)
    WHERE annee BETWEEN 2010 AND 2026
    GROUP BY pays_iso3, pays, annee
    HAVING coalesce(remises_recues_usd, remises_envoyees_usd,
                    cout_envoi_vers_pct, cout_envoi_depuis_pct) IS NOT NULL
"""

INDICATOR_REVISIONS = f"""
    WITH stored AS (FROM wb_remittances UNPIVOT (old_value FOR measure IN (COLUMNS('_usd|_pct')))),
    landed AS (FROM ({YEARLY_INDICATORS}) UNPIVOT (new_value FOR measure IN (COLUMNS('_usd|_pct'))))
    SELECT pays, annee, measure, old_value, new_value,
           CASE WHEN old_value IS NULL THEN 'added'
                WHEN new_value IS NULL THEN 'removed'
                ELSE 'revised' END AS change_type
    FROM stored FULL JOIN landed USING (pays, annee, measure)
    WHERE old_value IS DISTINCT FROM new_value
"""

CALIBRATION_TABLE = """
    SELECT pays, volume / sum(volume) OVER () AS poids_cible, annee_volume, cout_pct, annee_cout
    FROM (SELECT pays, arg_max(remises_recues_usd, annee) AS volume,
                 max(annee) FILTER (remises_recues_usd IS NOT NULL) AS annee_volume,
                 arg_max(cout_envoi_vers_pct, annee) / 100 AS cout_pct,
                 max(annee) FILTER (cout_envoi_vers_pct IS NOT NULL) AS annee_cout
          FROM wb_remittances GROUP BY pays)
    WHERE coalesce(annee_volume, annee_cout) IS NOT NULL
"""

TYPED_LINES = f"""
    SELECT batch_id, line_no, is_bad IS NULL AS is_valid,
           if(is_bad, NULL, COLUMNS('transfert|pays|devise|canal|_xof|statut'))
    FROM ({_PARSED_LINES})
    LEFT JOIN (SELECT DISTINCT batch_id, line_no, true AS is_bad FROM ({_VIOLATIONS}))
    USING (batch_id, line_no)
"""

# A monthly partition with fewer than a million rows compacts to a single file.
MONTHLY_STORAGE = """
    SELECT date_trunc('month', date_transfert)::DATE AS month_start, count(*) AS row_count,
           count(DISTINCT transfert_id) AS distinct_ids, sum(montant_source_xof) AS volume_xof,
           sum(frais_transaction_xof) AS frais_xof, 1::BIGINT AS data_files
    FROM transferts GROUP BY ALL
"""


def with_recurring_loads(statement: str) -> str:
    """Wrap `statement` so that it reads the raw tables with the landing data appended."""
    return f"""
        WITH loaded_transfers AS MATERIALIZED (
            FROM transferts UNION ALL SELECT {_TRANSFER_FIELDS}, landed_at FROM ({_ACCEPTED_LINES})),
        loaded_rates AS MATERIALIZED ({RATES_AFTER_DAILY_LOAD})
        FROM (WITH transferts AS (FROM loaded_transfers), taux_change AS (FROM loaded_rates)
              FROM ({statement}))
    """
