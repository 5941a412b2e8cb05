"""DuckDB SQL reference implementations of the exchange rate jobs, used in tests."""

from cauris.functions.sql import MONTH_START, NET_AMOUNT, SENT_AT, mean, received
from cauris.plans.sql import CLEAN_RATES, CLEAN_TRANSFERS, RATE_FETCHES, SUCCESSES

_POSITIVE_RATES = f"""
    SELECT devise_cible, date_taux, taux, (taux * 1000000000)::HUGEINT::DOUBLE AS units
    FROM ({CLEAN_RATES}) WHERE taux > 0
"""

_RETURNS = f"""
    SELECT *, ln(units / lag(units) OVER (PARTITION BY devise_cible ORDER BY date_taux))
                  AS log_return
    FROM ({_POSITIVE_RATES})
"""

DOWNSAMPLED_QUOTES = f"""
    SELECT devise_cible, period, date_trunc(period, date_taux)::DATE AS period_start,
           count(*) AS quote_days, {mean("taux")} AS mean_rate, min(taux) AS min_rate,
           max(taux) AS max_rate, first(taux ORDER BY date_taux) AS first_rate,
           last(taux ORDER BY date_taux) AS last_rate
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM ({CLEAN_RATES})) GROUP BY ALL
"""

ROLLING_VOLATILITY = f"""
    SELECT devise_cible, date_taux, taux, log_return, count(*) OVER recent AS quotes_30d,
           avg(taux) OVER recent AS mean_rate_30d,
           stddev_samp(log_return) OVER recent AS volatility_30d
    FROM ({_RETURNS})
    WINDOW recent AS (PARTITION BY devise_cible ORDER BY date_taux RANGE INTERVAL 29 DAY PRECEDING)
"""

SMOOTHED_VOLATILITY = f"""
    WITH smoothed AS (
        SELECT devise_cible, date_taux, log_return,
               sqrt(list_reduce(
                   list(log_return ** 2) OVER (PARTITION BY devise_cible ORDER BY date_taux),
                   lambda so_far, newest: 0.94 * so_far + 0.06 * newest)) AS volatility
        FROM ({_RETURNS}) WHERE devise_cible IN ('NGN', 'GHS', 'USD') AND log_return IS NOT NULL)
    SELECT *, coalesce(abs(log_return) > 4 * lag(volatility) OVER series, false) AS shock
    FROM smoothed WINDOW series AS (PARTITION BY devise_cible ORDER BY date_taux)
"""

RATE_DRAWDOWNS = f"""
    WITH starts AS (
        SELECT devise_cible, year(date_taux) AS annee, direction, sign,
               first(date_taux ORDER BY sign * taux, date_taux) OVER earlier AS start_date,
               date_taux AS end_date, abs(min(sign * taux) OVER earlier) AS start_rate,
               taux AS end_rate, abs(min(sign * units) OVER earlier) AS start_units,
               (units - start_units) / start_units * 100 AS change_pct
        FROM (SELECT *, unnest(['fall', 'rise']) AS direction, unnest([-1, 1]) AS sign
              FROM ({_POSITIVE_RATES}) WHERE devise_cible IN ('NGN', 'GHS', 'USD'))
        WINDOW earlier AS (PARTITION BY devise_cible, year(date_taux), direction ORDER BY date_taux
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT DISTINCT ON (devise_cible, annee, direction) * EXCLUDE (sign, start_units)
    FROM starts WHERE sign * change_pct > 0 ORDER BY sign * change_pct DESC, end_date
"""

CURRENCY_CORRELATION = f"""
    WITH rates AS (FROM ({_POSITIVE_RATES}) WHERE devise_cible IN ('NGN', 'GHS', 'USD')),
    moves AS (
        SELECT a.devise_cible AS currency_a, b.devise_cible AS currency_b, date_taux,
               ln(a.units / lag(a.units) OVER pair) AS x, ln(b.units / lag(b.units) OVER pair) AS y
        FROM rates a JOIN rates b USING (date_taux) WHERE a.devise_cible < b.devise_cible
        WINDOW pair AS (PARTITION BY a.devise_cible, b.devise_cible ORDER BY date_taux))
    SELECT currency_a, currency_b, date_trunc('quarter', date_taux)::DATE AS quarter_start,
           count(*) AS observations,
           if(count(*) > 2 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL)
               AS correlation
    FROM moves WHERE x IS NOT NULL GROUP BY ALL
"""

REVISION_HISTORY = f"""
    WITH instants AS (
        SELECT date_taux, devise_cible, recupere_le, max(taux) AS rate,
               rate IS DISTINCT FROM lag(rate) OVER quote AS opens
        FROM ({RATE_FETCHES}) GROUP BY date_taux, devise_cible, recupere_le
        WINDOW quote AS (PARTITION BY date_taux, devise_cible ORDER BY recupere_le)),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER quote AS version_no FROM instants
        WINDOW quote AS (PARTITION BY date_taux, devise_cible ORDER BY recupere_le))
    SELECT date_taux, devise_cible, version_no, any_value(rate) AS taux,
           min(recupere_le) AS valid_from,
           lead(valid_from) OVER (PARTITION BY date_taux, devise_cible ORDER BY version_no)
               AS valid_to,
           count(*) AS fetches
    FROM numbered GROUP BY date_taux, devise_cible, version_no
"""

RESTATED_AMOUNTS = f"""
    SELECT transfert_id, date_transfert, devise_cible, first_rate, final_rate,
           {received(NET_AMOUNT, "first_rate")} AS first_received,
           {received(NET_AMOUNT, "final_rate")} AS final_received,
           final_received - first_received AS difference
    FROM ({SUCCESSES})
    NATURAL JOIN (SELECT date_taux AS date_transfert, devise_cible,
                         first(taux ORDER BY recupere_le, taux DESC) AS first_rate,
                         last(taux ORDER BY recupere_le, taux) AS final_rate
                  FROM ({RATE_FETCHES}) GROUP BY ALL)
    WHERE first_rate <> final_rate
"""

TRANSFERS_ASOF_RATE = f"""
    SELECT transfert_id, date_transfert, sent.devise_cible, date_taux AS rate_date,
           date_transfert - date_taux AS age_days, taux, {received(NET_AMOUNT, "taux")} AS received
    FROM ({CLEAN_TRANSFERS}) sent
    ASOF LEFT JOIN ({CLEAN_RATES}) rates
      ON sent.devise_cible = rates.devise_cible AND date_transfert >= date_taux
"""

RATES_KNOWN_AT_SEND = f"""
    SELECT transfert_id, sent_at, sent.devise_cible, best.date_taux, best.taux, best.recupere_le
    FROM (SELECT *, {SENT_AT} AS sent_at FROM ({CLEAN_TRANSFERS})) sent
    ASOF LEFT JOIN (SELECT devise_cible, recupere_le AS known_from,
                           max(struct_pack(date_taux, recupere_le, taux))
                               OVER (PARTITION BY devise_cible ORDER BY recupere_le) AS best
                    FROM ({RATE_FETCHES})) known
      ON sent.devise_cible = known.devise_cible AND sent_at >= known_from
"""

_CONVERTIBLE_TRANSFERS = f"""
    FROM ({SUCCESSES} AND {NET_AMOUNT} > 0)
    NATURAL JOIN (
        SELECT date_taux AS date_transfert, devise_cible, taux,
               first(taux) OVER series AS base_rate,
               max(taux) OVER (series RANGE BETWEEN CURRENT ROW AND INTERVAL 7 DAY FOLLOWING)
                   AS best_rate
        FROM ({CLEAN_RATES}) WINDOW series AS (PARTITION BY devise_cible ORDER BY date_taux))
"""

CONSTANT_CURRENCY_EFFECT = f"""
    SELECT *, received - received_at_base AS fx_effect
    FROM (SELECT devise_cible, {MONTH_START} AS month_start, count(*) AS transferts,
                 sum({NET_AMOUNT}) AS net_xof, sum({received(NET_AMOUNT, "taux")}) AS received,
                 sum({received(NET_AMOUNT, "base_rate")}) AS received_at_base
          FROM ({_CONVERTIBLE_TRANSFERS}) GROUP BY ALL)
"""

TIMING_REGRET = f"""
    SELECT *, best_received - received AS missed
    FROM (SELECT devise_cible, {MONTH_START} AS month_start, count(*) AS transferts,
                 count(*) FILTER (best_rate > taux) AS improvable,
                 sum({received(NET_AMOUNT, "taux")}) AS received,
                 sum({received(NET_AMOUNT, "best_rate")}) AS best_received
          FROM ({_CONVERTIBLE_TRANSFERS}) WHERE devise_cible IN ('NGN', 'GHS') GROUP BY ALL)
"""

PENDING_VALUE_AT_RISK = f"""
    WITH rates AS ({_POSITIVE_RATES}),
    cases AS (
        SELECT devise_cible, unnest([1, 7, 28]) AS days
        FROM unnest(['NGN', 'GHS']) currencies (devise_cible)),
    still_open AS (
        SELECT DISTINCT transfert_id, devise_cible, montant_source_xof, frais_transaction_xof
        FROM ({CLEAN_TRANSFERS} AND statut = 'PENDING')
        ANTI JOIN (FROM transferts WHERE statut IN ('SUCCESS', 'FAILED')) USING (transfert_id)),
    tails AS (
        SELECT cases.devise_cible, days, count(*) AS moves,
               list_sort(list(1 - later.units / earlier.units))[(count(*) * 95 + 99) // 100:]
                   AS tail
        FROM cases JOIN rates earlier USING (devise_cible)
        JOIN rates later
          ON later.devise_cible = cases.devise_cible AND later.date_taux = earlier.date_taux + days
        GROUP BY ALL)
    SELECT devise_cible, days::BIGINT AS horizon_days, coalesce(exposure, 0) AS exposure_xof,
           coalesce(moves, 0) AS scenarios, tail[1] AS loss_95, list_avg(tail) AS shortfall_95,
           exposure_xof::DOUBLE * loss_95 AS at_risk_xof
    FROM cases NATURAL LEFT JOIN tails
    NATURAL LEFT JOIN (SELECT devise_cible, sum({NET_AMOUNT}) AS exposure FROM still_open GROUP BY ALL)
"""
