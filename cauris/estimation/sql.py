"""DuckDB reference queries for the closed-form estimates, used to verify results in tests."""

from cauris.plans.sql import WIDE_SUCCESSES

FEE_CONFIDENCE_INTERVALS = f"""
    SELECT * EXCLUDE (margin),
           mean_fee_pct - margin AS lower_pct, mean_fee_pct + margin AS upper_pct
    FROM (SELECT canal, type_corridor, count(*) AS transferts, avg(fee_pct) AS mean_fee_pct,
                 1.959963984540054 * stddev_samp(fee_pct) / sqrt(count(*)) AS margin
          FROM (SELECT *, frais_transaction_xof / montant_source_xof * 100 AS fee_pct
                FROM ({WIDE_SUCCESSES} AND montant_source_xof <> 0))
          GROUP BY ALL)
"""
