"""Mapping from each job that can be expressed in SQL to its reference query."""

from cauris.estimation import jobs as estimation
from cauris.estimation import sql as estimation_sql
from cauris.flows import jobs as flows
from cauris.flows import sql as flows_sql
from cauris.fx import jobs as fx
from cauris.fx import sql as fx_sql
from cauris.ingest import jobs as ingest
from cauris.ingest import sql as ingest_sql
from cauris.plans import jobs as plans
from cauris.plans import sql as plans_sql
from cauris.quality import jobs as quality
from cauris.quality import sql as quality_sql
from cauris.streaming import jobs as streaming
from cauris.streaming import sql as streaming_sql

REFERENCE_SQL = {
    plans.run_recurring_loads: plans_sql.CONTROL_TOTALS_AFTER_LOADS,
    ingest.read_typed_json: ingest_sql.TYPED_LINES,
    ingest.compact_raw_transfers: ingest_sql.MONTHLY_STORAGE,
    quality.repair_transfers: quality_sql.VALIDATED_TRANSFERS,
    streaming.stream_load_quality: streaming_sql.LOAD_QUALITY,
    plans.run_end_to_end: quality_sql.END_TO_END_HEADLINE,
    plans.build_warehouse: plans_sql.MODEL_INVENTORY,
    plans.refresh_changed_days: plans_sql.DAILY_CONTROL_TOTALS,
    plans.clean_transfers: plans_sql.CLEAN_TRANSFERS,
    plans.clean_rates: plans_sql.CLEAN_RATES,
    plans.attach_daily_rate: plans_sql.RATED_TRANSFERS,
    plans.transfer_facts: plans_sql.TRANSFER_FACTS,
    plans.wide_transfers: plans_sql.WIDE_TRANSFERS,
    plans.corridor_volumes: plans_sql.CORRIDOR_VOLUMES,
    plans.channel_costs: plans_sql.CHANNEL_COSTS,
    plans.fx_impact: plans_sql.FX_IMPACT,
    plans.global_kpis: plans_sql.GLOBAL_KPIS,
    plans.rate_index: plans_sql.RATE_INDEX,
    plans.first_quote: plans_sql.FIRST_QUOTES,
    plans.dashboard_rate_curves: plans_sql.RATE_CURVES,
    plans.series_endpoints: plans_sql.SERIES_ENDPOINTS,
    plans.dashboard_fx_ranking: plans_sql.FX_RANKING,
    plans.dashboard_destination_ranking: plans_sql.DESTINATION_RANKING,
    plans.dashboard_channel_fees: plans_sql.CHANNEL_FEE_MEANS,
    ingest.load_raw_tables: ingest_sql.RAW_LOAD_AUDIT,
    ingest.ingest_daily_rates: ingest_sql.RATES_AFTER_DAILY_LOAD,
    ingest.backfill_rates: ingest_sql.BACKFILLED_RATES,
    ingest.ingest_transfer_batches: ingest_sql.BATCH_REPORT,
    ingest.ingest_country_indicators: ingest_sql.YEARLY_INDICATORS,
    ingest.merge_rates: ingest_sql.MERGED_RATES,
    ingest.merge_transfer_batches: ingest_sql.MERGED_TRANSFERS,
    ingest.export_transfers_csv: ingest_sql.EXPORTED_TRANSFERS,
    ingest.enforce_transfer_schema: ingest_sql.SCHEMA_VIOLATIONS,
    ingest.find_bad_responses: ingest_sql.BAD_RESPONSES,
    ingest.decode_rate_payloads: ingest_sql.DECODED_QUOTES,
    ingest.select_quotes: ingest_sql.SELECTED_QUOTES,
    ingest.latest_quotes: ingest_sql.LATEST_QUOTES,
    ingest.decode_indicator_payloads: ingest_sql.DECODED_INDICATORS,
    ingest.indicator_revisions: ingest_sql.INDICATOR_REVISIONS,
    ingest.calibration_table: ingest_sql.CALIBRATION_TABLE,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.rate_freshness: quality_sql.RATE_FRESHNESS,
    quality.duplicate_transfer_ids: quality_sql.DUPLICATE_TRANSFER_IDS,
    quality.unaccepted_statuses: quality_sql.INVALID_STATUSES,
    quality.orphan_facts: quality_sql.ORPHAN_FACTS,
    quality.currency_for_country: quality_sql.PAYOUT_CURRENCY_VALIDATION,
    quality.reconcile_transfer_counts: quality_sql.TRANSFER_RECONCILIATION,
    quality.calendar_coverage: quality_sql.CALENDAR_COVERAGE,
    quality.rate_gaps: quality_sql.RATE_GAPS,
    quality.load_lateness: quality_sql.LOAD_LATENESS,
    fx.downsample_quotes: fx_sql.DOWNSAMPLED_QUOTES,
    fx.rolling_rate_volatility: fx_sql.ROLLING_VOLATILITY,
    fx.smoothed_rate_volatility: fx_sql.SMOOTHED_VOLATILITY,
    fx.rate_drawdowns: fx_sql.RATE_DRAWDOWNS,
    fx.currency_correlation: fx_sql.CURRENCY_CORRELATION,
    fx.rate_revision_history: fx_sql.REVISION_HISTORY,
    fx.restate_received_amounts: fx_sql.RESTATED_AMOUNTS,
    fx.transfers_asof_rate: fx_sql.TRANSFERS_ASOF_RATE,
    fx.transfers_rate_known_at_send: fx_sql.RATES_KNOWN_AT_SEND,
    fx.constant_currency_effect: fx_sql.CONSTANT_CURRENCY_EFFECT,
    fx.fx_timing_regret: fx_sql.TIMING_REGRET,
    fx.pending_value_at_risk: fx_sql.PENDING_VALUE_AT_RISK,
    flows.transfer_cube: flows_sql.TRANSFER_CUBE,
    flows.corridor_monthly_trend: flows_sql.CORRIDOR_MONTHLY_TREND,
    flows.cheapest_channel: flows_sql.CHEAPEST_CHANNEL,
    flows.net_bilateral_flows: flows_sql.NET_BILATERAL_FLOWS,
    flows.top_transfers_per_corridor: flows_sql.TOP_TRANSFERS,
    flows.running_destination_payout: flows_sql.PAYOUT_LEDGER,
    flows.pending_resolution: flows_sql.PENDING_RESOLUTION,
    flows.volume_concentration: flows_sql.VOLUME_CONCENTRATION,
    flows.fee_outliers: flows_sql.FEE_OUTLIERS,
    flows.suspected_double_sends: flows_sql.DOUBLE_SENDS,
    flows.channel_failure_spikes: flows_sql.FAILURE_SPIKES,
    flows.fees_vs_published_cost: flows_sql.FEES_VS_PUBLISHED_COST,
    flows.remittance_market_share: flows_sql.MARKET_SHARE,
    estimation.fee_confidence_intervals: estimation_sql.FEE_CONFIDENCE_INTERVALS,
    streaming.stream_ingest_rates: ingest_sql.DAILY_RATE_LOAD,
    streaming.stream_ingest_transfers: ingest_sql.ACCEPTED_TRANSFERS,
    streaming.stream_dedup_transfers: streaming_sql.DISTINCT_TRANSFERS,
    streaming.stream_current_rates: streaming_sql.CURRENT_RATES,
    streaming.stream_corridor_daily: streaming_sql.CORRIDOR_DAILY,
    streaming.stream_channel_health: streaming_sql.CHANNEL_HEALTH,
    streaming.stream_rate_feed_silences: streaming_sql.FEED_GAPS,
    streaming.stream_transfer_status: streaming_sql.STATUS_TOTALS,
    streaming.stream_convert_transfers: streaming_sql.CONVERTED_TRANSFERS,
}
