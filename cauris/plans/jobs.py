"""Jobs that build the warehouse, or a single model, from the tables in a data directory.

Jobs that publish a table write it under `warehouse_dir` and return the stored table. If a raw
table has been loaded into that warehouse, it is read instead of the one in the data directory.
"""

import logging
from datetime import date, datetime, timezone
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession

from cauris.functions.clock import now, today
from cauris.functions.transfers import count_and_volume
from cauris.ingest import loads
from cauris.plans import build, dashboard, marts, refresh, staging, star, views
from cauris.plans.dimensions import build_calendar_dimension
from cauris.plans.staging import read_daily_rates, read_transfers
from cauris.quality.freshness import check_freshness, require_fresh
from cauris.quality.repair import REPAIRED_TRANSFERS
from cauris.settings import HISTORY_END, HISTORY_START
from cauris.sources.files import read_landing_lines
from cauris.sources.inputs import read_input_table, read_input_tables
from cauris.sources.scratch import temporary_results
from cauris.sources.warehouse import Warehouse, register_temp_view

log = logging.getLogger(__name__)


def run_recurring_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    backfill_start: date | None = None,
    backfill_end: date | None = None,
    as_of: datetime | None = None,
    report_only: bool = True,
    grain: str = "month",
) -> DataFrame:
    """Append landed data to the raw tables, rebuild and check all models, return control totals.

    If `backfill_start` is set, the rates are first replaced by a backfill up to `backfill_end`
    (default: today). Data loaded by a previous run is skipped. The rate feed's freshness at `as_of`
    (default: now) is stored. A failed check or stale feed raises unless `report_only` is set.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw_tables = {name: warehouse.table(f"raw.{name}") for name in build.RAW_TABLES}
    for table in raw_tables.values():
        loads.bootstrap_raw_table(table, data_dir)
    responses = read_input_table(spark, data_dir, "rate_responses")
    backfill_range = (
        (backfill_start, backfill_end or today()) if backfill_start else None
    )
    loads.append_landed(
        warehouse,
        responses,
        read_landing_lines(spark, data_dir, landing_dir),
        backfill_range,
    )

    raw_dfs = {name: table.read() for name, table in raw_tables.items()}
    freshness_table = warehouse.table(build.FRESHNESS_TABLE)
    freshness_table.replace(
        check_freshness(raw_dfs["taux_change"], "recupere_le", as_of or now())
    )
    log.info("freshness of the rate feed: %s", freshness_table.read().first().status)
    build_result = _run_build(warehouse, data_dir, report_only, grain)
    if not report_only:
        require_fresh(freshness_table.read())
    return build.compute_control_totals(raw_dfs | build_result.models)


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = HISTORY_START,
    end: Annotated[date, today] = HISTORY_END,
    skip_load: bool = False,
    skip_build: bool = False,
    report_only: bool = True,
    grain: str = "month",
) -> DataFrame:
    """Overwrite the raw tables with landed data, build and check all models, return headline KPIs.

    Skipping a stage keeps its output from the previous run. If no build has ever run, the raw
    table audit is returned instead. A failed check raises unless `report_only` is set.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not skip_load:
        landed_dfs = read_input_tables(
            spark, data_dir, "rate_responses", "transfer_batches"
        )
        audit = loads.replace_raw_layer(warehouse, *landed_dfs, start, end)
        if skip_build and not warehouse.table("marts.agg_kpi_global").exists():
            return audit
    if not skip_build:
        _run_build(warehouse, data_dir, report_only, grain)
    return build.read_headline_kpis(warehouse)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    report_only: bool = True,
    grain: str = "month",
    repaired: bool = False,
) -> DataFrame:
    """Publish and check the three views and eleven tables, and return their row counts.

    The build stops at the first layer that fails a check unless `report_only` is set. If
    `repaired` is set, transfers are read from the output of `repair_transfers`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    return _run_build(warehouse, data_dir, report_only, grain, repaired).inventory()


def refresh_changed_days(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = datetime(2026, 7, 1, tzinfo=timezone.utc),
    grain: str = "day",
) -> DataFrame:
    """Recompute the facts for days changed since the last write and return daily control totals.

    If the fact table does not exist, it is first built as of `cutoff`, partitioned by `grain`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw_layer = refresh.RawLayer(warehouse, data_dir)
    fact_table = warehouse.table(refresh.FACT_TABLE)
    with temporary_results():
        if not fact_table.exists():
            raw_layer.store_facts_as_of(fact_table, cutoff, grain)
        changed_days = raw_layer.refresh_facts(fact_table)
    return refresh.daily_control_totals(
        register_temp_view(fact_table.read(), fact_table.name), changed_days
    )


def clean_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stg_transferts view: transfers with a non-null ID, currency codes uppercased."""
    return register_temp_view(read_transfers(spark, data_dir), "stg_transferts")


def clean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stg_taux_change view: the latest fetched rate per day and currency."""
    rates = staging.clean_rates(read_input_table(spark, data_dir, "taux_change"))
    return register_temp_view(rates, "stg_taux_change")


def attach_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the int_transferts_avec_taux view: staged transfers joined to their daily rate."""
    staged_dfs = read_transfers(spark, data_dir), read_daily_rates(spark, data_dir)
    register_temp_view(
        views.build_transfers_with_rates_view(*staged_dfs), "int_transferts_avec_taux"
    )
    return star.attach_daily_rate(*staged_dfs)


def transfer_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    grain: str = "month",
) -> DataFrame:
    """Publish fct_transferts: every transfer with its daily market rate and estimated margin."""
    warehouse = Warehouse(spark, warehouse_dir)
    watermarks = refresh.RawLayer(warehouse, data_dir).marks()
    facts = star.build_transfer_facts(
        _read_transfers_with_rates(spark, data_dir, warehouse_dir)
    )
    return warehouse.publish_model(
        facts, "fct_transferts", by="date_id", grain=grain, notes=watermarks
    )


def wide_transfers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    grain: str = "month",
) -> DataFrame:
    """Publish obt_transferts: the star schema denormalized into one table for reporting tools."""
    reference_dfs = read_input_tables(
        spark, data_dir, "ref_devises", "ref_pays", "ref_canaux"
    )
    facts = star.build_transfer_facts(
        _read_transfers_with_rates(spark, data_dir, warehouse_dir)
    )
    wide = star.build_wide_transfers(
        facts, *reference_dfs, build_calendar_dimension(spark)
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.publish_model(wide, "obt_transferts", by="date_id", grain=grain)


def corridor_volumes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish agg_corridors: transfer volume and mean fee per corridor."""
    volumes = (
        _read_classified_transfers(spark, data_dir, warehouse_dir)
        .transform(star.with_zone, read_input_table(spark, data_dir, "ref_pays"))
        .transform(marts.corridor_volumes)
    )
    return Warehouse(spark, warehouse_dir).publish_model(volumes, "agg_corridors")


def channel_costs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish agg_couts_canal: mean fee and margin by channel, corridor type and zone."""
    costs = (
        _read_classified_transfers(spark, data_dir, warehouse_dir)
        .transform(star.with_zone, read_input_table(spark, data_dir, "ref_pays"))
        .transform(star.with_channel, read_input_table(spark, data_dir, "ref_canaux"))
        .transform(star.with_margin)
        .transform(marts.channel_costs)
    )
    return Warehouse(spark, warehouse_dir).publish_model(costs, "agg_couts_canal")


def fx_impact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish agg_impact_change: the min, mean and max amount received per 100,000 XOF net."""
    impact = _compute_fx_impact(spark, data_dir, warehouse_dir)
    return Warehouse(spark, warehouse_dir).publish_model(impact, "agg_impact_change")


def global_kpis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish agg_kpi_global: a single row of counts, volume, fees and FX risk exposure."""
    kpis = marts.global_kpis(_read_classified_transfers(spark, data_dir, warehouse_dir))
    return Warehouse(spark, warehouse_dir).publish_model(kpis, "agg_kpi_global")


def rate_index(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish agg_taux_journalier: daily rates rebased to 100 at each currency's earliest rate."""
    currencies = read_input_table(spark, data_dir, "ref_devises")
    index = marts.rate_index(
        read_daily_rates(spark, data_dir, warehouse_dir), currencies
    )
    return Warehouse(spark, warehouse_dir).publish_model(index, "agg_taux_journalier")


def first_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's earliest daily rate, which is the base rate for its index."""
    return marts.get_base_rates(read_daily_rates(spark, data_dir))


def dashboard_rate_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volatility chart data: each currency's index by date, last point flagged."""
    return dashboard.ordered_series(
        marts.rebase_rates(read_daily_rates(spark, data_dir))
    )


def series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's last date and index value, used to label the volatility chart."""
    return dashboard.series_endpoints(
        marts.rebase_rates(read_daily_rates(spark, data_dir))
    )


def dashboard_fx_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currencies by the spread between their best and worst day, for the FX table."""
    return dashboard.rank_fx_impact(_compute_fx_impact(spark, data_dir))


def dashboard_destination_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank destination and corridor type pairs by volume sent, for the volume chart."""
    successful_transfers = staging.filter_successful_transfers(
        read_transfers(spark, data_dir)
    )
    volumes = successful_transfers.groupBy("pays_cible", "devise_cible").agg(
        *count_and_volume()
    )
    classified_volumes = star.with_currency(
        volumes, read_input_table(spark, data_dir, "ref_devises")
    )
    return dashboard.rank_destinations(
        dashboard.destination_volumes(classified_volumes)
    )


def dashboard_channel_fees(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the fee chart's detail table and return the mean fee by channel and corridor type."""
    warehouse = Warehouse(spark, warehouse_dir)
    costs = channel_costs(spark, data_dir, warehouse.root.path)
    warehouse.publish_model(dashboard.channel_detail(costs), "dashboard_channel_detail")
    return dashboard.channel_fee_means(costs)


@temporary_results()
def _run_build(
    warehouse: Warehouse,
    data_dir: str,
    report_only: bool,
    grain: str,
    repaired: bool = False,
) -> build.BuildResult:
    watermarks = None if repaired else refresh.RawLayer(warehouse, data_dir).marks()
    sources = build.read_sources(warehouse.spark, data_dir, warehouse.root.path)
    source_table_names = dict(views.RAW_SOURCES)
    if repaired:
        source_table_names["transferts"] = REPAIRED_TRANSFERS
        sources["transferts"] = warehouse.table(REPAIRED_TRANSFERS).read()
    warehouse.publish_views(views.STAGING_VIEWS, source_table_names, data_dir)
    return build.build_models(sources, warehouse, report_only, grain, watermarks)


def _read_transfers_with_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    rates = read_daily_rates(spark, data_dir, warehouse_dir)
    return star.attach_daily_rate(read_transfers(spark, data_dir, warehouse_dir), rates)


def _read_classified_transfers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    transfers = read_transfers(spark, data_dir, warehouse_dir)
    currencies = read_input_table(spark, data_dir, "ref_devises")
    return star.with_fee_pct(star.with_currency(transfers, currencies))


def _compute_fx_impact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    return (
        _read_transfers_with_rates(spark, data_dir, warehouse_dir)
        .transform(star.with_currency, read_input_table(spark, data_dir, "ref_devises"))
        .transform(star.with_net_amount)
        .transform(star.convert_via_peg)
        .transform(marts.fx_impact)
    )
