"""Test that recurring loads extend the history and propagate to models, views and refreshes."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from cauris import settings
from cauris.errors import QualityError
from cauris.functions.clock import today
from cauris.ingest import jobs as ingest
from cauris.plans import build, jobs, refresh
from cauris.plans.views import STAGING_VIEWS
from cauris.quality.jobs import audit_stale_facts
from cauris.session import session_settings
from cauris.sources.scratch import temporary_results
from cauris.sources.warehouse import Warehouse
from tests.helpers import collect_tuples
from tests.odd_tables import make_edge_case_tables
from tests.rows import (
    batch,
    day,
    make_rate_fetch,
    write_input_file,
    payload,
    quote,
    response,
    make_transfer,
)


@pytest.fixture
def data(make_data):
    """Create a history of five transfers and one rate, plus a new transfer and rate correction."""
    return make_data(
        transferts=[make_transfer(f"t{n}") for n in range(4)]
        + [make_transfer("quiet", "2024-01-09")],
        taux_change=[make_rate_fetch("2024-01-02", "NGN", 1400)],
        transfer_batches=batch(1, payload("landed")),
        rate_responses=[response(1, [quote()], at="2024-01-02 09:00")],
    )


@pytest.mark.parametrize("separate_warehouse", [True, False])
def test_models_include_historical_and_ingested_rows(
    spark, data, warehouse_dir, separate_warehouse
):
    root = warehouse_dir if separate_warehouse else data
    ingest.ingest_transfer_batches(spark, data, root)
    assert jobs.transfer_facts(spark, data, root).count() == 6
    assert collect_tuples(jobs.global_kpis(spark, data, root), "transferts_total") == [
        (6,)
    ]


def test_recurring_loads_are_idempotent_across_interruptions(
    spark, data, warehouse_dir, stopping_at
):
    for nth in (1, 1, 2, 4):
        with stopping_at(nth, after=True):
            jobs.run_recurring_loads(spark, data, warehouse_dir)
    totals = collect_tuples(jobs.run_recurring_loads(spark, data, warehouse_dir))
    assert len(totals) == 16 and set(totals) >= {
        ("transferts", 6, 60_000),
        ("taux_change", 3, 1400 + Decimal("1500.5") + Decimal("655.957")),
        ("fct_transferts", 6, 5 * Decimal("1500.5")),
        ("dim_canaux", 3, None),
    }


def test_run_backfills_to_today_and_fails_on_stale_feed(spark, data, warehouse_dir):
    write_input_file(
        data, "rate_responses", [response(2, [quote(today().isoformat())], "range")]
    )
    with pytest.raises(QualityError, match="no rate was fetched"):
        jobs.run_recurring_loads(
            spark,
            data,
            warehouse_dir,
            backfill_start=day("2024-06-01"),
            report_only=False,
        )
    warehouse = Warehouse(spark, warehouse_dir)
    ngn_rates_df = (
        warehouse.table("raw.taux_change").read().filter("devise_cible = 'NGN'")
    )
    assert collect_tuples(ngn_rates_df, "date_taux") == [
        (day("2024-01-02"),),
        (today(),),
    ]
    assert collect_tuples(warehouse.table(build.FRESHNESS_TABLE).read(), "status") == [
        ("error",)
    ]


def test_new_session_reads_live_views_and_detects_stale_facts(
    spark, data, warehouse_dir
):
    with session_settings(spark, {settings.DATABASE_KEY: "daily"}):
        jobs.build_warehouse(spark, data, warehouse_dir)
        ingest.ingest_daily_rates(spark, data, warehouse_dir)
        ingest.ingest_transfer_batches(spark, data, warehouse_dir)
    new_session = spark.newSession()
    Warehouse(new_session, warehouse_dir).attach()
    assert len(new_session.catalog.listTables("daily")) == 2 * 14
    for prefix in ("", "daily."):
        assert new_session.table(f"{prefix}int_transferts_avec_taux").count() == 6
        assert new_session.table(f"{prefix}fct_transferts").count() == 5
    assert (
        new_session.table("daily.obt_transferts").columns
        == new_session.table("obt_transferts").columns
    )
    assert collect_tuples(audit_stale_facts(new_session, data, warehouse_dir)) == [
        (day("2024-01-02"), "NGN", 4, 5, 40_000, 50_000, 1400, Decimal("1500.5"))
    ]
    jobs.refresh_changed_days(spark, data, warehouse_dir)
    assert audit_stale_facts(new_session, data, warehouse_dir).isEmpty()


def test_published_views_match_staging_job_output(spark, make_data):
    data = make_data(**make_edge_case_tables())
    warehouse = Warehouse(spark)
    warehouse.publish_views(
        STAGING_VIEWS, {name: f"raw.{name}" for name in build.RAW_TABLES}, data
    )
    staging_jobs = jobs.clean_transfers, jobs.clean_rates, jobs.attach_daily_rate
    for name, job in zip(STAGING_VIEWS, staging_jobs):
        view_df = warehouse.model(name)
        expected_df = job(spark, data)
        assert view_df.dtypes == expected_df.dtypes and collect_tuples(
            view_df
        ) == collect_tuples(expected_df)


@pytest.mark.parametrize("job", [jobs.attach_daily_rate, jobs.build_warehouse])
def test_intermediate_view_is_readable_after_scratch_cleanup(spark, data, job):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with temporary_results():
            job(spark, data)
        rates = collect_tuples(
            spark.table("int_transferts_avec_taux"), "taux_marche_eur"
        )
    assert rates == [(None,), *[(1400,)] * 4]


def test_refresh_resumes_from_published_facts_watermark(spark, data, warehouse_dir):
    def refresh_and_verify() -> list[tuple]:
        totals_df = jobs.refresh_changed_days(spark, data, warehouse_dir)
        changed_days = collect_tuples(totals_df.filter("changed"), "date_id")
        rebuilt_models = build.define_models(
            build.read_sources(spark, data, warehouse_dir)
        )
        published_df = Warehouse(spark, warehouse_dir).table(refresh.FACT_TABLE).read()
        assert collect_tuples(published_df) == collect_tuples(
            rebuilt_models["fct_transferts"]
        )
        return changed_days

    for job in (
        ingest.ingest_daily_rates,
        ingest.ingest_transfer_batches,
        jobs.transfer_facts,
    ):
        job(spark, data, warehouse_dir)
    assert refresh_and_verify() == []
    late_payload = payload("late", date_transfert='"2024-01-05"')
    write_input_file(
        data, "transfer_batches", batch(2, late_payload, landed="2020-01-01 00:00")
    )
    ingest.ingest_transfer_batches(spark, data, warehouse_dir)
    assert refresh_and_verify() == [(day("2024-01-05"),)]
    assert refresh_and_verify() == []
    write_input_file(
        data, "rate_responses", [response(2, [quote("2024-01-09")], "range")]
    )
    ingest.backfill_rates(spark, data, warehouse_dir)
    assert len(refresh_and_verify()) == 3


def test_overflow_raises_with_ansi_mode_disabled(spark, make_data):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        jobs.corridor_volumes(
            non_ansi_session, make_data(transferts=[make_transfer("t1", fee=10**20)])
        )
