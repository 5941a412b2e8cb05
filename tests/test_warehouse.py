"""Test warehouse models against hand-computed results, and build and refresh failure recovery."""

from decimal import Decimal

import pytest

from cauris.errors import QualityError
from cauris.ingest import jobs as ingest
from cauris.plans import build, jobs
from cauris.plans.dimensions import build_calendar_dimension
from cauris.sources.warehouse import Warehouse
from tests.helpers import collect_tuples
from tests.rows import (
    batch,
    day,
    make_rate_fetch,
    write_input_file,
    payload,
    quote,
    response,
    make_transfer,
    write_tables,
)

FIRST = "2024-01-01"
SECOND = "2024-01-02"
THIRD = "2024-01-03"
EXAMPLE = {
    "taux_change": [
        make_rate_fetch(FIRST, "NGN", 1000),
        make_rate_fetch(SECOND, "NGN", 1400),
        make_rate_fetch(SECOND, "ngn", 1500, at=f"{SECOND} 07:05"),
        make_rate_fetch(FIRST, "GHS", 13),
        make_rate_fetch(SECOND, "GHS", "13.65"),
        make_rate_fetch(SECOND, "GHS", None, at=f"{SECOND} 07:05"),
        make_rate_fetch(FIRST, "USD", "1.1"),
        make_rate_fetch(FIRST, "XOF", "655.957"),
        make_rate_fetch(SECOND, "XOF", "655.957"),
    ],
    "transferts": [
        make_transfer("t1", FIRST, amount=100_000, fee=2_000),
        make_transfer("t2", SECOND, currency="ngn", amount=50_000, fee=1_500),
        make_transfer("t3", SECOND, None, "Mali", "Ghana", "GHS", "carte", 20_000, 201),
        make_transfer(
            "t4",
            FIRST,
            None,
            "Senegal",
            "Cote d'Ivoire",
            "XOF",
            "cash_pickup",
            40_000,
            1000,
        ),
        make_transfer("t5", THIRD, amount=10_000, fee=400),
        make_transfer("t6", FIRST, None, "Togo", "Togo", "XOF", "cash_pickup", 0, 0),
        make_transfer(
            "t7", FIRST, None, "Benin", "Ghana", "GHS", "carte", 30_000, 900, "FAILED"
        ),
        make_transfer(
            "t8", SECOND, None, "Mali", "Senegal", "XOF", "carte", 5_000, 100, "PENDING"
        ),
        make_transfer(None),
    ],
}


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("example"), **EXAMPLE)
    build_result = build.build_models(
        build.read_sources(spark, data_dir), Warehouse(spark)
    )
    assert len(build_result.checks.failures) == 33 and not build_result.checks.failed
    return build_result.models


def test_wide_table_measures(models):
    measures = (
        "marge_estimee_xof",
        "montant_net_xof",
        "taux_frais_pct",
        "montant_recu_devise_cible",
    )
    assert collect_tuples(models["obt_transferts"], "transfert_id", *measures) == [
        ("t1", 0, 98_000, 2, Decimal("149400.036893")),
        ("t2", 500, 48_500, 3, Decimal("110906.66004")),
        ("t3", -199, 19_799, Decimal("1.005"), Decimal("412.003149599")),
        ("t4", 200, 39_000, Decimal("2.5"), Decimal("39000.000000269")),
        ("t5", 200, 9_600, 4, None),
        ("t6", 0, 0, None, 0),
        ("t7", 300, 29_100, 3, Decimal("576.714632208")),
        ("t8", 0, 4_900, 2, Decimal("4900.000000241")),
    ]


def test_corridor_volumes(models):
    assert collect_tuples(
        models["agg_corridors"].drop("zone_cible", "type_corridor", "devise_cible")
    ) == [
        ("Mali", "Ghana", 1, 20_000, 19_799, 201, 20_000, Decimal("1.01")),
        ("Senegal", "Cote d'Ivoire", 1, 40_000, 39_000, 1_000, 40_000, Decimal("2.5")),
        ("Senegal", "Nigeria", 3, 160_000, 156_100, 3_900, 53_333, 3),
        ("Togo", "Togo", 1, 0, 0, 0, 0, None),
    ]


def test_channel_costs(models):
    assert collect_tuples(models["agg_couts_canal"].drop("canal", "type_corridor")) == [
        ("Card", "ZMAO", 1, 20_000, Decimal("1.01"), 201, -199),
        ("Cash", "UEMOA", 2, 40_000, Decimal("2.5"), 500, 100),
        ("Phone", "ZMAO", 3, 160_000, 3, 1_300, 233),
    ]


def test_fx_impact(models):
    assert collect_tuples(
        models["agg_impact_change"].drop("nom_devise", "parite_fixe_eur")
    ) == [
        ("Avec risque de change", "GHS", 1, 2_081, 2_081, 2_081, 0),
        ("Avec risque de change", "NGN", 2, 152_449, 190_561, 228_674, 50),
        ("Sans risque de change", "XOF", 1, 100_000, 100_000, 100_000, 0),
    ]


def test_global_kpis(models):
    expected = 8, 6, 75.0, 220_000, 5_101, Decimal("2.5"), 4, Decimal("81.8")
    assert collect_tuples(models["agg_kpi_global"]) == [expected]


def test_rate_index(models):
    assert collect_tuples(
        models["agg_taux_journalier"], "devise_cible", "indice_base_100"
    ) == [
        ("GHS", 100),
        ("GHS", 105),
        ("NGN", 100),
        ("NGN", 150),
        ("XOF", 100),
        ("XOF", 100),
    ]


def test_calendar_dimension(spark):
    sunday = day("2024-03-31")
    monday = day("2024-04-01")
    calendar_rows = collect_tuples(build_calendar_dimension(spark, sunday, monday))
    assert calendar_rows == [(sunday, 1, 3, 1, 2024), (monday, 2, 4, 2, 2024)]
    with pytest.raises(ValueError, match="after its end"):
        build_calendar_dimension(spark, monday, sunday)


def test_missing_reference_tables_fall_back_to_defaults(spark, tmp_path):
    write_input_file(
        tmp_path, "transferts", [make_transfer("t1", to="Burkina Faso", currency="XOF")]
    )
    costs_df = jobs.channel_costs(spark, str(tmp_path))
    labels = collect_tuples(costs_df, "libelle_canal", "type_corridor", "zone_cible")
    assert labels == [("Mobile Money", "Sans risque de change", "UEMOA")]


def test_interrupted_build_recovers_and_deduplicates_reloaded_rates(
    spark, models, make_data, warehouse_dir, stopping_at
):
    data_dir = make_data(**EXAMPLE)
    with stopping_at(7):
        jobs.build_warehouse(spark, data_dir, warehouse_dir)
    write_input_file(data_dir, "taux_change", EXAMPLE["taux_change"])
    inventory_df = jobs.build_warehouse(spark, data_dir, warehouse_dir)
    assert collect_tuples(inventory_df.groupBy("kind").count()) == [
        ("table", 11),
        ("view", 3),
    ]
    for name, expected_df in models.items():
        assert collect_tuples(spark.sql(f"SELECT * FROM {name}")) == collect_tuples(
            expected_df
        )


def test_failed_quality_check_aborts_build_before_next_layer(
    spark, make_data, warehouse_dir
):
    data_dir = make_data(transferts=[make_transfer("t1", channel="pigeon")])
    with pytest.raises(QualityError, match=r"relationships\(fct_transferts.canal\): 1"):
        jobs.build_warehouse(spark, data_dir, warehouse_dir, report_only=False)
    warehouse = Warehouse(spark, warehouse_dir)
    assert not warehouse.table("marts.obt_transferts").exists()
    check_results_df = warehouse.table(build.CHECK_RESULTS_TABLE).read()
    assert collect_tuples(
        check_results_df.filter("status = 'fail'"), "column_name", "failures"
    ) == [("canal", 1)]


def test_end_to_end_run_can_skip_load_or_build(spark, make_data, warehouse_dir):
    data_dir = make_data(
        rate_responses=[response(1, [quote()], "range")],
        transfer_batches=batch(1, payload("a")),
    )

    def run_pipeline(**options):
        return jobs.run_end_to_end(spark, data_dir, warehouse_dir, **options)

    assert collect_tuples(run_pipeline(skip_build=True), "rows_loaded") == [(1,), (2,)]
    write_input_file(data_dir, "transfer_batches", batch(2, payload("a")))
    summary_cols = "transferts_total", "checks_failed"
    assert collect_tuples(
        run_pipeline(skip_load=True, report_only=False), *summary_cols
    ) == [(1, 0)]
    assert collect_tuples(run_pipeline(skip_build=True), *summary_cols) == [(1, 0)]
    with pytest.raises(QualityError, match="unique"):
        run_pipeline(skip_load=True, report_only=False)
    assert collect_tuples(run_pipeline(), *summary_cols) == [(2, 3)]


def test_reports_read_ingested_data_when_data_dir_is_warehouse_dir(spark, make_data):
    data_dir = make_data(
        rate_responses=[response(1, [quote()])], transfer_batches=batch(1, payload())
    )
    ingest.ingest_daily_rates(spark, data_dir, warehouse_dir=data_dir)
    ingest.ingest_transfer_batches(spark, data_dir, warehouse_dir=data_dir)
    facts_df = jobs.transfer_facts(spark, data_dir, warehouse_dir=data_dir)
    assert collect_tuples(facts_df, "transfert_id", "taux_marche_eur") == [
        ("t", Decimal("1500.5"))
    ]


def test_refresh_overwrites_only_changed_partitions_and_matches_full_rebuild(
    spark, make_data, warehouse_dir, stopping_at
):
    late_arrival_ts = "2026-07-01 00:00"
    data_dir = make_data(**EXAMPLE)
    write_input_file(
        data_dir,
        "taux_change",
        [
            make_rate_fetch(THIRD, "NGN", 1600, late_arrival_ts),
            make_rate_fetch(FIRST, "NGN", None, late_arrival_ts),
        ],
    )
    write_input_file(
        data_dir,
        "transferts",
        [
            make_transfer("t9", loaded=late_arrival_ts),
            make_transfer(None, FIRST, loaded=late_arrival_ts),
        ],
    )
    with stopping_at(2):
        jobs.refresh_changed_days(spark, data_dir, warehouse_dir)
    fact_table = Warehouse(spark, warehouse_dir).table("marts.fct_transferts")
    assert fact_table.read().count() == 8
    unchanged_partition_files = fact_table.read([day(FIRST)]).inputFiles()

    for _ in range(2):
        totals_df = jobs.refresh_changed_days(spark, data_dir, warehouse_dir)
        assert collect_tuples(totals_df.filter("changed"), "date_id") == [
            (day(SECOND),),
            (day(THIRD),),
        ]
        assert collect_tuples(fact_table.read()) == collect_tuples(
            jobs.transfer_facts(spark, data_dir)
        )
        assert fact_table.read([day(FIRST)]).inputFiles() == unchanged_partition_files


def test_channel_fees_dashboard_publishes_detail_table(
    spark, models, make_data, warehouse_dir
):
    jobs.dashboard_channel_fees(spark, make_data(**EXAMPLE), warehouse_dir)
    detail_df = (
        Warehouse(spark, warehouse_dir).table("marts.dashboard_channel_detail").read()
    )
    assert collect_tuples(detail_df) == collect_tuples(
        models["agg_couts_canal"].drop("canal", "volume_xof")
    )
