"""Query plan regression tests for properties that matter at scale but not on small data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from cauris.estimation import jobs as estimation
from cauris.flows import jobs as flows
from cauris.fx import jobs as fx
from cauris.ingest import jobs as ingest
from cauris.ingest import loads
from cauris.plans import build
from cauris.plans.jobs import build_warehouse
from cauris.plans.refresh import RawLayer
from cauris.plans.sql import MODEL_INVENTORY
from cauris.quality import jobs as quality
from cauris.quality.checks import count_violations
from cauris.quality.rules import WAREHOUSE_CHECKS
from cauris.session import session_settings
from cauris.sources.warehouse import Warehouse
from tests.helpers import assert_matches_sql, get_physical_plan, collect_tuples
from tests.rows import day


@pytest.fixture(scope="module")
def data(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def models(spark, data):
    return build.define_models(build.read_sources(spark, data))


def get_plan_above_transfers_scan(plan: str) -> str:
    """Return the plan text above the transfers scan, which lists its downstream operators."""
    return plan[: plan.index("FileScan parquet [transfert_id")]


def test_wide_table_does_not_shuffle_transfers(models):
    operators = get_plan_above_transfers_scan(
        get_physical_plan(models["obt_transferts"])
    )
    assert operators.count("BroadcastHashJoin") == 5 and "Exchange" not in operators


def test_large_build_writes_transfers_without_shuffle(spark, data, monkeypatch):
    plans = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        plans.append(get_physical_plan(writer._df))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    monkeypatch.setattr("cauris.sources.tables._MOST_GATHERED_BYTES", 0)
    assert_matches_sql(build_warehouse(spark, data), MODEL_INVENTORY, data)
    assert ["Exchange" in get_plan_above_transfers_scan(plan) for plan in plans] == [
        False,
        False,
    ]


@pytest.mark.parametrize(
    "job",
    [
        fx.transfers_asof_rate,
        fx.transfers_rate_known_at_send,
        fx.restate_received_amounts,
        flows.fee_outliers,
        estimation.score_unusual_transfers,
        estimation.segment_transfers,
    ],
)
def test_transfers_are_not_shuffled_with_auto_broadcast_disabled(spark, data, job):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        operators = get_plan_above_transfers_scan(get_physical_plan(job(spark, data)))
    assert not re.search("Exchange|Sort|Python|Pandas", operators)


def test_global_kpis_scan_transfers_once(models):
    assert (
        get_physical_plan(models["agg_kpi_global"]).count(
            "FileScan parquet [transfert_id"
        )
        == 1
    )


def test_filters_and_projections_are_pushed_down(spark, data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(flows.corridor_monthly_trend(spark, data))
    assert "EqualTo(statut,SUCCESS)" in plan
    assert not re.search("heure_transfert|charge_le|devise|frais", plan)


def test_schema_enforcement_parses_json_once(spark, data):
    assert (
        get_physical_plan(ingest.enforce_transfer_schema(spark, data)).count(
            "from_json"
        )
        == 1
    )


def test_audit_sample_applies_group_limit_before_shuffle(spark, data):
    plan = get_physical_plan(estimation.audit_sample(spark, data))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_audit_sample_uses_two_window_stages_above_group_limit_threshold(spark, data):
    expected = collect_tuples(estimation.audit_sample(spark, data))
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}
    ):
        sample_df = estimation.audit_sample(spark, data)
        assert (
            get_physical_plan(sample_df).count("Window [") == 2
            and collect_tuples(sample_df) == expected
        )


@pytest.mark.parametrize(
    "model", ["stg_transferts", "fct_transferts", "obt_transferts"]
)
def test_model_checks_share_one_scan(models, model):
    checks = [check for check in WAREHOUSE_CHECKS if check.model == model]
    plan = get_physical_plan(count_violations(models, checks))
    assert plan.count("FileScan parquet [transfert_id") == 1


def test_duplicate_id_audit_semi_joins_before_shuffling_full_rows(spark, data):
    operators = get_plan_above_transfers_scan(
        get_physical_plan(quality.duplicate_transfer_ids(spark, data))
    )
    assert "LeftSemi" in operators.rsplit("Exchange", 1)[-1]


def test_merge_does_not_shuffle_existing_rows(spark, data):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(ingest.merge_transfer_batches(spark, data))
    assert "Exchange" not in get_plan_above_transfers_scan(plan)


def test_single_day_refresh_prunes_raw_tables_to_one_month(spark, data):
    warehouse = Warehouse(spark)
    for name in (loads.RAW_TRANSFERS, loads.RAW_RATES):
        loads.bootstrap_raw_table(warehouse.table(name), data)
    files = RawLayer(warehouse, data).facts_on([day("2025-03-27")]).inputFiles()
    assert files and all("period=2025-03-01" in file for file in files)
