"""The full build: fourteen models in four layers, each reading the published upstream models."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauris.operators.reports import union_all
from cauris.plans import dimensions, marts, staging, star, views
from cauris.quality.checks import CheckResults, run_checks
from cauris.quality.rules import WAREHOUSE_CHECKS
from cauris.schemas import MONEY
from cauris.session import run_concurrently
from cauris.sources.inputs import read_input_table
from cauris.sources.warehouse import TABLE, VIEW, Warehouse

log = logging.getLogger(__name__)

Tables = dict[str, DataFrame]

RAW_TABLES = ("transferts", "taux_change")
REFERENCE_TABLES = ("ref_pays", "ref_devises", "ref_canaux")
CHECK_RESULTS_TABLE = "audit.quality_report"
FRESHNESS_TABLE = "audit.rate_freshness"

_TRANSFER_GRAIN_MODELS = ("fct_transferts", "obt_transferts")

# The column whose exact sum is each table's control total. Dimensions have none.
_CONTROL_COLUMNS = {
    **dict.fromkeys(["taux_change", "stg_taux_change", "agg_taux_journalier"], "taux"),
    **dict.fromkeys(["transferts", "stg_transferts"], "montant_source_xof"),
    **dict.fromkeys(["int_transferts_avec_taux", "fct_transferts"], "taux_marche_eur"),
    **dict.fromkeys(["agg_corridors", "agg_couts_canal"], "volume_xof"),
    "obt_transferts": "montant_recu_devise_cible",
    "agg_kpi_global": "volume_total_xof",
    "agg_impact_change": "recu_moyen",
}


def _define_staging_layer(tables: Tables) -> Tables:
    transfers = staging.clean_transfers(tables["transferts"])
    rates = staging.clean_rates(tables["taux_change"])
    return {
        "stg_transferts": transfers,
        "stg_taux_change": rates,
        "int_transferts_avec_taux": views.build_transfers_with_rates_view(
            transfers, rates
        ),
    }


def _define_star_layer(tables: Tables) -> Tables:
    transfers_with_rates = star.attach_daily_rate(
        tables["stg_transferts"], tables["stg_taux_change"]
    )
    return {
        "fct_transferts": star.build_transfer_facts(transfers_with_rates),
        "dim_devises": dimensions.build_currency_dimension(tables["ref_devises"]),
        "dim_corridor": dimensions.build_country_dimension(tables["ref_pays"]),
        "dim_canaux": dimensions.build_channel_dimension(tables["ref_canaux"]),
        "dim_temps": dimensions.build_calendar_dimension(
            tables["transferts"].sparkSession
        ),
    }


def _define_wide_layer(tables: Tables) -> Tables:
    star_schema = (
        "fct_transferts",
        "dim_devises",
        "dim_corridor",
        "dim_canaux",
        "dim_temps",
    )
    return {
        "obt_transferts": star.build_wide_transfers(
            *(tables[name] for name in star_schema)
        ),
        "agg_taux_journalier": marts.rate_index(
            tables["stg_taux_change"], tables["dim_devises"]
        ),
    }


def _define_aggregate_layer(tables: Tables) -> Tables:
    wide_df = tables["obt_transferts"]
    return {
        "agg_corridors": marts.corridor_volumes(wide_df),
        "agg_couts_canal": marts.channel_costs(wide_df),
        "agg_impact_change": marts.fx_impact(wide_df),
        "agg_kpi_global": marts.global_kpis(wide_df),
    }


_LAYERS: tuple[tuple[str, Callable[[Tables], Tables]], ...] = (
    (VIEW, _define_staging_layer),
    (TABLE, _define_star_layer),
    (TABLE, _define_wide_layer),
    (TABLE, _define_aggregate_layer),
)


@dataclass(frozen=True)
class BuildResult:
    """The published models, their materialization (view or table) and the quality check results."""

    models: Tables
    kinds: dict[str, str]
    checks: CheckResults

    def inventory(self) -> DataFrame:
        """Return each model's kind and row count, computed from the published data."""
        return union_all(
            df.agg(
                F.lit(name).alias("model"),
                F.lit(self.kinds[name]).alias("kind"),
                F.count("*").alias("row_count"),
            )
            for name, df in self.models.items()
        )


def compute_control_totals(tables: Tables) -> DataFrame:
    """Return each table's row count and the exact sum of its control column."""
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(_CONTROL_COLUMNS.get(name, F.lit(None)))
            .cast(MONEY)
            .alias("control_total"),
        )
        for name, df in tables.items()
    )


def read_sources(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> Tables:
    """Read the source tables, preferring the warehouse's raw tables where they exist."""
    names = RAW_TABLES + REFERENCE_TABLES
    return {
        name: read_input_table(spark, data_dir, name, warehouse_dir) for name in names
    }


def define_models(sources: Tables) -> Tables:
    """Return every model as a DataFrame, without publishing anything."""
    models: Tables = {}
    for _, define_layer in _LAYERS:
        models |= define_layer(sources | models)
    return models


def build_models(
    sources: Tables,
    warehouse: Warehouse,
    report_only: bool = False,
    grain: str = "month",
    watermarks: dict | None = None,
) -> BuildResult:
    """Publish every model, run its quality checks and store the check results.

    Each layer is checked before the next is built, and a failure raises `QualityError`, so bad
    data does not propagate downstream. With `report_only`, everything is built and then checked.
    Every table is fully overwritten, so an interrupted build can safely be rerun.

    The fact and wide tables are partitioned by date at the given `grain`. They are stored with
    `watermarks`, from which a later incremental refresh resumes.
    """

    def publish(name: str, df: DataFrame, kind: str) -> DataFrame:
        write_options = (
            dict(by="date_id", grain=grain, notes=watermarks)
            if name in _TRANSFER_GRAIN_MODELS
            else {}
        )
        return warehouse.publish_model(df, name, kind, **write_options)

    models: Tables = {}
    kinds: dict[str, str] = {}
    results = CheckResults()
    for layer_number, (kind, define_layer) in enumerate(_LAYERS, start=1):
        layer_models = define_layer(sources | models)
        writes = [partial(publish, name, df, kind) for name, df in layer_models.items()]
        models.update(zip(layer_models, run_concurrently(warehouse.spark, writes)))
        kinds.update(dict.fromkeys(layer_models, kind))
        log.info("published %s", ", ".join(layer_models))

        if report_only and layer_number < len(_LAYERS):
            continue
        pending_checks = [
            c
            for c in WAREHOUSE_CHECKS
            if c.model in models and c not in results.failures
        ]
        results |= run_checks(models, pending_checks)
        warehouse.table(CHECK_RESULTS_TABLE).replace(results.report(warehouse.spark))
        if not report_only:
            results.require_passed()
    return BuildResult(models, kinds, results)


def read_headline_kpis(warehouse: Warehouse) -> DataFrame:
    """Read the published global KPIs, adding the maximum FX spread and the failed check count."""
    impact = warehouse.table("marts.agg_impact_change").read()
    checks = warehouse.table(CHECK_RESULTS_TABLE).read()
    kpis = warehouse.table("marts.agg_kpi_global").read()
    return kpis.select(
        "*",
        impact.agg(F.max("ecart_max_pct")).scalar().alias("ecart_max_pct"),
        checks.agg(F.count_if(F.col("status") == "fail"))
        .scalar()
        .alias("checks_failed"),
    )
