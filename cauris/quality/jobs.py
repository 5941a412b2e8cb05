"""Data quality and audit jobs for the tables in a data directory."""

from datetime import date, datetime, timedelta, timezone
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession

from cauris.functions.clock import now
from cauris.plans import build
from cauris.plans.dimensions import build_calendar_dimension
from cauris.plans.staging import get_rate_keys, read_transfers
from cauris.quality import audits, freshness, repair
from cauris.quality.checks import run_checks
from cauris.quality.rules import WAREHOUSE_CHECKS
from cauris.settings import (
    CALENDAR_END,
    CALENDAR_START,
    FRESHNESS_ERROR,
    FRESHNESS_WARN,
    HISTORY_CUTOFF,
)
from cauris.sources.inputs import read_input_table, read_input_tables
from cauris.sources.warehouse import Warehouse


def quality_report(
    spark: SparkSession,
    data_dir: str,
    report_only: bool = True,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report failure counts for the 33 model checks, without publishing any model.

    All checks are evaluated. Unless `report_only` is set, any failure then raises `QualityError`.
    """
    models = build.define_models(build.read_sources(spark, data_dir, warehouse_dir))
    results = run_checks(models, WAREHOUSE_CHECKS)
    if not report_only:
        results.require_passed()
    return results.report(spark)


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: Annotated[datetime, now] = HISTORY_CUTOFF,
    warn_after: timedelta = FRESHNESS_WARN,
    error_after: timedelta = FRESHNESS_ERROR,
    report_only: bool = True,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Check the freshness of the rate feed at `as_of`, which defaults to now on the command line.

    Unless `report_only` is set, exceeding the error threshold raises `QualityError`.
    """
    rates_df = read_input_table(spark, data_dir, "taux_change", warehouse_dir)
    freshness_df = freshness.check_freshness(
        rates_df, "recupere_le", as_of, warn_after, error_after
    )
    if not report_only:
        freshness.require_fresh(freshness_df)
    return freshness_df


def repair_transfers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Correct misspelled labels, keep one valid record per ID, and quarantine all other rows.

    `build_warehouse` reads the valid rows when `repaired` is set. The raw table is not modified.
    """
    raw_df = read_input_table(spark, data_dir, "transferts", warehouse_dir)
    reference_dfs = read_input_tables(
        spark, data_dir, "ref_pays", "ref_devises", "ref_canaux"
    )
    return repair.store_repaired(
        Warehouse(spark, warehouse_dir), raw_df, *reference_dfs
    )


def audit_stale_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the dates and currencies whose published facts are stale because of later loads.

    Only reads the models a build published in `warehouse_dir`, which defaults to `data_dir`.
    """
    warehouse = Warehouse(spark, warehouse_dir or data_dir)
    return audits.find_stale_facts(
        *map(warehouse.model, ["fct_transferts", "int_transferts_avec_taux"])
    )


def rate_freshness(
    spark: SparkSession,
    data_dir: str,
    first_check: datetime = datetime(2024, 1, 1, 12, tzinfo=timezone.utc),
    last_check: datetime = datetime(2027, 1, 7, 12, tzinfo=timezone.utc),
    every: timedelta = timedelta(days=1),
    warn_after: timedelta = FRESHNESS_WARN,
    error_after: timedelta = FRESHNESS_ERROR,
) -> DataFrame:
    """Report the age of the latest rate fetch and its freshness status at each check time."""
    rates_df = read_input_table(spark, data_dir, "taux_change")
    return freshness.compute_freshness_history(
        rates_df, "recupere_le", first_check, last_check, every, warn_after, error_after
    )


def duplicate_transfer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transfer IDs, distinguishing reloads from conflicting versions."""
    return audits.find_duplicate_transfer_ids(
        read_input_table(spark, data_dir, "transferts")
    )


def unaccepted_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid statuses and the transfer volume they exclude from reports."""
    return audits.find_invalid_statuses(read_transfers(spark, data_dir))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transfers whose currency, destination, channel or date has no dimension match."""
    dimension_keys = {
        "devise_cible": read_input_table(spark, data_dir, "ref_devises").select(
            "code_devise"
        ),
        "pays_cible": read_input_table(spark, data_dir, "ref_pays").select("pays"),
        "canal": read_input_table(spark, data_dir, "ref_canaux").select("canal"),
        "date_id": build_calendar_dimension(spark).select("date_id"),
    }
    facts_df = read_transfers(spark, data_dir).withColumnRenamed(
        "date_transfert", "date_id"
    )
    return audits.find_orphan_facts(facts_df, dimension_keys)


def currency_for_country(
    spark: SparkSession, data_dir: str, report_only: bool = True
) -> DataFrame:
    """Compare each recorded payout currency with the destination country's currency.

    Unless `report_only` is set, an unknown destination raises `DataError`.
    """
    countries_df = read_input_table(spark, data_dir, "ref_pays")
    return audits.validate_payout_currencies(
        read_transfers(spark, data_dir), countries_df, report_only
    )


def reconcile_transfer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw transfers with the reports, breaking down excluded rows by reason."""
    raw_df = read_input_table(spark, data_dir, "transferts")
    return audits.reconcile_transfer_counts(raw_df, _read_rate_keys(spark, data_dir))


def calendar_coverage(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Report rate coverage and the number of transfers without a rate for each calendar day."""
    transfers_df = read_transfers(spark, data_dir)
    return audits.compute_calendar_coverage(
        transfers_df, _read_rate_keys(spark, data_dir), start, end
    )


def rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each date range with missing rates and the transfers it left unconverted."""
    return audits.find_rate_gaps(
        read_transfers(spark, data_dir), _read_rate_keys(spark, data_dir)
    )


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving transfers and the number of transfer dates affected per load date."""
    return audits.compute_load_lateness(read_input_table(spark, data_dir, "transferts"))


def _read_rate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_rate_keys(read_input_table(spark, data_dir, "taux_change"))
