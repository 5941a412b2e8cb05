"""Jobs that load, merge, inspect and export the landing data in a data directory."""

from datetime import date
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauris.functions.clock import this_year, today
from cauris.ingest import indicators, loads, merges, rates, responses, transfers
from cauris.schemas import TRANSFER_COLUMNS, TRANSFER_SCHEMA
from cauris.settings import FIRST_INDICATOR_YEAR, HISTORY_END, HISTORY_START
from cauris.sources import files
from cauris.sources.inputs import read_input_table, read_input_tables
from cauris.sources.scratch import materialize, new_scratch_path
from cauris.sources.tables import MAX_ROWS_PER_FILE
from cauris.sources.warehouse import Warehouse


def load_raw_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = HISTORY_START,
    end: Annotated[date, today] = HISTORY_END,
) -> DataFrame:
    """Bootstrap or rebuild the raw rates and transfers from landing data, and audit both loads."""
    inputs = read_input_tables(spark, data_dir, "rate_responses", "transfer_batches")
    return loads.replace_raw_layer(Warehouse(spark, warehouse_dir), *inputs, start, end)


def ingest_daily_rates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append the daily quotes and the pegged XOF rate to the raw rate table, and return it."""
    warehouse = _bootstrap_warehouse(spark, data_dir, warehouse_dir)
    rate_responses = read_input_table(spark, data_dir, "rate_responses")
    return (
        loads.append_daily_rates(warehouse, rate_responses, load_id)
        .table.read()
        .drop("response_id")
    )


def backfill_rates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = HISTORY_START,
    end: Annotated[date, today] = HISTORY_END,
) -> DataFrame:
    """Overwrite the raw rate table with quotes from the 'range' responses between two dates."""
    warehouse = _bootstrap_warehouse(spark, data_dir, warehouse_dir)
    rate_responses = read_input_table(spark, data_dir, "rate_responses")
    return (
        loads.backfill_rates(warehouse, rate_responses, start, end)
        .table.read()
        .drop("response_id")
    )


def ingest_transfer_batches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append batches that pass schema validation to the raw transfers, and report on each batch.

    Batches are read from the JSON Lines files in `landing_dir` if given, or else from the landing
    table. With a `warehouse_dir`, the raw table is bootstrapped from the data directory's
    transfers; without one, it starts empty.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir:
        loads.bootstrap_raw_table(warehouse.table(loads.RAW_TRANSFERS), data_dir)
    lines = files.read_landing_lines(spark, data_dir, landing_dir)
    return loads.append_transfer_batches(warehouse, lines, load_id)


def read_typed_json(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    report_only: bool = True,
) -> DataFrame:
    """Parse landing lines into typed transfers without loading them; invalid lines get null fields.

    If `report_only` is false, an invalid line raises `DataError`.
    """
    records = transfers.parse_lines(
        files.read_landing_lines(spark, data_dir, landing_dir)
    )
    if not report_only:
        location = F.format_string("batch %d, line %d", *transfers.LINEAGE_COLUMNS)
        records = files.validate_records(records, location)
    fields = (
        F.when(F.col("is_valid"), F.col(name)).alias(name) for name in TRANSFER_COLUMNS
    )
    return records.select(*transfers.LINEAGE_COLUMNS, "is_valid", *fields)


def compact_raw_transfers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_file_rows: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Compact fragmented partitions of the raw transfers, and return monthly storage statistics."""
    table = Warehouse(spark, warehouse_dir).table(loads.RAW_TRANSFERS)
    loads.bootstrap_raw_table(table, data_dir)
    table.compact(max_file_rows)
    return transfers.summarise_monthly_storage(table.read())


def ingest_country_indicators(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_year: int = FIRST_INDICATOR_YEAR,
    last_year: Annotated[int, this_year] = HISTORY_END.year,
) -> DataFrame:
    """Overwrite the yearly country indicator table with the latest values from the responses."""
    inputs = read_input_tables(spark, data_dir, "indicator_responses", "ref_pays")
    warehouse = Warehouse(spark, warehouse_dir)
    return loads.replace_indicators(
        warehouse, *inputs, first_year, last_year
    ).table.read()


def merge_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert newly fetched quotes into the daily rates, and return each row's merge action."""
    inputs = read_input_tables(spark, data_dir, "taux_change", "rate_responses")
    return merges.merge_rates(Warehouse(spark, warehouse_dir), *inputs)


def merge_transfer_batches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    grain: str = "month",
) -> DataFrame:
    """Upsert landing batches into the current transfers, and return each row's merge action."""
    inputs = read_input_tables(spark, data_dir, "transferts", "transfer_batches")
    return merges.merge_transfer_batches(
        Warehouse(spark, warehouse_dir), *inputs, grain
    )


def export_transfers_csv(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the raw transfers as CSV to `export_dir`/current, and read the export back."""
    output_dir = export_dir or new_scratch_path(spark, "exports")
    files.export_csv(
        read_input_table(spark, data_dir, "transferts").select(*TRANSFER_COLUMNS),
        output_dir,
    )
    return files.read_csv_export(spark, output_dir, TRANSFER_SCHEMA)


def enforce_transfer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema violations in the landing lines by column, to diagnose rejected batches."""
    return transfers.summarise_schema_violations(
        read_input_table(spark, data_dir, "transfer_batches")
    )


def find_bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid rate and indicator responses with their rejection reasons."""
    bad_rates = responses.find_bad_responses(
        _read_validated_rates(spark, data_dir), "rates"
    )
    bad_indicators = responses.find_bad_responses(
        _read_validated_indicators(spark, data_dir), "indicators"
    )
    return bad_rates.unionByName(bad_indicators)


def decode_rate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quotes from the valid responses, for tracing a stored rate to its source."""
    return rates.decode_rate_payloads(_read_validated_rates(spark, data_dir))


def select_quotes(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Preview the euro quotes of all responses between two dates, including the pegged XOF rate."""
    validated = materialize(_read_validated_rates(spark, data_dir))
    return rates.build_raw_rates(validated, start, end).drop("response_id")


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each currency pair in the provider's responses."""
    return rates.get_latest_quotes(decode_rate_payloads(spark, data_dir))


def decode_indicator_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per indicator, country and year, including those not loaded."""
    return indicators.decode_indicator_payloads(
        _read_validated_indicators(spark, data_dir)
    )


def indicator_revisions(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_INDICATOR_YEAR,
    last_year: Annotated[int, this_year] = HISTORY_END.year,
) -> DataFrame:
    """Return the values a refresh would add, revise or remove in the yearly indicator table."""
    stored, countries = read_input_tables(spark, data_dir, "wb_remittances", "ref_pays")
    validated = _read_validated_indicators(spark, data_dir)
    refreshed = indicators.build_yearly_indicators(
        validated, countries, first_year, last_year
    )
    return indicators.find_indicator_revisions(stored, refreshed)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest published share of remittances received and sending cost."""
    return indicators.build_calibration_table(
        read_input_table(spark, data_dir, "wb_remittances")
    )


def _read_validated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.validate_rate_responses(
        read_input_table(spark, data_dir, "rate_responses")
    )


def _read_validated_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.validate_indicator_responses(
        read_input_table(spark, data_dir, "indicator_responses")
    )


def _bootstrap_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Return the warehouse, bootstrapping its raw rate table from the data directory if missing."""
    warehouse = Warehouse(spark, warehouse_dir)
    loads.bootstrap_raw_table(warehouse.table(loads.RAW_RATES), data_dir)
    return warehouse
