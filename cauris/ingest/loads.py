"""Raw layer loads. Each validates its input, writes atomically and logs rejects to an audit table.

Raw rows carry the ID of their source response or batch, and are written last. Appends skip data
that is already loaded, so an interrupted load is safe to rerun. An append with a `load_id` writes
all of its input instead, using the ID as an idempotency key.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cauris.errors import EmptyLoadError
from cauris.functions.clock import timestamp_literal, now
from cauris.functions.transfers import AMOUNT
from cauris.ingest import indicators, rates, transfers
from cauris.ingest.responses import find_bad_responses
from cauris.operators.joins import lookup
from cauris.operators.spread import repartition_if_small
from cauris.schemas import LOADED_RATE_SCHEMA, LOADED_TRANSFER_SCHEMA
from cauris.session import run_concurrently
from cauris.sources.inputs import input_table_exists, read_input_table
from cauris.sources.scratch import materialize, stored_result, temporary_results
from cauris.sources.tables import StoredTable
from cauris.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_RATES = "raw.taux_change"
RAW_TRANSFERS = "raw.transferts"
RAW_INDICATORS = "raw.wb_remittances"
REJECTED_RESPONSES = "audit.rejected_responses"
BATCH_VERDICTS = "audit.batch_verdicts"


class _RawLayout(NamedTuple):
    schema: StructType
    day: str
    origin: str
    stamp: str


_LAYOUTS = {
    "taux_change": _RawLayout(
        LOADED_RATE_SCHEMA, "date_taux", "response_id", "recupere_le"
    ),
    "transferts": _RawLayout(
        LOADED_TRANSFER_SCHEMA, "date_transfert", "batch_id", "charge_le"
    ),
}


class LoadAudit(NamedTuple):
    """The number of rows a load wrote, and the table's row count after the load."""

    table: StoredTable
    rows_loaded: int
    rows_in_table: int

    def with_control_totals(self, date_column: str, value_column: str) -> DataFrame:
        """Return the audit as one row, with the date range and the exact sum of `value_column`."""
        return self.table.read().agg(
            F.lit(self.table.name).alias("table_name"),
            F.lit(self.rows_loaded).cast("long").alias("rows_loaded"),
            F.count("*").alias("rows_in_table"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
            F.sum(value_column).alias("control_total"),
        )


def require_non_empty(df: DataFrame, table_name: str) -> DataFrame:
    """Return `df` unchanged, or raise `EmptyLoadError` if it is empty."""
    if df.isEmpty():
        raise EmptyLoadError(
            f"nothing to load into {table_name}; the table was left as it was"
        )
    return df


def audit_load(table: StoredTable, write_label: str) -> LoadAudit:
    """Count the rows in one write and in the whole table, using file metadata."""
    count_tasks = [table.written(write_label).count, table.read().count]
    audit = LoadAudit(table, *run_concurrently(table.spark, count_tasks))
    log.info(
        "%s: %d rows loaded, %d held",
        table.name,
        audit.rows_loaded,
        audit.rows_in_table,
    )
    return audit


def to_raw_schema(history: DataFrame, table: StoredTable) -> DataFrame:
    """Conform historical rows to the raw table schema, with nulls for missing lineage columns."""
    schema = _LAYOUTS[table.name].schema
    missing_fields = (field for field in schema if field.name not in history.columns)
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return history.withColumns(null_columns).select(*schema.fieldNames())


def bootstrap_raw_table(table: StoredTable, data_dir: str) -> None:
    """Seed a new raw table from the data directory, so that loads do not hide existing history."""
    source_table = StoredTable(table.spark, f"{data_dir}/raw/{table.name}")
    has_history = (
        input_table_exists(table.spark, data_dir, table.name) or source_table.exists()
    )
    if has_history and not table.exists():
        history = to_raw_schema(
            read_input_table(table.spark, data_dir, table.name), table
        )
        table.append(history, by=_get_date_column(table), kind="history")


def create_raw_table(table: StoredTable) -> None:
    """Create an empty raw table if it does not exist."""
    table.create(_LAYOUTS[table.name].schema, _get_date_column(table))


def append_raw(df: DataFrame, table: StoredTable, load_id: str | None = None) -> str:
    """Append `df` idempotently, preserving duplicates within it, and return the write label."""
    if not load_id and table.name in _LAYOUTS and table.exists():
        _, _, source_id_column, timestamp_column = _LAYOUTS[table.name]
        loaded_keys = (
            table.read(table.periods_of(df))
            .select(source_id_column, timestamp_column)
            .dropna()
            .distinct()
        )
        df = lookup(df, loaded_keys, [source_id_column, timestamp_column], "left_anti")
    return table.append(df, load_id, _get_date_column(table))


def append_batch(
    df: DataFrame, table: StoredTable, load_id: str | None = None
) -> LoadAudit:
    """Append `df` and audit the load. Raise `EmptyLoadError` if `df` is empty."""
    return audit_load(
        table, append_raw(require_non_empty(df, table.name), table, load_id)
    )


def replace_table(df: DataFrame, table: StoredTable) -> LoadAudit:
    """Overwrite the table and audit the load. Raise `EmptyLoadError` if `df` is empty."""
    return audit_load(
        table,
        table.replace(require_non_empty(df, table.name), by=_get_date_column(table)),
    )


def report(
    table: StoredTable, audit_records: DataFrame, load_id: str | None = None
) -> None:
    """Append records to an audit table with the current time as `reported_at`."""
    table.append(
        audit_records.withColumn("reported_at", timestamp_literal(now())),
        load_id,
        "reported_at",
    )


def _get_date_column(table: StoredTable) -> str | None:
    return _LAYOUTS[table.name].day if table.name in _LAYOUTS else None


def validate_and_audit_rates(
    warehouse: Warehouse, responses: DataFrame, kind: str, load_id: str | None = None
) -> DataFrame:
    """Validate and materialize responses of the given kind, and log rejects to the audit table."""
    responses = repartition_if_small(responses, "response_id")
    validated = materialize(rates.validate_rate_responses(responses, kind))
    report(
        warehouse.table(REJECTED_RESPONSES),
        find_bad_responses(validated, "rates"),
        load_id,
    )
    return validated


@temporary_results()
def append_daily_rates(
    warehouse: Warehouse, responses: DataFrame, load_id: str | None = None
) -> LoadAudit:
    """Append quotes from the 'latest' responses, plus the pegged rate, to the raw rate table."""
    validated = validate_and_audit_rates(warehouse, responses, rates.LATEST, load_id)
    return append_batch(
        rates.build_raw_rates(validated), warehouse.table(RAW_RATES), load_id
    )


@temporary_results()
def backfill_rates(
    warehouse: Warehouse, responses: DataFrame, start: date, end: date
) -> LoadAudit:
    """Overwrite the raw rate table with quotes from the 'range' responses between two dates.

    All existing rows are deleted, even outside the range, so a short range shifts the index base.
    """
    validated = validate_and_audit_rates(warehouse, responses, rates.RANGE)
    return replace_table(
        rates.build_raw_rates(validated, start, end), warehouse.table(RAW_RATES)
    )


def load_batches(
    warehouse: Warehouse, lines: DataFrame, load_id: str | None = None
) -> transfers.ValidatedBatches:
    """Log each batch's validation result, then append the valid batches to the raw transfers."""
    batches = transfers.validate_batches(lines)
    report(warehouse.table(BATCH_VERDICTS), batches.verdicts, load_id)
    append_raw(batches.rows, warehouse.table(RAW_TRANSFERS), load_id)
    return batches


@stored_result
def append_transfer_batches(
    warehouse: Warehouse, lines: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Append the valid batches to the raw transfers, and return a report covering all batches."""
    batches = load_batches(warehouse, lines, load_id)
    return transfers.build_batch_report(batches.verdicts, batches.rows)


@temporary_results()
def append_landed(
    warehouse: Warehouse,
    responses: DataFrame,
    lines: DataFrame,
    backfill: tuple[date, date] | None = None,
) -> None:
    """Run the recurring loads in order: an optional backfill, daily rates, then transfers.

    An empty rate feed does not block the transfer load; the freshness check reports it.
    """
    if backfill:
        backfill_rates(warehouse, responses, *backfill)
    try:
        append_daily_rates(warehouse, responses)
    except EmptyLoadError as error:
        log.warning("%s", error)
        create_raw_table(warehouse.table(RAW_RATES))
    load_batches(warehouse, lines)


@temporary_results()
def replace_transfers(warehouse: Warehouse, lines: DataFrame) -> LoadAudit:
    """Overwrite the raw transfer table with the valid batches."""
    batches = transfers.validate_batches(lines)
    report(warehouse.table(BATCH_VERDICTS), batches.verdicts)
    return replace_table(batches.rows, warehouse.table(RAW_TRANSFERS))


def replace_raw_layer(
    warehouse: Warehouse, responses: DataFrame, lines: DataFrame, start: date, end: date
) -> DataFrame:
    """Overwrite the raw rate and transfer tables, and return one audit row for each."""
    rate_audit, transfer_audit = run_concurrently(
        warehouse.spark,
        [
            lambda: backfill_rates(warehouse, responses, start, end),
            lambda: replace_transfers(warehouse, lines),
        ],
    )
    return rate_audit.with_control_totals("date_taux", "taux").unionByName(
        transfer_audit.with_control_totals("date_transfert", AMOUNT)
    )


@temporary_results()
def replace_indicators(
    warehouse: Warehouse,
    responses: DataFrame,
    countries: DataFrame,
    first_year: int,
    last_year: int,
) -> LoadAudit:
    """Overwrite the yearly indicator table. Past years get revised, so it needs a full refresh."""
    responses = repartition_if_small(responses, "response_id")
    validated = materialize(indicators.validate_indicator_responses(responses))
    report(
        warehouse.table(REJECTED_RESPONSES), find_bad_responses(validated, "indicators")
    )
    yearly_values = materialize(
        indicators.build_yearly_indicators(validated, countries, first_year, last_year)
    )
    return replace_table(yearly_values, warehouse.table(RAW_INDICATORS))
