"""Helpers for building small input tables. All rows are synthetic test data."""

import json
import os
import uuid
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cauris.schemas import TABLE_SCHEMAS, TRANSFER_COLUMNS

RECEIVED = "BX.TRF.PWKR.CD.DT"
INBOUND_COST = "SI.RMT.COST.IB.ZS"

SAMPLE_REFERENCE_DATA = {
    "ref_pays": [
        ("Senegal", "SEN", "UEMOA", "XOF"),
        ("Cote d'Ivoire", "CIV", "UEMOA", "XOF"),
        ("Mali", "MLI", "UEMOA", "XOF"),
        ("Benin", "BEN", "UEMOA", "XOF"),
        ("Togo", "TGO", "UEMOA", "XOF"),
        ("Nigeria", "NGA", "ZMAO", "NGN"),
        ("Ghana", "GHA", "ZMAO", "GHS"),
    ],
    "ref_devises": [
        ("XOF", "Franc", True),
        ("NGN", "Naira", False),
        ("GHS", "Cedi", False),
    ],
    "ref_canaux": [
        ("mobile_money", "Phone"),
        ("cash_pickup", "Cash"),
        ("carte", "Card"),
    ],
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_transfer(
    transfer_id: str | None,
    transfer_date: str = "2024-01-02",
    at: str | None = "10:00:00",
    source: str = "Senegal",
    to: str = "Nigeria",
    currency: str = "NGN",
    channel: str = "mobile_money",
    amount: int | str = 10_000,
    fee: int | str = 200,
    status: str = "SUCCESS",
    loaded: str | None = None,
) -> tuple:
    """Build a `transferts` row. The load time defaults to 20:00 UTC on the transfer date."""
    amount_and_fee = Decimal(amount), Decimal(fee)
    loaded_at = parse_utc_timestamp(loaded or f"{transfer_date} 20:00")
    return (
        transfer_id,
        day(transfer_date),
        at,
        source,
        to,
        "XOF",
        currency,
        channel,
        *amount_and_fee,
        status,
        loaded_at,
    )


def make_rate_fetch(
    rate_date: str,
    currency: str,
    rate: int | str | None,
    at: str | None = None,
    base: str = "EUR",
) -> tuple:
    """Build a `taux_change` row. The fetch time defaults to 07:00 UTC on the rate date."""
    decimal_rate = None if rate is None else Decimal(rate)
    return (
        day(rate_date),
        base,
        currency,
        decimal_rate,
        parse_utc_timestamp(at or f"{rate_date} 07:00"),
    )


def payload(transfer_id: str = "t", without: str = "", **json_texts: str) -> str:
    """Build a transfer as a JSON line. `json_texts` overrides or adds fields with raw JSON text."""
    values = dict(zip(TRANSFER_COLUMNS, make_transfer(transfer_id)))
    json_fields = {
        name: (
            str(value) if isinstance(value, Decimal) else json.dumps(value, default=str)
        )
        for name, value in values.items()
        if name != without
    }
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}' for name, text in (json_fields | json_texts).items()
        )
        + "}"
    )


def batch(
    batch_id: int, *payloads: str | None, landed: str = "2024-01-03 04:00"
) -> list[tuple]:
    """Build the `transfer_batches` rows for one landing file."""
    return [
        (batch_id, line_no, parse_utc_timestamp(landed), text)
        for line_no, text in enumerate(payloads, start=1)
    ]


def quote(
    rate_date: str = "2024-01-02", currency: str = "NGN", rate=1500.5, base: str = "EUR"
) -> dict:
    return {"date": rate_date, "base": base, "quote": currency, "rate": rate}


def response(
    response_id: int,
    body: list | str | None,
    kind: str = "latest",
    status: int | None = 200,
    at: str = "2024-01-02 07:00",
) -> tuple:
    """Build a `rate_responses` row, or an `indicator_responses` row if `kind` is an indicator code."""
    text = json.dumps(body) if isinstance(body, list) else body
    return response_id, kind, status, text, parse_utc_timestamp(at)


def page(*observations: tuple) -> list:
    """Build an indicator response body from (country code, year, value) tuples."""
    fields = ("countryiso3code", "date", "value")
    return [
        {"page": 1, "pages": 1},
        [dict(zip(fields, observation)) for observation in observations],
    ]


def make_remittance(
    country: str, year: int, received: float | None = None, cost: float | None = None
) -> tuple:
    """Build a `wb_remittances` row."""
    country_code = country[:3].upper()
    return (
        country_code,
        country,
        year,
        received,
        None,
        cost,
        None,
        parse_utc_timestamp("2025-05-01 00:00"),
    )


def backdate_file(file_path: Path, age: timedelta) -> None:
    mtime = (datetime.now() - age).timestamp()
    os.utime(file_path, (mtime, mtime))


def write_input_file(
    data_dir: str | Path,
    table_name: str,
    rows: list[tuple] | pa.Table,
    age: timedelta = timedelta(),
) -> None:
    """Append a Parquet file to an input table and backdate its modification time by `age`."""
    if not isinstance(rows, pa.Table):
        schema = pa.schema(
            field.with_nullable(True)
            for field in to_arrow_schema(TABLE_SCHEMAS[table_name])
        )
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(rows, file_path)
    backdate_file(file_path, age)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables, splitting the supplied rows round-robin into up to three files each."""
    for table_name in TABLE_SCHEMAS:
        rows = (SAMPLE_REFERENCE_DATA | tables).get(table_name, [])
        num_files = min(3, len(rows)) if table_name in tables and rows else 1
        for file_index in range(num_files):
            write_input_file(data_dir, table_name, rows[file_index::num_files])
    return str(data_dir)
