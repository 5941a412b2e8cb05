"""Upserts of landing data into current-state tables. Stale records never overwrite newer ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauris.ingest import loads, rates
from cauris.ingest.transfers import LINEAGE_COLUMNS, validate_batches
from cauris.operators.latest import keep_latest
from cauris.plans.staging import RATE_KEY_COLUMNS, clean_rates
from cauris.schemas import TRANSFER_COLUMNS
from cauris.settings import PENDING
from cauris.sources.upserts import upsert_if_newer
from cauris.sources.warehouse import Warehouse

CURRENT_RATES = "current.taux_change"
CURRENT_TRANSFERS = "current.transferts"

_MERGE_KEY = ["transfert_id"]


def get_latest_transfers(raw_transfers: DataFrame) -> DataFrame:
    """Return the latest row per ID. Ties prefer a non-PENDING status, then the greatest values."""
    tiebreakers = [name for name in TRANSFER_COLUMNS if name not in _MERGE_KEY]
    order_by = ["charge_le", F.col("statut") != PENDING, *tiebreakers]
    return keep_latest(
        raw_transfers.filter(F.col("transfert_id").isNotNull()), _MERGE_KEY, order_by
    )


def merge_rates(
    warehouse: Warehouse, raw_rates: DataFrame, responses: DataFrame
) -> DataFrame:
    """Upsert 'latest' responses into the daily rate table, seeded from `raw_rates` if missing."""
    table = warehouse.table(CURRENT_RATES)
    if not table.exists():
        table.replace(clean_rates(raw_rates), by="date_taux")
    validated = loads.validate_and_audit_rates(warehouse, responses, rates.LATEST)
    updates = clean_rates(rates.build_raw_rates(validated))
    return upsert_if_newer(
        table, updates, RATE_KEY_COLUMNS, version=["recupere_le", "taux"]
    )


def merge_transfer_batches(
    warehouse: Warehouse,
    raw_transfers: DataFrame,
    lines: DataFrame,
    grain: str = "month",
) -> DataFrame:
    """Upsert valid batches into the current transfer table, seeded from `raw_transfers` if missing.

    A new table is partitioned by `grain`. The merge rewrites only the affected partitions.
    """
    table = warehouse.table(CURRENT_TRANSFERS)
    if not table.exists():
        table.replace(
            get_latest_transfers(raw_transfers), by="date_transfert", grain=grain
        )
    batches = validate_batches(lines)
    loads.report(warehouse.table(loads.BATCH_VERDICTS), batches.verdicts)
    updates = keep_latest(
        batches.rows, _MERGE_KEY, ["charge_le", *LINEAGE_COLUMNS]
    ).drop(*LINEAGE_COLUMNS)
    return upsert_if_newer(table, updates, _MERGE_KEY, version=["charge_le"])
