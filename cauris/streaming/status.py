"""Track each transfer's current status, and adjust the running totals when a status changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cauris.functions import money
from cauris.functions.transfers import AMOUNT
from cauris.plans.staging import identified_transfers
from cauris.settings import PENDING
from cauris.sources.scratch import materialize
from cauris.sources.warehouse import Warehouse
from cauris.streaming.changes import (
    latest_record_aggregates,
    create_change_log,
    log_changes,
    add_micro_batch_id,
)
from cauris.streaming.runner import get_large_state_config, start_stream

STATUS_CHANGES = "current.status_changes"
STATUS_TOTALS = "current.status_totals"


def start_status_tracking(
    raw_transfers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track each transfer's current record, and apply every change to the totals."""
    # The struct fields are in order of precedence, so the maximum record is the current one.
    record = F.struct(
        "charge_le",
        (F.col("statut") != PENDING).alias("is_outcome"),
        "statut",
        "canal",
        AMOUNT,
    )
    records = add_micro_batch_id(identified_transfers(raw_transfers))
    updates = records.groupBy("transfert_id").agg(*latest_record_aggregates(record))
    change_log = warehouse.table(STATUS_CHANGES)
    totals_table = warehouse.table(STATUS_TOTALS)
    create_change_log(change_log, updates)
    totals_table.create(_compute_deltas(change_log.read([])).schema)

    def update_totals(batch_df: DataFrame, write_id: str) -> None:
        changes = log_changes(change_log, materialize(batch_df), write_id)
        totals_table.replace(
            _sum_deltas(totals_table.read().unionByName(_compute_deltas(changes))),
            write_id,
        )

    config = get_large_state_config(warehouse.spark)
    return start_stream(
        updates, warehouse, STATUS_TOTALS, update_totals, every, config=config
    )


def _compute_deltas(changes: DataFrame) -> DataFrame:
    """Return signed deltas that add each new record to the totals and retract the one it replaced."""

    def build_delta(record: Column, sign: int) -> Column:
        return F.struct(
            record["canal"].alias("canal"),
            record["statut"].alias("statut"),
            F.when(record.isNotNull(), sign).cast("long").alias("transferts"),
            money.multiply(record[AMOUNT], sign).alias("volume_xof"),
        )

    deltas = F.array(
        build_delta(F.col("record"), 1), build_delta(F.col("displaced"), -1)
    )
    return changes.select(F.inline(deltas)).filter(F.col("transferts").isNotNull())


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("transferts", "volume_xof"))
    return deltas.groupBy("canal", "statut").agg(*sums).filter(F.col("transferts") > 0)
