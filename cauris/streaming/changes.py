"""Change data capture for streams: track each transfer's latest record and the one it replaced.

The latest record is held in Spark's state store as an aggregate, so a micro-batch only looks up
its own ids, and rows with the same id are partially aggregated before the shuffle. An aggregate
does not expose its previous value, so changes are also written to a change log, partitioned by the
day the stream first saw the id. A new id reads nothing from the log, and an updated id reads only
its own partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.operators.joins import lookup
from cauris.sources.tables import StoredTable

_ID_COLUMN = "transfert_id"


def add_micro_batch_id(stream: DataFrame) -> DataFrame:
    """Add `increment`, the timestamp that identifies the micro-batch and is stable across replays."""
    return stream.withColumn("increment", F.current_timestamp())


def latest_record_aggregates(record: Column) -> list[Column]:
    """Return aggregate expressions for the maximum `record` and its change-tracking columns.

    `is_change` is true if that record first arrived in this micro-batch, and `is_new` if the key
    did. `first_seen` is the timestamp of the key's first micro-batch.
    """
    latest = F.max(
        F.struct(
            record.alias("record"), (-F.unix_micros("increment")).alias("earliness")
        )
    )
    return [
        latest["record"].alias("record"),
        (-latest["earliness"] == F.unix_micros(F.max("increment"))).alias("is_change"),
        (F.min("increment") == F.max("increment")).alias("is_new"),
        F.min("increment").alias("first_seen"),
    ]


def create_change_log(change_log: StoredTable, updates: DataFrame) -> None:
    """Create the change log table for a stream aggregated with `latest_record_aggregates`."""
    entries = updates.select(
        _ID_COLUMN, "record", "first_seen", F.col("record").alias("displaced")
    )
    change_log.create(entries.schema, by="first_seen", grain="day")


def log_changes(
    change_log: StoredTable, updates: DataFrame, write_id: str
) -> DataFrame:
    """Idempotently append a micro-batch's changes to the change log and return them.

    Each row holds the new value in `record` and the previous value in `displaced`.
    """
    if not change_log.holds(write_id):
        changed = updates.filter("is_change")
        updated = changed.filter(~F.col("is_new"))
        previous = (
            lookup(
                change_log.read(change_log.periods_of(updated)),
                updated.select(_ID_COLUMN),
                [_ID_COLUMN],
                "left_semi",
            )
            .groupBy(_ID_COLUMN)
            .agg(F.max("record").alias("displaced"))
        )
        change_log.append(
            lookup(
                changed.select(_ID_COLUMN, "record", "first_seen"),
                previous,
                [_ID_COLUMN],
            ),
            write_id,
        )
    return change_log.written(write_id)
