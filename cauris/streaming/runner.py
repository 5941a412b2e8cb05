"""Helpers for starting streaming queries whose micro-batches take effect exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cauris.session import session_settings
from cauris.settings import get_shuffle_partitions
from cauris.sources.scratch import materialize, temporary_results
from cauris.sources.upserts import upsert_rows
from cauris.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, str], object]

_MAX_SMALL_STATE_PARTITIONS = 200
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_small_state_config(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config for state that is bounded by the date range.

    Shuffle partitions are capped because each one writes a state file per micro-batch.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = min(
        get_shuffle_partitions(spark), max(cores, 8), _MAX_SMALL_STATE_PARTITIONS
    )
    return {"spark.sql.shuffle.partitions": str(partitions)}


def get_large_state_config(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB config for state that grows with the data. Session settings take priority."""
    return {
        key: spark.conf.get(key, value) for key, value in _ROCKSDB_STATE_CONFIG.items()
    }


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "update",
    config: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, write_id)` on each micro-batch's new or changed rows.

    After a restart, Spark replays the unfinished micro-batch with the same rows. The `write_id` is
    also the same and acts as an idempotency key, so writes already committed under it are no-ops.

    If the trigger interval `every` is set, e.g. "4 hours", the query runs until it is stopped.
    Otherwise it processes the available data and terminates, and the next run resumes from there.
    """

    @temporary_results()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # A query copies the session config when it starts, so the overrides can be reverted afterwards.
    with session_settings(warehouse.spark, config or {}):
        return writer.start()


def start_upserts(
    aggregated: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    keys: Sequence[str],
    partition_column: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, rewriting only the changed monthly partitions."""
    table = warehouse.table(table_name)
    table.create(aggregated.schema, partition_column)

    def upsert_batch(batch_df: DataFrame, write_id: str) -> None:
        upsert_rows(table, materialize(batch_df), keys, write_id)

    config = get_small_state_config(warehouse.spark)
    return start_stream(
        aggregated, warehouse, table_name, upsert_batch, every, config=config
    )
