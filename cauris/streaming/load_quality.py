"""Daily counts of loaded rows that will fail the data quality checks, updated as loads arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cauris.functions.clock import utc_date
from cauris.functions.columns import any_of, collect_matching
from cauris.settings import CALENDAR_END, CALENDAR_START, STATUSES
from cauris.sources.scratch import materialize
from cauris.sources.warehouse import Warehouse
from cauris.streaming import changes
from cauris.streaming.runner import get_large_state_config, start_stream

LOAD_QUALITY = "current.load_quality"
FIRST_LOADS = "current.first_loads"

_COUNT_COLUMNS = ["rows_loaded", "null_ids", "bad_statuses", "orphan_rows"]


def start_load_quality(
    raw_transfers: DataFrame,
    reference_keys: dict[str, DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Count total rows, null ids, duplicates, invalid statuses and orphan rows per load date.

    `reference_keys` maps each foreign key column to a single-column DataFrame of its allowed values.
    One aggregation tracks both the daily counts and each id's first load date. All rows of an id
    except the earliest loaded count as duplicates, even if that row reaches the stream last.
    """
    has_id = F.col("transfert_id").isNotNull()
    load_date = utc_date("charge_le")
    null_id = F.lit(None).cast("string")
    null_date = F.lit(None).cast("date")
    grouping_keys = collect_matching(
        [
            (
                F.lit(True),
                F.struct(null_id.alias("transfert_id"), load_date.alias("load_date")),
            ),
            (has_id, F.struct("transfert_id", null_date.alias("load_date"))),
        ]
    )
    updates = (
        changes.add_micro_batch_id(_add_orphan_flag(raw_transfers, reference_keys))
        .withColumn("subject", F.explode(grouping_keys))
        .groupBy("subject.transfert_id", "subject.load_date")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.count_if(~has_id).alias("null_ids"),
            F.count_if(has_id & ~F.col("statut").isin(*STATUSES)).alias("bad_statuses"),
            F.count_if(has_id & F.col("is_orphan")).alias("orphan_rows"),
            *changes.latest_record_aggregates(-F.unix_date(load_date)),
        )
    )
    change_log = warehouse.table(FIRST_LOADS)
    report_table = warehouse.table(LOAD_QUALITY)
    changes.create_change_log(change_log, updates)
    report_table.create(
        _build_quality_report(updates.withColumn("first_loads", F.lit(0))).schema
    )

    def update_counts(batch_df: DataFrame, write_id: str) -> None:
        batch_df = materialize(batch_df)
        first_load_changes = changes.log_changes(
            change_log, batch_df.filter(has_id), write_id
        )
        report_table.replace(
            _merge_daily_counts(
                report_table.read(), batch_df.filter(~has_id), first_load_changes
            ),
            write_id,
        )

    config = get_large_state_config(warehouse.spark)
    return start_stream(
        updates, warehouse, LOAD_QUALITY, update_counts, every, config=config
    )


def _add_orphan_flag(
    raw_transfers: DataFrame, reference_keys: dict[str, DataFrame]
) -> DataFrame:
    df = raw_transfers.withColumn("devise_cible", F.upper("devise_cible"))
    orphan_conditions = [~F.col("date_transfert").between(CALENDAR_START, CALENDAR_END)]
    for column, keys in reference_keys.items():
        valid_keys = (
            keys.toDF(column).distinct().withColumn(f"known_{column}", F.lit(True))
        )
        df = df.join(valid_keys, column, "left")
        orphan_conditions.append(
            F.col(column).isNotNull() & F.col(f"known_{column}").isNull()
        )
    return df.withColumn("is_orphan", any_of(orphan_conditions))


def _merge_daily_counts(
    stored_counts: DataFrame, updated_counts: DataFrame, first_load_changes: DataFrame
) -> DataFrame:
    """Merge updated counts into the report, reassigning each id to its earliest load date.

    Counts only increase, so the maximum is the most recent value.
    """

    def first_load_deltas(record_column: str, delta: int) -> DataFrame:
        load_date = F.date_from_unix_date(-F.col(record_column)).alias("load_date")
        return first_load_changes.dropna(subset=record_column).select(
            load_date, F.lit(delta).alias("first_loads")
        )

    stored_first_loads = (
        F.col("rows_loaded") - F.col("null_ids") - F.col("repeated_rows")
    )
    combined = stored_counts.select(
        "load_date", *_COUNT_COLUMNS, stored_first_loads.alias("first_loads")
    )
    for df in (
        updated_counts,
        first_load_deltas("record", 1),
        first_load_deltas("displaced", -1),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    latest_counts = (F.max(name).alias(name) for name in _COUNT_COLUMNS)
    total_first_loads = F.zeroifnull(F.sum("first_loads")).alias("first_loads")
    return _build_quality_report(
        combined.groupBy("load_date").agg(*latest_counts, total_first_loads)
    )


def _build_quality_report(daily_counts: DataFrame) -> DataFrame:
    duplicate_count = F.col("rows_loaded") - F.col("null_ids") - F.col("first_loads")
    return daily_counts.select(
        "load_date",
        *_COUNT_COLUMNS[:2],
        duplicate_count.alias("repeated_rows"),
        *_COUNT_COLUMNS[2:],
    )
