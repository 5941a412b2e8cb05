"""Parse landing JSON lines into raw transfer rows. One invalid line rejects its entire batch."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauris.functions.clock import month_start
from cauris.functions.transfers import AMOUNT, FEE
from cauris.operators.joins import lookup
from cauris.operators.records import enforce_schema
from cauris.operators.spread import repartition_if_small
from cauris.schemas import TRANSFER_COLUMNS, TRANSFER_SCHEMA
from cauris.sources.scratch import materialize

LINEAGE_COLUMNS = ("batch_id", "line_no")


class ValidatedBatches(NamedTuple):
    """The rows of the valid batches, and the validation result for every batch."""

    rows: DataFrame
    verdicts: DataFrame


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed record, with `is_valid` and its schema `violations`."""
    return enforce_schema(lines, TRANSFER_SCHEMA)


def batch_verdicts(records: DataFrame) -> DataFrame:
    """Return each batch's total and invalid line counts, and whether it is accepted."""
    invalid_count = F.count_if(~F.col("is_valid"))
    return records.groupBy("batch_id").agg(
        F.count("*").alias("line_count"),
        invalid_count.alias("bad_lines"),
        (invalid_count == 0).alias("accepted"),
    )


def filter_accepted_rows(
    records: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the records of accepted batches, with their landing timestamp and lineage columns."""
    rejected_ids = validation_results.filter(~F.col("accepted")).select("batch_id")
    accepted = lookup(records, rejected_ids, ["batch_id"], "left_anti")
    return accepted.select(
        *TRANSFER_COLUMNS, F.col("landed_at").alias("charge_le"), *LINEAGE_COLUMNS
    )


def validate_batches(lines: DataFrame) -> ValidatedBatches:
    """Parse the lines once, and return the accepted rows and per-batch validation results.

    Batches are validated with an aggregation and filtered with an anti join, so even a very large
    batch never has to be processed by a single task.
    """
    records = materialize(
        parse_lines(repartition_if_small(lines, *LINEAGE_COLUMNS)).drop("violations")
    )
    validation_results = materialize(batch_verdicts(records))
    return ValidatedBatches(
        filter_accepted_rows(records, validation_results), validation_results
    )


def build_batch_report(
    validation_results: DataFrame, loaded_rows: DataFrame
) -> DataFrame:
    """Join each batch's validation result with its loaded row count and volume."""
    totals = loaded_rows.groupBy("batch_id").agg(
        F.count("*").alias("rows_loaded"), F.sum(AMOUNT).alias("volume_xof")
    )
    return validation_results.join(totals, "batch_id", "left").fillna(
        0, ["rows_loaded"]
    )


def summarise_schema_violations(lines: DataFrame) -> DataFrame:
    """Count the lines and batches that violate the schema, by column and violation type."""
    return (
        parse_lines(lines)
        .select("batch_id", F.inline_outer("violations"))
        .filter(F.col("problem").isNotNull())
        .groupBy("column_name", "problem")
        .agg(
            F.count("*").alias("bad_lines"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("batch_id").alias("first_batch_id"),
        )
    )


def summarise_monthly_storage(df: DataFrame) -> DataFrame:
    """Return monthly control totals and file counts. `df` must be read directly from files."""
    # Two distinct counts in one aggregation would expand every input row into three.
    month = month_start("date_transfert")
    id_counts = df.groupBy(month).agg(F.count_distinct("transfert_id").alias("ids"))
    file_totals = df.groupBy(month, F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"),
        F.sum(AMOUNT).alias("volume"),
        F.sum(FEE).alias("fees"),
    )
    partial_totals = file_totals.unionByName(id_counts, allowMissingColumns=True)
    return partial_totals.groupBy("month_start").agg(
        F.sum("rows").alias("row_count"),
        F.sum("ids").alias("distinct_ids"),
        F.sum("volume").alias("volume_xof"),
        F.sum("fees").alias("frais_xof"),
        F.count("file").alias("data_files"),
    )
