"""Test that small inputs are repartitioned for parallelism and large inputs are not shuffled."""

import pytest
from pyspark.sql import functions as F

from cauris.operators.spread import repartition_if_small
from cauris.session import session_settings
from cauris.sources.tables import StoredTable
from tests.helpers import LARGE_DATA_CONFIG, get_physical_plan, collect_tuples


def test_small_input_is_repartitioned_without_losing_rows(spark):
    df = spark.range(0, 500, 1, 1).select(
        F.nullif(F.col("id") % 200, F.lit(0)).alias("key")
    )
    repartitioned_df = repartition_if_small(df, "key")
    num_partitions = repartitioned_df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions >= min(spark.sparkContext.defaultParallelism, 2)
    assert collect_tuples(repartitioned_df) == collect_tuples(df)


def test_large_input_is_not_shuffled(spark):
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(10**10), "id")
    )


@pytest.mark.parametrize("config", [{}, LARGE_DATA_CONFIG], ids=["small", "large"])
def test_table_layout_is_the_same_for_small_and_large_inputs(spark, tmp_path, config):
    day_col = F.date_from_unix_date(F.col("id").cast("int")).alias("day")
    df = spark.range(0, 90, 1, 4).select("id", day_col)
    table = StoredTable(spark, str(tmp_path / "days"))
    with session_settings(spark, config):
        table.replace(df, by="day")
    assert collect_tuples(table.read()) == collect_tuples(df)
    assert len(table.read().inputFiles()) == len(table.periods()) == 3
