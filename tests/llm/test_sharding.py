"""Tests for sharding by rendezvous hashing: distribution, stability and slot assignment."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cauris.llm import jobs, sharding
from tests.helpers import assert_result, assert_same_rows, collect_tuples
from tests.llm.texts import (
    make_document,
    make_edge_case_documents,
    read_rows,
    add_conflicting_columns,
)


def assert_valid_sharding(spark, data_dir: str) -> None:
    assigned_df = jobs.shard_assignment(spark, data_dir)
    input_rows = read_rows(data_dir, "documents", "doc_id", "text")
    encoded_texts = [(doc_id, (text or "").encode()) for doc_id, text in input_rows]
    assert_result(
        assigned_df.drop("shard", "slot", "grown_shard"),
        "doc_id bigint, size bigint, text_crc32 bigint, law string",
        [
            (doc_id, len(text) + 8, zlib.crc32(text), "key")
            for doc_id, text in encoded_texts
        ],
    )
    assert assigned_df.dtypes[-3:] == [
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]
    rows = collect_tuples(assigned_df, "shard", "slot", "grown_shard", "doc_id")
    shard_sizes = Counter(row[0] for row in rows)
    assert [row[:2] for row in rows] == [
        (n, slot) for n in range(24) for slot in range(shard_sizes[n])
    ]
    assert all(grown_shard in (shard, 24) for shard, _, grown_shard, _ in rows)
    assert len({(row[0], row[3]) for row in rows}) == len({row[3] for row in rows})


def test_sample_data_has_valid_sharding(spark, sample):
    assert_valid_sharding(spark, sample)


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents() + [make_document(0, "copy")] * 300, []],
    ids=["odd", "empty"],
)
def test_handles_edge_cases_and_empty_tables(spark, make_corpus, as_if_large, rows):
    assert_valid_sharding(spark, make_corpus(documents=rows))


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {3: 1, 10: 2.5, 4: 6.5}
    counts_df = (
        spark.range(100_000).groupBy(sharding.shard_for_key("id", weights)).count()
    )
    assert dict(collect_tuples(counts_df)) == pytest.approx(
        {3: 10_000, 10: 25_000, 4: 65_000}, rel=0.03
    )


def test_resharding_minimizes_data_movement(spark):
    df = spark.range(50_000)
    nine_shards = sharding.uniform_shard_weights(9)
    ten_shards = sharding.uniform_shard_weights(10)

    def count_reassigned(old_weights: dict, new_weights: dict, shard_col: str) -> dict:
        return dict(
            collect_tuples(
                sharding.find_reassigned_rows(df, old_weights, new_weights, "id")
                .groupBy(shard_col)
                .count()
            )
        )

    assert count_reassigned(nine_shards, ten_shards, "to_shard") == {
        9: pytest.approx(5_000, rel=0.05)
    }
    assert count_reassigned(
        ten_shards, {n: 1 for n in ten_shards if n != 4}, "from_shard"
    ).keys() == {4}
    assert count_reassigned(ten_shards, ten_shards | {2: 3}, "to_shard") == {
        2: pytest.approx(7_500, rel=0.05)
    }


def test_shard_assignment_is_independent_of_key_type(spark):
    keys = (F.col("id").cast(data_type) for data_type in ("int", "long", "string"))
    weights = sharding.uniform_shard_weights(7)
    shards_df = spark.range(200).select(
        *(sharding.shard_for_key(key, weights) for key in keys)
    )
    assert all(len(set(row)) == 1 for row in shards_df.collect())


def test_write_shards_matches_assign_shards_and_preserves_columns(
    spark, docs, tmp_path
):
    df = add_conflicting_columns(docs(*"abcdefgh"))
    weights = sharding.uniform_shard_weights(3)
    assigned_df = sharding.assign_shards(df.withColumn("shard", F.lit("old")), weights)
    sharding.write_shards(df, str(tmp_path / "shards"), weights)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        collect_tuples(assigned_df.drop("slot")), collect_tuples(written_df)
    )
    assert collect_tuples(written_df.drop("shard")) == collect_tuples(df)


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        sharding.shard_for_key("doc_id", weights)
