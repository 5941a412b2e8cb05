"""Tests for exact deduplication and the digest index that persists across incremental loads."""

import pyarrow.parquet as pq
import pytest

from cauris.llm import jobs, sql
from cauris.llm.exact_dedup import DigestIndex, deduplicate, text_digests
from cauris.sources.folders import Folder
from tests.helpers import assert_result, get_physical_plan, collect_tuples
from tests.llm.texts import (
    make_document,
    make_edge_case_documents,
    query_documents,
    add_conflicting_columns,
)

RESULT_SCHEMA = (
    "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
)
WHITESPACE_VARIANTS = [
    "a b",
    "a\tb",
    "a \r\n b",
    "a\x0b\x0cb",
    "a\u00a0b",
    " a b",
    "\na b",
    "A b",
]


def test_sample_data_matches_reference(spark, sample):
    expected = query_documents(sql.EXACT_DUPLICATES, sample)
    assert_result(jobs.exact_duplicates(spark, sample), RESULT_SCHEMA, expected)


@pytest.mark.parametrize("increments", [1, 3])
@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_tables(spark, make_corpus, rows, increments):
    whitespace_rows = [
        make_document(doc_id, text)
        for doc_id, text in enumerate(WHITESPACE_VARIANTS, start=20)
        if rows
    ]
    data_dir = make_corpus(documents=rows + whitespace_rows)
    result_df = jobs.exact_duplicates(spark, data_dir, buckets=4, increments=increments)
    assert_result(
        result_df, RESULT_SCHEMA, query_documents(sql.EXACT_DUPLICATES, data_dir)
    )


def test_index_persists_across_sessions_and_reruns_are_idempotent(
    spark, docs, tmp_path
):
    path = str(tmp_path / "it's here")
    deduplicate(
        add_conflicting_columns(docs("a", "b", "c")),
        DigestIndex(spark, path, buckets=4),
    )
    new_session = spark.newSession()
    incoming_df = new_session.createDataFrame(
        [(0, "c"), (8, "d"), (9, "d")], "doc_id long, text string"
    )
    for _ in range(2):
        index = DigestIndex(new_session, path, buckets=99)
        actual = collect_tuples(deduplicate(incoming_df, index).drop("digest"))
        assert actual == [(0, 2, 1, False), (8, 8, 2, True), (9, 8, 2, False)]
        with index.opened() as table:
            assert index.buckets == 4 and new_session.table(table).count() == 4


def test_interrupted_append_leaves_index_unchanged(spark, docs, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    index = DigestIndex(spark, str(tmp_path), buckets=2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_text", raise_interrupted)
        deduplicate(docs("x", "a"), index)
    assert collect_tuples(deduplicate(docs("a"), index), "keep_id", "kept") == [
        (0, True)
    ]


def test_anti_join_uses_sort_merge_and_shuffles_only_new_data(spark, docs, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.append(text_digests(docs("a", "b")))
    with index.opened() as table:
        plan = get_physical_plan(index.unseen(text_digests(docs("a", "c")), table))
    index_side = [
        line for line in plan.splitlines() if not line.lstrip().startswith(":")
    ]
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert not any("Exchange" in line for line in index_side)


def test_segment_has_one_sorted_file_per_bucket(spark, docs, tmp_path, as_if_large):
    DigestIndex(spark, str(tmp_path), buckets=4).append(
        text_digests(docs(*map(str, range(200))))
    )
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("*/*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
