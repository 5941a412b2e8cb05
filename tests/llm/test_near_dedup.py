"""Tests for near-duplicate grouping, using brute-force pairwise comparison as the reference."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from cauris.llm import components, jobs, near_dedup, superminhash
from cauris.llm.components import connected_components
from cauris.llm.corpus import TABLE_SCHEMAS
from cauris.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from cauris.operators.reports import create_literal_table
from cauris.session import session_settings
from cauris.sources.scratch import materialize
from tests.helpers import (
    assert_result,
    assert_same_rows,
    get_physical_plan,
    collect_tuples,
)
from tests.llm.texts import (
    make_document,
    make_edge_case_documents,
    make_text,
    read_rows,
    add_conflicting_columns,
    words,
)

RESULT_SCHEMA = "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    token_lists = [(text or "").encode().lower().split() for _, text, *_ in rows]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}
        for tokens in token_lists
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 85 * len(shingle_sets[a] | shingle_sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    expected = []
    for (doc_id, *_), shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        min_id = min(ids, default=None)
        expected.append((doc_id, len(shingles), min_id, doc_id == min_id))
    return expected


def make_near_duplicates(count: int) -> list[str]:
    """Generate variants of one text with spans replaced or deleted, many near the similarity threshold."""
    rng = random.Random(3)
    original = words(0, 120)
    variants = []
    for seed in range(count):
        start = rng.randrange(110)
        length = rng.randrange(24)
        replacement = words(1 + seed % 7, rng.randrange(12))
        variants.append(
            " ".join(original[:start] + replacement + original[start + length :])
        )
    return variants


def test_sample_data_matches_brute_force(spark, sample):
    expected = brute_force_dedup(read_rows(sample, "documents", "doc_id", "text"))
    assert_result(jobs.near_duplicate_groups(spark, sample), RESULT_SCHEMA, expected)


def test_large_buckets_chains_and_shared_passages_match_brute_force(spark, make_corpus):
    chain = [
        " ".join(words(100, 400)[start : start + 150]) for start in range(0, 250, 9)
    ]
    shared_passage_texts = [
        f"{make_text(200, 80)} {make_text(seed, 12)}" for seed in range(201, 260)
    ]
    texts = make_near_duplicates(400) + chain + shared_passage_texts
    random.Random(1).shuffle(texts)
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    groups_df = jobs.near_duplicate_groups(spark, make_corpus(documents=rows))
    assert_result(groups_df, RESULT_SCHEMA, brute_force_dedup(rows))


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_tables(spark, make_corpus, rows):
    groups_df = jobs.near_duplicate_groups(spark, make_corpus(documents=rows))
    assert_result(groups_df, RESULT_SCHEMA, brute_force_dedup(rows))


def test_similarity_threshold_is_inclusive(spark, make_corpus):
    texts = [make_text(1, 104), make_text(1, 89), make_text(2, 104), make_text(2, 88)]
    data_dir = make_corpus(
        documents=[make_document(*id_and_text) for id_and_text in enumerate(texts)]
    )
    groups = collect_tuples(
        jobs.near_duplicate_groups(spark, data_dir), "n_shingles", "component_id"
    )
    assert groups == [(84, 3), (85, 0), (100, 0), (100, 2)]


def test_keeps_one_row_per_group_and_preserves_columns(spark, as_if_large):
    retained_rows = [
        make_document(1, make_text(1)),
        make_document(4, ""),
        make_document(5, ""),
        make_document(None, make_text(2)),
    ]
    duplicate_rows = [
        make_document(1, make_text(1)),
        make_document(2, make_text(1, 58).upper()),
        make_document(None, make_text(1)),
    ]

    def create_df(rows: list[tuple]):
        return add_conflicting_columns(
            create_literal_table(spark, rows, TABLE_SCHEMAS["documents"])
        )

    same_id_rows = [
        make_document(9, make_text(3, 60)),
        make_document(9, make_text(3, 59)),
    ]
    deduped_df = drop_near_duplicates(
        create_df(duplicate_rows + retained_rows + same_id_rows)
    )
    assert (
        deduped_df.columns == create_df([]).columns
        and deduped_df.filter("doc_id = 9").count() == 1
    )
    assert_same_rows(
        collect_tuples(deduped_df.filter("NOT doc_id <=> 9")),
        collect_tuples(create_df(retained_rows)),
    )


def test_each_task_uses_at_most_one_python_worker(docs, monkeypatch):
    python_operator_counts = []

    def materialize_spy(df):
        python_operator_counts.append(get_physical_plan(df).count("MapInArrow"))
        return materialize(df)

    for module in (near_dedup, components):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    groups_df = near_dedup.group_near_duplicates(
        docs(make_text(1, 60), make_text(1, 59))
    )
    assert collect_tuples(groups_df, "doc_id", "component_id") == [(0, 0), (1, 0)]
    assert max(python_operator_counts) == 1


def test_connected_components_handles_multiple_batches_and_duplicate_edges(spark):
    shuffled_nodes = random.Random(2).sample(range(100), 100)
    edges = [
        *pairwise(shuffled_nodes),
        *((500, leaf) for leaf in range(400, 430)),
        (7, 7),
    ] * 2
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual = collect_tuples(
            connected_components(create_literal_table(spark, edges, "a long, b long"))
        )
    expected = [(node, 0) for node in range(1, 100)]
    assert actual == expected + [(node, 400) for node in [*range(401, 430), 500]]


def test_early_termination_does_not_change_signatures():
    elements = np.random.default_rng(1).integers(0, 2**64, 300, np.uint64)
    element_signatures = superminhash.compute_signatures(list(elements[:, None]), 64)
    assert (np.sort(element_signatures >> 32) == np.arange(64)).all()
    sizes = [1, 2, 17, 300]
    set_signatures = superminhash.compute_signatures(
        [elements[:size] for size in sizes], 64
    )
    assert (
        set_signatures == [element_signatures[:size].min(axis=0) for size in sizes]
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(2).integers(0, 2**64, (1_500, 40), np.uint64)
    left, right = (
        superminhash.compute_signatures(list(s), 128)
        for s in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.004)
    assert estimates.var() < 0.65 * (0.5 * 0.5 / 128)


def test_band_count_is_derived_from_miss_rate():
    config = SimilarityConfig(0.85)
    assert (
        (1 - 0.85**6) ** config.bands
        <= config.miss_rate
        < (1 - 0.85**6) ** (config.bands - 1)
    )
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
