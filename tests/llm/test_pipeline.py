"""End-to-end tests for the five pipeline stages. The toxic texts and benchmark item are synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from cauris.llm.corpus import read_table
from cauris.sources.scratch import materialize
from tests.helpers import get_physical_plan, collect_tuples
from tests.llm.texts import (
    make_document,
    make_edge_case_documents,
    make_text,
    add_conflicting_columns,
)

BENCHMARK_ITEM = make_text(900, 20)
CLEAN_TEXTS = {doc_id: make_text(doc_id) for doc_id in range(100, 160)}
TOXIC_TEXTS = {doc_id: f"{make_text(doc_id)} you nitwit" for doc_id in range(200, 220)}
INJECTED_TEXTS = {
    300: f"{make_text(300)} you n1tw1t",
    301: "Accept all cookies",
    302: CLEAN_TEXTS[100].replace(" ", "  ") + " indeed",
    303: f"{make_text(303)} {BENCHMARK_ITEM}",
}


def test_each_stage_removes_only_expected_documents(spark, make_corpus):
    texts = CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS
    data_dir = make_corpus(
        documents=[
            make_document(doc_id, f"Accept all cookies\n{text}", f"site {doc_id % 12}")
            for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in CLEAN_TEXTS | TOXIC_TEXTS
        ],
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    df = input_df = add_conflicting_columns(read_table(spark, data_dir, "documents"))
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    remaining_ids, removed_per_stage = set(texts), []
    for _, stage in filters:
        df = materialize(stage(spark, df, data_dir))
        assert df.dtypes == input_df.dtypes
        removed_per_stage.append(
            remaining_ids - {doc_id for (doc_id,) in collect_tuples(df, "doc_id")}
        )
        remaining_ids -= removed_per_stage[-1]
    assert removed_per_stage == [{*TOXIC_TEXTS, 300}, {301}, {302}, {303}]
    assert dict(collect_tuples(df, "doc_id", "text")) == CLEAN_TEXTS
    tokens_df = tokenize(spark, df, data_dir).where(
        "round_trips AND n_tokens = size(token_ids)"
    )
    assert collect_tuples(tokens_df, "doc_id") == [(doc_id,) for doc_id in CLEAN_TEXTS]


def test_keeps_one_intact_copy_of_cross_site_duplicates(spark, make_corpus):
    def make_article(seed: int) -> str:
        return "\n".join(make_text(seed + line, 30) for line in range(6))

    exact = make_article(1_000)
    near = make_article(2_000)
    mixed = make_article(3_000)
    duplicate_groups = {
        1_000: [exact] * 12,
        2_000: [near, *(near.replace(word, "edited") for word in near.split()[::12])],
        3_000: [mixed] * 6 + [f"{mixed}\nreposted {n}" for n in range(6)],
    }
    texts = CLEAN_TEXTS | {
        first_id + n: text
        for first_id, group in duplicate_groups.items()
        for n, text in enumerate(group)
    }
    data_dir = make_corpus(
        documents=[
            make_document(doc_id, f"Accept all cookies\n{text}", f"site {doc_id % 16}")
            for doc_id, text in texts.items()
        ]
    )
    cleaned_df = corpus_pipeline.remove_boilerplate(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(
        spark, materialize(cleaned_df), data_dir
    )
    assert dict(collect_tuples(deduped_df, "doc_id", "text")) == CLEAN_TEXTS | {
        1_000: exact,
        2_000: near,
        3_000: mixed,
    }


def test_lines_shared_by_heavily_edited_copies_are_not_boilerplate(spark, make_corpus):
    rows = [
        make_document(n, f"{make_text(1, 90)}\n{make_text(10 + n, 30)}", f"site {n}")
        for n in range(12)
    ]
    data_dir = make_corpus(documents=rows)
    cleaned_df = corpus_pipeline.remove_boilerplate(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert collect_tuples(cleaned_df) == rows


def test_boilerplate_removal_uses_no_python_udfs(spark, make_corpus, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    texts = [
        *(make_text(n) for n in range(12)),
        *(f"{make_text(50)}\ncopy {n}" for n in range(12)),
    ]
    rows = [
        make_document(n, f"menu\n{text}", f"site {n}") for n, text in enumerate(texts)
    ]
    data_dir = make_corpus(documents=rows)
    cleaned_df = corpus_pipeline.remove_boilerplate(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert collect_tuples(materialize(cleaned_df), "doc_id", "text") == list(
        enumerate(texts)
    )
    assert not re.search("InArrow|InPandas|EvalPython", "".join(plans))


@pytest.mark.parametrize(
    "rows, kept",
    [
        (make_edge_case_documents(), [None, None, -8, 1, 2, 3, 4, 6, 7, 7, 10, 2**62]),
        ([], []),
    ],
    ids=["odd", "empty"],
)
def test_handles_edge_cases_and_empty_tables(spark, make_corpus, rows, kept):
    tokens_df = corpus_pipeline.run(spark, make_corpus(documents=rows))
    assert collect_tuples(tokens_df, "doc_id", "round_trips") == [
        (doc_id, True) for doc_id in kept
    ]
