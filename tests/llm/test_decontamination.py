"""Tests for detecting benchmark leaks: verbatim, reformatted, partial and with substituted values."""

import re

import pytest

from cauris.llm import decontamination, jobs
from cauris.llm.corpus import TABLE_SCHEMAS
from cauris.operators.reports import create_literal_table
from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.texts import (
    make_edge_case_documents,
    make_text,
    read_rows,
    add_conflicting_columns,
)

# Synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{} walks {} {} every morning, and {} walks {} {} more than {} does. "
    "How far do {} and {} walk together in {} days?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Ana", 3, "km", "Ben", 2, "km", "Ana", "Ana", "Ben", 5
)
SUBSTITUTED_VARIANT = QUESTION_TEMPLATE.format(
    "Li", "ten", "miles", "Omar", 4.5, "miles", "Li", "Li", "Omar", "1,200"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Li", 7, "miles", "Omar", 4, "kg", "Eve", "Kim", "Sam", 9
)
MARY, JEAN = "Mary Jane", "Jean-Luc Diop"
MULTIWORD_VARIANT = QUESTION_TEMPLATE.format(
    MARY,
    "twenty-five",
    "km",
    JEAN,
    "one hundred and two",
    "km",
    MARY,
    MARY,
    JEAN,
    "2 thousand",
)


@pytest.fixture
def benchmark(spark):
    items = [
        (7, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (8, "name the largest known ocean"),
        (1, "yes"),
        (2, None),
    ]
    return add_conflicting_columns(
        create_literal_table(spark, items, TABLE_SCHEMAS["benchmark"])
    )


def test_templates_have_typed_placeholders(docs):
    template = (
        decontamination.with_template(docs("Zoé paid $3.50 for two KG!"))
        .first()
        .template
    )
    assert " ".join(template) == "<name> paid <unit> <number> for <number> <unit>"


def test_flags_only_contaminated_documents(docs, benchmark):
    item_id_by_text = {
        f"{make_text(1)} {BENCHMARK_ITEM} {make_text(2)}": 7,
        BENCHMARK_ITEM.upper().replace(" ", " \n "): 7,
        BENCHMARK_ITEM.title(): 7,
        " ".join(BENCHMARK_ITEM.split()[5:16]): 7,
        f"{make_text(3, 20_000)} {SUBSTITUTED_VARIANT}": 7,
        "Quiz: Name the largest known ocean!": 8,
    }
    clean_texts = [
        INCONSISTENT_VARIANT,
        " ".join(BENCHMARK_ITEM.split()[:8]),
        "yes",
        "the largest known ocean",
        make_text(4),
    ]
    flagged_df = decontamination.flag_contaminated(
        docs(*item_id_by_text, *clean_texts), benchmark
    )
    actual = [
        row[1:]
        for row in collect_tuples(flagged_df, "doc_id", "contaminated", "item_id")
    ]
    assert actual == [(True, item_id) for item_id in item_id_by_text.values()] + [
        (False, None)
    ] * len(clean_texts)


def test_reports_substituted_slots_without_python_udfs(docs, benchmark):
    leaks_df = decontamination.find_leaks(
        docs(SUBSTITUTED_VARIANT, BENCHMARK_ITEM * 3), benchmark
    )
    metrics = collect_tuples(
        leaks_df, "doc_id", "matched_tokens", "refilled_slots", "coverage"
    )
    assert metrics == [(0, 16, 10, 1.0), (1, 26, 0, 1.0)]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(leaks_df)
    )


def test_detects_multi_token_substitutions(docs, benchmark):
    renamed_variant = QUESTION_TEMPLATE.format(
        MARY, 3, "km", JEAN, 2, "km", MARY, MARY, JEAN, 5
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        MARY, 7, "miles", JEAN, 4, "kg", "Eve Ba", "Kim Sy", "Sam Lo", 9
    )
    df = docs(
        renamed_variant,
        MULTIWORD_VARIANT,
        f"{make_text(1, 20_000).title()}\n{MULTIWORD_VARIANT}",
        inconsistent_variant,
    )
    leaks_df = decontamination.find_leaks(df, benchmark)
    metrics = collect_tuples(
        leaks_df, "doc_id", "item_id", "matched_tokens", "refilled_slots", "coverage"
    )
    assert metrics == [(0, 7, 21, 5, 1.0), (1, 7, 18, 8, 1.0), (2, 7, 18, 8, 1.0)]


def test_item_with_multi_token_slots_is_reported_once(spark, docs):
    benchmark_df = create_literal_table(
        spark, [(1, MULTIWORD_VARIANT)], TABLE_SCHEMAS["benchmark"]
    )
    leaks_df = decontamination.find_leaks(
        docs(BENCHMARK_ITEM, MULTIWORD_VARIANT, MULTIWORD_VARIANT.lower()), benchmark_df
    )
    metrics = collect_tuples(
        leaks_df, "doc_id", "matched_tokens", "refilled_slots", "coverage"
    )
    assert metrics == [(0, 18, 8, 1.0), (1, 38, 0, 1.0), (2, 38, 0, 1.0)]


def test_drop_contaminated_preserves_clean_rows_and_columns(
    spark, benchmark, as_if_large
):
    def create_df(rows: list[tuple]):
        return add_conflicting_columns(
            create_literal_table(spark, rows, TABLE_SCHEMAS["documents"])
        )

    contaminated_rows = [(doc_id, SUBSTITUTED_VARIANT) for doc_id in (None, 7, 99, 99)]
    clean_df = decontamination.drop_contaminated(
        create_df(make_edge_case_documents() + contaminated_rows), benchmark
    )
    assert clean_df.columns == create_df([]).columns
    assert_same_rows(
        collect_tuples(clean_df), collect_tuples(create_df(make_edge_case_documents()))
    )


def test_handles_empty_benchmark_or_documents(spark, make_corpus):
    flagged_df = jobs.benchmark_contamination(
        spark, make_corpus(documents=make_edge_case_documents())
    )
    assert collect_tuples(flagged_df, "contaminated", "n_items") == [(False, 0)] * len(
        make_edge_case_documents()
    )
    assert jobs.benchmark_contamination(
        spark, make_corpus(benchmark=[(None, BENCHMARK_ITEM)])
    ).isEmpty()


def test_sample_data_matches_brute_force_ngram_search(spark, sample):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"\w+", text.lower())

    def extract_ngrams(text: str) -> set[tuple]:
        tokens = tokenize(text)
        return set(zip(*(tokens[start:] for start in range(10))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for (text,) in read_rows(sample, "benchmark", "text"))
    )
    documents = read_rows(sample, "documents", "doc_id", "text")
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in documents
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    actual = collect_tuples(
        jobs.benchmark_contamination(spark, sample), "doc_id", "contaminated"
    )
    assert actual == sorted(expected)
