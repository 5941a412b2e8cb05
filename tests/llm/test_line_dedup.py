"""Tests for boilerplate removal, using exact distinct-site counts per line as the reference."""

import pytest
from pyspark.sql import functions as F

from cauris.llm import jobs, line_dedup, sql
from cauris.llm.corpus import TABLE_SCHEMAS
from cauris.operators.reports import create_literal_table
from tests.helpers import assert_result, assert_same_rows, collect_tuples
from tests.llm.texts import (
    make_document,
    make_edge_case_documents,
    query_documents,
    add_conflicting_columns,
)

RESULT_SCHEMA = "doc_id bigint, lines_removed bigint, chars_removed bigint, text string"
CROSS_SOURCE_DOCUMENTS = [
    *(
        make_document(20 + n, f"ten sites\n\nown {n}\n  ten sites\r\n", f"site {n}")
        for n in range(10)
    ),
    *(
        make_document(40 + n, "nine sites\nten sites", f"site {n % 9}")
        for n in range(30)
    ),
    *(make_document(None, "nine sites\nten sites", site) for site in (None, "")),
    make_document(99, "ten sites\nmine\n" * 50_000),
]


def test_sample_data_matches_reference(spark, sample):
    expected = query_documents(sql.TEXTS_WITHOUT_BOILERPLATE, sample)
    assert any(lines_removed for _, lines_removed, *_ in expected)
    assert_result(jobs.boilerplate_removal(spark, sample), RESULT_SCHEMA, expected)


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents() + CROSS_SOURCE_DOCUMENTS, []],
    ids=["odd", "empty"],
)
def test_handles_edge_cases_and_empty_tables(spark, make_corpus, as_if_large, rows):
    data_dir = make_corpus(documents=rows)
    expected = query_documents(sql.TEXTS_WITHOUT_BOILERPLATE, data_dir)
    assert_result(jobs.boilerplate_removal(spark, data_dir), RESULT_SCHEMA, expected)


def test_exact_counts_override_hll_estimates_near_threshold(spark):
    lines_df = spark.range(1, 500).select(
        F.col("id").alias("line"), F.explode(F.sequence(F.lit(1), "id")).alias("site")
    )
    lines_df = lines_df.withColumn("site", F.concat_ws("-", "line", "site"))
    estimates_df = lines_df.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", 7))
    )
    assert any(
        (line >= 200) != (estimate >= 200) for line, estimate in estimates_df.collect()
    )
    frequent_df = line_dedup.find_frequent_lines(lines_df, min_sites=200, precision=7)
    assert collect_tuples(frequent_df) == [(line,) for line in range(200, 500)]


@pytest.mark.parametrize("drop_emptied", [False, True])
def test_preserves_schema_and_updates_text_lengths(spark, drop_emptied):
    def create_df(*rows: tuple):
        return add_conflicting_columns(
            create_literal_table(spark, rows, TABLE_SCHEMAS["documents"])
        )

    unchanged_rows = [
        (3, None, None, None, 77),
        make_document(4, ""),
        make_document(4, ""),
    ]
    df = create_df(
        make_document(1, "menu\nstory", "a"),
        make_document(2, "menu\n", "b"),
        *unchanged_rows,
    )
    cleaned_df = line_dedup.remove_boilerplate(
        df, min_sites=2, drop_emptied=drop_emptied
    )
    emptied_rows = [] if drop_emptied else [make_document(2, "", "b")]
    assert cleaned_df.dtypes == df.dtypes
    expected_df = create_df(
        make_document(1, "story", "a"), *emptied_rows, *unchanged_rows
    )
    assert_same_rows(collect_tuples(cleaned_df), collect_tuples(expected_df))


def test_drop_emptied_handles_documents_with_many_lines(spark):
    unique_lines = [f"line {i}" for i in range(200_000)]
    rows = [
        make_document(1, "\nmenu\n".join(unique_lines), "a"),
        make_document(2, "menu", "b"),
    ]
    df = create_literal_table(spark, rows, TABLE_SCHEMAS["documents"])
    cleaned_df = line_dedup.remove_boilerplate(df, min_sites=2, drop_emptied=True)
    assert collect_tuples(cleaned_df, "doc_id", "text") == [
        (1, "\n".join(unique_lines))
    ]
