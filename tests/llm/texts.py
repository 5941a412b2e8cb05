"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    """doc text_key row key node group kept stays score count line lines cuts site at
    spans seeds words template start item n_items digest keep_id tie seen _salt _block
    _looked_up_doc_id a.b""".split()
)


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "site"
) -> tuple:
    """Build a `documents` row."""
    return doc_id, text, "en", source, None if text is None else len(text)


def words(seed: int, count: int) -> list[str]:
    """Generate pronounceable pseudo-words. Different seeds produce no shared phrases."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=3)) for _ in range(count)]


def make_text(seed: int, count: int = 60) -> str:
    return " ".join(words(seed, count))


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    return [
        (None, None, None, None, None),
        make_document(None, make_text(1)),
        make_document(None, make_text(2)),
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\n\x0b\x0c\r"),
        make_document(4, "one"),
        make_document(5, "ONE\n", None),
        *[make_document(6, make_text(1))] * 2,
        make_document(7, make_text(3)),
        make_document(7, make_text(4)),
        make_document(-8, "É\u00a0é 😀 \x00 \u2028 中文 \ufeff"),
        make_document(2**62, make_text(5, 60_000)),
        make_document(10, "x" * 200_000),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def query_documents(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the `documents` table in `data_dir` and return its rows."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).fetchall()


def extract_span_texts(
    spans_df: DataFrame, texts: list[str]
) -> list[list[tuple[str, str]]]:
    """Return each document's spans as (kind, text) pairs. Document IDs must index into `texts`."""
    return [
        [(span.kind, texts[doc_id][span.start : span.end]) for span in spans]
        for doc_id, spans in sorted(spans_df.collect())
    ]
