"""Corpus table schemas and helpers for joining per-document results back to the input rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauris.operators.joins import lookup

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

# doc_id may be null or duplicated, so the join key also includes a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_key")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(column))


def document_key() -> list[Column]:
    """Return the column expressions for `DOCUMENT_KEY`."""
    return [F.col("doc_id"), F.unhex(F.sha2(text_or_empty(), 256)).alias("text_key")]


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` to the documents on `DOCUMENT_KEY`, using null-safe equality.

    Each input row is nested in a `doc` struct so its columns cannot collide with result columns.
    """
    keyed_docs = docs.select(F.struct("*").alias("doc"), *document_key())
    return lookup(keyed_docs, results, DOCUMENT_KEY, match_nulls=True)
