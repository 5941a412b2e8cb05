"""Boilerplate removal: drop lines that occur on many distinct sites."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.llm.arrays import let
from cauris.llm.corpus import DOCUMENT_KEY, document_key, join_document_results
from cauris.llm.near_dedup import SimilarityConfig, group_texts_natively
from cauris.operators.joins import lookup
from cauris.sources.scratch import materialize, stored_result

MIN_SITES = 10

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_HLL_MARGIN_STD_ERRORS = 6


def hash_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return the document key, site, position and `line` hash of every non-blank line.

    Text is split on line feeds, and each line is trimmed of whitespace before hashing.
    """
    keyed = docs.select(
        *document_key(), F.col(site).cast("string").alias("site"), "text"
    )
    lines = keyed.select(
        *DOCUMENT_KEY, "site", F.posexplode(_split_lines("text")).alias("at", "line")
    )
    trimmed = F.btrim("line", F.lit(_WHITESPACE_CHARS))
    return lines.filter(trimmed != "").withColumn("line", F.unhex(F.md5(trimmed)))


def find_frequent_lines(
    lines: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Return the `line` hashes that occur on at least `min_sites` distinct sites.

    Sites are counted with a HyperLogLog sketch of 2^`precision` registers per line. Sketches are
    partially aggregated within tasks, so even a line on a billion pages shuffles one small row per
    task. Lines whose estimate is within six standard errors of the threshold are recounted exactly.
    """
    if min_sites < 2:
        raise ValueError("boilerplate is spread over at least two sites")
    line_sites = lines.filter(F.col("site") != "").select("line", "site")
    error_margin = math.ceil(
        min_sites * _HLL_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**precision)
    )
    estimates = materialize(
        line_sites.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("sites"))
        .filter(F.col("sites") >= min_sites - error_margin)
    )
    is_above_margin = F.col("sites") > min_sites + error_margin
    exact_counts = (
        line_sites.distinct()
        .join(estimates.filter(~is_above_margin), "line", "left_semi")
        .groupBy("line")
        .agg(F.count("*").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return estimates.filter(is_above_margin).unionByName(exact_counts).select("line")


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    drop_emptied: bool = False,
    copies: SimilarityConfig | None = None,
) -> DataFrame:
    """Remove boilerplate lines from each document and update `n_chars` if the column exists.

    Documents without boilerplate are returned unchanged, including those with null or empty text.
    Blank lines are never removed. A null or empty site does not count toward `min_sites`, but its
    documents are still cleaned. Duplicate rows do not increase site counts and are preserved, as
    are all other columns. With `drop_emptied`, documents containing only boilerplate are dropped.

    If `copies` is set, each group of exact or near duplicates under that config counts as one site,
    so a widely copied document keeps its content. Otherwise, each copy counts for its own site.
    """
    cleaned = _strip_boilerplate_lines(docs, min_sites, site, copies)
    is_modified = F.col("lines_removed") > 0
    if drop_emptied:
        cleaned = cleaned.filter(~is_modified | F.col("text").rlike(r"\S"))
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("doc.n_chars"))
        )
    return cleaned.select(doc.alias("doc")).select("doc.*")


def boilerplate_report(
    docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source"
) -> DataFrame:
    """Return doc_id, lines_removed, chars_removed and the `remove_boilerplate` text for each row."""
    chars_removed = F.coalesce(F.length("doc.text") - F.length("text"), F.lit(0)).cast(
        "long"
    )
    cleaned = _strip_boilerplate_lines(docs, min_sites, site)
    return cleaned.select(
        "doc_id", "lines_removed", chars_removed.alias("chars_removed"), "text"
    )


def _split_lines(text_col: str) -> Column:
    return F.split(text_col, "\n")


@stored_result
def _deduplicate_line_sites(
    docs: DataFrame, lines: DataFrame, copies: SimilarityConfig
) -> DataFrame:
    """Return one site per line and duplicate group, taken from the lowest doc_id with that line.

    Only documents that contain one of the `lines` are compared.
    """
    line_sites = lines.filter(F.col("site") != "")
    text_keys = line_sites.select("text_key").distinct()
    candidate_docs = lookup(
        docs.select(*document_key(), "text"), text_keys, ["text_key"], "left_semi"
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "site")
    return (
        lookup(line_sites, group_texts_natively(candidate_docs, copies), ["text_key"])
        .groupBy("line", "group_key")
        .agg(F.min_by("site", sort_key).alias("site"))
        .drop("group_key")
    )


@stored_result
def _find_boilerplate_positions(
    docs: DataFrame, min_sites: int, site: str, copies: SimilarityConfig | None
) -> DataFrame:
    """Return the line positions to remove from each document. Lines are shuffled only as hashes."""
    lines = materialize(hash_lines(docs, site))
    boilerplate = lookup(
        lines, find_frequent_lines(lines, min_sites), ["line"], "left_semi"
    )
    if copies:
        # Deduplication can only lower a line's site count, so only frequent lines need a recount.
        candidates = materialize(boilerplate)
        confirmed = find_frequent_lines(
            _deduplicate_line_sites(docs, candidates, copies), min_sites
        )
        boilerplate = lookup(candidates, confirmed, ["line"], "left_semi")
    return boilerplate.groupBy(*DOCUMENT_KEY).agg(F.collect_set("at").alias("cuts"))


def _strip_boilerplate_lines(
    docs: DataFrame, min_sites: int, site: str, copies: SimilarityConfig | None = None
) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        kept_positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "cuts")
        return F.array_join(F.transform(kept_positions, lambda pos: lines[pos]), "\n")

    cleaned_text = let(_split_lines("doc.text"), join_remaining_lines)
    return join_document_results(
        docs, _find_boilerplate_positions(docs, min_sites, site, copies)
    ).select(
        "doc",
        "doc_id",
        F.coalesce(F.array_size("cuts"), F.lit(0)).cast("long").alias("lines_removed"),
        F.when(F.col("cuts").isNull(), F.col("doc.text"))
        .otherwise(cleaned_text)
        .alias("text"),
    )
