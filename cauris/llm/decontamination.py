"""Detect benchmark items in documents, even when numbers, names and units have been substituted.

Both sides are normalised to templates: "Ana walks 3 km to school" and "Omar walks twelve miles to
school" both become "<name> walks <number> <unit> to school". Sliding windows over the templates
are joined on their hashes. Windows that align a document with an item count only if their slots
are filled consistently, with a one-to-one mapping between item values and document values.

Text with a multi-token name or number, like "Mary Jane" or "twenty-five", is tokenized a second
time with each as a single slot. The first tokenization is kept because it does not depend on case.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    text_or_empty,
    join_document_results,
)
from cauris.sources.scratch import materialize, stored_result

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words, and common units of length, mass, volume, time, speed and money.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
UNITS = """mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch inches
    foot feet ft yard yards mile miles mg kg gram grams kilogram kilograms ton tons ounce ounces oz
    pound pounds lb lbs ml liter liters litre litres gallon gallons cup cups second seconds minute
    minutes hour hours day days week weeks month months year years mph kph degree degrees percent
    cent cents dollar dollars euro euros % ° $ € £ ¥""".split()

_LETTER = r"[\p{L}\p{M}&&[^぀-鿿]]"
_NUMERAL = r"[0-9]++(?:[.,][0-9]++)*+"

# Matches a number, a word, a unit symbol, or one character of a script written without spaces.
_TOKEN = f"{_LETTER}++|{_NUMERAL}|[%°$€£¥぀-鿿]"

# Multi-token names and numbers are matched after collapsing each `_SEPARATOR` to a single space.
_SEPARATOR = r"[\s\h\p{Pd}]{2,}+|[\s\h\p{Pd}&&[^ ]]"
_NUMBER_PART = f"(?:{_NUMERAL}|(?i:{'|'.join(NUMBER_WORDS)})(?!{_LETTER}))"
_NOT_A_NAME = f"(?i:{'|'.join(filter(str.isalpha, NUMBER_WORDS + UNITS))})(?!{_LETTER})"
_NAME_PART = rf"(?=\p{{Lu}}\p{{Ll}})(?!{_NOT_A_NAME}){_LETTER}++"
_AND = "(?i:(?<=hundred|thousand|million|billion) and)"
_MULTI_TOKEN_ENTITY = (
    f"{_NAME_PART}(?: {_NAME_PART})++|{_NUMBER_PART}(?:{_AND}? {_NUMBER_PART})++"
)

# The pre-join Bloom filter is capped at 2^19 rows of 64 bits, regardless of benchmark size.
_FILTER_ROW_BITS = 19


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document leaks a benchmark item.

    Texts are compared in windows of `window` tokens. Shorter items form a single window, and items
    under `min_item_tokens` are ignored. A window with fewer than `min_anchors` non-slot tokens must
    match verbatim. A document leaks an item if its consistent windows match at least `min_tokens`
    of the item's tokens exactly, or cover at least `min_coverage` of it including substituted slots.
    """

    window: int = 8
    min_item_tokens: int = 4
    min_anchors: int = 3
    min_consistency: float = 0.8
    min_tokens: int = 10
    min_coverage: float = 0.8


def with_template(texts: DataFrame) -> DataFrame:
    """Replace `text` with its lowercase tokens (`words`) and their canonical forms (`template`).

    Punctuation and whitespace are ignored. Any capitalised word may be a name, even at the start of
    a sentence, so a token's form never depends on where the passage was pasted. Text with runs of
    name or number tokens yields a second row, with `reading` = 1, in which each run is one token.
    """

    def canonicalise_token(token: Column, word: Column) -> Column:
        is_numeral = (word >= "0") & (word < ":")
        return (
            F.when(
                is_numeral | F.substring_index(word, " ", 1).isin(NUMBER_WORDS), NUMBER
            )
            .when(word.isin(UNITS), UNIT)
            .when((token != word) & token.rlike(r"^\p{Lu}\p{Ll}"), NAME)
            .otherwise(word)
        )

    normalised = F.regexp_replace(text_or_empty(), _SEPARATOR, " ")
    tokenizations = F.array(
        F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN), 0),
        F.regexp_extract_all(normalised, F.lit(f"{_MULTI_TOKEN_ENTITY}|{_TOKEN}"), 0),
    )
    return (
        texts.select(
            "*",
            F.posexplode(F.array_distinct(tokenizations)).alias("reading", "tokens"),
        )
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "words", canonicalise_token))
        .drop("text", "tokens")
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return item_id, matched_tokens, refilled_slots and coverage per document and leaked item.

    `benchmark` must have item_id and text. Items are deduplicated by text, keeping the minimum id.
    If an item has two tokenizations, the metrics come from the one with higher coverage.
    """
    item_windows = materialize(_build_benchmark_windows(benchmark, rule))
    widths = [
        row[0] for row in item_windows.select(F.size("expected")).distinct().collect()
    ]
    texts = with_template(docs.select(*document_key(), "text"))
    join_key = F.explode(F.array("words_key", "template_key"))
    windows = _prefilter_windows(
        _explode_windows(texts, widths or [rule.window]).withColumn("key", join_key),
        item_windows,
    )
    windows = windows.select(
        *DOCUMENT_KEY, "reading", "start", "key", _slice_window("words")
    )
    matches = windows.join(item_windows, "key")

    def compare_token(doc_token: Column, offset: Column) -> Column:
        position = F.col("item_start") + offset
        # A multi-token entity at either end of the item may include words from surrounding text.
        is_boundary_entity = position.isin(
            F.lit(1), F.col("item.tokens")
        ) & doc_token.contains(" ")
        return F.struct(
            position.alias("at"),
            F.col("expected")[offset].alias("expected"),
            doc_token.alias("found"),
            (_is_slot(F.col("template")[offset]) & ~is_boundary_entity).alias(
                "is_slot"
            ),
            (F.col("words") == F.col("expected")).alias("is_verbatim"),
        )

    pair_key = [*DOCUMENT_KEY, "item"]
    shift = (F.col("start") - F.col("item_start")).alias("shift")
    token_comparison = F.explode(F.transform("words", compare_token)).alias("token")
    alignments = (
        matches.select(*pair_key, "reading", shift, token_comparison)
        .groupBy(*pair_key, "reading", "shift")
        .agg(F.collect_set("token").alias("tokens"))
    )
    verbatim_tokens = F.filter("tokens", lambda token: token["is_verbatim"])
    is_consistent = _slot_consistency(F.col("tokens")) >= rule.min_consistency
    accepted_tokens = F.when(is_consistent, F.col("tokens")).otherwise(verbatim_tokens)
    num_covered = F.size(F.collect_set("at"))
    num_matched = F.size(
        F.collect_set(F.when(F.col("expected") == F.col("found"), F.col("at")))
    )
    metrics = F.struct("coverage", "matched_tokens", "refilled_slots")
    return (
        alignments.select(*pair_key, F.inline(accepted_tokens))
        .groupBy(*pair_key)
        .agg(
            num_matched.alias("matched_tokens"),
            (num_covered - num_matched).alias("refilled_slots"),
            (num_covered / F.col("item.tokens")).alias("coverage"),
        )
        .filter(
            (F.col("matched_tokens") >= rule.min_tokens)
            | (F.col("coverage") >= rule.min_coverage)
        )
        .groupBy(*DOCUMENT_KEY, "item.item_id", "item.key")
        .agg(F.max(metrics).alias("best"))
        .select("*", "best.*")
        .select(
            *DOCUMENT_KEY, "item_id", "matched_tokens", "refilled_slots", "coverage"
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return doc_id, contaminated, n_items and the highest-coverage item's metrics for each row.

    Coverage ties go to the smallest item id. Null and empty texts never match, on either side.
    Duplicate rows and null ids are handled like any other row. An empty benchmark flags no
    documents, empty input yields an empty result, and other columns are ignored.
    """
    metric_cols = ["n_items", "matched_tokens", "refilled_slots", "coverage"]
    flagged = join_document_results(docs, _get_top_leaks(docs, benchmark, rule))
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    return flagged.select("doc_id", contaminated, *metric_cols, "item_id").fillna(
        0, metric_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that `flag_contaminated` does not flag, preserving all input columns."""
    flagged = join_document_results(docs, _get_top_leaks(docs, benchmark, rule))
    return flagged.filter(F.col("n_items").isNull()).select("doc.*")


@stored_result
def _get_top_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig
) -> DataFrame:
    metrics = F.struct("item_id", "matched_tokens", "refilled_slots", "coverage")
    top_leak = F.min_by(metrics, F.struct(-F.col("coverage"), metrics)).alias("worst")
    leaks_by_doc = find_leaks(docs, benchmark, rule).groupBy(*DOCUMENT_KEY)
    return (
        leaks_by_doc.agg(F.count("*").alias("n_items"), top_leak)
        .select("*", "worst.*")
        .drop("worst")
    )


def _is_slot(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _explode_windows(texts: DataFrame, widths: Sequence[int | Column]) -> DataFrame:
    """Return one row per sliding window of each width, with `start`, `words_key`, `template_key`.

    Each token is hashed once, so a window key only hashes a few integers and copies no text.
    """
    source_cols = {"words_key": "words", "template_key": "template"}
    hashes = {
        key: F.transform(column, lambda token: F.xxhash64(token))
        for key, column in source_cols.items()
    }
    last_start = F.size("words") - F.col("width") + 1
    return (
        texts.withColumns(hashes)
        .withColumn("width", F.explode(F.array(*map(F.lit, widths))))
        .withColumn(
            "start", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
        )
        .withColumns({key: F.xxhash64(_slice_window(key)) for key in source_cols})
    )


def _slice_window(column: str) -> Column:
    return F.slice(column, "start", "width").alias(column)


def _build_benchmark_windows(benchmark: DataFrame, rule: OverlapConfig) -> DataFrame:
    """Key each benchmark window by its words hash and, given enough anchors, its template hash."""
    distinct_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    item_key = F.xxhash64(F.array_join("words", " ")).alias("key")
    item = F.struct("item_id", item_key, F.size("words").alias("tokens"))
    items = with_template(distinct_items).filter(
        F.size("words") >= rule.min_item_tokens
    )
    windows = _explode_windows(
        items.withColumn("item", item), [F.least(F.size("words"), F.lit(rule.window))]
    )
    num_anchors = F.size(
        F.filter(_slice_window("template"), lambda token: ~_is_slot(token))
    )
    template_key = F.when(num_anchors >= rule.min_anchors, F.col("template_key"))
    return windows.select(
        F.explode(
            F.array_distinct(F.array_compact(F.array("words_key", template_key)))
        ).alias("key"),
        "item",
        F.col("start").alias("item_start"),
        _slice_window("words").alias("expected"),
        _slice_window("template"),
    )


def _prefilter_windows(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Drop most non-matching windows before any shuffle via a Bloom filter (no false negatives)."""
    row_index = F.shiftrightunsigned("key", 64 - _FILTER_ROW_BITS)
    mask = F.lit(0)
    for offset in (0, 6, 12, 18):
        position = F.shiftright("key", offset).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
        )
    bloom_filter = item_windows.groupBy(row_index.alias("row")).agg(
        F.bit_or(mask).alias("bits")
    )
    might_contain = (F.col("row") == row_index) & (
        F.col("bits").bitwiseAND(mask) == mask
    )
    return windows.join(F.broadcast(bloom_filter), might_contain).drop("row", "bits")


def _slot_consistency(tokens: Column) -> Column:
    """Return 1 if item and document slot values map one-to-one; conflicts lower the score."""
    slots = F.filter(tokens, lambda token: token["is_slot"])

    def count_distinct(*fields: str) -> Column:
        hashes = F.transform(
            slots, lambda slot: F.xxhash64(*(slot[field] for field in fields))
        )
        return F.size(F.array_distinct(hashes))

    min_distinct = F.least(count_distinct("expected"), count_distinct("found"))
    return F.coalesce(
        F.try_divide(min_distinct, count_distinct("expected", "found")), F.lit(1.0)
    )
