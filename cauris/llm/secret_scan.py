"""Detect credentials using known regex patterns and sliding-window entropy."""

import math
import string
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.functions.columns import any_of
from cauris.llm import spans
from cauris.llm.arrays import let
from cauris.llm.corpus import text_or_empty

_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)

# Maps each secret kind to (search pattern, validation pattern that a match must also satisfy).
SECRET_PATTERNS = {
    "assign": (
        _ASSIGNMENT_PATTERN + r"[A-Za-z0-9+/_.=-]+",
        f"^{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", ""),
    "hex": (r"[0-9a-f]{24,}", ""),
}
ENTROPY_KIND = "entropy"

# Shorter words repeat as few characters as random keys do, so entropy cannot tell them apart.
_MIN_KEY_LENGTH = 16
_FALSE_NEGATIVE_RATE = 0.001
_NUM_SIMULATED_KEYS = 20_000

# Identifiers split into longer subwords (words and numbers) than random keys do.
_SUBWORD_PATTERN = r"[A-Z]?[a-z]++|[A-Z]+(?![a-z])|[0-9]++"
_MIN_WORD_CHARS = 3
_PRONOUNCEABLE_PATTERN = r"(?i)^(?=.*[aeiouy])(?!.*[^aeiouy]{5})[a-z]{3}"
_MIN_PRONOUNCEABLE_RATIO = 2 / 3


class CharacterClass(NamedTuple):
    """A key alphabet and the entropy threshold, in bits per character, for a random window.

    A 20-character window cannot exceed 4.3 bits. Random windows average 3.3 for hexadecimal, 3.8
    for single-case alphanumerics, and 4.0 for base64. Short keys often fall below `min_bits`;
    `chance_floors` gives thresholds by length. `radix` is the number of characters that a single
    key is drawn from, and defaults to the alphabet size.
    """

    alphabet: str
    min_bits: float
    window: int = 20
    radix: int | None = None


CHARACTER_CLASSES = (
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 3.9, radix=62),
    CharacterClass(string.ascii_uppercase + string.digits, 3.5),
    CharacterClass(string.ascii_lowercase + string.digits, 3.7),
    CharacterClass(string.hexdigits, 3.0, radix=16),
)


class AllowList(NamedTuple):
    """Patterns that suppress false positives, matched against the value or its preceding text."""

    values: Sequence[str] = (
        r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
        r"(?i)example|placeholder|changeme|dummy",
        r"(?i)abcdefgh|01234567|12345678",
        r"^sha(256|384|512)-",
    )
    contexts: Sequence[str] = (
        r"(?i)\b(commit|checksum|etag|md5|sha-?[0-9]+)\W{1,4}$",
        r";base64,$",
    )

    def allows(self, match: Column) -> Column:
        """Return whether a match from `spans.find_matches` is allowlisted."""
        value_allowed = any_of(match["value"].rlike(pattern) for pattern in self.values)
        return value_allowed | any_of(
            match["before"].rlike(pattern) for pattern in self.contexts
        )


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> DataFrame:
    """Return doc_id and the secret `spans` for each row, sorted by start and then by kind.

    Matches of `SECRET_PATTERNS` are always reported. An "entropy" span is added for each run of a
    character class that contains a letter, meets the entropy threshold, is not allowlisted, and
    overlaps no previously detected span. The threshold is the entropy that nearly all random keys
    of the same length reach, starting at 16 characters. A word-like run must instead contain a
    digit and a window that reaches `min_bits`.

    Each row is scanned in full and independently, without a shuffle. Null or empty text has no
    spans, duplicate rows and null ids get no special handling, and other columns are ignored.
    """
    text = F.col("text")
    pattern_spans = F.concat(
        *(
            _find_pattern_spans(text, kind, *patterns)
            for kind, patterns in SECRET_PATTERNS.items()
        )
    )
    has_candidates = (
        text.rlike(_build_candidate_pattern(*classes)) if classes else F.lit(False)
    )
    spans_df = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {"spans": pattern_spans, "has_candidates": has_candidates}
    )
    # Process one class at a time, as Spark cannot resolve much more deeply nested lambdas.
    for characters in classes:
        entropy_spans = F.when(
            F.col("has_candidates"), _find_high_entropy_spans(text, characters, allowed)
        )
        spans_df = spans_df.withColumn("runs", entropy_spans.otherwise(F.array()))
        spans_df = spans_df.withColumn(
            "spans", spans.merge_non_overlapping(F.col("spans"), F.col("runs"))
        )
    kinds = F.lit([*SECRET_PATTERNS, ENTROPY_KIND])
    sorted_spans = spans.sort_spans(
        F.col("spans"),
        lambda span: [span["start"], F.array_position(kinds, span["kind"])],
    )
    return spans_df.select("doc_id", sorted_spans.alias("spans"))


def max_window_entropy(value: Column, characters: CharacterClass) -> Column:
    """Return the maximum sliding-window Shannon entropy of `value`, in bits per character.

    `value` must use the alphabet of `characters`. With counts c in a window of w characters, the
    entropy is log2(w) - sum(c log2 c) / w. Each step changes only two counts, so the sum is
    updated incrementally. Returns null for strings shorter than the window.
    """
    window = characters.window

    def xlog2x(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        counts = state["counts"]
        count = state["counts"][symbol]
        tail = F.slice(counts, symbol + 2, len(characters.alphabet))
        updated_counts = F.concat(
            F.slice(counts, 1, symbol), F.array(count + delta), tail
        )
        return make_state(
            updated_counts,
            state["total"] - xlog2x(count) + xlog2x(count + delta),
            state["least"],
        )

    def min_window_total(symbols: Column) -> Column:
        def evict_oldest(state: Column, i: Column) -> Column:
            with_min = make_state(
                state["counts"], state["total"], F.least(state["least"], state["total"])
            )
            window_start = i - window + 1
            return F.when(window_start < 0, state).otherwise(
                update_count(with_min, symbols[window_start], -1)
            )

        zeros = F.array_repeat(F.lit(0), len(characters.alphabet))
        return F.aggregate(
            F.transform(symbols, lambda _, i: i),
            make_state(zeros, F.lit(0.0), F.lit(None).cast("double")),
            lambda acc, i: let(
                update_count(acc, symbols[i], 1), lambda state: evict_oldest(state, i)
            ),
        )["least"]

    chars = F.regexp_extract_all(value, F.lit("."), 0)
    symbols = F.transform(
        chars, lambda char: F.position(char, F.lit(characters.alphabet)) - 1
    )
    return math.log2(window) - let(symbols, min_window_total) / window


@cache
def chance_floors(characters: CharacterClass) -> tuple[float, ...]:
    """Estimate the peak entropy that 99.9% of random keys reach, for lengths 1 to 4 * window.

    Keys shorter than the window are measured in full. A fixed seed keeps results deterministic.
    """
    window = characters.window
    radix = characters.radix or len(characters.alphabet)
    symbols = np.random.RandomState(0).randint(
        radix, size=(4 * window, _NUM_SIMULATED_KEYS)
    )
    deltas = np.diff([count * math.log2(count or 1) for count in range(window + 1)])
    key_ids = np.arange(_NUM_SIMULATED_KEYS)
    counts = np.zeros((_NUM_SIMULATED_KEYS, radix), np.int32)
    total, max_entropy, thresholds = 0.0, 0.0, []
    for i, incoming in enumerate(symbols):
        if i >= window:
            counts[key_ids, symbols[i - window]] -= 1
            total -= deltas[counts[key_ids, symbols[i - window]]]
        total += deltas[counts[key_ids, incoming]]
        counts[key_ids, incoming] += 1
        width = min(i + 1, window)
        max_entropy = np.maximum(
            math.log2(width) - total / width, max_entropy if i >= window else 0.0
        )
        # Round down, because many keys lie exactly on the quantile.
        thresholds.append(
            math.floor(np.quantile(max_entropy, _FALSE_NEGATIVE_RATE) * 1000 - 0.5)
            / 1000
        )
    return tuple(thresholds)


def _shannon_entropy(value: Column) -> Column:
    def add_surprisal(acc: Column, char: Column) -> Column:
        return acc + F.log2(length / (length - F.length(F.replace(value, char))))

    length = F.length(value)
    return (
        F.aggregate(
            F.regexp_extract_all(value, F.lit("."), 0), F.lit(0.0), add_surprisal
        )
        / length
    )


def _is_word_like(value: Column) -> Column:
    """Return whether `value` splits into long subwords that are few, delimited or pronounceable."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    subwords = F.regexp_extract_all(value, F.lit(_SUBWORD_PATTERN), 0)
    pronounceable = F.array_join(
        F.filter(subwords, lambda subword: subword.rlike(_PRONOUNCEABLE_PATTERN)), ""
    )
    return (count_matches("[A-Za-z0-9]") >= _MIN_WORD_CHARS * F.size(subwords)) & (
        (F.size(subwords) <= 2)
        | value.rlike("[^A-Za-z0-9]")
        | (
            F.length(pronounceable)
            >= _MIN_PRONOUNCEABLE_RATIO * count_matches("[A-Za-z]")
        )
    )


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, validation_pattern: str
) -> Column:
    matches = F.filter(
        spans.find_matches(text, pattern),
        lambda match: match["value"].rlike(validation_pattern),
    )
    return F.transform(matches, lambda match: spans.span(match, kind))


def _build_candidate_pattern(*classes: CharacterClass) -> str:
    """Build a regex for long, maximal runs of the classes' characters, excluding single words."""
    alphabet = sorted({char for characters in classes for char in characters.alphabet})
    char_class = "[" + "".join(f"\\x{{{ord(char):x}}}" for char in alphabet) + "]"
    min_length = min(_MIN_KEY_LENGTH, *(characters.window for characters in classes))
    single_word = f"(?:[A-Z]?[a-z]++|[A-Z]++)(?!{char_class})"
    return f"(?<!{char_class})(?={char_class}{{{min_length}}})(?!{single_word}){char_class}++"


def _find_high_entropy_spans(
    text: Column, characters: CharacterClass, allowed: AllowList
) -> Column:
    thresholds = [
        min(threshold, characters.min_bits) for threshold in chance_floors(characters)
    ]

    def is_secret(match: Column) -> Column:
        value = match["value"]
        length = F.length(match["value"])
        fills_window = length >= characters.window
        threshold = F.element_at(
            F.lit(thresholds), F.least(length, F.lit(len(thresholds)))
        )
        min_entropy = F.when(~_is_word_like(value), threshold).when(
            fills_window & value.rlike("[0-9]"), characters.min_bits
        )
        entropy = F.when(fills_window, max_window_entropy(value, characters))
        is_candidate = value.rlike("[A-Za-z]") & ~allowed.allows(match)
        return is_candidate & (
            min_entropy <= entropy.otherwise(_shannon_entropy(value))
        )

    def extend_context(matches: Column) -> Column:
        """Prepend the adjacent previous match to `before`, since a long label is itself a match."""

        def preceding_text(match: Column, i: Column) -> Column:
            previous = F.get(matches, i - 1)
            is_adjacent = match["start"] - previous["end"] == F.length(match["before"])
            return F.concat_ws(
                "", F.when(is_adjacent, previous["value"]), match["before"]
            )

        return F.transform(
            matches,
            lambda match, i: match.withField("before", preceding_text(match, i)),
        )

    candidates = let(
        spans.find_matches(text, _build_candidate_pattern(characters)), extend_context
    )
    return F.transform(
        F.filter(candidates, is_secret), lambda match: spans.span(match, ENTROPY_KIND)
    )
