"""Deobfuscate leetspeak, spaced-out letters and elongated words with a noisy-channel model.

Each obfuscated word is expanded into a lattice with one column per run of identical characters,
holding the candidate replacements and their channel costs. Viterbi decoding selects the most
likely path under the channel model and a character n-gram model fitted on the corpus.
"""

import re
import string
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauris.llm.batches import split_batches
from cauris.llm.corpus import valid_utf8_text, text_or_empty
from cauris.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps each leetspeak character to the letters it commonly replaces.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}

# Channel model costs: the negative log-likelihood of each kind of edit.
_SUBSTITUTION_COST = 2.0
_NOISE_CHAR_COST = 7.0
_DOUBLING_COST = 7.0
_STRETCH_COST = 1.0
_WORD_BREAK_COST = 4.0

_SEPARATORS = " ._-"
_WORD_CHAR = r"(?:[^\W_]|[@$!|+*])"
_SPACED_OUT_PATTERN = re.compile(
    rf"(?<![\w@$!|+*'’]){_WORD_CHAR}(?:[ ._-]{{1,3}}{_WORD_CHAR}(?![^\W_]|[@$])){{2,}}+"
)
_WORD_PATTERN = re.compile(rf"{_WORD_CHAR}++(?:[._-]{_WORD_CHAR}++)*+")
_AMBIGUOUS_PATTERN = re.compile(r"[\W\d_]|(.)\1")
_LETTER_PATTERN = re.compile(r"[^\W\d_]")

# Model alphabet: 0 for a word boundary, a to z, and one symbol shared by all non-ASCII letters.
_LETTER_TO_SYMBOL = {
    letter: symbol for symbol, letter in enumerate(string.ascii_lowercase, 1)
}
_UNKNOWN_SYMBOL = len(_LETTER_TO_SYMBOL) + 1
_NUM_SYMBOLS = _UNKNOWN_SYMBOL + 1
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)

_CHUNK_BYTES = 2**22
_MAX_CACHED_CHARS = 2**22


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on the full texts and return its negative log-probabilities.

    Tasks count n-grams and Spark sums the counts; the table has 28^4 entries for any corpus size.
    Witten-Bell smoothing interpolates lower orders, so an empty corpus yields a uniform model.
    """
    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    partial_counts = texts.mapInArrow(_count_ngrams, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((_NUM_SYMBOLS,) * _NGRAM_ORDER)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    # Words are modelled independently, so context before a word boundary is treated as boundary.
    for boundary_pos in range(1, _NGRAM_ORDER - 1):
        prefix_counts = counts.reshape(_NUM_SYMBOLS**boundary_pos, _NUM_SYMBOLS, -1)[
            :, 0
        ]
        prefix_counts[0], prefix_counts[1:] = prefix_counts.sum(axis=0), 0
    counts.flat[0] = 0
    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for num_dropped_axes in reversed(range(_NGRAM_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(num_dropped_axes)))
        num_types = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probs = (ngram_counts + num_types * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_types
        )
    return -np.log(probs).astype(np.float32).reshape(-1)


def restore_texts(docs: DataFrame, character_model: np.ndarray) -> DataFrame:
    """Return doc_id and the lowercase `restored` text for each row; null text becomes empty."""

    def restore_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = TextRestorer(character_model).restore
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            restored = pa.array(
                (restore(text.as_py()) for text in chunk["text"]), pa.string()
            )
            yield chunk.set_column(1, "restored", restored)

    return select_valid_utf8_texts(docs).mapInArrow(
        restore_batches, "doc_id long, restored string"
    )


def select_valid_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text), coercing each text to non-null, valid UTF-8."""
    return docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))


class TextRestorer(dict):
    """Deobfuscates text within a task, using a bounded cache of decoded words."""

    def __init__(self, character_model: np.ndarray):
        self.costs = memoryview(character_model)
        self.remembered_chars = 0

    def restore(self, text: str) -> str:
        """Return the most likely deobfuscated text, in lowercase."""
        joined = _SPACED_OUT_PATTERN.sub(self._decode, text.lower())
        return " ".join(map(self.__getitem__, joined.split(" ")))

    def __missing__(self, token: str) -> str:
        self.remembered_chars += len(token)
        if self.remembered_chars > _MAX_CACHED_CHARS:
            self.clear()
            self.remembered_chars = len(token)
        restored = _WORD_PATTERN.sub(self._decode, token)
        return self.setdefault(token, token if restored == token else restored)

    def _decode(self, match: re.Match) -> str:
        """Run Viterbi decoding on the match's lattice. A state is a path's last three symbols."""
        observed = match[0]
        if not (
            _AMBIGUOUS_PATTERN.search(observed) and _LETTER_PATTERN.search(observed)
        ):
            return observed
        best = {0: (0.0, None)}
        for column in _build_lattice(observed):
            next_best = {}
            for prev_state, (path_cost, path) in best.items():
                for candidate, cost in column:
                    state, cost = self._spell(prev_state, candidate, path_cost + cost)
                    if state not in next_best or cost < next_best[state][0]:
                        next_best[state] = cost, (path, candidate)
            best = next_best
        path = best[
            min(best, key=lambda state: self._spell(state, " ", best[state][0])[1])
        ][1]
        parts = []
        while path:
            path, candidate = path
            parts.append(candidate)
        return "".join(reversed(parts))

    def _spell(self, state: int, letters: str, cost: float) -> tuple[int, float]:
        for letter in letters:
            symbol = _LETTER_TO_SYMBOL.get(letter) or _UNKNOWN_SYMBOL * letter.isalpha()
            if ngram_id := state * _NUM_SYMBOLS + symbol:
                cost += self.costs[ngram_id]
            state = ngram_id % _NUM_CONTEXTS if symbol else 0
        return state, cost


def _build_lattice(observed: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (candidate, channel cost) pairs for each run of identical characters."""
    remaining = len(observed)
    for char, run in groupby(observed):
        length = len(list(run))
        remaining -= length
        if char in _SEPARATORS:
            yield [("", 0.0), (char * length, _WORD_BREAK_COST / length**2)]
        elif char in LEETSPEAK:
            is_exclamation = char == "!" and not remaining
            column = [(char * length, 0.0 if is_exclamation else _NOISE_CHAR_COST)]
            for letter in LEETSPEAK[char]:
                column += _repeat_candidates(letter, length, _SUBSTITUTION_COST)
            yield column + [("", _SUBSTITUTION_COST)] * (char == "*")
        else:
            yield _repeat_candidates(char, length, 0.0)


def _repeat_candidates(
    letter: str, length: int, cost: float
) -> list[tuple[str, float]]:
    if length == 1:
        return [(letter, cost)]
    if length == 2:
        return [(letter * 2, cost), (letter, cost + _DOUBLING_COST)]
    return [
        (letter * repeats, cost + _STRETCH_COST * (repeats != length))
        for repeats in (1, 2, 3)
    ]


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    continuation_bytes = bytes(range(0x80, 0xC0))
    ascii_symbols = bytes(
        _LETTER_TO_SYMBOL.get(chr(byte).lower(), 0) for byte in range(0x80)
    )
    byte_to_symbol = ascii_symbols + bytes([_UNKNOWN_SYMBOL]) * 0x80
    counts = np.zeros(_NUM_SYMBOLS**_NGRAM_ORDER, np.int64)
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        joined = (b" " * _NGRAM_ORDER).join([b"", *chunk["text"].to_pylist(), b""])
        symbols = np.frombuffer(
            joined.translate(byte_to_symbol, continuation_bytes), np.uint8
        )
        ngram_ids = symbols.astype(np.int32)
        for offset in range(1, _NGRAM_ORDER):
            ngram_ids = ngram_ids[:-1] * _NUM_SYMBOLS + symbols[offset:]
        counts += np.bincount(ngram_ids, minlength=len(counts))
    ngram_ids = np.flatnonzero(counts)
    yield pa.record_batch({"cell": ngram_ids, "count": counts[ngram_ids]})
