"""Byte-level BPE encoding and decoding, backed by an index of pair positions.

Each task concatenates the distinct words of its texts into one linked list of symbols and indexes
the positions of every mergeable pair by merge rank. It then processes the indexed ranks in
ascending order, merging all occurrences of a pair at once and indexing the resulting new pairs.
Partitions are processed in chunks of bounded size, which does not affect the results.
"""

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from cauris.llm.batches import build_list_array, lengths_to_offsets, split_batches
from cauris.llm.corpus import valid_utf8_text
from cauris.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The pre-tokenization pattern that byte-level tokenizers use to split text into words.
_WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_CHUNK_BYTES = 6 * 2**20
_CHUNK_TOKENS = 2**20
_TOMBSTONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: token bytes by id, and (left, right, merged) ids by rank."""

    tokens: list[bytes]
    merges: np.ndarray
    byte_ids: np.ndarray
    added_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer.json. The result ships with tasks, so executors do not need the file."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        ids = spec["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = [b""] * (max((ids | added_ids).values()) + 1)
        for token, token_id in (ids | added_ids).items():
            tokens[token_id] = (
                token.encode()
                if token in added_ids
                else bytes(map(char_to_byte.get, token))
            )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        ranks = np.arange(len(merges))
        creation_ranks = np.full(len(tokens), -1)
        np.maximum.at(creation_ranks, merges[:, 2], ranks)
        if (creation_ranks[merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError("a merge uses a token that a later merge makes")
        byte_ids = np.array(
            [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)], np.int32
        )
        return cls(tokens, merges, byte_ids, added_ids)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    into: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids for each text, without truncation, padding or an EOS token.

    Literal occurrences of an added token, such as end-of-text, are encoded as that token. Null or
    empty text yields an empty list. Rows are encoded independently, regardless of ids or
    duplicates. An existing column named `into` is overwritten; all others are preserved.
    """

    def encode_batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Encoder(vocabulary).encode, _iter_chunks(texts, _CHUNK_BYTES))

    return docs.withColumn(
        into, F.arrow_udf(encode_batches, "array<int>")(valid_utf8_text(text_col))
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    into: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each list of token ids, including added tokens.

    A null list yields an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD. An existing column named `into` is overwritten; all others are preserved.
    """

    def decode_batches(id_lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            _Decoder(vocabulary).decode, _iter_chunks(id_lists, _CHUNK_TOKENS)
        )

    return df.withColumn(
        into, F.arrow_udf(decode_batches, "string")(F.col(ids_col).cast("array<int>"))
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add `token_ids` and `decoded` as `encode` and `decode` would, in a single Python worker."""

    def round_trip_batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary)
        decoder = _Decoder(vocabulary)
        for ids in map(encoder.encode, _iter_chunks(texts, _CHUNK_BYTES)):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "text"]
            )

    result = F.arrow_udf(round_trip_batches, "ids array<int>, text string")(
        valid_utf8_text(text_col)
    )
    return docs.withColumns({"token_ids": result["ids"], "decoded": result["text"]})


def split_words(text: str) -> list[str]:
    """Pre-tokenize text into words, the spans within which pairs are merged.

    Whether a recently added character is a letter depends on the Unicode version, so text with
    unassigned code points falls back to the slower reference pre-tokenizer from `tokenizers`.
    """
    if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
        return _WORD_PATTERN.findall(text)
    spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in spans]


def _iter_chunks(arrays: Iterable[pa.Array], limit: int) -> Iterator[pa.Array]:
    batches = (pa.record_batch({"values": values}) for values in arrays)
    return (chunk["values"] for chunk in split_batches(batches, "values", limit))


class _Decoder:
    """Decodes lists of token ids by concatenating their token bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.unknown = len(vocabulary.tokens)
        self.spellings = pa.array([*vocabulary.tokens, b""], pa.binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        token_bytes = self.spellings.take(
            np.where((ids < 0) | (ids > self.unknown), self.unknown, ids)
        )
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        joined = pc.binary_join(build_list_array(token_bytes, lengths), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


class _Encoder:
    """Splits texts into words, encodes each distinct word once, and reassembles the ids by text."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        longest_first = sorted(vocabulary.added_ids, key=len, reverse=True)
        self.added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        added_ids = self.vocabulary.added_ids
        word_to_index = defaultdict(
            count(len(added_ids)).__next__, zip(added_ids, count())
        )
        word_indices = [
            np.fromiter(
                map(word_to_index.__getitem__, self._words(text.as_py())), np.int32
            )
            for text in texts
        ]
        plain_words = pa.array(list(word_to_index)[len(added_ids) :], pa.binary())
        ids_by_word = pa.concat_arrays(
            [
                pa.array(
                    [[token_id] for token_id in added_ids.values()],
                    pa.list_(pa.int32()),
                ),
                _PairIndex(plain_words, self.vocabulary).merge_all(),
            ]
        )
        ordered_ids = ids_by_word.take(np.concatenate(word_indices))
        text_offsets = ordered_ids.offsets.take(
            lengths_to_offsets([len(indices) for indices in word_indices])
        )
        return pa.ListArray.from_arrays(text_offsets, ordered_ids.values)

    def _words(self, text: str) -> list[str]:
        words = []
        for position, part in enumerate(self.added.split(text)):
            words += [part] if position % 2 else split_words(part)
        return words


class _PairIndex:
    """A doubly linked list of the symbols of many words, with pair positions indexed by rank.

    Sentinels surround every word so that no pair crosses a word boundary. Positions invalidated by
    an earlier merge are detected and skipped lazily, when their rank is processed.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        self.merges = vocabulary.merges
        keys = self._keys(self.merges[:, 0], self.merges[:, 1])
        self.ranks = np.argsort(keys)
        self.keys = np.append(keys[self.ranks], np.iinfo(np.int64).max)

        self.gaps = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        all_positions = np.arange(self.gaps[-1] + 1, dtype=np.int32)
        byte_positions = np.delete(all_positions, self.gaps)
        word_bytes = np.frombuffer(words.buffers()[2], np.uint8, len(byte_positions))
        self.symbols = np.full(len(all_positions), _TOMBSTONE, np.int32)
        self.symbols[byte_positions] = vocabulary.byte_ids[word_bytes]
        self.before = all_positions - 1
        self.after = all_positions + 1

        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._list_pairs(byte_positions)

    def merge_all(self) -> pa.Array:
        """Apply all applicable merges in rank order and return each word's token ids."""
        while self.active_ranks:
            self._merge(heapq.heappop(self.active_ranks))
        is_token = self.symbols != _TOMBSTONE
        return build_list_array(
            self.symbols[is_token], np.diff(np.cumsum(is_token)[self.gaps])
        )

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right

    def _list_pairs(self, starts: np.ndarray) -> None:
        keys = self._keys(self.symbols[starts], self.symbols[self.after[starts]])
        key_indices = np.searchsorted(self.keys, keys)
        is_mergeable = self.keys[key_indices] == keys
        ranks = self.ranks[key_indices[is_mergeable]]
        order = np.argsort(ranks)
        ranks = ranks[order]
        starts = starts[is_mergeable][order]
        rank_offsets = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, begin, end in zip(
            ranks[rank_offsets].tolist(), rank_offsets, [*rank_offsets[1:], None]
        ):
            if rank not in self.positions:
                heapq.heappush(self.active_ranks, rank)
            self.positions.setdefault(rank, []).append(starts[begin:end])

    def _merge(self, rank: int) -> None:
        left, right, merged = self.merges[rank]
        starts = np.concatenate(self.positions.pop(rank))
        is_valid = (self.symbols[starts] == left) & (
            self.symbols[self.after[starts]] == right
        )
        starts = self._leftmost(starts[is_valid]) if left == right else starts[is_valid]
        if not len(starts):
            return
        right_positions = self.after[starts]
        next_positions = self.after[right_positions]
        self.symbols[starts], self.symbols[right_positions] = merged, _TOMBSTONE
        self.after[starts], self.before[next_positions] = next_positions, starts
        self._list_pairs(np.concatenate([self.before[starts], starts]))

    def _leftmost(self, starts: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, left to right, in each run of a repeated symbol."""
        starts = np.unique(starts)
        indices = np.arange(len(starts))
        continues_run = self.before[starts] == np.roll(starts, 1)
        run_start = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return starts[(indices - run_start) % 2 == 0]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes are literal; others start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    placeholders = {
        chr(256 + position): byte for position, byte in enumerate(non_printable)
    }
    return {chr(byte): byte for byte in printable} | placeholders


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
