"""Tests for BPE tokenization, using the tokenizers library as the reference."""

import hashlib
import os
import random
import unicodedata
from itertools import groupby
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cauris.llm import bpe, jobs
from cauris.llm.models import DEFAULT_TOKENIZER, load_vocabulary
from cauris.operators.reports import create_literal_table
from cauris.session import session_settings
from tests.helpers import (
    assert_result,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)
from tests.llm.texts import make_edge_case_documents, read_rows, add_conflicting_columns

RESULT_SCHEMA = (
    "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_vocabulary()


def digests(tokenizer: Tokenizer, rows: list[tuple]) -> list[tuple]:
    expected = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        hashes = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *hashes))
    return expected


def test_sample_data_matches_reference(spark, sample, library):
    expected = digests(library, read_rows(sample, "documents", "doc_id", "text"))
    assert_result(jobs.token_digests(spark, sample), RESULT_SCHEMA, expected)


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_handles_edge_cases_and_empty_tables(spark, make_corpus, library, rows):
    result_df = jobs.token_digests(spark, make_corpus(documents=rows))
    assert_result(result_df, RESULT_SCHEMA, digests(library, rows))


@pytest.mark.parametrize("rows_per_batch", ["7", "10000"])
def test_fuzzed_texts_match_reference_regardless_of_batch_size(
    spark, docs, library, vocabulary, rows_per_batch
):
    parts = [
        *"a0.=-'s \n\t\r\x1c\x85\xa0\u2003\u0558é²中😀",
        "<|endoftext|>",
        "<|end",
        "'ll",
        "the",
    ]
    rng = random.Random(4)
    texts = [
        "".join(rng.choice(parts) * rng.choice([1, 1, 2, 3, 9]) for _ in range(i % 30))
        for i in range(600)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        result_df = bpe.decode(bpe.encode(docs(*texts), vocabulary), vocabulary)
        rows = collect_tuples(result_df, "doc_id", "token_ids", "decoded")
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert rows == [(n, encoding.ids, texts[n]) for n, encoding in enumerate(expected)]


def test_pre_tokenization_matches_reference_across_code_points(library):
    def is_assigned(char: str) -> bool:
        return unicodedata.category(char) != "Cn"

    for _, chars in groupby(
        map(chr, [*range(0xD800), *range(0xE000, 0x34000)]), is_assigned
    ):
        text = "".join(f"a{char}1{char}.{char} " for char in chars)
        pre_tokens = library.pre_tokenizer.pre_tokenize_str(text)
        assert bpe.split_words(text) == [
            text[start:end] for _, (start, end) in pre_tokens
        ]


def test_decode_handles_null_and_invalid_token_ids(spark, library, vocabulary):
    partial_char_ids = library.encode("😀").ids[:1]
    rows = [
        (0, None),
        (1, []),
        (2, [64, None, -1, 10**6, 65]),
        (3, partial_char_ids + [50256]),
    ]
    df = create_literal_table(spark, rows, "doc_id long, token_ids array<long>")
    decoded = collect_tuples(bpe.decode(df, vocabulary), "doc_id", "decoded")
    assert [text for _, text in decoded] == ["", "", "ab", "\ufffd<|endoftext|>"]


def test_encode_overwrites_output_column_and_preserves_others(docs, vocabulary):
    df = add_conflicting_columns(docs("a b"))
    encoded_df = bpe.encode(df, vocabulary, into="words")
    assert encoded_df.columns == df.columns and collect_tuples(encoded_df, "words") == [
        ([64, 275],)
    ]
    assert collect_tuples(encoded_df.drop("words")) == collect_tuples(df.drop("words"))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_matches_encode_then_decode_and_encodes_once(docs, vocabulary):
    df = docs("Hello, wörld!", None, "", "a" * 5_000)
    round_trip_df = bpe.round_trip(df, vocabulary)
    assert get_physical_plan(round_trip_df).count("there_and_back") == 1
    assert collect_dicts(round_trip_df) == collect_dicts(
        bpe.decode(bpe.encode(df, vocabulary), vocabulary)
    )
