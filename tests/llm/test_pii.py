"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from cauris.llm import jobs
from cauris.llm.pii import BootstrapConfig, find_personal_data
from tests.helpers import assert_result
from tests.llm.texts import (
    make_document,
    extract_span_texts,
    make_edge_case_documents,
    read_rows,
    add_conflicting_columns,
)

RESULT_SCHEMA = (
    "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, spans string"
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def scan_with_reference_rules(doc_id: int | None, text: str | None, *_) -> tuple:
    text = text if re.search("[0-9@]", text or "") else ""
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    spans = ",".join(span for kind_spans in spans_by_kind for span in kind_spans)
    return (
        doc_id,
        *map(len, spans_by_kind),
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )


def make_fuzz_documents() -> list[tuple]:
    parts = [
        *"@.-_+ 0(😀é\n",
        "a@b.c",
        "x.y",
        "1.2.3.4",
        "256",
        "00000000000255",
        "+1 (555) 010",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "4" + "0" * 17 + "6",
        "1234",
        "9" * 12,
    ]
    rng = random.Random(1)
    return [
        make_document(n, "".join(rng.choices(parts, k=rng.randrange(14))))
        for n in range(2_000)
    ]


def test_sample_data_yields_only_seed_matches(spark, sample):
    expected = [
        scan_with_reference_rules(*row)
        for row in read_rows(sample, "documents", "doc_id", "text")
    ]
    assert_result(jobs.personal_data_spans(spark, sample), RESULT_SCHEMA, expected)


@pytest.mark.parametrize(
    "rows",
    [make_fuzz_documents(), make_edge_case_documents(), []],
    ids=["jumbled", "odd", "empty"],
)
def test_seed_patterns_match_reference_rules(spark, make_corpus, rows):
    result_df = jobs.personal_data_spans(spark, make_corpus(documents=rows)).drop(
        "spans"
    )
    expected = [scan_with_reference_rules(*row)[:-1] for row in rows]
    assert_result(result_df, RESULT_SCHEMA.removesuffix(", spans string"), expected)


def test_handles_long_sequences_and_many_matches(docs):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
        "x_12345 a@b.c " * 20_000,
    ]
    spans_per_doc = extract_span_texts(find_personal_data(docs(*texts)), texts)
    assert [len(spans) for spans in spans_per_doc] == [0, 0, 1, 20_000]


@pytest.mark.parametrize("turns, reaches_second_context", [(1, False), (3, True)])
def test_bootstrapping_iteratively_discovers_identifiers_and_contexts(
    docs, turns, reaches_second_context
):
    texts = [
        "Please write to ana[at]example[dot]org today",
        "my handle is zed_1999",
        "or ring 555 0100 42 and see item 555-123",
        "the order number 20240001 ships to ana[at]example[dot]org",
        *(
            f"please write to user{n}@example.org or ring +1 555 0100 {n:03d}"
            for n in range(40)
        ),
        *(f"please write to member_{n}x. My handle is member_{n}x" for n in range(8)),
        "the order number +1 555 0100 999",
        *(f"the order number 2024100{n}" for n in range(9)),
    ]
    result_df = find_personal_data(
        add_conflicting_columns(docs(*texts)), BootstrapConfig(turns=turns)
    )
    assert extract_span_texts(result_df, texts)[:5] == [
        [("like_email", "ana[at]example[dot]org")],
        [("like_email", "zed_1999")] * reaches_second_context,
        [("like_phone", "555 0100 42")],
        [("like_email", "ana[at]example[dot]org")],
        [("email", "user0@example.org"), ("phone", "+1 555 0100 000")],
    ]


def test_context_is_not_learned_from_duplicate_mentions(docs):
    texts = ["write to someone_else"] + ["write to ana@example.org"] * 50
    assert extract_span_texts(find_personal_data(docs(*texts)), texts)[0] == []
