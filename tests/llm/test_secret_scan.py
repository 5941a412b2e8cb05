"""Tests for secret scanning. All keys and passwords are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cauris.llm import jobs
from cauris.llm.secret_scan import (
    CHARACTER_CLASSES,
    AllowList,
    find_secrets,
    max_window_entropy,
)
from tests.helpers import assert_result, get_physical_plan, collect_tuples
from tests.llm.texts import (
    make_document,
    extract_span_texts,
    make_edge_case_documents,
    read_rows,
    add_conflicting_columns,
)

RESULT_SCHEMA = (
    "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string"
)
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
RANDOM_KEY = "q7Zr2LxW9vKd4TgN8bYh3MfC"


def scan_with_reference_rules(doc_id: int | None, text: str | None, *_) -> tuple:
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in matches)
    spans = ",".join(span for *_, span in matches)
    return (
        doc_id,
        counts[0],
        counts[1],
        counts[2],
        hashlib.sha256(spans.encode()).hexdigest(),
    )


def make_fuzz_documents() -> list[tuple]:
    parts = [
        *"=:'\" \n😀",
        "token",
        "API_KEY",
        "apikey=",
        "PassWd: ",
        "ſecret=",
        "to\u212aen=",
    ]
    parts += ["abc", "AKIA", "ABCDEF12", "0123456789ab", "x"]
    rng = random.Random(1)
    return [
        make_document(n, "".join(rng.choices(parts, k=rng.randrange(25))))
        for n in range(3_000)
    ]


def test_sample_data_matches_reference(spark, sample):
    expected = [
        scan_with_reference_rules(*row)
        for row in read_rows(sample, "documents", "doc_id", "text")
    ]
    result_df = jobs.secret_spans(spark, sample)
    assert_result(result_df.drop("spans"), RESULT_SCHEMA, expected)
    assert result_df.where(F.sha2("spans", 256) != F.col("base_sha256")).isEmpty()


@pytest.mark.parametrize(
    "rows",
    [make_fuzz_documents(), make_edge_case_documents(), []],
    ids=["jumbled", "odd", "empty"],
)
def test_known_patterns_match_reference_rules(spark, make_corpus, rows):
    result_df = jobs.secret_spans(spark, make_corpus(documents=rows)).drop("spans")
    assert_result(
        result_df, RESULT_SCHEMA, [scan_with_reference_rules(*row) for row in rows]
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: len(char_class.alphabet)
)
def test_sliding_window_entropy_matches_brute_force(docs, characters):
    def brute_force_max_entropy(text: str) -> float | None:
        window_counts = (
            Counter(text[i : i + 20]).values() for i in range(len(text) - 19)
        )
        return max(
            (
                sum(n / 20 * math.log2(20 / n) for n in counts)
                for counts in window_counts
            ),
            default=None,
        )

    rng = random.Random(2)
    texts = [
        "".join(rng.choices(characters.alphabet[-alphabet_size:], k=length))
        for alphabet_size in (1, 3, 99)
        for length in (0, 19, 20, 21, 300)
    ]
    actual = collect_tuples(
        docs(*texts).select("doc_id", max_window_entropy(F.col("text"), characters))
    )
    assert [entropy for _, entropy in actual] == pytest.approx(
        list(map(brute_force_max_entropy, texts)), abs=1e-9
    )


def test_entropy_flags_random_strings_but_not_words_or_allow_listed_values(docs):
    padded_key = "z" * 5_000 + RANDOM_KEY + "z" * 5_000
    expected = {
        f"😀 bearer {RANDOM_KEY}.": [("entropy", RANDOM_KEY)],
        padded_key: [("entropy", padded_key)],
        "id 9F3A7C1E5B8D2046A9C3": [("entropy", "9F3A7C1E5B8D2046A9C3")],
        f"{RANDOM_KEY} token={RANDOM_KEY}": [
            ("entropy", RANDOM_KEY),
            ("assign", f"token={RANDOM_KEY}"),
        ],
        "password = example-password": [("assign", "password = example-password")],
        "internationalization2internationalization": [],
        "3f2b8c1e-9a47-4d06-b5e3-7c19a0d4f682": [],
        f"EXAMPLE{RANDOM_KEY} data:image/png;base64,{RANDOM_KEY} checksum: {RANDOM_KEY}": [],
    }
    result_df = find_secrets(add_conflicting_columns(docs(*expected)))
    assert extract_span_texts(result_df, list(expected)) == list(expected.values())


def test_detects_short_keys_and_keys_without_digits(docs):
    # Generate 300 synthetic keys for each alphabet and length.
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    min_recall = {
        (alphabet, length): 0.97 for alphabet in alphabets for length in (20, 24, 32)
    }
    min_recall |= {(alphabets[0], 16): 0.95, (string.ascii_letters, 24): 0.85}
    rng = random.Random(3)
    key_specs = [spec for spec in min_recall for _ in range(300)]
    keys = ["".join(rng.choices(alphabet, k=length)) for alphabet, length in key_specs]
    results = zip(key_specs, keys, extract_span_texts(find_secrets(docs(*keys)), keys))
    hits = Counter(spec for spec, key, spans in results if spans == [("entropy", key)])
    assert [
        spec for spec, threshold in min_recall.items() if hits[spec] < 300 * threshold
    ] == []


def test_ignores_long_words_and_identifiers(docs):
    texts = [
        "uncopyrightables Geschwindigkeitsbegrenzung AbstractSingletonProxyFactoryBean",
        "annual-report-2024-summary MAX_RETRIES_PER_REQUEST_2 docs/getting-started/install",
    ]
    assert extract_span_texts(find_secrets(docs(*texts)), texts) == [[], []]


def test_allow_list_context_matches_long_labels(docs):
    texts = [f"release-archive-checksum: {RANDOM_KEY}"]
    assert extract_span_texts(find_secrets(docs(*texts)), texts) == [[]]


def test_custom_allow_list_replaces_default(docs):
    texts = [f"public {RANDOM_KEY}", f"checksum: {RANDOM_KEY}"]
    result_df = find_secrets(
        docs(*texts), allowed=AllowList(values=[], contexts=["public $"])
    )
    assert extract_span_texts(result_df, texts) == [[], [("entropy", RANDOM_KEY)]]


def test_scan_uses_no_shuffle_or_python_udfs(spark, sample):
    plan = get_physical_plan(jobs.secret_spans(spark, sample))
    assert not re.search("Exchange|Python|Pandas|Arrow", plan)
