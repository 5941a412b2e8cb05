"""Tests for MinHash grouping without Python workers, against brute force on synthetic texts."""

import random
from itertools import combinations

from cauris.llm.corpus import document_key
from cauris.llm.near_dedup import SimilarityConfig, group_texts_natively
from tests.helpers import collect_tuples
from tests.llm.texts import words


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def test_groups_match_brute_force(docs):
    rng, base_words = random.Random(1), words(1, 500)
    starts = [rng.randrange(460) for _ in range(60)]
    texts = [" ".join(base_words[start : start + 40]) for start in starts]
    texts += [texts[0], None, "", " \n", "one two", "ONE\ttwo\n", "two one", "É", "é"]
    shingle_sets = {n: shingles(text) for n, text in enumerate(texts) if shingles(text)}
    expected = {n: frozenset([n]) for n in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if 2 * len(shingle_sets[left] & shingle_sets[right]) >= len(
            shingle_sets[left] | shingle_sets[right]
        ):
            merged_group = expected[left] | expected[right]
            expected |= dict.fromkeys(merged_group, merged_group)

    keyed_df = docs(*texts).select(*document_key(), "text")
    groups_df = group_texts_natively(
        keyed_df, SimilarityConfig(threshold=0.5, band_rows=3)
    )
    actual = collect_tuples(keyed_df.join(groups_df, "text_key"), "doc_id", "group_key")
    assert [n for n, _ in actual] == list(shingle_sets)
    assert {
        n: {m for m, other_key in actual if other_key == key} for n, key in actual
    } == expected
