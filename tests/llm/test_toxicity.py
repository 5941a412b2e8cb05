"""Tests for text deobfuscation and toxicity scoring. All insults are synthetic test data."""

import random
import zlib

import numpy as np
import pytest

from cauris.llm import jobs, toxicity
from cauris.llm.corpus import TABLE_SCHEMAS
from cauris.llm.deobfuscation import TextRestorer, fit_character_model, restore_texts
from cauris.operators.reports import create_literal_table
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.texts import (
    make_document,
    make_edge_case_documents,
    read_rows,
    add_conflicting_columns,
    words,
)

TOXIC_WORDS = "idiot stupid loser worthless moron".split()
NEUTRAL_WORDS = "you are a good person and we all see that this little book will be about coffee".split()


def make_labelled_rows(count: int = 300) -> tuple[list[tuple], list[tuple]]:
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(count):
        is_toxic = doc_id % 4 == 0
        text = " ".join(
            rng.choices(NEUTRAL_WORDS, k=20) + rng.sample(TOXIC_WORDS, is_toxic)
        )
        rows.append(make_document(doc_id, text))
        labels.append((doc_id, int(is_toxic)))
    return rows, labels


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rows, labels = make_labelled_rows()
    edge_case_labels = [(None, 1), (1, None), (0, 1), (10**6, 1)]
    return toxicity.fit_toxicity(
        add_conflicting_columns(
            create_literal_table(spark, rows, TABLE_SCHEMAS["documents"])
        ),
        create_literal_table(spark, labels + edge_case_labels, TABLE_SCHEMAS["labels"]),
    )


@pytest.mark.parametrize(
    "written, meant",
    [
        ("You 1d10t!", "you idiot!"),
        ("10s3r", "loser"),
        ("w0rthle$$", "worthless"),
        ("st*p!d", "stupid"),
        ("this i d i o t will", "this idiot will"),
        ("m.o.r.o.n and id-iot", "moron and idiot"),
        ("y o u a r e s t u p i d", "you are stupid"),
        ("stuuuupiiid gooooood worthlessss", "stupid good worthless"),
        ("iiddiioott", "idiot"),
        ("$ t u p 1 d", "stupid"),
        (
            "good coffee, 2024: 3 + 4.\n\nlittle-book",
            "good coffee, 2024: 3 + 4.\n\nlittle-book",
        ),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_text(model, written, meant):
    assert TextRestorer(model.character_model).restore(written) == meant


def test_training_corpus_resolves_ambiguous_characters(docs):
    for corpus, expected in [("mail " * 50, "mail"), ("mall " * 50, "mall")]:
        restored_df = restore_texts(
            docs("ma1l", None), fit_character_model(docs(corpus))
        )
        assert collect_tuples(restored_df) == [(0, expected), (1, "")]


def test_character_model_is_normalized_and_independent_of_partitioning(docs):
    corpus_df = docs("über the cat", "", "a", "the mat!")
    single_partition_model, multi_partition_model = (
        fit_character_model(corpus_df.repartition(n)) for n in (1, 3)
    )
    assert (single_partition_model == multi_partition_model).all()
    assert np.exp(-single_partition_model).reshape(-1, 28).sum(axis=1) == pytest.approx(
        1, abs=1e-5
    )


def test_detects_obfuscated_insults_in_short_and_long_texts(docs, model):
    long_text = " ".join(NEUTRAL_WORDS * 5_000)
    toxic = ["you idiot", "you 1d10t", "s t u p i d", "looooser", f"{long_text} m0r0n"]
    clean = [None, "", long_text, "we see 10 g00d books"]
    scores = collect_tuples(toxicity.score_toxicity(docs(*toxic, *clean), model))
    assert [score >= 0.7 for _, score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_detects_insults_among_thousands_of_distinct_words(docs, model):
    # Exclude words that share a prefix with an insult: they score as toxic at any text length.
    toxic_prefixes = tuple(insult[:4] for insult in TOXIC_WORDS)
    benign_words = [
        word for word in words(1, 20_000) if not word.startswith(toxic_prefixes)
    ]
    clean = [" ".join(benign_words[:count]) for count in (250, 2_000, 20_000)]
    toxic = [
        f"{text} you {insult}" for text in clean for insult in ("stupid idiot", "moron")
    ]
    scores = collect_tuples(toxicity.score_toxicity(docs(*toxic, *clean), model))
    assert [score >= 0.7 for _, score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_drop_toxic_preserves_clean_rows_and_all_columns(spark, model):
    def make_documents_df(rows: list[tuple]):
        return add_conflicting_columns(
            create_literal_table(spark, rows, TABLE_SCHEMAS["documents"])
        )

    clean_rows = [
        row for row in make_edge_case_documents() if "moro" not in (row[1] or "")
    ]
    filtered_df = toxicity.drop_toxic(
        make_documents_df(clean_rows + [(None, "idiot"), (7, "stupid")]), model
    )
    assert_same_rows(
        collect_tuples(filtered_df), collect_tuples(make_documents_df(clean_rows))
    )


def test_scores_ignore_held_out_labels_and_metadata_columns(spark, make_corpus):
    rows, labels = make_labelled_rows()
    scores_df = jobs.toxicity_scores(spark, make_corpus(documents=rows, labels=labels))
    assert scores_df.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id, _ in labels
    }
    assert dict(collect_tuples(scores_df, "doc_id", "held_out")) == held_out
    flipped_labels = [(doc_id, toxic ^ held_out[doc_id]) for doc_id, toxic in labels]
    modified_dir = make_corpus(
        documents=[row[:2] for row in reversed(rows)], labels=flipped_labels
    )
    assert collect_tuples(jobs.toxicity_scores(spark, modified_dir)) == collect_tuples(
        scores_df
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_predicts_non_toxic_without_labels(spark, make_corpus, rows):
    scores = collect_tuples(
        jobs.toxicity_scores(spark, make_corpus(documents=rows)), "score", "predicted"
    )
    assert scores == [(0.5, 0)] * len(rows)


def test_held_out_precision_and_recall_on_sample_data(spark, sample_data):
    """Recall is limited by label noise: about 1 in 15 texts labelled toxic contains no insult."""
    data_dir = str(sample_data / "sf0.1")
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    held_out = collect_tuples(
        jobs.toxicity_scores(spark, data_dir).filter("held_out"), "doc_id", "predicted"
    )
    y_true, y_pred = np.array(
        [(labels[doc_id], pred) for doc_id, pred in held_out if doc_id in labels]
    ).T
    true_positives = (y_true & y_pred).sum()
    assert (
        true_positives >= 0.9 * y_true.sum() and true_positives >= 0.98 * y_pred.sum()
    )
