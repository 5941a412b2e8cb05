"""Score texts for toxicity after deobfuscating them.

A lexicon of words and stems associated with toxicity, each weighted by its log odds, is learned
from labelled texts. A text's evidence comes from the lexicon words in its deobfuscated form, minus
a length penalty, since longer texts are more likely to contain any word by chance. A logistic
regression on the total and maximum evidence gives the score. Length has no effect on texts with no
lexicon words.

To keep benign text from diluting a toxic passage, long texts are also scored with a sliding window
of average text length. The final score is the maximum over the full text and all windows.
"""

import math
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.llm.batches import split_batches
from cauris.llm.corpus import valid_utf8_text
from cauris.llm.deobfuscation import (
    TextRestorer,
    fit_character_model,
    select_valid_utf8_texts,
)
from cauris.session import register_pickle_by_value
from cauris.sources.scratch import materialize, temporary_results

register_pickle_by_value(__name__)

THRESHOLD = 0.7

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_STEM_LENGTHS = range(4, 8)
_MAX_COUNTED_MENTIONS = 2
_CHUNK_BYTES = 2**20

# Minimum G statistic for a term to be significant; about 1 in 5,000 terms reaches it by chance.
_MIN_SIGNIFICANCE = 14.0
_L2_PENALTY = 0.1
_NEWTON_STEPS = 40


class Lexicon:
    """Log-odds weights by term, and the mean number of distinct words per training text."""

    def __init__(self, weights: Mapping[str, float], avg_distinct_words: float):
        self.weights = {term: weight for term, weight in weights.items() if weight > 0}
        self.usual_words = avg_distinct_words
        self._beginnings = {term[: _STEM_LENGTHS.start] for term in self.weights}

    def features(self, restored_text: str) -> list[float]:
        """Return the full text's features: intercept, log1p of total evidence, and max evidence."""
        return next(self.passages(restored_text))

    def passages(self, restored_text: str) -> Iterator[list[float]]:
        """Yield features for the full text and, if it is long, for each window ending in a term."""
        words = _WORD_PATTERN.findall(restored_text)
        counts = Counter(words)
        prefixes = self._beginnings
        prefix_length = _STEM_LENGTHS.start
        weights = {
            word: weight
            for word in counts
            if word[:prefix_length] in prefixes
            and (
                weight := max(
                    self.weights.get(term, 0.0) for term in _extract_terms([word])
                )
            )
        }
        yield self._weighed(
            {word: counts[word] for word in weights}, weights, len(counts)
        )
        if weights and len(counts) > self.usual_words:
            window = deque()
            for end in [i for i, word in enumerate(words) if word in weights]:
                while window and end - window[0] >= self.usual_words:
                    window.popleft()
                window.append(end)
                yield self._weighed(
                    Counter(words[i] for i in window), weights, self.usual_words
                )

    def _weighed(
        self,
        word_counts: Mapping[str, int],
        weights: Mapping[str, float],
        distinct_words: float,
    ) -> list[float]:
        total_evidence, max_evidence = 0.0, 0.0
        for word, count in word_counts.items():
            evidence = max(
                weights[word] - math.log(distinct_words / self.usual_words), 0.0
            )
            total_evidence += evidence * min(count, _MAX_COUNTED_MENTIONS)
            max_evidence = max(max_evidence, evidence)
        return [1.0, math.log1p(total_evidence), max_evidence]


@dataclass(frozen=True)
class ToxicityModel:
    """The deobfuscation character model, term lexicon and logistic regression coefficients."""

    character_model: np.ndarray
    lexicon: Lexicon
    coefficients: np.ndarray


@temporary_results()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_terms: int = 16_384,
) -> ToxicityModel:
    """Fit the character model on all documents, and the classifier on labelled ones.

    `labels` has doc_id and toxic (0 or 1). The classifier is trained on at most `max_training_rows`
    of them, sampled by a hash of the id, and its lexicon holds at most `max_terms` terms.

    Labels with a null id, a null value or no matching document are ignored. Texts are deduplicated
    and count as toxic if any of their labels is toxic. If several texts share an id, the first in
    sort order is used. With no toxic examples, every text gets the same score, at most 0.5.
    """
    character_model = fit_character_model(docs)

    def restore_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = TextRestorer(character_model).restore
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            texts = [restore(text) for text in chunk["text"].to_pylist()]
            distinct_word_counts = [
                len(set(_WORD_PATTERN.findall(text))) for text in texts
            ]
            yield pa.record_batch(
                {"text": texts, "toxic": chunk["toxic"], "words": distinct_word_counts}
            )

    sample_df = _sample_training_texts(docs, labels, max_training_rows)
    training_df = materialize(
        sample_df.mapInArrow(restore_batches, "text string, toxic boolean, words long")
    )
    return ToxicityModel(character_model, *_fit_classifier(training_df, max_terms))


def toxicity_probability(model: ToxicityModel, text_col: str = "text") -> Column:
    """Return the probability that any part of a text is toxic. Null or empty text scores as benign."""

    def max_passage_score(restored_text: str) -> float:
        return _predict_proba(
            np.array(list(model.lexicon.passages(restored_text))), model.coefficients
        ).max()

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restore = TextRestorer(model.character_model).restore
        for texts in batches:
            yield pa.array(
                [max_passage_score(restore(text.as_py())) for text in texts],
                pa.float64(),
            )

    return F.arrow_udf(score_batches, "double")(valid_utf8_text(text_col))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and a `score` from 0 to 1 for each row, based only on that row's text.

    Duplicate rows and null ids get no special handling, empty input gives an empty result, and
    other columns are ignored.
    """
    return docs.select("doc_id", toxicity_probability(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(toxicity_probability(model) < threshold)


def _extract_terms(words: Iterable[str]) -> set[str]:
    words = set(words)
    stems = {
        word[:length] + "-"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) > length
    }
    return words | stems


def _predict_proba(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(features * coefficients).sum(axis=1)))


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels_df = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        select_valid_utf8_texts(docs)
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _extract_batch_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        terms = [
            list(_extract_terms(_WORD_PATTERN.findall(text)))
            for text in chunk["text"].to_pylist()
        ]
        yield chunk.select(["toxic"]).append_column(
            "terms", pa.array(terms, pa.list_(pa.string()))
        )


def _log_odds(toxic_count: Column, clean_count: Column, toxic_rate: float) -> Column:
    """Return a term's smoothed log odds ratio, or 0 unless it significantly indicates toxicity."""

    def g_component(observed: Column, class_rate: float) -> Column:
        return F.zeroifnull(
            2
            * observed
            * F.log(F.try_divide(observed, (toxic_count + clean_count) * class_rate))
        )

    g_statistic = g_component(toxic_count, toxic_rate) + g_component(
        clean_count, 1 - toxic_rate
    )
    odds_ratio = F.try_divide(
        toxic_count / toxic_rate + 1, clean_count / (1 - toxic_rate) + 1
    )
    return F.when(
        (toxic_count > clean_count) & (g_statistic >= _MIN_SIGNIFICANCE),
        F.log(odds_ratio),
    ).otherwise(0.0)


def _fit_classifier(
    training_df: DataFrame, max_terms: int
) -> tuple[Lexicon, np.ndarray]:
    """Count terms in Spark, then fit a logistic regression on three features per example.

    Features use leave-one-out term weights to avoid target leakage. Otherwise, a toxic text would
    inflate the weights of any rare words it happens to contain.
    """
    toxic_rate, avg_distinct_words = training_df.agg(
        F.avg(F.col("toxic").cast("int")), F.avg("words")
    ).first()
    if not (avg_distinct_words and 0 < toxic_rate < 1):
        return Lexicon({}, 1.0), np.array([-4.0 if toxic_rate == 0 else 0.0, 0.0, 0.0])
    toxic_count = F.count_if("toxic")
    clean_count = F.count_if(~F.col("toxic"))
    term_stats = (
        training_df.mapInArrow(
            _extract_batch_terms, "toxic boolean, terms array<string>"
        )
        .select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            _log_odds(toxic_count, clean_count, toxic_rate).alias("all"),
            _log_odds(toxic_count - 1, clean_count, toxic_rate).alias("less_a_toxic"),
            _log_odds(
                toxic_count, F.greatest(clean_count - 1, F.lit(0)), toxic_rate
            ).alias("less_a_clean"),
            toxic_count.alias("support"),
        )
        .filter(F.col("less_a_clean") > 0)
        .orderBy(F.desc("support"), "term")
        .take(max_terms)
    )
    lexicon, *leave_one_out_lexicons = (
        Lexicon({row.term: row[weight_col] for row in term_stats}, avg_distinct_words)
        for weight_col in ("all", "less_a_clean", "less_a_toxic")
    )

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            examples = zip(chunk["text"].to_pylist(), chunk["toxic"].to_pylist())
            rows = [
                [*leave_one_out_lexicons[label].features(text), float(label)]
                for text, label in examples
            ]
            yield pa.record_batch({"row": rows})

    feature_rows = training_df.mapInArrow(
        extract_features, "row array<double>"
    ).collect()
    rows = np.array(sorted(row for (row,) in feature_rows))
    return lexicon, _fit_logistic(rows[:, :-1], rows[:, -1])


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    coefficients = np.zeros(features.shape[1])
    ridge = _L2_PENALTY * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _predict_proba(features, coefficients)
        hessian = (features.T * probabilities * (1 - probabilities)) @ features + ridge
        gradient = features.T @ (labels - probabilities) - ridge @ coefficients
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients
