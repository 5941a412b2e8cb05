"""PII detection using validated regex matches as seeds and bootstrapped context patterns.

A seed is an email address, IP address, card number or phone number that passes validation. The
words preceding a mention form its context patterns. Patterns and identifiers make up a bipartite
graph over the corpus, and confidence propagates through it iteratively: a pattern gains confidence
when it mostly precedes known identifiers of one kind, and passes that confidence to the unknown
identifiers it precedes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.llm import spans
from cauris.llm.arrays import let
from cauris.llm.corpus import text_or_empty
from cauris.sources.scratch import materialize, stored_result


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), passes_luhn
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# (regex, validator) for each kind. The lookbehinds and possessive quantifiers do not change what
# matches: they keep the search linear and avoid stack overflows on very long alphanumeric runs.
SEED_DETECTORS = {
    "email": (
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
LEARNED_PREFIX = "like_"

# Candidate identifiers: groups of digits, or a token containing a digit, "_", "@" or "[at]".
_DIGIT_GROUPS_PATTERN = r"\(?[0-9]++\)?(?:[\x20./-][0-9]++)++(?![\w@])"
_IDENTIFIER_TOKEN_PATTERN = r"(?=[A-Za-z.-]*+(?:[0-9_@]|[\[(]at[\])]))@?\w++(?:(?:[.@:+-]{1,2}|[\[(](?:at|dot)[\])])\w++)*+"
_CANDIDATE_PATTERN = (
    rf"(?<![\w.@-])(?:{_DIGIT_GROUPS_PATTERN}|{_IDENTIFIER_TOKEN_PATTERN})"
)
_MIN_CANDIDATE_CHARS = 6


@dataclass(frozen=True)
class BootstrapConfig:
    """Parameters for bootstrapping context patterns from seeds.

    A pattern is the 1 to `context_words` words immediately before a mention. Its confidence for a
    kind is the summed confidence of its identifiers of that kind, divided by its total identifier
    count plus one. A pattern is trusted once it reaches `min_confidence` with at least
    `min_support` known identifiers of that kind. Confidence decays with each of the `turns`
    iterations, which limits semantic drift.
    """

    context_words: int = 3
    min_confidence: float = 0.6
    min_support: int = 5
    turns: int = 3


@stored_result
def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return doc_id and the PII `spans` for each row, sorted by kind and then by start offset.

    Seeds use the kinds in `SEED_DETECTORS` and are always reported. They are followed by every
    mention of a discovered identifier that does not overlap a seed, labeled "like_email",
    "like_phone" and so on. Identifiers are stored and shuffled only as hashes.

    Null or empty texts have no spans. Duplicate rows and null ids are processed like any other row.
    Duplicates add no evidence because each (pattern, identifier) pair counts once. Empty input
    gives an empty result, and other columns are ignored.
    """
    mentions = materialize(_extract_mentions(docs, bootstrap.context_words))
    seeds = mentions.select(F.inline("seeds"))
    candidates = mentions.select("row", F.inline("candidates"))
    edges = materialize(
        seeds.unionByName(candidates.drop("row"))
        .select("identifier", F.explode("patterns").alias("pattern"))
        .distinct()
    )
    known_identifiers = score_identifiers(edges, seeds, bootstrap)
    learned_span = spans.span(
        F.struct("start", "end"), F.concat(F.lit(LEARNED_PREFIX), "kind")
    )
    learned_by_row = (
        candidates.drop("kind")
        .join(known_identifiers, "identifier")
        .groupBy("row")
        .agg(F.collect_list(learned_span).alias("learned"))
    )
    seed_spans = F.transform("seeds", lambda seed: spans.span(seed, seed["kind"]))
    kind_order = F.lit(
        [*SEED_DETECTORS, *(LEARNED_PREFIX + kind for kind in SEED_DETECTORS)]
    )
    sorted_spans = spans.sort_spans(
        F.coalesce(F.concat(seed_spans, "learned"), seed_spans),
        lambda span: [F.array_position(kind_order, span["kind"]), span["start"]],
    )
    return mentions.join(learned_by_row, "row", "left").select(
        "doc_id", sorted_spans.alias("spans")
    )


def score_identifiers(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return (identifier, kind, confidence) for seeds and identifiers found by trusted patterns.

    `edges` contains distinct (identifier, pattern) pairs. Scores are materialized before joining
    to it, so adaptive query execution can split a skewed pattern across tasks.
    """
    seed_aggs = [F.min("kind").alias("kind"), F.lit(1.0).alias("confidence")]
    known_identifiers = materialize(seeds.groupBy("identifier").agg(*seed_aggs))
    pattern_counts = materialize(
        edges.groupBy("pattern").count().filter(F.col("count") >= bootstrap.min_support)
    )
    for _ in range(bootstrap.turns):
        trusted_patterns = materialize(
            edges.join(known_identifiers, "identifier")
            .groupBy("pattern", "kind")
            .agg(F.sum("confidence").alias("evidence"), F.count("*").alias("support"))
            .filter(F.col("support") >= bootstrap.min_support)
            .join(pattern_counts, "pattern")
            .withColumn("confidence", F.col("evidence") / (F.col("count") + 1))
            .filter(F.col("confidence") >= bootstrap.min_confidence)
        )
        new_identifiers = materialize(
            edges.join(trusted_patterns, "pattern")
            .groupBy("identifier")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .join(known_identifiers, "identifier", "left_anti")
            .select("identifier", "best.*")
        )
        if new_identifiers.isEmpty():
            break
        known_identifiers = known_identifiers.unionByName(new_identifiers)
    return known_identifiers


def _extract_mentions(docs: DataFrame, context_words: int) -> DataFrame:
    """Return a row id, doc_id, seeds and the candidates that overlap no seed for each row."""

    def find_mentions(regex: str, is_valid, kind: str) -> Column:
        def build_mention(match: Column) -> Column:
            words = F.regexp_extract_all(F.lower(match["before"]), F.lit(r"\p{L}+"), 0)
            return (
                spans.span(match, kind)
                .withField("identifier", F.unhex(F.md5(F.lower(match["value"]))))
                .withField("patterns", let(F.reverse(words), hash_context_patterns))
            )

        matches = spans.find_matches(text_or_empty(), regex)
        return F.transform(
            F.filter(matches, lambda match: is_valid(match["value"])), build_mention
        )

    def hash_context_patterns(reversed_words: Column) -> Column:
        context = F.slice(reversed_words, 1, context_words)
        return F.transform(
            context, lambda _, i: F.xxhash64(F.slice(reversed_words, 1, i + 1))
        )

    seeds = F.concat(
        *(find_mentions(*detector, kind) for kind, detector in SEED_DETECTORS.items())
    )
    candidates = find_mentions(
        _CANDIDATE_PATTERN, lambda value: F.length(value) >= _MIN_CANDIDATE_CHARS, ""
    )
    return docs.select("doc_id", "text", seeds.alias("seeds")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "seeds",
        spans.exclude_overlapping(candidates, F.col("seeds")).alias("candidates"),
    )
