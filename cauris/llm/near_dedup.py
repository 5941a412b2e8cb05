"""Near-duplicate detection with SuperMinHash, LSH banding, exact verification and union-find.

The algorithm avoids all-pairs comparison within a bucket without capping bucket size:

1. Documents with identical shingle sets are collapsed into one node.
2. Each bucket member is verified only against the bucket's pivot, its most central member. This
   connects a duplicate cluster of any size with one edge per member.
3. If a bucket's other members still belong to different groups, a prefix filter with an exact
   overlap bound generates the remaining candidate pairs, which are also verified.

Every aggregate is materialized before it is joined back. Both sides of the join are then plain
shuffles, so adaptive query execution can split a skewed bucket, pivot or shingle across tasks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cauris.llm import minhash
from cauris.llm.arrays import let
from cauris.llm.batches import build_list_array, split_batches
from cauris.llm.components import connected_components
from cauris.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    text_or_empty,
    join_document_results,
)
from cauris.llm.superminhash import band_keys, shingle_set
from cauris.operators.joins import lookup
from cauris.session import register_pickle_by_value
from cauris.sources.scratch import materialize, stored_result

register_pickle_by_value(__name__)

# Computing signatures takes about 100x the text size in memory, as each shingle permutes all slots.
_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    `threshold` is the minimum Jaccard similarity between sets of `shingle_words`-word shingles.
    `miss_rate` is the maximum probability that a pair exactly at the threshold shares no bucket.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("the threshold and the miss rate lie between 0 and 1")

    @property
    def bands(self) -> int:
        """The minimum number of bands needed to satisfy `miss_rate`."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    def reached(self, overlap: Column | int, union: Column | int) -> Column | bool:
        """Return whether overlap / union meets the threshold, using exact integer arithmetic."""
        min_ratio = Fraction(str(self.threshold))
        return overlap * min_ratio.denominator >= union * min_ratio.numerator


@stored_result
def group_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, text_key, n_shingles, component_id, kept and group_key for each row.

    `component_id` is the lowest doc_id in the row's connected component, and `kept` is true if it
    equals the row's doc_id. `group_key` identifies a group within one run, even if ids collide.

    Null, empty or blank texts have no shingles and match nothing. Duplicate rows get identical
    results, and rows that share only an id are evaluated on their own text. `component_id` is null
    only if every id in the group is null, in which case its rows are kept. Empty input gives an
    empty result, and other columns are ignored.
    """
    texts = docs.select(*document_key(), text_or_empty().cast("binary").alias("text"))
    sketch_schema = "doc_id long, text_key binary, n_shingles long, set_key binary, buckets array<long>"
    sketches = materialize(
        texts.withColumn("doc_id", F.col("doc_id").cast("long"))
        .mapInArrow(partial(_compute_lsh_buckets, rule=rule), sketch_schema)
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("least_id"),
            F.min_by(F.struct("node", "text_key", "buckets"), "node").alias("first"),
        )
        .select("set_key", "least_id", "first.*")
    )
    grouped = materialize(
        _with_group_id(
            nodes, _find_connected_components(nodes, texts, rule), "set_key", "least_id"
        )
    )
    group_min_ids = materialize(
        grouped.groupBy("group").agg(F.min("least_id").alias("name"))
    )
    labeled = sketches.join(grouped.join(group_min_ids, "group"), "set_key", "left")
    component_id = F.coalesce("name", "doc_id")
    return labeled.select(
        *DOCUMENT_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.col("group").alias("group_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the lowest id in each near-duplicate group, preserving all columns.

    Ties on id are broken by text hash, and any remaining ties are broken arbitrarily. Rows whose
    text has no words are kept once per distinct id and text.
    """
    dedup_results = materialize(
        group_near_duplicates(docs, rule)
        .groupBy(*DOCUMENT_KEY, "group_key", "kept")
        .count()
    )
    # Only rows with their group's lowest id enter the tie-break, so a huge group causes no skew.
    is_candidate = F.col("kept") & F.col("group_key").isNotNull()
    candidates = dedup_results.filter(is_candidate)
    canonical_keys = materialize(
        candidates.groupBy("group_key").agg(F.min("text_key").alias("winner"))
    )
    should_keep = F.col("kept") & (
        F.coalesce("winner", "text_key") == F.col("text_key")
    )
    duplicate_keys = materialize(
        candidates.join(canonical_keys, "group_key")
        .unionByName(dedup_results.filter(~is_candidate), allowMissingColumns=True)
        .filter(~should_keep | (F.col("count") > 1))
        .select(*DOCUMENT_KEY, should_keep.alias("stays"))
    )
    flagged = join_document_results(docs, duplicate_keys)
    deduplicated = flagged.filter("stays").dropDuplicates(list(DOCUMENT_KEY))
    return (
        flagged.filter(F.col("stays").isNull())
        .unionByName(deduplicated)
        .select("doc.*")
    )


@stored_result
def group_texts_natively(
    texts: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Map (text_key, text) rows to one (text_key, group_key) row per distinct non-blank text.

    The groups and miss rate match `group_near_duplicates`. Signatures use standard MinHash, which
    is more expensive than SuperMinHash but needs no Python workers on the executors.
    """
    shingles = minhash.shingle_set(text_or_empty(), rule.shingle_words)
    text_shingles = texts.select("text_key", F.explode(shingles).alias("shingle"))
    text_buckets = minhash.band_keys(
        text_shingles, "text_key", rule.bands, rule.band_rows
    )
    nodes = materialize(
        text_buckets.withColumn("node", F.monotonically_increasing_id())
    )
    components = _find_connected_components(nodes, texts, rule, native=True)
    return _with_group_id(nodes, components, "text_key").withColumnRenamed(
        "group", "group_key"
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, rule: SimilarityConfig, native: bool = False
) -> DataFrame:
    """Return (node, root) components covering all near-duplicate pairs that share a bucket.

    With `native`, texts are materialized as shingle sets and compared using Spark expressions.
    """
    non_pivots = _followers(nodes)
    pivot_pairs = materialize(
        non_pivots.select("node", F.col("pivot").alias("other")).distinct()
    )
    paired_nodes = pivot_pairs.select(
        F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    node_keys = nodes.join(paired_nodes, "node").select("text_key", "node")
    candidate_texts = (
        lookup(texts, node_keys, ["text_key"], "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    if native:
        shingles = minhash.shingle_set(F.col("text"), rule.shingle_words)
        candidate_texts = candidate_texts.select("node", shingles.alias("shingles"))
    node_texts = materialize(candidate_texts)
    components = connected_components(
        _verify_pairs(pivot_pairs, node_texts, rule, native), native
    )

    member_groups = materialize(
        _with_group_id(non_pivots, components, "bucket", "node")
    )
    multi_group_buckets = materialize(_find_multi_group_keys(member_groups, "bucket"))
    if multi_group_buckets.isEmpty():
        return components
    unresolved_nodes = (
        member_groups.join(multi_group_buckets, "bucket")
        .select("node", "group")
        .distinct()
    )
    candidate_pairs = _generate_candidate_pairs(
        node_texts.join(unresolved_nodes, "node"), rule, native
    )
    new_edges = _verify_pairs(candidate_pairs, node_texts, rule, native)
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges), native)
    )


def _followers(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, pivot) for every non-pivot member of a multi-node bucket.

    The pivot is the member whose shared buckets have the largest total size. In a duplicate
    cluster, that is the member closest to the original.
    """
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = materialize(
        node_buckets.join(shared_buckets, "bucket").select("bucket", "node", centrality)
    )
    pivot = F.max_by("node", F.struct("company", "node")).alias("pivot")
    pivots = materialize(members.groupBy("bucket").agg(pivot))
    return materialize(
        members.join(pivots, "bucket").filter(F.col("node") != F.col("pivot"))
    )


def _with_group_id(df: DataFrame, components: DataFrame, *columns: str) -> DataFrame:
    group_id = F.coalesce("root", "node").alias("group")
    return df.join(components, "node", "left").select(*columns, group_id)


def _find_multi_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that appear in more than one group, with their row counts."""
    is_multi_group = (F.min("group") < F.max("group")).alias("divided")
    key_counts = df.groupBy(key).agg(F.count("*").alias("holders"), is_multi_group)
    return key_counts.filter("divided").drop("divided")


def _generate_candidate_pairs(
    unresolved_nodes: DataFrame, rule: SimilarityConfig, native: bool = False
) -> DataFrame:
    """Return the pairs of nodes from different groups that pass a positional prefix filter.

    Each node's shingles that also occur in other groups are ranked by descending frequency. If a
    pair's rarest shared shingle has rank r, their overlap is at most r, so texts that share only a
    passage are pruned before pairing. Each shingle's largest group is excluded from the probe side,
    and the other groups check the bound once per distinct size and rank rather than once per node.
    """
    shingle_sets = unresolved_nodes
    if not native:
        shingle_schema = "node long, group long, shingles array<long>"
        texts = unresolved_nodes.select("node", "group", "text")
        shingle_sets = materialize(
            texts.mapInArrow(partial(_compute_shingles, rule=rule), shingle_schema)
        )
    set_size = F.size("shingles").cast("long").alias("size")
    node_shingles = shingle_sets.select(
        "node", "group", set_size, F.explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    prefixes = materialize(
        node_shingles.join(
            materialize(_find_multi_group_keys(node_shingles, "shingle")), "shingle"
        )
        .withColumn("rank", F.row_number().over(frequency_window).cast("long"))
        .filter(rule.reached(F.col("rank"), F.col("size")))
        .select("shingle", "size", "rank", "node", "group")
    )
    largest_groups = materialize(
        prefixes.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    )
    join_keys = ["shingle", "other_size", "other_rank"]
    other_prefixes = prefixes.toDF(*join_keys, "other", "other_group")
    max_overlap = F.least("rank", "other_rank")
    return (
        prefixes.join(largest_groups, "shingle")
        .filter(F.col("group") != F.col("largest"))
        .join(materialize(other_prefixes.select(*join_keys).distinct()), "shingle")
        .filter(
            rule.reached(max_overlap, F.col("size") + F.col("other_size") - max_overlap)
        )
        .join(other_prefixes, join_keys)
        .filter(F.col("group") != F.col("other_group"))
        .select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame,
    node_texts: DataFrame,
    rule: SimilarityConfig,
    native: bool = False,
) -> DataFrame:
    """Return the (node, other) pairs whose exact Jaccard similarity meets the threshold.

    The result is materialized before union-find reads it. A task running both steps would need two
    Python workers at once, and its executor would keep both, and their memory, for all later jobs.
    """
    if native:
        joined = pairs.join(node_texts, "node").join(
            node_texts.toDF("other", "others"), "other"
        )
        total_size = F.size("shingles").cast("long") + F.size("others")
        overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
        is_similar = let(
            overlap, lambda n_shared: rule.reached(n_shared, total_size - n_shared)
        )
        return materialize(joined.filter(is_similar).select("node", "other"))
    joined = pairs.join(node_texts, "node").join(
        node_texts.toDF("other", "other_text"), "other"
    )
    return materialize(
        joined.mapInArrow(
            partial(_filter_similar_pairs, rule=rule), "node long, other long"
        )
    )


def _iter_shingle_sets(texts: pa.Array, rule: SimilarityConfig) -> Iterator[np.ndarray]:
    return (shingle_set(text.as_py(), rule.shingle_words) for text in texts)


def _compute_lsh_buckets(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        shingle_sets = list(_iter_shingle_sets(chunk["text"], rule))
        buckets = band_keys(shingle_sets, rule.bands, rule.band_rows)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_key": chunk["text_key"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_key": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                "buckets": build_list_array(
                    buckets.reshape(-1), [rule.bands] * len(shingle_sets)
                ),
            }
        )


def _compute_shingles(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        shingle_sets = list(_iter_shingle_sets(chunk["text"], rule))
        shingles = build_list_array(
            np.concatenate(shingle_sets).view(np.int64), list(map(len, shingle_sets))
        )
        yield chunk.drop_columns("text").append_column("shingles", shingles)


def _filter_similar_pairs(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return rule.reached(overlap, len(left) + len(right) - overlap)

    for batch in batches:
        mask = map(
            is_similar,
            _iter_shingle_sets(batch["text"], rule),
            _iter_shingle_sets(batch["other_text"], rule),
        )
        yield batch.select(["node", "other"]).filter(pa.array(mask, pa.bool_()))
