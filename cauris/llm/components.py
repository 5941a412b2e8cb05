"""Distributed connected components, using union-find within tasks and hooking across them."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauris.session import register_pickle_by_value
from cauris.sources.scratch import materialize

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame, native: bool = False) -> DataFrame:
    """Return (node, root) for a two-column edge list, where root is the component's minimum id.

    Root nodes have no row of their own. Each iteration hooks every node to its smallest neighbour,
    applies path halving, and contracts each batch of edges with union-find. The edge count never
    grows, no component is collected in one place, and the number of iterations is logarithmic in
    the length of the longest chain.

    With `native`, only hooking and path halving are used: more iterations, but no Python workers.
    """
    while True:
        forest = materialize(
            _canonicalise_edges(edges)
            if native
            else edges.mapInArrow(_union_find, "node long, root long")
        )
        endpoints = forest.unionByName(forest.select(F.col("root").alias("node")), True)
        parents = materialize(
            endpoints.groupBy("node")
            .agg(F.min("root").alias("parent"), F.count("*").alias("links"))
            .filter(F.col("parent").isNotNull())
        )
        if parents.filter(F.col("links") > 1).isEmpty():
            return forest
        parent_edges = parents.select("node", F.col("parent").alias("root"))
        conflicting_edges = forest.join(parents, "node").filter(
            F.col("root") != F.col("parent")
        )
        edges = (
            parent_edges.union(conflicting_edges.select("parent", "root"))
            .join(parent_edges.toDF("root", "above"), "root", "left")
            .select("node", F.coalesce("above", "root").alias("root"))
        )


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "root"
    )
    return edges.select(*endpoints).filter(F.col("node") != F.col("root")).distinct()


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parent: dict[int, int] = {}
        for left, right in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            low, high = sorted((_find_root(parent, left), _find_root(parent, right)))
            if low != high:
                parent[high] = low
        columns = [list(parent), [_find_root(parent, node) for node in parent]]
        yield pa.record_batch(
            [pa.array(nodes, pa.int64()) for nodes in columns], ["node", "root"]
        )


def _find_root(parent: dict[int, int], node: int) -> int:
    while node in parent:
        parent[node] = parent.get(parent[node], parent[node])
        node = parent[node]
    return node
