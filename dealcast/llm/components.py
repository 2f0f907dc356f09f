"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, isnull, lit

from dealcast.llm.corpus import materialize

# Each edge points from a node to a parent with a smaller id.
EDGE_SCHEMA = "node bigint, parent bigint"

_EDGE_BATCH_SIZE = 2**20


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge indices ``left`` and ``right`` by union-find, rooting each set at its minimum index."""
    roots = roots.copy()
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge between each non-root node and its root. ``roots`` indexes into ``nodes``."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    endpoints = nodes[non_roots], nodes[roots[non_roots]]
    return pa.record_batch(
        {"node": np.maximum(*endpoints), "parent": np.minimum(*endpoints)}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``EDGE_SCHEMA`` rows mapping each non-root node to its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in
    O(log^2 n) iterations and never increase the edge count. In the small-star step each task also
    merges components within its partition, so a few iterations are usually enough.
    """
    while True:
        edges = materialize(
            edges.repartition("node").mapInArrow(_contract_edges, EDGE_SCHEMA), "links"
        )
        parent_nodes = edges.select(
            col("parent").alias("node"), lit(None).alias("parent")
        )
        nodes = materialize(
            edges.unionByName(parent_nodes)
            .groupBy("node")
            .agg(
                F.min("parent").alias("least"),
                ((F.max("parent") > F.min("parent")) | bool_or(isnull("parent"))).alias(
                    "open"
                ),
            )
            .filter(isnotnull("least")),
            "linked-nodes",
        )
        unconverged = nodes.filter("open").select(col("node").alias("parent"), "least")
        if unconverged.isEmpty():
            return nodes.select("node", col("least").alias("parent"))
        edges = edges.join(unconverged, "parent", "left").select(
            "node", coalesce("least", "parent").alias("parent")
        )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs with the same connectivity, in batches of bounded size."""
    pending = []
    for batch in batches:
        pending.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        if sum(chunk.shape[1] for chunk in pending) >= _EDGE_BATCH_SIZE:
            yield _edges_to_stars(np.hstack(pending))
            pending = []
    if pending:
        yield _edges_to_stars(np.hstack(pending))


def _edges_to_stars(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return build_star_edges(
        nodes, union_components(np.arange(len(nodes)), *indices.reshape(2, -1))
    )
