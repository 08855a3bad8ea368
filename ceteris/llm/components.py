"""Connected components of a graph with 64-bit integer node ids."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from ceteris.llm.columns import salted_join
from ceteris.workspace import checkpoint

EDGES_PER_TASK = 200_000
_BATCHES_PER_CHUNK = 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``a``, ``b`` with its component's ``label``, the id of one of its members.

    Each iteration contracts every node into its minimum neighbour, itself included. Alternate iterations randomise
    the node order, which shrinks any graph by a constant factor (Bögeholz et al., 2020), so chains converge in
    a logarithmic number of iterations. No task has to hold a whole component, or even a node's adjacency list.
    """
    (edges, _), label_maps = _sparsify_edges(edges), []
    for iteration in itertools.count():
        adjacency = edges.selectExpr(
            "inline(array((a AS node, b AS other), (b AS node, a AS other)))"
        )
        candidates = adjacency.select(
            "node", explode(array("node", "other")).alias("label")
        )
        min_label = (
            min_by("label", xxhash64(lit(iteration), "label"))
            if iteration % 2
            else F.min("label")
        )
        label_maps.append(
            checkpoint(candidates.groupBy("node").agg(min_label.alias("label")))
        )
        edges, n_edges = _sparsify_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", label_maps[-1]), "b", label_maps[-1]
            )
        )
        if not n_edges:
            break
    labels = label_maps.pop()
    while label_maps:
        labels = checkpoint(_relabel_nodes(label_maps.pop(), "label", labels))
    return labels


def build_spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to stars that link each component's smallest node to its other nodes."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return nodes[root[is_leaf]], nodes[is_leaf]


def _sparsify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop duplicate edges and self-loops, then reduce each partition to stars, which contract quickly.

    Return the reduced edges and the number of distinct edges before the reduction.
    """

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.Table.from_batches, itertools.batched(batches, _BATCHES_PER_CHUNK)
        ):
            yield pa.record_batch(
                list(
                    build_spanning_stars(chunk["a"].to_numpy(), chunk["b"].to_numpy())
                ),
                ["a", "b"],
            )

    unique_edges = checkpoint(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    n_edges = unique_edges.count()
    coalesced_df = unique_edges.coalesce(1 + n_edges // EDGES_PER_TASK)
    return (
        checkpoint(coalesced_df.mapInArrow(reduce_to_stars, "a long, b long"))
        if n_edges
        else unique_edges
    ), n_edges


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = salted_join(
        df,
        labels.select(col("node").alias(node_col), col("label").alias("merged")),
        node_col,
        "left",
    )
    return joined_df.withColumn(node_col, coalesce("merged", node_col)).drop("merged")
