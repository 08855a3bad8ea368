"""Exact top-k maximum inner product search using branch and bound on ball trees (Ram and Gray, 2012).

For a query q, the score of any row in a ball with centre c and radius r is at most <q, c> + r |q|, so a
node is pruned when this upper bound is below the query's current k-th best score.
"""

import functools
import heapq
import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import IntegralType

from ceteris.llm.sharded_search import (
    SHARD_ROWS,
    Hits,
    Vectors,
    search_shards,
    select_valid_vectors,
)

LEAF_ROWS = 64
# Relative padding on each ball's radius, so that floating-point error cannot prune a tie.
_BOUND_TOLERANCE = 1e-9
_MAX_EXACT_DOUBLE_INT = 2.0**53
_LONG_MAX = np.iinfo(np.int64).max


def top_inner_products(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The row with the query's own id is excluded, and ties go to the smaller id. If both tables hold
    integer vectors, scores are exact longs that saturate on overflow; otherwise they are doubles.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are deduplicated
    by id, keeping the smallest vector. Short and empty vectors are zero-padded. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    corpus, queries = (
        select_valid_vectors(df, id_col, vector_col) for df in (corpus, queries)
    )
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (corpus, queries)
    )
    return search_shards(
        corpus,
        queries,
        functools.partial(_search_shard, k=k, leaf_rows=leaf_rows),
        k,
        best_first=desc("score"),
        score_type="long" if is_integral else "double",
        shard_rows=shard_rows,
    )


def _search_shard(
    shard: Vectors, queries: Vectors, kth: np.ndarray, *, k: int, leaf_rows: int
) -> Hits:
    root = BallNode(shard.matrix.astype(float), np.arange(len(shard.ids)), leaf_rows)
    return BranchAndBound(shard, queries, kth, k).run(root)


class BallNode:
    """A ball tree node bounding the given ``rows`` of ``points``, split in half along the axis of two distant pivots."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf_rows: int):
        node_points = points[rows]
        self.rows = rows
        self.centre = node_points.mean(axis=0)
        self.children = []
        distances = np.linalg.norm(node_points - self.centre, axis=1)
        self.radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(self.centre)
        )
        if len(rows) > leaf_rows:
            left_pivot = node_points[distances.argmax()]
            right_pivot = node_points[
                np.linalg.norm(node_points - left_pivot, axis=1).argmax()
            ]
            sorted_rows = rows[
                np.argsort(node_points @ (right_pivot - left_pivot), kind="stable")
            ]
            self.children = [
                BallNode(points, half, leaf_rows)
                for half in np.array_split(sorted_rows, 2)
            ]


class BranchAndBound:
    """Branch-and-bound search of one ball tree, with a batch of queries sharing the traversal."""

    def __init__(self, shard: Vectors, queries: Vectors, kth: np.ndarray, k: int):
        self.shard = shard
        self.queries = queries
        self.k = k
        self.directions = queries.matrix.astype(float)
        self.norms = np.linalg.norm(self.directions, axis=1)
        self.kth = np.where(np.isnan(kth), -np.inf, kth)
        self.no_row = len(shard.ids)
        self.no_score = -_LONG_MAX if shard.matrix.dtype == np.int64 else -np.inf
        self.best_rows = np.full((len(kth), k), self.no_row)
        self.best_scores = np.full((len(kth), k), self.no_score, shard.matrix.dtype)
        self.n_scored = 0

    def run(self, root: BallNode) -> Hits:
        """Seed each query's top-k from its most promising leaf, then visit nodes by descending upper bound."""
        all_queries = np.arange(len(self.kth))
        seeded_by_leaf = self._descend(root, all_queries)
        tiebreaker = itertools.count()
        heap = [
            (0.0, next(tiebreaker), root, all_queries, self._bounds(root, all_queries))
        ]
        while heap:
            *_, node, query_idx, bounds = heapq.heappop(heap)
            query_idx = query_idx[bounds >= self.kth[query_idx]]
            if not len(query_idx):
                continue
            if not node.children:
                self._scan(
                    node,
                    np.setdiff1d(
                        query_idx, seeded_by_leaf.get(node, ()), assume_unique=True
                    ),
                )
            for child in node.children:
                bounds = self._bounds(child, query_idx)
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, query_idx, bounds)
                )
        hit_idx = np.nonzero(self.best_rows != self.no_row)
        return Hits(
            self.queries.ids[hit_idx[0]],
            self.shard.ids[self.best_rows[hit_idx]],
            self.best_scores[hit_idx],
        )

    def _bounds(self, node: BallNode, query_idx: np.ndarray) -> np.ndarray:
        return (
            self.directions[query_idx] @ node.centre
            + node.radius * self.norms[query_idx]
        )

    def _descend(
        self, node: BallNode, query_idx: np.ndarray
    ) -> dict[BallNode, np.ndarray]:
        """Greedily follow the higher bound to a leaf and scan it. Return the query indices routed to each leaf."""
        if not node.children or not len(query_idx):
            self._scan(
                node, query_idx[self._bounds(node, query_idx) >= self.kth[query_idx]]
            )
            return {node: query_idx}
        left, right = node.children
        goes_left = self._bounds(left, query_idx) >= self._bounds(right, query_idx)
        return self._descend(left, query_idx[goes_left]) | self._descend(
            right, query_idx[~goes_left]
        )

    def _scan(self, leaf: BallNode, query_idx: np.ndarray) -> None:
        if not len(query_idx):
            return
        scores = _inner_products(
            self.queries.matrix[query_idx], self.shard.matrix[leaf.rows]
        )
        self.n_scored += scores.size
        can_improve = scores.max(axis=1) >= self.kth[query_idx]
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        is_self_match = self.queries.ids[query_idx, None] == self.shard.ids[leaf.rows]
        scores = np.hstack(
            [
                self.best_scores[query_idx],
                np.where(is_self_match, self.no_score, scores),
            ]
        )
        rows = np.hstack(
            [self.best_rows[query_idx], np.where(is_self_match, self.no_row, leaf.rows)]
        )
        top_k_idx = np.lexsort((rows, -scores))[:, : self.k]
        self.best_scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
        self.best_rows[query_idx] = np.take_along_axis(rows, top_k_idx, axis=1)
        self.kth[query_idx] = np.maximum(
            self.kth[query_idx], self.best_scores[query_idx, -1]
        )


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    left = queries.astype(float)
    right = points.astype(float)
    float_scores = left @ right.T
    if queries.dtype != np.int64:
        return float_scores
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < _MAX_EXACT_DOUBLE_INT:
        return float_scores.astype(np.int64)
    # Integer arithmetic wraps on overflow, so the result is exact whenever the final value fits in int64.
    int_scores = queries @ points.T
    in_range = np.abs(int_scores - float_scores) < _LONG_MAX
    return np.where(
        in_range,
        np.maximum(int_scores, -_LONG_MAX),
        np.where(float_scores > 0, _LONG_MAX, -_LONG_MAX),
    )
