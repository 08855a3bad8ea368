"""Per-task search for the nearest-neighbour join, over a size-limited shard of points and batch of queries."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ceteris.neighbours.cells import (
    Cells,
    groups,
    kth_smallest_upper_bound,
    measure_pairs,
    places,
    squared_distances,
)

LEAF_ROWS = 100
# Approximate total number of neighbours requested per chunk of queries.
CHUNK_NEIGHBOURS = 60_000
# After this many new candidate pairs, a chunk prunes those that can no longer be in the top k.
HELD_PAIRS = 500_000


@dataclass(frozen=True)
class DistanceRanking:
    """Ranks neighbours by distance or squared distance, rounded to ``decimals``; ties go to the smaller id."""

    decimals: int = 9
    squared: bool = False

    def of(self, squared_distance: np.ndarray) -> np.ndarray:
        return np.round(
            squared_distance if self.squared else np.sqrt(squared_distance),
            self.decimals,
        )

    def widen(self, bound: np.ndarray) -> np.ndarray:
        """Widen the squared distance ``bound`` to include every distance that ties with it after rounding."""
        return bound + 4 * 10.0**-self.decimals * (1 + np.sqrt(bound))


def to_point_matrix(
    rows: pa.Table | pa.RecordBatch, column: str = "point"
) -> np.ndarray:
    return pc.list_flatten(rows[column]).to_numpy().reshape(len(rows), -1)


def bound_queries(asked: pa.Table, held: pa.Table) -> pa.Table:
    """Add ``bound`` to each query in ``asked``: a squared radius containing at least ``wanted`` points of ``held``.

    If the shard has too few points, the bound is infinite and flagged ``loose``; routing derives one from cell counts.
    """
    bound = np.full(len(asked), np.inf)
    if len(asked) and len(held):
        shard = _Shard(to_point_matrix(held))
        for rows, queries, wanted in _chunk_queries(asked, shard.leaves):
            bound[rows] = shard.bound(queries, wanted)
    bounded = asked.select(["id", "point", "wanted"]).append_column(
        "bound", pa.array(bound)
    )
    return bounded.append_column("loose", pa.array(np.isinf(bound)))


def search_shard(asked: pa.Table, held: pa.Table, ranking: DistanceRanking) -> pa.Table:
    """Return up to ``wanted`` nearest points within each query's ``bound``, with exact distances."""
    ids = held["id"].to_numpy()
    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    if len(asked) and len(held):
        shard = _Shard(to_point_matrix(held))
        bounds = asked["bound"].to_numpy()
        is_loose = asked["loose"].to_numpy()
        for rows, queries, wanted in _chunk_queries(asked, shard.leaves):
            bound, loose = bounds[rows], is_loose[rows]
            bound[loose] = np.minimum(
                bound[loose], shard.bound(queries[loose], wanted[loose])
            )
            query_idx, point_idx, _ = shard.within(
                queries, ranking.widen(bound), wanted, ranking
            )
            sq_distances = measure_pairs(
                shard.exact_distances, queries, query_idx, point_idx
            )
            order = np.lexsort((ids[point_idx], ranking.of(sq_distances), query_idx))
            top_k_idx = order[places(np.bincount(query_idx)) < wanted[query_idx[order]]]
            matches.append(
                (
                    rows[query_idx[top_k_idx]],
                    point_idx[top_k_idx],
                    sq_distances[top_k_idx],
                )
            )
    query_idx, point_idx, sq_distances = map(np.concatenate, zip(*matches))
    columns = [
        asked["id"].to_numpy()[query_idx],
        ids[point_idx],
        ranking.of(sq_distances),
        sq_distances,
    ]
    return pa.table(columns, ["id", "neighbour_id", "closeness", "squared_distance"])


def _chunk_queries(
    asked: pa.Table, leaves: Cells
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of nearby queries, so that each chunk scans few leaves and each scan serves many queries."""
    queries = to_point_matrix(asked)
    wanted = asked["wanted"].to_numpy()
    offsets = np.zeros_like(leaves.sizes)
    for node in np.flatnonzero(leaves.child):
        left = leaves.child[node]
        offsets[left], offsets[left + 1] = (
            offsets[node],
            offsets[node] + leaves.sizes[left],
        )
    order = np.argsort(offsets[leaves.locate(queries)], kind="stable")
    for _, chunk in groups(
        np.cumsum(np.maximum(wanted[order], 30)) // CHUNK_NEIGHBOURS
    ):
        rows = order[chunk]
        yield rows, queries[rows], wanted[rows]


def _kth_distance_bound(
    query_idx: np.ndarray, distance: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Return a tight upper bound on each query's k-th distance (k = ``wanted``), or infinity with too few pairs."""
    bound = np.full(len(wanted), np.inf)
    has_enough = np.bincount(query_idx, minlength=len(wanted)) >= wanted
    mask = has_enough[query_idx]
    bound[has_enough] = kth_smallest_upper_bound(
        (np.cumsum(has_enough) - 1)[query_idx[mask]], distance[mask], wanted[has_enough]
    )
    return bound


class _Shard:
    """A spatial index that partitions points into small leaves, so queries are compared only with nearby points."""

    def __init__(self, points: np.ndarray):
        leaves = Cells.split(points, LEAF_ROWS)
        self.points = points
        self.leaves = leaves.bounded(*leaves.extents(points))
        self.members = dict(groups(leaves.locate(points)))
        self.parent = np.zeros_like(leaves.child)
        for node in np.flatnonzero(leaves.child)[::-1]:
            children = leaves.child[node] + np.arange(2)
            self.members[node], self.parent[children] = (
                np.concatenate([self.members[i] for i in children]),
                node,
            )

    def bound(self, queries: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Return a tight upper bound on each query's k-th squared distance, or infinity with too few points."""
        bound = np.full(len(queries), np.inf)
        has_enough = wanted <= len(self.points)
        queries = queries[has_enough]
        wanted = wanted[has_enough]
        query_idx, _, distance = self.within(
            queries, self._rough_bound(queries, wanted), wanted, DistanceRanking()
        )
        bound[has_enough] = kth_smallest_upper_bound(query_idx, distance, wanted)
        return bound

    def within(
        self,
        queries: np.ndarray,
        limit: np.ndarray,
        wanted: np.ndarray,
        ranking: DistanceRanking,
    ) -> tuple:
        """Return (query, point) index pairs that may be within ``limit``, with upper bounds on their squared distance.

        A point may be pruned if it is guaranteed to rank outside the query's ``wanted`` nearest neighbours.
        """
        query_rows, leaf_ids = self.leaves.within(queries, limit)
        pairs = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0))]
        n_added = 0
        for leaf, positions in groups(leaf_ids):
            rows = query_rows[positions]
            members = self.members[leaf]
            distances, error = self._distances(queries.take(rows, axis=0), members)
            candidate_idx = np.flatnonzero(distances <= (limit[rows] + error)[:, None])
            (row, member), distance = np.divmod(
                candidate_idx, len(members)
            ), distances.take(candidate_idx)
            pairs.append(
                (
                    rows[row],
                    members[member],
                    np.abs(distance + error[row]),
                    distance - error[row],
                )
            )
            if (n_added := n_added + len(candidate_idx)) > HELD_PAIRS:
                query_idx, point_idx, upper, lower = map(np.concatenate, zip(*pairs))
                limit = np.minimum(
                    limit, ranking.widen(_kth_distance_bound(query_idx, upper, wanted))
                )
                mask = lower <= limit[query_idx]
                pairs = [(query_idx[mask], point_idx[mask], upper[mask], lower[mask])]
                n_added = 0
        return tuple(map(np.concatenate, zip(*pairs)))[:3]

    def exact_distances(self, queries: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from each query to the point at its corresponding index in ``point``."""
        return np.square(queries - self.points.take(point, axis=0)).sum(axis=1)

    def _rough_bound(self, queries: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Compute each query's initial bound from a subset of its smallest enclosing node with enough points."""
        nodes = self.leaves.locate(queries)
        bound = np.zeros(len(queries))
        while (too_small := self.leaves.sizes[nodes] < wanted).any():
            nodes[too_small] = self.parent[nodes[too_small]]
        for node, rows in groups(nodes):
            distances, error = self._distances(
                queries[rows], self.members[node][: LEAF_ROWS + 2 * wanted[rows].max()]
            )
            bound[rows] = (
                np.sort(distances)[np.arange(len(rows)), wanted[rows] - 1] + error
            )
        return bound

    def _distances(
        self, queries: np.ndarray, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances to the points indexed by ``members``, and a rounding error bound per query."""
        origin = self.points[members[0]]
        left = queries - origin
        right = self.points[members] - origin
        return squared_distances(left, right), 1e-13 * (
            np.vecdot(left, left) + np.vecdot(right, right).max()
        )
