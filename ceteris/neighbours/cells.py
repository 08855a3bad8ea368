"""Partition space into k-d tree cells with similar point counts, and find the cells near a query point."""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np

# Prefer binary axes: a split on a continuous axis leaves many points near the boundary, a binary one leaves none.
TWO_VALUED_WEIGHT = 30
# Pairs are processed in chunks of about this many coordinates, which fit in the CPU cache.
SLICE_VALUES = 16_000


@dataclass(frozen=True)
class Cells:
    """A k-d tree as arrays indexed by node. Values up to ``threshold`` go to ``child``, the rest to ``child + 1``.

    The cells are the leaf nodes (child 0). ``sizes`` is each node's actual point count, and ``low`` and ``high``
    define its bounding box.
    """

    axis: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    sizes: np.ndarray | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def split(cls, points: np.ndarray, leaf_size: float) -> "Cells":
        """Bisect the highest-variance axis until each cell has at most ``leaf_size`` points or only identical ones.

        Binary axes, such as dummies, are preferred. Cells then group the points by factor levels, and each factor
        in which a query differs adds its full distance to the lower bound that :meth:`within` uses for pruning.
        """
        queue, nodes = deque([points]), []
        while queue:
            subset = queue.popleft()
            variance = (
                _weighted_variance(subset) if len(subset) > leaf_size else np.zeros(1)
            )
            if not variance.any():
                nodes.append((0, 0.0, 0))
                continue
            values = subset[:, variance.argmax()]
            threshold = min(np.median(values), values[values < values.max()].max())
            nodes.append((variance.argmax(), threshold, len(nodes) + 1 + len(queue)))
            queue += [subset[values <= threshold], subset[values > threshold]]
        return cls(*map(np.array, zip(*nodes)))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell index of each point."""
        node = np.zeros(len(points), int)
        while len(active := np.flatnonzero(self.child[node])):
            parent = node[active]
            node[active] = self.child[parent] + (
                points[active, self.axis[parent]] > self.threshold[parent]
            )
        return node

    def extents(self, points: np.ndarray) -> tuple:
        """Return the count and the minimum and maximum coordinates of the ``points`` in each cell."""
        cell = self.locate(points)
        low = np.full((len(self.child), points.shape[1]), np.inf)
        high = -low
        for node, rows in groups(cell):
            low[node], high[node] = points[rows].min(axis=0), points[rows].max(axis=0)
        return np.bincount(cell, minlength=len(self.child)), low, high

    def bounded(self, sizes: np.ndarray, low: np.ndarray, high: np.ndarray) -> "Cells":
        """Return a tree with the counts and bounding boxes from :meth:`extents` propagated up to every node."""
        sizes = sizes.copy()
        low = low.copy()
        high = high.copy()
        for node in np.flatnonzero(self.child)[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            sizes[node] = sizes[children].sum()
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return replace(self, sizes=sizes, low=low, high=high)

    def covering(self, points: np.ndarray, min_counts: np.ndarray) -> np.ndarray:
        """Return a squared radius per point enclosing whole cells with ``min_counts`` points, or inf if too few."""
        cells = np.flatnonzero((self.child == 0) & (self.sizes > 0))
        sizes = self.sizes[cells]
        low = self.low[cells]
        high = self.high[cells]

        def compute_sq_radius(point: np.ndarray, n: int) -> float:
            max_sq_dist = np.square(np.maximum(point - low, high - point)).sum(axis=1)
            order = np.argsort(max_sq_dist)
            return np.append(max_sq_dist[order], np.inf)[
                np.searchsorted(np.cumsum(sizes[order]), n)
            ]

        return np.array(list(map(compute_sq_radius, points, min_counts))) * (1 + 1e-12)

    def gap(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to the bounding box of its ``node``."""
        delta = self.low.take(node, axis=0)
        np.maximum(delta, points, out=delta)
        np.minimum(delta, self.high.take(node, axis=0), out=delta)
        delta -= points
        return np.einsum("ij,ij->i", delta, delta)

    def within(
        self, points: np.ndarray, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired row and cell indices for the non-empty cells within each point's squared radius."""
        row = np.arange(len(points))
        node = np.zeros(len(points), int)
        matches = []
        while True:
            sq_dist = measure_pairs(self.gap, points, row, node)
            in_range = (sq_dist <= sq_radius[row]) & np.isfinite(sq_dist)
            is_leaf = self.child[node] == 0
            matches.append((row[in_range & is_leaf], node[in_range & is_leaf]))
            row = row[in_range & ~is_leaf]
            left_child = self.child[node[in_range & ~is_leaf]]
            if not len(row):
                return tuple(map(np.concatenate, zip(*matches)))
            row = np.tile(row, 2)
            node = np.concatenate([left_child, left_child + 1])


def _weighted_variance(points: np.ndarray) -> np.ndarray:
    is_binary = ((points == points.min(axis=0)) | (points == points.max(axis=0))).all(
        axis=0
    )
    return np.var(points - points[0], axis=0) * np.where(
        is_binary, TWO_VALUED_WEIGHT, 1
    )


def measure_pairs(
    distance_fn: Callable, points: np.ndarray, row: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute ``distance_fn(points[row], targets)`` in chunks, to avoid materialising all pairs' coordinates."""
    distances = np.empty(len(row))
    chunk_size = max(SLICE_VALUES // points.shape[1], 1)
    for start in range(0, len(row), chunk_size):
        chunk = slice(start, start + chunk_size)
        distances[chunk] = distance_fn(points.take(row[chunk], axis=0), targets[chunk])
    return distances


def merge_extents(left: tuple, right: tuple) -> tuple:
    return (
        left[0] + right[0],
        np.minimum(left[1], right[1]),
        np.maximum(left[2], right[2]),
    )


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the distinct labels, each with the indices at which it occurs."""
    order = np.argsort(labels, kind="stable")
    distinct, starts = np.unique(labels[order], return_index=True)
    return zip(distinct, np.split(order, starts[1:]))


def places(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each count in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def top_k_per_group(
    group_ids: np.ndarray, sort_keys: list[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of each group's first k rows by ``sort_keys``. Group IDs start at 0."""
    rank = places(np.bincount(group_ids)).astype(np.int32) + 1
    return np.lexsort((*sort_keys[::-1], group_ids))[rank <= k], rank[rank <= k]


def kth_smallest_upper_bound(
    group_ids: np.ndarray, values: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Return a bound just above each group's k-th smallest value. Requires non-negative values and 0-based IDs."""
    # The bit patterns of non-negative floats sort like their values, so one integer sort orders by group and value.
    sorted_keys = np.sort(group_ids << 32 | values.astype(np.float32).view(np.int32))
    kth_keys = sorted_keys[
        np.searchsorted(sorted_keys, np.arange(len(k)) << 32) + k - 1
    ]
    return np.nextafter(kth_keys.astype(np.int32).view(np.float32), np.inf).astype(
        float
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances in one fast matrix product, exact up to rounding in the squared norms."""
    left = np.column_stack([-2 * left, np.vecdot(left, left), np.ones(len(left))])
    return (
        left @ np.column_stack([right, np.ones(len(right)), np.vecdot(right, right)]).T
    )
