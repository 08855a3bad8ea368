"""Regression trees with exact splits, pruned by squared error (Breiman et al., 1984).

Each pass builds histograms for all open nodes, as for classification (:mod:`ceteris.learning.tree_splits`). Split gain
is convex in the count and sum of the outcomes on the left. Within a bin, these two lie in a polygon determined by the
bin's minimum and maximum outcome, so its vertices bound the gain, and only bins that might contain the best split are
refined. A node's histograms are merged and evaluated on an executor; only the result is collected to the driver.

Pruning removes the split of any node whose error does not exceed the per-leaf cost. Such nodes are never split, which
leaves at most 1 / ``cost_complexity`` open nodes, regardless of the row count.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ceteris.expressions import Expression, literal, quoted
from ceteris.frames import spread
from ceteris.learning.tree_splits import MIN_BINS_PER_PROBE, Bins, Probes, merge_bins
from ceteris.models.estimates import NoFit
from ceteris.models.rows import NumericRows

# Gains within this relative tolerance are ties. A gain below MIN_GAIN times the node's error is rounding noise.
TIE_TOLERANCE = 1e-9
MIN_GAIN = 1e-20
# Cap the bins per probe so that each node's histograms stay small even when a pass has few probes.
MAX_BINS_PER_PROBE = 2048


class Split(NamedTuple):
    """A split sending values <= ``threshold`` of predictor index ``feature`` left. Sort order breaks ties in gain."""

    feature: int
    threshold: float
    gain: float
    left_rows: int
    left_excess: float


@dataclass
class Node:
    """A tree node. ``error`` is the SSE around ``mean``. If split, its children are ``child`` and ``child + 1``."""

    depth: int
    rows: int
    mean: float
    error: float = math.inf
    split: Split | None = None
    child: int = 0
    contenders: list[Split] = field(default_factory=list)


@dataclass(frozen=True)
class RegressionTree:
    """A pruned tree over ``predictors``, rooted at ``nodes[0]``."""

    predictors: list[str]
    nodes: list[Node]

    def records(self, idx: int = 0, node_id: int = 1) -> Iterator[dict[str, Any]]:
        """Yield one record per node. The root is ``node_id`` 1; node i has children 2i (smaller values) and 2i + 1."""
        node = self.nodes[idx]
        record = {
            "node_id": node_id,
            "n_rows": node.rows,
            "predicted": node.mean,
            "mse": node.error / node.rows,
        }
        if not node.split:
            yield record
            return
        yield record | {
            "variable": self.predictors[node.split.feature],
            "threshold": node.split.threshold,
        }
        yield from self.records(node.child, 2 * node_id)
        yield from self.records(node.child + 1, 2 * node_id + 1)

    def prediction(self) -> Column:
        """Return each row's leaf mean, or null if a predictor on its decision path is missing."""
        return expr(self._as_sql(self.nodes[0]))

    def _as_sql(self, node: Node) -> str:
        if not node.split:
            return literal(node.mean)
        value = quoted(self.predictors[node.split.feature])
        threshold = literal(node.split.threshold)
        left, right = map(self._as_sql, self.nodes[node.child : node.child + 2])
        return f"CASE WHEN {value} <= {threshold} THEN {left} WHEN {value} > {threshold} THEN {right} END"


def regression_tree(
    df: DataFrame,
    outcome: Expression,
    predictors: Sequence[str],
    tree_depth: int = 20,
    min_n: int = 10,
    cost_complexity: float = 0.001,
) -> RegressionTree:
    """Grow and prune a tree on the complete rows, considering every midpoint of every predictor.

    Nodes with at least ``min_n`` rows and depth less than ``tree_depth`` take the split with the largest error
    reduction. Ties are broken by predictor name, then by smallest threshold. The result is the smallest subtree that
    minimises total leaf error plus a per-leaf cost of ``cost_complexity`` times the root's error.
    """
    names = sorted(predictors)
    table = NumericRows.of(df, [outcome, *map(quoted, names)])
    with NumericRows(spread(table.frame), table.width, table.read).cached() as rows:
        nodes = _grow_tree(rows, tree_depth, min_n, cost_complexity)
    _prune(nodes, cost_complexity * nodes[0].error)
    return RegressionTree(names, nodes)


def variance_gain(
    left_rows: np.ndarray, left_sum: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return a split's reduction in squared error. ``left_sum`` sums the left rows' residuals from the node mean."""
    return (
        np.square(left_sum)
        * rows
        / np.maximum(left_rows * (rows - left_rows.astype(float)), 1)
    )


def _grow_tree(
    rows: NumericRows, tree_depth: int, min_n: int, cost_complexity: float
) -> list[Node]:
    stats = rows.reduce(
        lambda block: (
            len(block),
            block[:, 0].sum(),
            block[:, 1:].min(axis=0),
            block[:, 1:].max(axis=0),
        ),
        lambda a, b: (
            a[0] + b[0],
            a[1] + b[1],
            np.minimum(a[2], b[2]),
            np.maximum(a[3], b[3]),
        ),
    )
    if stats is None:
        raise NoFit("there are no complete rows")
    n, total, lows, highs = stats
    nodes, new_nodes, pending = [Node(0, n, total / n)], [0], []
    while new_nodes or pending:
        splittable = [
            idx
            for idx in new_nodes
            if nodes[idx].depth < tree_depth and nodes[idx].rows >= min_n
        ]
        pending += [
            (idx, feature, *bounds, 0, 0.0)
            for idx in splittable
            for feature, bounds in enumerate(zip(lows, highs))
        ]
        probed = {probe[0] for probe in pending}
        scans = _scan_nodes(
            rows,
            nodes,
            probed.union(new_nodes),
            Probes.of(pending) if pending else None,
            cost_complexity,
        )
        for idx, scan in scans.items():
            nodes[idx].error = scan.error
            nodes[idx].contenders += map(Split._make, scan.cuts)
        pending = [probe for scan in scans.values() for probe in scan.narrower]
        completed = sorted(idx for idx in probed if not scans[idx].narrower)
        new_nodes = [
            child
            for idx in completed
            for child in _divide(nodes, nodes[idx], scans[idx].excess)
        ]
    return nodes


class _NodeScanResult(NamedTuple):
    """A node's residual sum and error, its best splits from one pass, and probes for the bins that need refining."""

    excess: float
    error: float
    cuts: list[tuple]
    narrower: list[tuple]


def _scan_nodes(
    rows: NumericRows,
    nodes: list[Node],
    target_leaves: set[int],
    probes: Probes | None,
    cost_complexity: float,
) -> dict[int, _NodeScanResult]:
    """Aggregate residuals and evaluate candidate splits for ``target_leaves`` in a single pass."""
    child = np.array([node.child for node in nodes])
    means = np.array([node.mean for node in nodes])
    feature, threshold = map(
        np.array, zip(*[node.split[:2] if node.split else (0, 0.0) for node in nodes])
    )
    probed = probes.node if probes else np.zeros(0, int)
    n_values = sum(nodes[idx].rows for idx in target_leaves) * (rows.width - 1)
    n_bins = (
        min(
            probes.bins_each(0),
            MAX_BINS_PER_PROBE,
            MIN_BINS_PER_PROBE + n_values // len(probed),
        )
        if probes
        else 0
    )

    def summarize(blocks: Iterator[np.ndarray]) -> Iterator[tuple[int, tuple]]:
        totals = np.zeros((2, len(means)))
        histograms = _Histograms(len(probed) * n_bins)
        for block in blocks:
            x, leaf = block[:, 1:], np.zeros(len(block), int)
            while len(active := np.flatnonzero(child[leaf])):
                current = leaf[active]
                leaf[active] = child[current] + (
                    x[active, feature[current]] > threshold[current]
                )
            residuals = block[:, 0] - means[leaf]
            totals += [
                np.bincount(leaf, weights, len(means))
                for weights in (residuals, residuals * residuals)
            ]
            if len(probed_rows := np.flatnonzero(np.isin(leaf, probed))):
                for mask, keys, values in probes.binned(
                    leaf[probed_rows], x[probed_rows], n_bins
                ):
                    histograms.add(keys, values, residuals[probed_rows[mask]])
        for idx in target_leaves:
            yield idx, (
                totals[:, idx],
                histograms.filled(*np.searchsorted(probed, [idx, idx + 1]) * n_bins),
            )

    def finalize(idx: int, merged: tuple) -> tuple:
        (residual_sum, sum_squares), histograms = merged
        node = replace(
            nodes[idx],
            error=max(float(sum_squares - residual_sum**2 / nodes[idx].rows), 0.0),
        )
        if (
            idx not in probed
            or node.error <= cost_complexity * (nodes[0] if idx else node).error
        ):
            return float(residual_sum), node.error, [], []
        return (
            float(residual_sum),
            node.error,
            *_weigh(node, probes, histograms, n_bins, residual_sum),
        )

    scans = rows.reduce_by_label(
        summarize, lambda a, b: (a[0] + b[0], merge_bins(a[1], b[1])), finalize
    )
    return {idx: _NodeScanResult(*scan) for idx, scan in scans.items()}


class _Histograms:
    """Per-bin row count, residual sum, and minimum and maximum of the feature values and residuals."""

    def __init__(self, n_bins: int):
        self.rows = np.zeros(n_bins, int)
        self.sums = np.zeros(n_bins)
        self.extremes = np.empty((4, n_bins))

    def add(self, keys: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> None:
        self.extremes[:, keys[self.rows[keys] == 0]] = [[np.inf], [-np.inf]] * 2
        np.add.at(self.rows, keys, 1)
        np.add.at(self.sums, keys, residuals)
        for extremes, ufunc, updates in zip(
            self.extremes,
            [np.minimum, np.maximum] * 2,
            (values, values, residuals, residuals),
        ):
            ufunc.at(extremes, keys, updates)

    def filled(self, start: int, stop: int) -> tuple:
        """Return the non-empty bins in ``[start, stop)``, in the format :func:`merge_bins` expects."""
        keys = start + np.flatnonzero(self.rows[start:stop])
        return (
            keys,
            self.rows[keys],
            self.sums[keys],
            *(extremes[keys] for extremes in self.extremes),
        )


def _weigh(
    node: Node, probes: Probes, histograms: tuple, n_bins: int, residual_sum: float
) -> tuple[list, list]:
    """Return a node's best splits between bins as tuples, and a probe for each bin that could match or beat them."""
    keys, *columns, mins, maxs = histograms
    bins = Bins(keys // n_bins, *columns)
    feature = probes.feature[bins.probe]
    left_rows, left_sums = bins.left_of_cuts(probes)

    def compute_gain(n_left: np.ndarray, total: np.ndarray) -> np.ndarray:
        return variance_gain(
            n_left, total - n_left * residual_sum / node.rows, node.rows
        )

    gains = compute_gain(left_rows, left_sums) * np.append(
        bins.probe[1:] == bins.probe[:-1], False
    )
    best_gain = max([gains.max(), *(split.gain for split in node.contenders)])
    gain_cutoff = max((1 - 2 * TIE_TOLERANCE) * best_gain, MIN_GAIN * node.error)
    splits = []
    for idx in np.flatnonzero(gains > gain_cutoff):
        below = float(bins.high[idx])
        above = float(bins.low[idx + 1])
        threshold = min((below + above) / 2, math.nextafter(above, below))
        splits.append(
            (
                int(feature[idx]),
                threshold,
                float(gains[idx]),
                int(left_rows[idx]),
                float(left_sums[idx]),
            )
        )

    rows_below = left_rows - bins.rows
    sums_below = left_sums - bins.ones
    bounds = [
        compute_gain(rows_below + n, sums_below + total)
        for n, total in _compute_partial_sum_bounds(bins.rows, bins.ones, mins, maxs)
    ]
    needs_refinement = (bins.low < bins.high) & (np.max(bounds, axis=0) > gain_cutoff)
    refined_probes = Probes(
        probes.node[bins.probe], feature, bins.low, bins.high, rows_below, sums_below
    )
    return splits, list(
        zip(*(column[needs_refinement].tolist() for column in refined_probes))
    )


def _compute_partial_sum_bounds(
    rows: np.ndarray, sums: np.ndarray, mins: np.ndarray, maxs: np.ndarray
) -> list[tuple]:
    """Return the (count, sum) vertices that bound every non-empty proper subset of each bin's outcomes."""
    n_at_max = np.divide(
        sums - rows * mins, maxs - mins, out=np.ones_like(sums), where=maxs > mins
    ).clip(1, rows - 1)
    n_at_min = rows - n_at_max
    endpoints = [(1, mins), (1, maxs), (rows - 1, sums - mins), (rows - 1, sums - maxs)]
    return [*endpoints, (n_at_max, n_at_max * maxs), (n_at_min, n_at_min * mins)]


def _divide(nodes: list[Node], node: Node, residual_sum: float) -> list[int]:
    """Apply a fully searched node's best split, if any, and return the indices of its children."""
    if not node.contenders:
        return []
    best_gain = max(split.gain for split in node.contenders)
    node.split = min(
        split
        for split in node.contenders
        if split.gain >= (1 - TIE_TOLERANCE) * best_gain
    )
    node.child, node.contenders = len(nodes), []
    left_rows = node.split.left_rows
    left_sum = node.split.left_excess
    for child_rows, child_sum in (
        (left_rows, left_sum),
        (node.rows - left_rows, residual_sum - left_sum),
    ):
        nodes.append(
            Node(node.depth + 1, child_rows, node.mean + child_sum / child_rows)
        )
    return [node.child, node.child + 1]


def _prune(nodes: list[Node], leaf_cost: float) -> None:
    """Prune the tree in place, bottom-up. Children are stored after their parent, so one reverse pass suffices."""
    costs = [node.error + leaf_cost for node in nodes]
    for idx, node in reversed(list(enumerate(nodes))):
        if (
            node.split
            and (subtree_cost := costs[node.child] + costs[node.child + 1]) < costs[idx]
        ):
            costs[idx] = subtree_cost
        else:
            node.split, node.child = None, 0
