"""Classification trees with exact splits and cost-complexity pruning (Breiman et al., 1984).

Every threshold and every subset of levels is considered (see :mod:`ceteris.learning.tree_splits`), and the
trees for all folds are grown in the same passes. A node's best split does not depend on the stopping
criteria, so each grid setting is obtained by pruning a single tree grown under the least restrictive limits.

Pruning removes the split of any node whose error count does not exceed the per-leaf cost. Such nodes are not
searched, which leaves at most 1 / ``cost_complexity`` open nodes per tree, regardless of the row count.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from ceteris.expressions import as_terms
from ceteris.features.dummies import build_dummy_expressions, collect_factor_levels
from ceteris.learning.tree_splits import Bins, Probes, gini_gain, merge_bins
from ceteris.learning.tuning import (
    NO_FOLD,
    Folds,
    ParamSetting,
    TuningResult,
    build_param_grid,
)
from ceteris.models.estimates import NoFit
from ceteris.models.rows import NumericRows

# Gains within this factor of the best are compared again using exact arithmetic.
_TOLERANCE_FACTOR = 1 - 1e-7


@dataclass(frozen=True)
class _Predictors:
    """Numeric predictors followed by factors. Levels are encoded from 1 in sorted order; 0 is an unseen level."""

    numbers: Sequence[str]
    levels: dict[str, list[str]]

    @property
    def names(self) -> list[str]:
        return [*self.numbers, *self.levels]

    @property
    def most_levels(self) -> int:
        return max(map(len, self.levels.values()), default=0)

    def coded(self, block: np.ndarray) -> np.ndarray:
        """Replace the block's trailing one-hot columns with one column of level codes per factor."""
        edges = (
            block.shape[1]
            - np.cumsum([0, *map(len, reversed(self.levels.values()))])[::-1]
        )
        codes = [
            block[:, start:stop] @ np.arange(1, stop - start + 1)
            for start, stop in zip(edges, edges[1:])
        ]
        return np.column_stack([block[:, : edges[0]], *codes])


@dataclass(frozen=True, order=True)
class _Split:
    """A candidate split; better splits sort first. ``sides`` holds the codes of a factor's left and right levels."""

    loss: Fraction
    variable: str
    rule: float | str
    left_rows: int = field(compare=False)
    left_ones: int = field(compare=False)
    sides: tuple[list[int], list[int]] | None = field(default=None, compare=False)


@dataclass
class _Node:
    """A tree node. Once its split is final, its children are ``child`` (left) and ``child + 1`` (right)."""

    root: int
    depth: int
    rows: int
    ones: int
    gain: float = 0.0
    split: _Split | None = None
    child: int = 0

    @property
    def errors(self) -> int:
        return min(self.ones, self.rows - self.ones)


def tree_rules(
    df: DataFrame,
    label: str,
    numbers: Sequence[str],
    factors: Sequence[str],
    tree_depth: int = 20,
    min_n: int = 10,
    cost_complexity: float = 0.001,
) -> list[dict[str, Any]]:
    """Grow and prune a tree on complete rows with a 0/1 ``label``, and return one record per node.

    Node 1 is the root, and node i has children 2i (left) and 2i + 1 (right). Values below ``threshold`` (a midpoint)
    or in ``left_levels`` (which includes the node's first level) go left. Ties in gain are broken by ``variable``
    name, then by the smallest threshold or list of levels.
    """
    limits = {
        "tree_depth": tree_depth,
        "min_n": min_n,
        "cost_complexity": cost_complexity,
    }
    predictors = _Predictors(numbers, collect_factor_levels(df, factors))
    terms = as_terms(numbers) | build_dummy_expressions(
        predictors.levels, drop_first=False
    )
    with _encode_rows(
        NumericRows.of(df, ["0", label, *terms.values()]), predictors
    ).cached() as rows:
        nodes = _TreeBuilder(rows, predictors, [NO_FOLD], limits).finish()
    return list(
        _iter_node_records(nodes, _compute_retained_splits(nodes, [limits])[:, 0], 0, 1)
    )


def tune_tree(
    folds: Folds,
    depths: Sequence[int],
    min_sizes: Sequence[int],
    complexities: Sequence[float],
) -> TuningResult:
    """Tune ``tree_depth``, ``min_n`` (minimum rows to split) and ``cost_complexity``; the score is ``probability``.

    The tree is pruned to the smallest subtree that minimises the misclassification count plus a per-leaf cost of
    ``cost_complexity`` times the root's count. Levels unseen at a node are routed to its larger child.
    """
    grid = build_param_grid(
        tree_depth=depths, min_n=min_sizes, cost_complexity=complexities
    )
    loosest_limits = {
        "tree_depth": max(depths),
        "min_n": min(min_sizes),
        "cost_complexity": min(complexities),
    }
    predictors = _Predictors(folds.data.numbers, folds.levels)
    held_out = [fit.held_out for fit in folds.fits()]
    nodes = _TreeBuilder(
        _encode_rows(folds.rows, predictors), predictors, held_out, loosest_limits
    ).finish()
    routes = _Routes.of(nodes, predictors)
    probs = _compute_pruned_probabilities(nodes, _compute_retained_splits(nodes, grid))

    def predict_probability(
        features: np.ndarray, fit_idx: int, settings: slice
    ) -> np.ndarray:
        return probs[routes.locate(predictors.coded(features), fit_idx), settings]

    return folds.tuned(grid, predict_probability, "probability", 0.5)


def _encode_rows(rows: NumericRows, predictors: _Predictors) -> NumericRows:
    read = rows.read
    return NumericRows(
        rows.frame,
        2 + len(predictors.names),
        lambda batch: map(predictors.coded, read(batch)),
    )


@dataclass(frozen=True)
class _Routes:
    """Final splits as arrays indexed by node. Factor splits use a row of ``goes_right`` instead of a threshold."""

    child: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    goes_right: np.ndarray

    @classmethod
    def of(cls, nodes: list[_Node], predictors: _Predictors) -> "_Routes":
        child = np.array([node.child for node in nodes])
        names = predictors.names
        goes_right = np.zeros((len(nodes), predictors.most_levels + 1), bool)
        routes = cls(
            child, np.zeros_like(child), np.full(len(nodes), np.nan), goes_right
        )
        for idx in np.flatnonzero(child):
            split = nodes[idx].split
            routes.feature[idx] = names.index(split.variable)
            if split.sides:
                goes_right[idx] = 2 * split.left_rows < nodes[idx].rows
                goes_right[idx, split.sides[0]], goes_right[idx, split.sides[1]] = (
                    False,
                    True,
                )
            else:
                routes.threshold[idx] = split.rule
        return routes

    def locate(self, x: np.ndarray, roots: int | np.ndarray) -> np.ndarray:
        node = np.full(len(x), roots)
        while len(active := np.flatnonzero(self.child[node])):
            current = node[active]
            values = x[active, self.feature[current]]
            is_factor = np.isnan(self.threshold[current])
            right = (values > self.threshold[current]) | self.goes_right[
                current, np.where(is_factor, values, 0).astype(int)
            ]
            node[active] = self.child[current] + right
        return node


class _TreeBuilder:
    """Grows one tree per ``held_out`` fold. All trees share a single node list, with their roots first."""

    def __init__(
        self,
        rows: NumericRows,
        predictors: _Predictors,
        held_out: list[int],
        limits: ParamSetting,
    ):
        def compute_block_stats(block: np.ndarray) -> tuple:
            is_training = block[:, :1] != held_out
            counts = np.column_stack(
                [is_training.sum(axis=0), block[:, 1] @ is_training]
            ).astype(int)
            return counts, block[:, 2:].min(axis=0), block[:, 2:].max(axis=0)

        stats = rows.reduce(
            compute_block_stats,
            lambda a, b: (a[0] + b[0], np.minimum(a[1], b[1]), np.maximum(a[2], b[2])),
        )
        if stats is None:
            raise NoFit("there are no complete rows")
        self.rows = rows
        self.predictors = predictors
        self.held_out = held_out
        self.limits = limits
        self.ranges = list(zip(stats[1], stats[2]))
        self.nodes = [
            _Node(idx, 0, *counts) for idx, counts in enumerate(stats[0].tolist())
        ]

    def finish(self) -> list[_Node]:
        pending = [
            probe for idx in range(len(self.nodes)) for probe in self._first_probes(idx)
        ]
        while pending:
            probes = Probes.of(pending)
            pending = self._weigh(probes, self._count(probes))
            for idx in sorted(
                set(probes.node.tolist()) - {probe[0] for probe in pending}
            ):
                pending += self._divide(self.nodes[idx])
        return self.nodes

    def _first_probes(self, idx: int) -> list[tuple]:
        node = self.nodes[idx]
        leaf_cost = self.limits["cost_complexity"] * self.nodes[node.root].errors
        if (
            node.depth >= self.limits["tree_depth"]
            or node.rows < self.limits["min_n"]
            or node.errors <= leaf_cost
        ):
            return []
        return [
            (idx, feature, low, high, 0, 0)
            for feature, (low, high) in enumerate(self.ranges)
        ]

    def _divide(self, node: _Node) -> list[tuple]:
        if not (split := node.split):
            return []
        node.child = len(self.nodes)
        self.nodes.append(
            _Node(node.root, node.depth + 1, split.left_rows, split.left_ones)
        )
        self.nodes.append(
            _Node(
                node.root,
                node.depth + 1,
                node.rows - split.left_rows,
                node.ones - split.left_ones,
            )
        )
        return self._first_probes(node.child) + self._first_probes(node.child + 1)

    def _count(self, probes: Probes) -> Bins:
        routes = _Routes.of(self.nodes, self.predictors)
        held_out = self.held_out
        n_bins = probes.bins_each(self.predictors.most_levels)

        def build_histograms(block: np.ndarray) -> tuple:
            row, tree = np.nonzero(block[:, :1] != held_out)
            nodes = routes.locate(block[row, 2:], tree)
            is_probed = np.isin(nodes, probes.node)
            return probes.histograms(
                nodes[is_probed],
                block[row[is_probed], 2:],
                block[row[is_probed], 1],
                n_bins,
            )

        is_factor = probes.feature >= len(self.predictors.numbers)
        return Bins.in_cutting_order(
            self.rows.reduce(build_histograms, merge_bins), n_bins, is_factor
        )

    def _weigh(self, probes: Probes, bins: Bins) -> list[tuple]:
        """Update each node's best split between bins, and return a probe for each bin that could match or beat it."""
        node_idx = probes.node[bins.probe]
        totals = np.array([(node.rows, node.ones) for node in self.nodes])[node_idx].T
        left_rows, left_positives = bins.left_of_cuts(probes)
        has_next = np.append(bins.probe[1:] == bins.probe[:-1], False)
        gains = gini_gain(left_rows, left_positives, *totals) * has_next
        best_gains = np.array([node.gain for node in self.nodes])
        np.maximum.at(best_gains, node_idx, gains)
        for i in np.flatnonzero(
            (gains > 0) & (gains >= _TOLERANCE_FACTOR * best_gains[node_idx])
        ):
            node = self.nodes[node_idx[i]]
            split = self._cut_after(
                i,
                bins,
                probes.feature[bins.probe[i]],
                node,
                left_rows[i],
                left_positives[i],
            )
            node.gain, node.split = best_gains[node_idx[i]], min(
                node.split or split, split
            )

        rows_below = left_rows - bins.rows
        positives_below = left_positives - bins.ones
        gain_positives_left = gini_gain(rows_below + bins.ones, left_positives, *totals)
        gain_negatives_left = gini_gain(left_rows - bins.ones, positives_below, *totals)
        is_mixed = (bins.low < bins.high) & (bins.ones > 0) & (bins.ones < bins.rows)
        needs_refinement = is_mixed & (
            np.maximum(gain_positives_left, gain_negatives_left)
            >= _TOLERANCE_FACTOR * best_gains[node_idx]
        )
        refined_probes = Probes(
            node_idx,
            probes.feature[bins.probe],
            bins.low,
            bins.high,
            rows_below,
            positives_below,
        )
        return list(
            zip(*(column[needs_refinement].tolist() for column in refined_probes))
        )

    def _cut_after(
        self,
        bin_idx: int,
        bins: Bins,
        feature: int,
        node: _Node,
        rows: np.integer,
        positives: np.integer,
    ) -> _Split:
        name = self.predictors.names[feature]
        rows = int(rows)
        positives = int(positives)
        loss = -Fraction(
            (positives * node.rows - rows * node.ones) ** 2, rows * (node.rows - rows)
        )
        if name not in self.predictors.levels:
            below = float(bins.high[bin_idx])
            above = float(bins.low[bin_idx + 1])
            return _Split(
                loss,
                name,
                min((below + above) / 2, math.nextafter(above, below)),
                rows,
                positives,
            )
        start, stop = np.searchsorted(bins.probe, bins.probe[bin_idx] + np.arange(2))
        left, right = (
            sorted(codes.astype(int).tolist())
            for codes in np.split(bins.low[start:stop], [bin_idx + 1 - start])
        )
        if right < left:
            left, right, rows, positives = (
                right,
                left,
                node.rows - rows,
                node.ones - positives,
            )
        left_levels = ",".join(
            str(self.predictors.levels[name][code - 1]) for code in left
        )
        return _Split(loss, name, left_levels, rows, positives, (left, right))


def _compute_retained_splits(
    nodes: list[_Node], grid: list[ParamSetting]
) -> np.ndarray:
    """Return a (node, setting) mask that is true where optimally pruning the node's subtree retains its split."""
    limit = {name: np.array([setting[name] for setting in grid]) for name in grid[0]}
    retained = np.zeros((len(nodes), len(grid)), bool)
    errors = np.tile([[node.errors] for node in nodes], len(grid))
    leaves = np.ones(retained.shape, int)
    for idx, node in reversed(list(enumerate(nodes))):
        if node.child:
            n_errors, n_leaves = (
                table[node.child] + table[node.child + 1] for table in (errors, leaves)
            )
            reduces_cost = (node.errors - n_errors) / (
                nodes[node.root].errors * (n_leaves - 1)
            ) > limit["cost_complexity"]
            retained[idx] = (
                reduces_cost
                & (node.depth < limit["tree_depth"])
                & (node.rows >= limit["min_n"])
            )
            errors[idx, retained[idx]], leaves[idx, retained[idx]] = (
                n_errors[retained[idx]],
                n_leaves[retained[idx]],
            )
    return retained


def _compute_pruned_probabilities(
    nodes: list[_Node], retained: np.ndarray
) -> np.ndarray:
    """Return, per node and setting, the positive rate of the leaf that holds the node's rows after pruning."""
    probs = np.tile([[node.ones / node.rows] for node in nodes], retained.shape[1])
    reachable = np.ones_like(retained)
    for idx, node in enumerate(nodes):
        if node.child:
            children = slice(node.child, node.child + 2)
            reachable[children] = reachable[idx] & retained[idx]
            probs[children] = np.where(reachable[children], probs[children], probs[idx])
    return probs


def _iter_node_records(
    nodes: list[_Node], retained: np.ndarray, idx: int, node_id: int
) -> Iterator[dict[str, Any]]:
    node = nodes[idx]
    record = {
        "node_id": node_id,
        "n_rows": node.rows,
        "n_ones": node.ones,
        "predicted": int(2 * node.ones > node.rows),
    }
    if not retained[idx]:
        yield record
        return
    rule_kind = "left_levels" if node.split.sides else "threshold"
    yield record | {"variable": node.split.variable, rule_kind: node.split.rule}
    yield from _iter_node_records(nodes, retained, node.child, 2 * node_id)
    yield from _iter_node_records(nodes, retained, node.child + 1, 2 * node_id + 1)
