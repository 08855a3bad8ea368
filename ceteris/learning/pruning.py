"""Regression tree size selection by weakest-link pruning and cross-validation (Breiman et al., 1984).

The optimal subtrees for all cost-complexity values are nested. Only one tree is therefore grown per fold, and a single
aggregation of the held-out rows by leaf gives the errors of all its subtrees.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, forall

from ceteris.expressions import Expression, as_column, quoted
from ceteris.frames import run_concurrently
from ceteris.functions.parsing import finite_or_null
from ceteris.learning.regression_tree import (
    TIE_TOLERANCE,
    Node,
    RegressionTree,
    regression_tree,
)
from ceteris.models.estimates import NoFit, attempt


@dataclass(frozen=True)
class PruningPath:
    """Nested ``trees``, from the largest to the root. Each is optimal from its ``complexities`` entry to the next."""

    complexities: list[float]
    trees: list[RegressionTree]

    @classmethod
    def of(cls, tree: RegressionTree, cost_complexity: float) -> "PruningPath":
        """Build the path from a tree pruned at ``cost_complexity`` by repeatedly collapsing its weakest links."""
        complexities, trees, nodes = [cost_complexity], [tree], tree.nodes
        while alphas := _compute_effective_alphas(nodes):
            min_alpha = min(alphas.values())
            weakest = {
                idx
                for idx, alpha in alphas.items()
                if alpha <= min_alpha + TIE_TOLERANCE * abs(min_alpha)
            }
            nodes = [
                replace(node, split=None, child=0) if idx in weakest else node
                for idx, node in enumerate(nodes)
            ]
            complexities.append(min_alpha / nodes[0].error)
            trees.append(RegressionTree(tree.predictors, nodes))
        return cls(complexities, trees)

    def position(self, cost_complexity: float) -> int:
        """Return the index of the optimal tree for ``cost_complexity``."""
        return max(bisect_right(self.complexities, cost_complexity) - 1, 0)

    def mean_squared_errors(
        self, df: DataFrame, outcome: Expression
    ) -> np.ndarray | None:
        """Return each tree's MSE on the complete rows of ``df``, or None if there are none."""
        predictors = self.trees[0].predictors
        nodes = self.trees[0].nodes
        index_tree = RegressionTree(
            predictors,
            [replace(node, mean=float(idx)) for idx, node in enumerate(nodes)],
        )
        y, *xs = (
            finite_or_null(as_column(value).cast("double"))
            for value in [outcome, *map(quoted, predictors)]
        )
        valid_df = df.filter(forall(array(y, *xs), lambda value: value.isNotNull()))
        leaf_df = valid_df.select(
            index_tree.prediction().cast("int").alias("leaf"),
            (y - nodes[0].mean).alias("gap"),
        )
        totals = np.zeros((len(nodes), 3))
        for leaf, *stats in (
            leaf_df.groupBy("leaf")
            .agg(count("*"), F.sum("gap"), expr("sum(gap * gap)"))
            .collect()
        ):
            totals[leaf] = stats
        for idx in reversed(list(_iter_subtree(nodes))):
            if nodes[idx].split:
                totals[idx] = totals[nodes[idx].child] + totals[nodes[idx].child + 1]
        (n, residual_sums, sum_squares), offsets = totals.T, np.array(
            [node.mean - nodes[0].mean for node in nodes]
        )
        errors = np.maximum(
            sum_squares - 2 * offsets * residual_sums + n * offsets**2, 0
        )
        return (
            np.array([errors[_get_leaves(tree.nodes)].sum() for tree in self.trees])
            / n[0]
            if n[0]
            else None
        )


@dataclass(frozen=True)
class PruningCVResult:
    """The pruning ``path`` fitted on all rows, with each tree's cross-validated MSE and its standard error."""

    path: PruningPath
    cv_mse: np.ndarray
    cv_se: np.ndarray

    def chosen(self) -> int:
        """Return the index of the smallest tree within one standard error of the best."""
        best = self.cv_mse.argmin()
        return int(
            np.flatnonzero(self.cv_mse <= self.cv_mse[best] + self.cv_se[best])[-1]
        )

    def records(self) -> Iterator[dict[str, Any]]:
        """Yield one record per tree, largest first."""
        for idx, (complexity, tree) in enumerate(
            zip(self.path.complexities, self.path.trees)
        ):
            leaves = [tree.nodes[leaf] for leaf in _get_leaves(tree.nodes)]
            yield {
                "n_leaves": len(leaves),
                "cost_complexity": complexity,
                "train_mse": sum(leaf.error for leaf in leaves) / tree.nodes[0].rows,
                "cv_mse": self.cv_mse[idx],
                "cv_se": self.cv_se[idx],
                "chosen": idx == self.chosen(),
            }


def cross_validate_sizes(
    df: DataFrame,
    outcome: Expression,
    predictors: Sequence[str],
    fold: Expression,
    n_folds: int,
    tree_depth: int = 20,
    min_n: int = 10,
    cost_complexity: float = 0.001,
) -> PruningCVResult:
    """Cross-validate every tree size on the pruning path from ``cost_complexity`` upwards.

    ``fold`` gives each row's zero-based fold ID; rows with a null ID are never held out. Each size is scored using
    the per-fold trees pruned at the geometric mean of its cost-complexity interval. Empty folds are ignored.
    """

    def fit_path(train_df: DataFrame) -> PruningPath:
        tree = regression_tree(
            train_df, outcome, predictors, tree_depth, min_n, cost_complexity
        )
        return PruningPath.of(tree, cost_complexity)

    def evaluate_fold(fold_id: int) -> tuple[PruningPath | None, np.ndarray | None]:
        is_held_out = as_column(fold).eqNullSafe(fold_id)
        fold_path = attempt(fit_path, df.filter(~is_held_out))
        return fold_path, fold_path and fold_path.mean_squared_errors(
            df.filter(is_held_out), outcome
        )

    fits = [
        partial(fit_path, df),
        *(partial(evaluate_fold, fold_id) for fold_id in range(n_folds)),
    ]
    path, *fold_results = run_concurrently(df.sparkSession, fits)
    midpoints = [
        *(math.sqrt(low * high) for low, high in pairwise(path.complexities)),
        math.inf,
    ]
    errors = np.array(
        [
            mse[list(map(fold_path.position, midpoints))]
            for fold_path, mse in fold_results
            if mse is not None
        ]
    )
    if len(errors) < 2:
        raise NoFit("fewer than two folds have complete rows")
    return PruningCVResult(
        path, errors.mean(axis=0), errors.std(axis=0, ddof=1) / math.sqrt(len(errors))
    )


def _iter_subtree(nodes: list[Node], root: int = 0) -> Iterator[int]:
    """Yield the node indices of the subtree at ``root`` in pre-order."""
    yield root
    if nodes[root].split:
        yield from _iter_subtree(nodes, nodes[root].child)
        yield from _iter_subtree(nodes, nodes[root].child + 1)


def _get_leaves(nodes: list[Node], root: int = 0) -> list[int]:
    return [idx for idx in _iter_subtree(nodes, root) if not nodes[idx].split]


def _compute_effective_alphas(nodes: list[Node]) -> dict[int, float]:
    """Return the error reduction per additional leaf for each internal node's subtree."""
    leaves_by_node = {
        idx: _get_leaves(nodes, idx) for idx in _iter_subtree(nodes) if nodes[idx].split
    }
    return {
        idx: (nodes[idx].error - sum(nodes[i].error for i in leaves))
        / (len(leaves) - 1)
        for idx, leaves in leaves_by_node.items()
    }
