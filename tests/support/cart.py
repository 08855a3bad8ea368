"""Reference CART trees that search all thresholds and category subsets. Classification uses exact fractions."""

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd


def build_classification_nodes(
    df: pd.DataFrame, predictors: list[str], max_depth: int, min_n: int, complexity: str
) -> list[tuple]:
    """Return the pruned tree's nodes as (id, variable, threshold, left levels, row count, positives, prediction)."""
    columns = {name: df[name].to_numpy() for name in predictors}
    labels = df["label"].to_numpy()
    leaf_penalty = Fraction(complexity) * int(
        min(labels.sum(), len(labels) - labels.sum())
    )

    def build_subtree(
        indices: np.ndarray, node_id: int
    ) -> tuple[Fraction, list[tuple]]:
        n = len(indices)
        n_positive = int(labels[indices].sum())
        stats = n, n_positive, int(2 * n_positive > n)
        leaf = min(n_positive, n - n_positive) + leaf_penalty, [
            (node_id, None, None, None, *stats)
        ]
        if n < min_n or node_id >= 2 ** max_depth or n_positive in (0, n):
            return leaf
        splits = (
            split
            for name, values in columns.items()
            for split in _candidate_splits(name, values[indices], labels[indices])
        )
        impurity, name, rule = min(splits, default=(n, None, None))
        if impurity >= _impurity(n, n_positive):
            return leaf
        is_categorical = isinstance(rule, str)
        is_left = (
            np.isin(columns[name][indices], rule.split(","))
            if is_categorical
            else columns[name][indices] < rule
        )
        costs, nodes = zip(
            build_subtree(indices[is_left], 2 * node_id),
            build_subtree(indices[~is_left], 2 * node_id + 1),
        )
        split_node = (
            node_id,
            name,
            None if is_categorical else rule,
            rule if is_categorical else None,
            *stats,
        )
        return (sum(costs), sum(nodes, [split_node])) if sum(costs) < leaf[0] else leaf

    return sorted(build_subtree(np.arange(len(labels)), 1)[1])


def _impurity(n: int, n_positive: int) -> Fraction:
    return Fraction(int(n_positive * (n - n_positive)), int(n))


def _candidate_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> Iterator[tuple]:
    distinct, codes = np.unique(values, return_inverse=True)
    counts = np.column_stack([np.bincount(codes), np.bincount(codes, labels)])
    if values.dtype == object:
        other_codes = range(1, len(distinct))
        subsets = [
            [0, *rest]
            for size in range(len(other_codes))
            for rest in itertools.combinations(other_codes, size)
        ]
        splits = [
            (",".join(distinct[subset]), counts[subset].sum(axis=0))
            for subset in subsets
        ]
    else:
        splits = zip((distinct[:-1] + distinct[1:]) / 2, counts.cumsum(axis=0))
    total = counts.sum(axis=0)
    return (
        (_impurity(*left_counts) + _impurity(*(total - left_counts)), name, rule)
        for rule, left_counts in splits
    )


def build_regression_nodes(
    x: pd.DataFrame, y: np.ndarray, max_depth: int, min_n: int, complexity: float
) -> list[tuple]:
    """Return the pruned regression tree's nodes as (id, variable, threshold, row count, mean, mean squared error)."""
    columns = {name: x[name].to_numpy(float) for name in sorted(x)}
    leaf_penalty = complexity * y.var() * len(y)

    def build_subtree(indices: np.ndarray, node_id: int) -> tuple[float, list[tuple]]:
        stats = len(indices), y[indices].mean(), y[indices].var()
        leaf = y[indices].var() * len(indices) + leaf_penalty, [
            (node_id, None, None, *stats)
        ]
        if len(indices) < min_n or node_id >= 2**max_depth:
            return leaf
        splits = [
            (gain, name, threshold)
            for name in columns
            for gain, threshold in _sse_reductions(columns[name][indices], y[indices])
        ]
        best_gain = max(splits, default=[0])[0]
        if best_gain < 1e-18:
            return leaf
        name, threshold = min(
            (name, threshold)
            for gain, name, threshold in splits
            if gain >= (1 - 1e-9) * best_gain
        )
        is_left = columns[name][indices] < threshold
        costs, nodes = zip(
            build_subtree(indices[is_left], 2 * node_id),
            build_subtree(indices[~is_left], 2 * node_id + 1),
        )
        return (
            (sum(costs), sum(nodes, [(node_id, name, threshold, *stats)]))
            if sum(costs) < leaf[0]
            else leaf
        )

    return sorted(build_subtree(np.arange(len(y)), 1)[1])


def _sse_reductions(values: np.ndarray, y: np.ndarray) -> Iterator[tuple[float, float]]:
    distinct, codes = np.unique(values, return_inverse=True)
    n_left, left_sum = (
        np.bincount(codes, weights).cumsum()[:-1] for weights in (None, y - y.mean())
    )
    return zip(
        (left_sum**2 / n_left + left_sum**2 / (len(y) - n_left)).tolist(),
        ((distinct[:-1] + distinct[1:]) / 2).tolist(),
    )
