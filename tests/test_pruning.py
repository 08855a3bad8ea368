"""Tests for regression tree pruning against exhaustive-search reference trees, each grown and pruned independently."""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from ceteris.learning.pruning import cross_validate_sizes
from ceteris.models.estimates import NoFit
from tests.support.cart import build_regression_nodes


def fit_exhaustive_tree(pdf: pd.DataFrame, complexity: float) -> dict[int, list]:
    nodes = build_regression_nodes(pdf[["a", "b"]], pdf.y.to_numpy(), 4, 10, complexity)
    return {node_id: fields for node_id, *fields in nodes}


def mean_squared_error(tree: dict[int, list], pdf: pd.DataFrame) -> float:
    def predict(row: dict, node_id: int = 1) -> float:
        feature, threshold, _, mean, _ = tree[node_id]
        return (
            predict(row, 2 * node_id + (row[feature] > threshold)) if feature else mean
        )

    return np.mean([(row["y"] - predict(row)) ** 2 for row in pdf.to_dict("records")])


def test_cross_validation_matches_reference_errors_and_selects_true_tree_size(spark):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(
        {"a": rng.random(300), "b": rng.integers(0, 9, 300), "fold": np.arange(300) % 3}
    )
    pdf["y"] = np.where(pdf.a < 0.5, 0, np.where(pdf.b < 4, 3, 6)) + rng.normal(
        size=300
    )
    incomplete_pdf = pdf.head(6).assign(b=np.nan, y=1e6)
    df = spark.createDataFrame(pd.concat([pdf, incomplete_pdf]))
    cv_result = cross_validate_sizes(df, "y", ["a", "b"], "fold", 4, tree_depth=4)
    records = pd.DataFrame(cv_result.records())

    alphas = [
        *(math.sqrt(low * high) for low, high in pairwise(records.cost_complexity)),
        2,
    ]
    trees = [fit_exhaustive_tree(pdf, alpha) for alpha in alphas]
    assert (
        records.n_leaves.tolist() == [(len(tree) + 1) // 2 for tree in trees]
        and len(trees) > 5
    )
    assert_allclose(
        records.train_mse, [mean_squared_error(tree, pdf) for tree in trees]
    )
    assert_allclose(records.train_mse, cv_result.path.mean_squared_errors(df, "y"))
    folds = [(pdf[pdf.fold != i], pdf[pdf.fold == i]) for i in range(3)]
    errors = [
        [
            mean_squared_error(fit_exhaustive_tree(train, alpha), held_out)
            for train, held_out in folds
        ]
        for alpha in alphas
    ]
    assert_allclose(records.cv_mse, np.mean(errors, axis=1))
    assert_allclose(records.cv_se, np.std(errors, axis=1, ddof=1) / math.sqrt(3))
    assert records.n_leaves[records.chosen].tolist() == [3]


def test_constant_target_yields_single_leaf_and_single_fold_raises(spark):
    df = spark.range(40).selectExpr("id", "1D AS y")
    (record,) = cross_validate_sizes(df, "y", ["id"], "id % 2", 2).records()
    assert (record["n_leaves"], record["cv_mse"], record["chosen"]) == (1, 0, True)
    with pytest.raises(NoFit):
        cross_validate_sizes(df, "y", ["id"], "0", 2)
