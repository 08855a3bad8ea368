"""Tests comparing distributed decision trees with a reference implementation that uses exhaustive split search."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ceteris.learning import tree_splits
from ceteris.learning.regression_tree import regression_tree
from ceteris.learning.tree import tree_rules, tune_tree
from ceteris.learning.tuning import TrainingSet
from ceteris.models.estimates import NoFit
from tests.support.cart import build_classification_nodes, build_regression_nodes
from tests.support.tables import assert_rows, to_sorted_rows

NUMBERS = ["gain", "twin", "wild"]
FACTORS = ["region", "kind"]
NODE_FIELDS = [
    "node_id",
    "variable",
    "threshold",
    "left_levels",
    "n_rows",
    "n_ones",
    "predicted",
]


@pytest.fixture(scope="module")
def people() -> pd.DataFrame:
    """Return data where ``gain`` is 90% zeros plus about 400 other values and ``twin`` ties with it on every split."""
    rng, n = np.random.default_rng(21), 4000
    gain = np.where(rng.random(n) < 0.9, 0, rng.integers(1, 10**6, n))
    region = rng.choice(list("abcdefg"), n)
    heavy_tailed = np.exp(rng.normal(scale=8, size=n))
    probability = (
        0.1
        + 0.5 * np.isin(region, list("bdg")) * (heavy_tailed > 1e-3)
        + 0.7 * (gain // 150_000 % 2)
    )
    columns = {
        "id": range(n),
        "gain": gain,
        "twin": -gain,
        "wild": heavy_tailed,
        "region": region,
        "kind": "one",
    }
    return pd.DataFrame(columns).assign(
        label=(rng.random(n) < probability).astype(int), fold=lambda pdf: pdf.id % 2
    )


@pytest.mark.parametrize("max_bins", [1 << 21, 256])
def test_tree_rules_match_exhaustive_search_regardless_of_max_bins(
    spark, people, monkeypatch, max_bins
):
    monkeypatch.setattr(tree_splits, "MAX_BINS", max_bins)
    nodes = tree_rules(
        spark.createDataFrame(people), "label", NUMBERS, FACTORS, 6, 20, 0.002
    )
    expected = build_classification_nodes(people, NUMBERS + FACTORS, 6, 20, "0.002")
    assert sorted(tuple(map(node.get, NODE_FIELDS)) for node in nodes) == expected
    assert "a,c,e,f" in [node[3] for node in expected]
    assert {node[1] for node in expected} == {"gain", "region", "wild", None}


def test_grid_search_accuracies_match_individually_trained_trees(spark, people):
    def compute_accuracy(
        holdout: pd.DataFrame, tree_depth: int, min_n: int, cost_complexity: float
    ) -> float:
        nodes = build_classification_nodes(
            people.drop(holdout.index),
            ["gain", "region"],
            tree_depth,
            min_n,
            str(cost_complexity),
        )
        row_node_ids = np.ones(len(holdout), int)
        predictions = np.zeros(len(holdout), int)
        for node_id, variable, threshold, levels, _, _, predicted in nodes:
            node_mask = row_node_ids == node_id
            predictions[node_mask] = predicted
            if variable:
                left_mask = (
                    holdout[variable].isin(levels.split(","))
                    if levels
                    else holdout[variable] <= threshold
                )
                row_node_ids[node_mask] = 2 * node_id + ~left_mask[node_mask]
        return np.mean(predictions == holdout.label)

    with TrainingSet(
        spark.createDataFrame(people), "id", ["gain"], ["region"]
    ).folds() as folds:
        result = tune_tree(folds, [1, 4], [10, 200], [0.001, 0.05])
    expected = [
        np.mean(
            [
                compute_accuracy(fold_pdf, **params)
                for _, fold_pdf in people.groupby("fold")
            ]
        )
        for params in result.grid
    ]
    assert result.accuracies == pytest.approx(expected)


def test_single_class_input_produces_one_leaf(table):
    nodes = tree_rules(
        table("label int, x double", [(1, 0.0), (1, 2.0), (0, None)]),
        "label",
        ["x"],
        [],
    )
    assert nodes == [{"node_id": 1, "n_rows": 2, "n_ones": 2, "predicted": 1}]


def node_table(tree) -> pa.Table:
    names = ["node_id", "variable", "threshold", "n_rows", "predicted", "mse"]
    return pa.table(
        {name: [record.get(name) for record in tree.records()] for name in names}
    )


@pytest.mark.parametrize(
    "max_bins, limits", [(1 << 21, (20, 10, 0.001)), (16, (3, 200, 0.0))]
)
def test_regression_tree_matches_exhaustive_search_regardless_of_max_bins(
    spark, people, monkeypatch, max_bins, limits
):
    monkeypatch.setattr(tree_splits, "MAX_BINS", max_bins)
    rng = np.random.default_rng(22)
    pdf = people[NUMBERS].assign(smooth=rng.random(len(people)))
    pdf["y"] = (
        1e4
        + np.sin(7 * pdf.smooth)
        + (pdf.gain > 333_333)
        + rng.standard_t(3, len(pdf)) / 5
    )
    tree = regression_tree(
        spark.createDataFrame(pdf), "y", [*NUMBERS, "smooth"], *limits
    )
    assert_rows(
        node_table(tree),
        build_regression_nodes(pdf.drop(columns="y"), pdf.y.to_numpy(), *limits),
    )

    leaves = [
        (node["predicted"], node["n_rows"])
        for node in tree.records()
        if "variable" not in node
    ]
    assert len(leaves) > 6
    assert_rows(
        spark.createDataFrame(pdf).groupBy(tree.prediction().alias("leaf")).count(),
        leaves,
    )


def test_regression_tree_breaks_ties_by_lowest_threshold_and_does_not_split_constant_target(
    table,
):
    df = table(
        "x double, y double",
        [(1.0, 5.0), (2.0, 0.0), (3.0, 0.0), (4.0, 5.0), (None, 9.0), (9.0, None)],
    )
    tree = regression_tree(df, "y", ["x"], tree_depth=1, min_n=2)
    assert tree.nodes[0].split.threshold == 1.5
    assert to_sorted_rows(df.where("x IS NULL").select(tree.prediction())) == [(None,)]
    assert_rows(
        node_table(regression_tree(df, "0.1", ["x"], min_n=2)),
        [(1, None, None, 5, 0.1, 0.0)],
    )
    assert_rows(
        node_table(regression_tree(df, "y", ["x"])), [(1, None, None, 4, 2.5, 6.25)]
    )
    with pytest.raises(NoFit):
        regression_tree(df.limit(0), "y", ["x"])
