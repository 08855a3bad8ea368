"""Tests for how much data regression tree training collects to the driver."""

import pickle

import pytest

from ceteris.learning.pruning import cross_validate_sizes
from ceteris.learning.regression_tree import regression_tree


@pytest.fixture
def collected(monkeypatch) -> list[int]:
    """Record the size in bytes of each result unpickled on the driver."""
    sizes, loads = [], pickle.loads
    monkeypatch.setattr(
        pickle,
        "loads",
        lambda data, **kwargs: sizes.append(len(data)) or loads(data, **kwargs),
    )
    return sizes


def make_homes_df(spark, n_rows: int):
    columns = [
        "id",
        "sin(id) AS a",
        "cos(3 * id) AS b",
        "int(sin(id) > 0.5) + cos(3 * id) / 9 AS y",
    ]
    return spark.range(n_rows).selectExpr(*columns)


def test_cross_validation_collects_no_histograms(spark, collected):
    cv_results = cross_validate_sizes(
        make_homes_df(spark, 20_000), "y", ["a", "b"], "id % 2", 2, tree_depth=1
    )
    assert [
        record["n_leaves"] for record in cv_results.records() if record["chosen"]
    ] == [2]
    assert 0 < sum(collected) < 50_000


def test_collected_bytes_do_not_grow_with_row_count(spark, collected):
    for n_rows in (5_000, 100_000):
        collected.clear()
        tree = regression_tree(
            make_homes_df(spark, n_rows), "y", ["a", "b"], tree_depth=1
        )
        assert tree.nodes[0].split[:2] == (0, pytest.approx(0.5, abs=0.01))
        assert 0 < sum(collected) < 20_000
