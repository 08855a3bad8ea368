"""Tests that the recommenders match brute-force scoring and avoid unnecessary computation."""

import math
from datetime import date
from unittest.mock import Mock

import numpy as np
import pytest

from ceteris.neighbours import recommend
from ceteris.plans.recommendations.products import recommend_holdout_metrics
from ceteris.workspace import checkpoint
from tests.support.tables import (
    assert_rows,
    physical_plan,
    to_sorted_rows,
    measure_shuffle_bytes,
)


@pytest.fixture
def baskets(monkeypatch) -> list[set]:
    monkeypatch.setattr(recommend, "LIST_ITEMS", 20)
    rng = np.random.default_rng(32)
    return [
        set(rng.integers(400, size=rng.integers(10, 40)).tolist()) for _ in range(40)
    ]


@pytest.fixture
def owns(table, baskets):
    return table(
        "owner bigint, item bigint",
        [(owner, item) for owner, items in enumerate(baskets) for item in items],
    )


def count_neighbour_votes(
    baskets: list[set], owner: int, n_neighbours: int
) -> dict[int, int]:
    basket = baskets[owner]
    candidates = [
        other
        for other_owner, other in enumerate(baskets)
        if other_owner != owner and basket & other
    ]
    neighbours = sorted(
        candidates, key=lambda other: -len(basket & other) / len(basket | other)
    )[:n_neighbours]
    return {
        item: sum(item in other for other in neighbours)
        for item in range(400)
        if item not in basket
    }


def test_holdout_metrics_run_owner_and_item_searches_once(
    spark, table, tmp_path, monkeypatch
):
    orders = [(i, i // 2, date(2020, 1, 1 + i % 2)) for i in range(6)]
    line_items = [(0, 1), (0, 2), (1, 3), (2, 2), (2, 3), (3, 1), (4, 4), (5, 5)]
    tables = {
        "orders": table(
            "o_orderkey bigint, o_custkey bigint, o_orderdate date", orders
        ),
        "lineitem": table("l_orderkey bigint, l_partkey bigint", line_items),
        "part": table(
            "p_partkey bigint, p_size int, p_retailprice double",
            [(i, i, 2.0**i) for i in range(1, 6)],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    search_spies = {
        name: Mock(wraps=getattr(recommend, name))
        for name in ("similar_owners", "neighbour_candidates")
    }
    for name, spy in search_spies.items():
        monkeypatch.setattr(recommend, name, spy)
    hits = to_sorted_rows(
        recommend_holdout_metrics(spark, str(tmp_path)).filter("cutoff = 5"),
        "method",
        "n_hits",
    )
    # Product 5 has no earlier purchases (cold start), so it can only be recommended from its features.
    assert hits == [("collaborative", 2), ("content", 3), ("hybrid", 3), ("popular", 2)]
    assert [spy.call_count for spy in search_spies.values()] == [1, 1]


@pytest.mark.parametrize("weight", [0.5, 1.0])
def test_hybrid_matches_brute_force_with_bounded_lookup_size(
    table, baskets, owns, monkeypatch, weight
):
    points = {item: [item % 7 / 2, math.sin(item)] for item in range(400) if item % 10}
    expected = []
    for owner, basket in enumerate(baskets):
        profile = np.mean([points[item] for item in basket & points.keys()], axis=0)
        similarity = {
            item: 1 / (1 + round(math.dist(point, profile), 9))
            for item, point in points.items()
        }
        votes = count_neighbour_votes(baskets, owner, 6).items()
        ranked = sorted(
            (-(weight * (n / 6) + (1 - weight) * similarity.get(item, 0)), item, n)
            for item, n in votes
        )
        expected += [
            (owner, rank, item, n, -neg_score)
            for rank, (neg_score, item, n) in enumerate(ranked[:3], 1)
        ]
    monkeypatch.setattr(recommend, "lookup", lookup_spy := Mock(wraps=recommend.lookup))
    recommended_df = recommend.by_both(
        owns, table("id bigint, point array<double>", points.items()), 3, 6, weight
    )
    assert_rows(
        recommended_df.select("owner", "place", "item", "n_votes", "score"), expected
    )
    assert max(call.args[0].count() for call in lookup_spy.call_args_list) < 1.5 * sum(
        map(len, baskets)
    )


def test_votes_are_shuffled_as_arrays_and_counted_exactly(baskets, owns):
    expected = []
    for owner in range(len(baskets)):
        ranked = sorted(
            (-n, item)
            for item, n in count_neighbour_votes(baskets, owner, 6).items()
            if n
        )
        expected += [
            (owner, rank, item, -n) for rank, (n, item) in enumerate(ranked[:3], 1)
        ]
    recommended_df = recommend.by_similar_owners(owns, 3, 6)
    plan = physical_plan(recommended_df)
    assert plan.index("Generate") < plan.index("Exchange")
    assert_rows(recommended_df.select("owner", "place", "item", "n_votes"), expected)


def test_hybrid_shuffle_bytes_per_purchase_are_bounded(spark):
    purchases_df = spark.range(60_000).selectExpr(
        "id div 40 AS owner", "pmod(xxhash64(id), 9000) AS item"
    )
    ownership_df = checkpoint(purchases_df.distinct())
    items_df = spark.range(9000).selectExpr(
        "id", "array(id % 50 / 15, sin(id)) AS point"
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: to_sorted_rows(recommend.by_both(ownership_df, items_df, 5))
        )
        < 105 * 60_000
    )
