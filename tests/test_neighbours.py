"""Tests for neighbour joins against brute force, with size limits lowered to exercise every partitioning strategy."""

import numpy as np
import pytest

from ceteris.neighbours import item_groups, layout, points, sets, shard
from ceteris.neighbours.cells import Cells, squared_distances
from ceteris.neighbours.donors import impute_from_donors
from ceteris.neighbours.recommend import by_both, by_similar_items
from tests.support.tables import assert_rows, to_sorted_rows

POINTS_SCHEMA = "id bigint, point array<double>"


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(layout, "TASK_ROWS", (20, 40))
    monkeypatch.setattr(layout, "ROUTING_ROWS", 17)
    monkeypatch.setattr(shard, "LEAF_ROWS", 12)
    monkeypatch.setattr(shard, "CHUNK_NEIGHBOURS", 400)


def make_skewed_points(rng: np.random.Generator, n: int) -> np.ndarray:
    """Generate points on a coarse grid to force distance ties. About a third are duplicates and three are outliers."""
    vectors = rng.normal(size=(n, 3)).round(1) * [1, 0.3, 2]
    vectors[rng.random(n) < 1 / 3] = 0.5
    vectors[:3] *= 1e3
    return vectors


@pytest.mark.parametrize(
    "top_cells, k", [(1000, 1), (1000, 7), (3, 7), (1000, 100), (2, 100)]
)
def test_nearest_neighbours_are_exact(table, small_tasks, monkeypatch, top_cells, k):
    monkeypatch.setattr(layout, "TOP_CELLS", top_cells)
    rng = np.random.default_rng(6)
    corpus = make_skewed_points(rng, 900)
    queries = make_skewed_points(rng, 400)
    ids = rng.permutation(900) - 50
    expected = []
    for query_id, query in enumerate(queries):
        nearest = np.lexsort((ids, np.linalg.norm(corpus - query, axis=1).round(9)))[:k]
        expected += [
            (query_id, rank, neighbour)
            for rank, neighbour in enumerate(ids[nearest], 1)
        ]
    result = points.nearest_neighbours(
        table(POINTS_SCHEMA, enumerate(queries)),
        table(POINTS_SCHEMA, zip(ids, corpus)),
        k,
    )
    assert to_sorted_rows(result, "id", "place", "neighbour_id") == expected


def test_approximate_search_recall_is_close_to_target(table, small_tasks):
    vectors = np.random.default_rng(7).normal(size=(1500, 8))
    kth_sq_distances = np.array(
        [np.sort(np.square(vectors - point).sum(axis=1))[5] for point in vectors]
    )
    result = points.neighbour_graph(
        table(POINTS_SCHEMA, enumerate(vectors)), 5, recall=0.8
    ).toPandas()
    assert len(result) == 5 * 1500
    assert (
        0.74
        < np.mean(result.squared_distance <= kth_sq_distances[result.id] + 1e-12)
        < 0.9
    )


def test_approximate_search_is_independent_of_parallelism(spark, table, monkeypatch):
    points_df = table(
        POINTS_SCHEMA, enumerate(np.random.default_rng(16).normal(size=(9000, 6)))
    )
    graphs = []
    for cores in (2, 8):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        graphs.append(
            to_sorted_rows(
                points.neighbour_graph(points_df.repartition(cores), 3, recall=0.8),
                "id",
                "neighbour_id",
            )
        )
    assert graphs[0] == graphs[1]


def test_candidate_count_scales_with_k_not_corpus_size(table, small_tasks):
    corpus = np.random.default_rng(17).uniform(-1, 1, (6000, 2))
    result = points.neighbour_candidates(
        table(POINTS_SCHEMA, [(0, [0.0, 0.0])]),
        table(POINTS_SCHEMA, enumerate(corpus)),
        500,
    )
    candidates = {neighbour for (neighbour,) in to_sorted_rows(result, "neighbour_id")}
    assert (
        set(np.argsort(np.linalg.norm(corpus, axis=1))[:500]) <= candidates
        and len(candidates) < 1200
    )


def test_comparison_count_with_one_hot_features_stays_flat_as_corpus_grows():
    rng = np.random.default_rng(20)
    dummies = [
        np.eye(n_levels)[rng.geometric(0.6, 32_100) % n_levels]
        for n_levels in (5, 4, 4, 4, 3, 6, 2)
    ]
    queries, corpus = np.split(
        np.hstack([rng.normal(size=(32_100, 2)), *dummies]), [100]
    )

    def count_comparisons_per_query(vectors: np.ndarray) -> float:
        leaves = Cells.split(vectors, shard.LEAF_ROWS)
        leaves = leaves.bounded(*leaves.extents(vectors))
        _, visited = leaves.within(
            queries, np.partition(squared_distances(queries, vectors), 29)[:, 29]
        )
        return leaves.sizes[visited].sum() / len(queries)

    assert count_comparisons_per_query(corpus) < 1.4 * count_comparisons_per_query(
        corpus[:8000]
    )


def test_hybrid_score_combines_votes_and_item_similarity(table):
    items_df = table(
        POINTS_SCHEMA, [(1, [0.0]), (2, [2.0]), (3, [4.0]), (4, [1.0]), (5, [100.0])]
    )
    ownership_df = table(
        "owner bigint, item bigint",
        [(7, 1), (7, 2), (8, 1), (8, 3), (8, 6), (9, 2), (9, 3)],
    )
    result = by_both(ownership_df, items_df, 3, neighbours=2, vote_weight=0.5).where(
        "owner = 7"
    )
    assert_rows(
        result.select("place", "item", "score"),
        [(1, 3, (1 + 1 / 4) / 2), (2, 4, (0 + 1) / 2), (3, 6, 0.5 / 2)],
    )


def test_handles_tiny_and_empty_inputs(table):
    points_df = table(POINTS_SCHEMA, [(1, [0.0]), (2, [0.0]), (3, [1.0])])
    edges = to_sorted_rows(
        points.neighbour_graph(points_df, 5, recall=0.9), "id", "place", "neighbour_id"
    )
    assert edges == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    assert points.nearest_neighbours(points_df.limit(0), points_df, 2).count() == 0
    no_donors_df = table(
        "id bigint, y double, x double", [(1, None, 1.0), (2, 5.0, None)]
    )
    assert to_sorted_rows(impute_from_donors(no_donors_df, "id", "y", ["x"])) == [
        (1, None, None, None)
    ]


def test_recommends_remaining_items_when_owner_has_almost_all(table, small_tasks):
    items_df = table(POINTS_SCHEMA, [(i, [float(i)]) for i in range(300)])
    ownership_df = table(
        "owner bigint, item bigint", [(1, i) for i in range(2, 299)] + [(2, 7)]
    )
    expected = [
        (1, 1, 1),
        (1, 2, 299),
        (1, 3, 0),
        (2, 1, 6),
        (2, 2, 8),
        (2, 3, 5),
        (2, 4, 9),
    ]
    assert (
        to_sorted_rows(
            by_similar_items(ownership_df, items_df, 4), "owner", "place", "item"
        )
        == expected
    )


def make_ownership_df(table, baskets: list[set]):
    return table(
        "owner bigint, item bigint",
        [(owner, item) for owner, basket in enumerate(baskets) for item in basket],
    )


def expected_most_similar(
    baskets: list[set], k: int, n_owners: int | None = None
) -> list[tuple]:
    expected = []
    for owner, basket in enumerate(baskets[:n_owners]):
        candidates = (
            (other, other_basket)
            for other, other_basket in enumerate(baskets)
            if other != owner and basket & other_basket
        )
        ranked = sorted(
            (-len(basket & other_basket) / len(basket | other_basket), other)
            for other, other_basket in candidates
        )
        expected += [(owner, other, -score) for score, other in ranked[:k]]
    return expected


@pytest.mark.parametrize(
    "crowd, membership_cost, large_owner",
    [(500, 100, 500), (4, 0, 500), (6, 10**6, 6), (2, 1, 0)],
    ids=["small groups", "divided", "tiles and large owners", "only large owners"],
)
def test_similar_owners_are_exact_with_popular_items_and_large_owners(
    table, monkeypatch, crowd, membership_cost, large_owner
):
    monkeypatch.setattr(sets, "CROWD", crowd)
    monkeypatch.setattr(sets, "LARGE_OWNER", large_owner)
    monkeypatch.setattr(item_groups, "MEMBERSHIP_COST", membership_cost)
    monkeypatch.setattr(item_groups, "TILE_OWNERS", 7)
    rng = np.random.default_rng(8)
    baskets = [set(rng.zipf(1.4, rng.integers(1, 9)) % 150) for _ in range(250)] + [
        set(range(120)),
        {999},
    ]
    assert_rows(
        sets.similar_owners(make_ownership_df(table, baskets), 4),
        expected_most_similar(baskets, 4),
    )


@pytest.fixture
def small_crowds(monkeypatch):
    monkeypatch.setattr(sets, "CROWD", 20)
    monkeypatch.setattr(item_groups, "MEMBERSHIP_COST", 1)


def test_search_cost_is_subquadratic_with_hundreds_of_popular_items(
    table, small_crowds
):
    rng = np.random.default_rng(18)
    baskets = [
        set(rng.integers(200, size=4)) if i % 3 else {1, 2, 3, 1000 + i % 500}
        for i in range(12_000)
    ]
    assert_rows(
        sets.similar_owners(make_ownership_df(table, baskets[:2000]), 2),
        expected_most_similar(baskets[:2000], 2),
    )
    half_visits, full_visits = (
        sets.OwnerSearch(make_ownership_df(table, baskets[:n]), 2).visits
        for n in (6_000, 12_000)
    )
    assert full_visits < 2.6 * half_visits


def test_search_cost_is_near_linear_with_thousands_of_popular_items(
    table, small_crowds
):
    items = np.random.default_rng(19).integers(2_500, size=(80_000, 4))
    assert (np.bincount(items[:40_000].ravel()) > sets.CROWD).sum() > 2_048
    baskets = list(map(set, items.tolist()))
    half_search, full_search = (
        sets.OwnerSearch(make_ownership_df(table, baskets[:n]), 3)
        for n in (40_000, 80_000)
    )
    assert (
        full_search.visits < 2.4 * half_search.visits
        and full_search.visits < np.square(np.bincount(items.ravel())).sum() / 20
    )
    assert_rows(
        full_search.best.where("owner < 30").drop("place"),
        expected_most_similar(baskets, 3, n_owners=30),
    )


def test_similarity_lower_bounds_prune_search_for_near_duplicates(table, small_crowds):
    rng = np.random.default_rng(20)
    baskets = [
        set(range(60)) - set(rng.integers(60, size=3)) | {1000 + i} for i in range(300)
    ]
    search = sets.OwnerSearch(make_ownership_df(table, baskets), 3)
    assert_rows(search.best.drop("place"), expected_most_similar(baskets, 3))
    assert search.visits < 60 * 285**2 / 3


def test_owners_without_common_items_have_no_neighbours(table):
    assert sets.similar_owners(make_ownership_df(table, [{1}, {2, 3}]), 2).count() == 0
    assert sets.similar_owners(make_ownership_df(table, []), 2).count() == 0
