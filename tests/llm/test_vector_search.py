"""Test both vector searches against brute force, using small shards to force multiple waves and query blocks."""

import math

import numpy as np
import pytest

from ceteris.llm import jobs
from ceteris.llm.ball_tree import BallNode, BranchAndBound, top_inner_products
from ceteris.llm.collision_counting import (
    SortedProjections,
    approximate_neighbours,
    compute_collision_threshold,
    threshold_bit_counts,
)
from ceteris.llm.regional_search import search_regions
from ceteris.llm.sharded_search import Hits, Vectors
from tests.support.tables import (
    assert_rows,
    assert_same_table,
    read_pandas,
    to_sorted_rows,
    run_sql,
)

WHOLE = "vec_id long, embedding array<long>"
REAL = "vec_id long, embedding array<double>"


def top_k_indices(
    ids: np.ndarray, costs: np.ndarray, query_id: int, k: int
) -> list[int]:
    """Return the indices of the k lowest-cost rows, excluding the query itself."""
    return [row for row in np.lexsort((ids, costs)) if ids[row] != query_id][:k]


def make_clustered_vectors(rng: np.random.Generator, n: int, dim: int) -> np.ndarray:
    return rng.normal(size=(40, dim))[rng.integers(40, size=n)] + rng.normal(
        scale=0.05, size=(n, dim)
    )


@pytest.mark.parametrize("k", [4, 60])
def test_inner_products_are_exact_with_ties_and_skewed_vectors(table, k):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, size=(900, 5))
    ids = rng.permutation(900) - 100
    vectors[::3] = [3, 3, 0, -1, 2]
    expected = [
        (ids[query], rank, ids[row], vectors[row] @ vectors[query])
        for query in range(130)
        for rank, row in enumerate(
            top_k_indices(ids, -vectors @ vectors[query], ids[query], k), 1
        )
    ]
    rows = list(zip(ids, vectors))
    result_df = top_inner_products(
        table(WHOLE, rows), table(WHOLE, rows[:130]), k, shard_rows=50, leaf_rows=4
    )
    assert_rows(result_df, expected)


def test_bounds_and_shared_score_threshold_prune_ball_tree():
    points = make_clustered_vectors(np.random.default_rng(2), 4000, 16)
    shard = Vectors(np.arange(4000), points)
    queries = Vectors(np.arange(50), points[:50])
    root = BallNode(points, shard.ids, 32)
    without_threshold, with_threshold = (
        BranchAndBound(shard, queries, np.full(50, kth), 5) for kth in (np.nan, 1e3)
    )
    top_ids = without_threshold.run(root).vec_id.reshape(50, 5)
    assert top_ids.tolist() == [
        top_k_indices(shard.ids, -points @ points[i], i, 5) for i in range(50)
    ]
    assert without_threshold.n_scored < 0.5 * 50 * 4000
    assert len(with_threshold.run(root).vec_id) == with_threshold.n_scored == 0


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_at_max_long(
    table,
):
    vectors_df = table(
        WHOLE,
        [
            (1, [2**30 + 1, 1]),
            (2, [2**30 + 1, 0]),
            (3, [2**30 + 1, 1]),
            (4, [2**62, 0]),
        ],
    )
    square = (2**30 + 1) ** 2
    result_df = top_inner_products(vectors_df, vectors_df.where("vec_id = 1"), 5)
    assert to_sorted_rows(result_df) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 3, square + 1),
        (1, 3, 2, square),
    ]


@pytest.mark.parametrize(
    "search, expected",
    [
        (top_inner_products, [(1, 1, 2, 4.0), (1, 2, 3, 1.0), (1, 3, 8, 0.0)]),
        (approximate_neighbours, [(1, 1, 3, 0.0), (1, 2, 8, 1.0), (1, 3, 2, 5.0)]),
    ],
)
def test_handles_malformed_rows_and_empty_tables(table, search, expected):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [9.0, 9.0]),
        (3, [1.0]),
        (8, []),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [1.0, 0.0]),
    ]
    df = table(REAL, valid_rows + invalid_rows).selectExpr(
        "*", "0 AS id", "0 AS shard", "0 AS score"
    )
    assert_rows(search(df, df.where("vec_id IN (1, 4, 5)"), 10), expected)
    assert search(df.limit(0), df, 3).count() == search(df, df.limit(0), 3).count() == 0


@pytest.mark.parametrize("shape", ["uniform", "clustered", "copies"])
def test_collision_counting_meets_target_recall_with_exact_distances(table, shape):
    rng = np.random.default_rng(3)
    ids = np.arange(3000)
    points = (
        rng.normal(size=(3000, 48))
        if shape == "uniform"
        else 1e4 + make_clustered_vectors(rng, 3000, 48)
    )
    if shape == "copies":
        points[::3] = points[0]
    vectors_df = table(REAL, zip(ids, points))
    actual = approximate_neighbours(
        vectors_df, vectors_df.where("vec_id < 60"), 10, shard_rows=1000
    ).toPandas()
    actual = actual.sort_values(["query_id", "rank"])
    expected = {
        (i, row)
        for i in range(60)
        for row in top_k_indices(ids, np.linalg.norm(points - points[i], axis=1), i, 10)
    }
    assert (
        len(actual) == 600
        and len(expected & set(zip(actual.query_id, actual.vec_id))) >= 0.97 * 600
    )
    assert np.allclose(
        actual.score,
        np.linalg.norm(points[actual.query_id] - points[actual.vec_id], axis=1),
        1e-14,
        0,
    )
    assert actual.equals(actual.sort_values(["query_id", "score", "vec_id"]))


def test_only_candidates_meeting_collision_threshold_are_verified():
    points = make_clustered_vectors(np.random.default_rng(4), 4000, 32)
    index = SortedProjections(
        Vectors(np.arange(4000), points), 128, compute_collision_threshold(128, 0.97), 0
    )
    hits = index.nearest(Vectors(np.arange(20), points[:20]), np.full(20, math.inf), 10)
    assert np.bincount(hits.query_id).tolist() == [10] * 20
    assert index.n_verified < 0.05 * 20 * 4000


@pytest.mark.parametrize("n_sets", [1, 2, 13, 128])
def test_bitset_counting_matches_naive_counting(n_sets):
    bits = np.random.default_rng(5).random((n_sets, 3, 128)) < np.linspace(0, 1, 128)
    bitsets = np.packbits(bits, axis=2).view(np.uint64)
    for threshold in range(n_sets + 1):
        meets_threshold = np.unpackbits(
            threshold_bit_counts(bitsets, threshold).view(np.uint8), axis=1
        )
        assert (meets_threshold == (bits.sum(axis=0) >= threshold)).all()


def test_distant_regions_are_pruned_without_losing_neighbours(spark, table):
    points = make_clustered_vectors(np.random.default_rng(6), 16_000, 16)
    ids = np.arange(16_000)
    pairs_compared = spark.sparkContext.accumulator(0)

    def brute_force_search(shard: Vectors, queries: Vectors, _: np.ndarray) -> Hits:
        pairs_compared.add(len(shard.ids) * len(queries.ids))
        distances = np.linalg.norm(queries.matrix[:, None] - shard.matrix, axis=2)
        distances[queries.ids[:, None] == shard.ids] = math.inf
        return Hits(
            queries.ids.repeat(len(shard.ids)),
            np.tile(shard.ids, len(queries.ids)),
            distances.ravel(),
        )

    df = table("id long, vector array<double>", zip(ids, points))
    actual = to_sorted_rows(
        search_regions(df, df.where("id < 200"), brute_force_search, 10),
        "query_id",
        "rank",
        "vec_id",
    )
    nearest = [
        top_k_indices(ids, np.linalg.norm(points - points[i], axis=1), i, 10)
        for i in range(200)
    ]
    assert actual == [
        (i, rank, row)
        for i, neighbours in enumerate(nearest)
        for rank, row in enumerate(neighbours, 1)
    ]
    assert pairs_compared.value < 0.2 * 200 * 16_000


def test_inner_product_job_matches_reference_sql(spark, corpus_tables):
    expected = run_sql(corpus_tables, jobs.get_sql_statement(jobs.inner_product_search))
    assert_same_table(
        jobs.inner_product_search(spark, corpus_tables).toArrow(), expected
    )


def test_nearest_embeddings_job_reaches_90_percent_recall(spark, data_root):
    embeddings = read_pandas(f"{data_root}/sf0.1", "embeddings")
    ids = embeddings.vec_id.to_numpy()
    points = np.stack(embeddings.embedding).astype(float)
    expected = {
        (ids[i], ids[row])
        for i in np.flatnonzero(ids % 100 == 0)
        for row in top_k_indices(
            ids, np.linalg.norm(points - points[i], axis=1), ids[i], 10
        )
    }
    actual = to_sorted_rows(
        jobs.nearest_embeddings(spark, f"{data_root}/sf0.1"), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )
