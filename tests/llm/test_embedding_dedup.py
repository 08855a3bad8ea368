"""Test near-duplicate vector detection against a brute-force pairwise comparison in double precision."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from ceteris.llm import int8_tiles, jobs
from ceteris.llm.embedding_dedup import (
    drop_near_duplicate_vectors,
    find_near_duplicate_vectors,
)
from ceteris.llm.int8_tiles import Coded, links, iter_strips
from tests.support.tables import assert_same_table, to_sorted_rows, run_sql

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label string"


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


def reference_component_ids(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while (
        (next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        != labels
    ).any():
        labels = next_labels
    return labels


def clustered(n: int, dim: int = 32) -> np.ndarray:
    """Generate random vectors that include a cluster and a chain of near-duplicates.

    A third are clustered around one vector, with similarities close to the threshold. Another forty form a chain
    in which only adjacent vectors meet the threshold.
    """
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(n, dim))
    vectors[: n // 3] = vectors[-1] + 0.15 * vectors[: n // 3]
    vectors[-40:] = np.pad(
        [[math.cos(0.15 * i), math.sin(0.15 * i)] for i in range(40)],
        [(0, 0), (0, dim - 2)],
    )
    return rng.permutation(vectors * rng.lognormal(sigma=3, size=(n, 1)))


@settings(max_examples=200, deadline=None)
@given(arrays(float, (6, 5), elements=st.floats(-1e3, 1e3, width=32)), st.floats(-1, 1))
def test_quantized_similarity_bounds_hold(vectors, threshold):
    vectors = np.vstack([vectors[vectors.any(axis=1)], np.ones(5)])
    meets_threshold = np.triu(cosine_similarity_matrix(vectors) >= threshold, 1)
    may_match, must_match = np.zeros((2, *meets_threshold.shape), bool)
    for strip in iter_strips(Coded.of(vectors), len(vectors), threshold):
        (
            may_match[np.ix_(strip.rows, strip.columns)],
            must_match[np.ix_(strip.rows, strip.columns)],
        ) = (strip.may, strip.must)
    assert (must_match <= meets_threshold).all() and (
        meets_threshold <= may_match
    ).all()


@pytest.mark.parametrize("width", [32, 1100])
def test_ambiguous_pairs_are_near_threshold_and_links_are_exact_across_strips(
    monkeypatch, width
):
    monkeypatch.setattr(int8_tiles, "STRIP_CELLS", 5000)
    vectors = clustered(300, width)
    similarity = cosine_similarity_matrix(vectors)
    for strip in iter_strips(Coded.of(vectors), 300, 0.98):
        assert (
            np.abs(
                similarity[np.ix_(strip.rows, strip.columns)][strip.may & ~strip.must]
                - 0.98
            )
            < 0.025
        ).all()
    n_links, roots = links(vectors, np.ones(300, int), 300, 0.98)
    assert (n_links == (similarity >= 0.98).sum(axis=1) - 1).all() and (
        roots == reference_component_ids(similarity >= 0.98)
    ).all()


def test_links_and_components_match_brute_force_across_tiles(table, either_join):
    vectors = clustered(600)
    vectors = np.vstack([vectors, vectors[:100], vectors[[7] * 200]])
    labels = np.where(np.arange(900) % 10, "hot", "other")
    adjacency = (cosine_similarity_matrix(vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = reference_component_ids(adjacency)
    expected = list(
        zip(
            range(900),
            adjacency.sum(axis=1) - 1,
            component_ids,
            component_ids == np.arange(900),
        )
    )
    df = table(VECTORS_SCHEMA, zip(range(900), vectors.tolist(), labels.tolist()))
    assert (
        to_sorted_rows(
            find_near_duplicate_vectors(df, group_col="label", block_rows=70)
        )
        == expected
    )


def test_handles_edge_case_vectors_and_ids(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(100 + i, vector, "a") for i, vector in enumerate(2 * invalid_vectors)]
    rows += [
        (1, [1.0, 1.0], None),
        (2, [1.0, 1.0], None),
        (3, [1.0, 1.0, 0.0], "a"),
        (4, [-1.0, -1.0], "a"),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (6, [1e300, 1e300], "a"),
        (5, [1e-300, 1e-300], "a"),
        (5, [1e-300, 1e-300], "a"),
        (None, [2.0, 2.0], "a"),
    ]
    df = table(VECTORS_SCHEMA, [*rows, (None, [2.0, 2.0], "b")]).selectExpr(
        "*", "1 AS id", "2 AS digest", "3 AS `kept`"
    )
    linked = [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (6, 3, 5, False),
        (None, 3, 5, False),
        (None, 0, None, True),
    ]
    assert sorted(
        to_sorted_rows(find_near_duplicate_vectors(df, group_col="label")), key=str
    ) == sorted(singletons + linked, key=str)
    assert find_near_duplicate_vectors(df.limit(0)).toArrow().shape == (0, 4)


def test_job_matches_reference_sql(spark, corpus_tables):
    expected = run_sql(
        corpus_tables, jobs.get_sql_statement(jobs.near_duplicate_embeddings)
    )
    assert_same_table(
        jobs.near_duplicate_embeddings(spark, corpus_tables).toArrow(), expected
    )


def test_deduplication_preserves_all_columns_and_components(table, either_join):
    retained_rows = [
        (1, [1.0, 0.0], "a"),
        (3, [1.0, 0.0], "b"),
        (4, None, "a"),
        (5, [1.0, 0.0], "a"),
        (5, [0.0, 1.0], "a"),
    ]
    duplicate_rows = [
        (2, [1.0, 0.01], "a"),
        (2, [1.0, 0.01], "a"),
        (None, [0.0, 2.0], "a"),
    ]
    vectors = table(VECTORS_SCHEMA, retained_rows + duplicate_rows).selectExpr(
        "*", "7 AS id", "8 AS row", "9 AS kept", "0 AS `a.b`"
    )
    groups = find_near_duplicate_vectors(vectors, group_col="label")
    deduplicated = drop_near_duplicate_vectors(vectors, groups)
    assert deduplicated.columns == vectors.columns
    assert sorted(map(tuple, deduplicated.collect()), key=str) == sorted(
        [(*row, 7, 8, 9, 0) for row in retained_rows], key=str
    )
    assert drop_near_duplicate_vectors(vectors.limit(0), groups.limit(0)).count() == 0
