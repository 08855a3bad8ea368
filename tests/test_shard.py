"""Tests for nearest-neighbour search within a single shard."""

import tracemalloc

import numpy as np
import pyarrow as pa

from ceteris.neighbours import shard


def to_arrow_table(points: np.ndarray, **constants) -> pa.Table:
    columns = {"id": np.arange(len(points)), "point": list(points)}
    return pa.table(
        columns
        | {name: np.full(len(points), value) for name, value in constants.items()}
    )


def test_peak_memory_is_bounded_with_high_dimensions_and_large_search_radius(
    monkeypatch,
):
    monkeypatch.setattr(shard, "HELD_PAIRS", 20_000, raising=False)
    queries, corpus = np.split(
        np.random.default_rng(33).integers(3, size=(3_200, 40)).astype(float), [200]
    )
    query_table = to_arrow_table(queries, wanted=5, bound=1e3, loose=False)
    corpus_table = to_arrow_table(corpus)
    tracemalloc.start()
    try:
        result = shard.search_shard(query_table, corpus_table, shard.DistanceRanking())
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected_ids = [
        np.argsort(np.square(corpus - query).sum(axis=1), kind="stable")[:5]
        for query in queries
    ]
    assert (
        result.sort_by("id")["neighbour_id"].to_pylist()
        == np.concatenate(expected_ids).tolist()
    )
    assert peak_bytes < 15_000_000


def test_query_chunk_scans_only_nearby_leaves(monkeypatch):
    monkeypatch.setattr(shard, "CHUNK_NEIGHBOURS", 6_000)
    distance_calls = []
    distance_fn = shard.squared_distances
    monkeypatch.setattr(
        shard,
        "squared_distances",
        lambda *args: distance_calls.append(1) or distance_fn(*args),
    )
    points = np.random.default_rng(34).random((4_000, 2))
    query_table = to_arrow_table(points, wanted=1, bound=1e-4, loose=False)
    result = shard.search_shard(
        query_table, to_arrow_table(points), shard.DistanceRanking()
    ).sort_by("id")
    assert result["neighbour_id"].to_pylist() == list(range(4_000))
    assert len(distance_calls) < 500
