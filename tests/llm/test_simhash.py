"""Test SimHash fingerprints, threshold allocation, Hamming joins and connected components against brute force."""

import itertools
import re

import numpy as np
import pytest
import xxhash

from ceteris.llm import jobs
from ceteris.llm.components import connected_components, build_spanning_stars
from ceteris.llm.hamming_join import find_spanning_edges
from ceteris.llm.pigeonhole import (
    SearchPlan,
    allocate_thresholds,
    group_bits,
    split_into_halves,
    project,
)
from ceteris.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.support.tables import to_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_ids(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    unsigned = fingerprints.astype(np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance, 1)
    )


def random_longs(rng: np.random.Generator, n: int) -> np.ndarray:
    return rng.integers(-(2**63), 2**63, n)


def test_job_matches_brute_force(spark, corpus_tables, corpus):
    ids = np.array([doc["doc_id"] for doc in corpus])
    fingerprints = [reference_simhash(doc["text"]) for doc in corpus]
    component_ids = reference_component_ids(
        ids, ids[find_near_duplicate_pairs(np.array(fingerprints, np.uint64), 4)]
    )
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in zip(ids, fingerprints)
    )
    assert to_sorted_rows(jobs.near_duplicates(spark, corpus_tables)) == expected
    assert len(set(component_ids.values())) < len(set(fingerprints)) < len(corpus)


@pytest.mark.parametrize(
    "max_distance, n_parts, tile_stored",
    [
        (4, None, 4096),
        (4, 5, 64),
        (3, 2, 256),
        (0, None, 64),
        (4, 3, 1024),
        (4, 2, 1 << 18),
    ],
)
def test_spanning_edges_cover_skewed_buckets_and_isolated_pairs(
    table, max_distance, n_parts, tile_stored
):
    rng = np.random.default_rng(6)
    centres = np.concatenate(
        [random_longs(rng, 300), random_longs(rng, 200) >> 24 << 24, np.full(250, -77)]
    )
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(3, 6), False))
        for _ in centres
    ]
    fingerprints = np.unique(
        np.append(centres, centres ^ np.array(flip_masks, np.uint64).view(np.int64))
    )
    edges = to_sorted_rows(
        find_spanning_edges(
            table("fingerprint long", fingerprints), max_distance, n_parts, tile_stored
        )
    )
    assert reference_component_ids(fingerprints, edges) == reference_component_ids(
        fingerprints,
        fingerprints[find_near_duplicate_pairs(fingerprints, max_distance)],
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(7).exponential(size=(50, 3, 6)).cumsum(axis=2)
    feasible_levels = [
        levels for levels in itertools.product(range(6), repeat=3) if sum(levels) == 5
    ]
    for query_costs, thresholds in zip(costs, allocate_thresholds(costs)):
        assert tuple(thresholds + 1) == min(
            feasible_levels, key=lambda levels: query_costs[range(3), levels].sum()
        )


def test_groups_correlated_bits_and_search_skips_skewed_part():
    rng = np.random.default_rng(8)
    correlated_bits = list(range(0, 63, 3))
    bits = rng.integers(2, size=(100_000, 64), dtype=np.uint8)
    bits[:, correlated_bits] = bits[:, :1]
    parts = group_bits(np.corrcoef(bits.T), 3)
    assert sorted(parts[0]) == correlated_bits and sorted(sum(parts, ())) == list(
        range(64)
    )
    fingerprints = np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
    histograms = [
        np.bincount(project(fingerprints, half), minlength=1 << len(half))
        for half in split_into_halves(parts)
    ]
    thresholds = SearchPlan.from_histograms(parts, histograms, 4).thresholds(
        fingerprints[:100]
    )
    assert (thresholds[:, 0] == -1).all() and (thresholds.sum(axis=1) == 2).all()


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, table, monkeypatch, request, edges_per_task
):
    monkeypatch.setattr("ceteris.llm.components.EDGES_PER_TASK", edges_per_task)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    )
    edges = [(node, node + 1) for node in range(200)] + [
        (node, 999) for node in range(500, 800)
    ]
    edges += [
        tuple(pair)
        for pair in np.random.default_rng(9).integers(-400, 0, (250, 2))
        if pair[0] != pair[1]
    ]
    nodes = set(itertools.chain(*edges))
    labels = dict(
        to_sorted_rows(connected_components(table("a long, b long", edges * 2)))
    )
    expected = reference_component_ids(nodes, edges)
    assert reference_component_ids(nodes, labels.items()) == expected
    assert len(set(labels.values())) == len(set(expected.values()))
    assert {
        leaf: root for root, leaf in zip(*build_spanning_stars(*np.array(edges).T))
    }.items() <= expected.items()


def test_handles_edge_case_documents(documents, either_join):
    long_text = " ".join(map(str, range(100_000)))
    rows = [
        (5, None),
        (3, ""),
        (4, " \t\x0b"),
        (7, "Two WORDS"),
        (6, "two\n words "),
        (8, "É"),
        (9, "é"),
        (9, "é"),
    ]
    rows += [(None, "two words"), (11, long_text), (10, long_text + " more")]
    docs = documents(rows, ["fingerprint", "key", "row", "component_id"])
    actual = to_sorted_rows(find_near_duplicate_groups(docs))
    assert [row[2] for row in actual] == [3, 3, 3, 6, 6, 8, 9, 9, 10, 10, 6]
    assert {(row[0], row[1] % 2**64) for row in actual} == {
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    }
    assert to_sorted_rows(drop_near_duplicates(docs)) == to_sorted_rows(
        docs.filter("doc_id IN (3, 6, 8, 9, 10)").distinct()
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(documents):
    docs = documents(
        [
            (None, "alone"),
            (None, "Twin"),
            (None, "twin"),
            (1, "first"),
            (2, "FIRST"),
            (2, "other"),
        ],
        [],
    )
    deduplicated = to_sorted_rows(
        drop_near_duplicates(docs).selectExpr("doc_id", "lower(text)")
    )
    assert deduplicated == [(1, "first"), (2, "other"), (None, "alone"), (None, "twin")]


def test_handles_empty_input(documents):
    assert drop_near_duplicates(documents([])).count() == 0
