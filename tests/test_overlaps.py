"""Tests for finding similar owners through an inverted index from items to owners."""

import numpy as np

from ceteris.neighbours import item_groups, overlaps, sets
from ceteris.workspace import checkpoint
from tests.support.tables import assert_rows, measure_shuffle_bytes


def test_rare_items_are_counted_exactly_without_shuffling_baskets(table, monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK_VISITS", 500)
    monkeypatch.setattr(overlaps, "DEALT_HOLDINGS", 50)
    monkeypatch.delattr(item_groups, "subgroups")
    rng = np.random.default_rng(31)
    owner_ids = sorted([-(2**63), 2**63 - 1, *range(-60, 60)])
    baskets = {
        owner: set(rng.integers(90, size=rng.integers(1, 12)).tolist())
        for owner in owner_ids
    }
    expected = []
    for owner, basket in baskets.items():
        candidates = [
            other for other in owner_ids if other != owner and basket & baskets[other]
        ]
        ranked = sorted(
            (-len(basket & baskets[other]) / len(basket | baskets[other]), other)
            for other in candidates
        )
        expected += [(owner, other, -score) for score, other in ranked[:4]]
    ownership_df = table(
        "owner bigint, item bigint",
        [(owner, item) for owner, basket in baskets.items() for item in basket],
    )
    assert_rows(sets.similar_owners(ownership_df, 4), expected)


def test_posting_lists_shuffle_under_two_bytes_per_visit(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK_VISITS", 20_000)
    purchases_df = spark.range(60_000).selectExpr(
        "pmod(xxhash64(id), 4000) AS owner", "id div 60 AS item"
    )
    ownership_df = checkpoint(purchases_df.distinct())
    assert (
        measure_shuffle_bytes(spark, lambda: sets.similar_owners(ownership_df, 5))
        < 1.9 * 60 * 60_000
    )
