"""Tests for the holdout split, ranking metrics and popularity baseline."""

import math
import random
from collections import Counter

import pytest

from ceteris.neighbours.evaluation import hold_out_latest, ranking_metrics
from ceteris.neighbours.recommend import by_popularity
from tests.support.tables import to_sorted_rows

OWNERSHIP_SCHEMA = "owner long, item long"


def test_holds_out_only_latest_new_items_of_owners_with_history(table):
    rows = [(1, 10, 1), (1, 11, 2), (1, 12, 2), (1, 12, 2), (1, 10, 3), (1, 13, None)]
    rows += [(2, 10, 5), (2, 11, 5), (3, 10, None), (None, 10, 1), (1, None, 9)]
    train_df, holdout_df = hold_out_latest(
        table(f"{OWNERSHIP_SCHEMA}, bought_at int", rows)
    )
    assert to_sorted_rows(train_df) == [(1, 10), (1, 13), (2, 10), (2, 11), (3, 10)]
    assert to_sorted_rows(holdout_df) == [(1, 11), (1, 12)]


def test_ranking_metrics_match_hand_computed_values(table):
    relevant_df = table(
        OWNERSHIP_SCHEMA, [(1, 10), (1, 11), (1, 12), (1, 13), (2, 10), (3, 10)]
    )
    recommendations = [
        (1, 99, 1),
        (1, 10, 2),
        (1, 11, 3),
        (1, 12, 4),
        (2, 10, 1),
        (4, 10, 1),
    ]
    recommended_df = table(f"{OWNERSHIP_SCHEMA}, place int", recommendations)
    metrics_at_1, _, metrics_at_3 = to_sorted_rows(
        ranking_metrics(recommended_df, relevant_df, 3)
    )
    dcg = 1 / math.log2(3) + 1 / 2
    assert metrics_at_1 == pytest.approx((1, 3, 1, *[1 / 3] * 5))
    assert metrics_at_3 == pytest.approx(
        (3, 3, 3, 2 / 3, 1 / 3, 1 / 2, 1 / 2, (dcg / (1 + dcg) + 1) / 3)
    )
    assert ranking_metrics(recommended_df, relevant_df.limit(0), 3).count() == 0


def test_popularity_baseline_matches_full_catalogue_ranking(table):
    rng = random.Random(5)
    baskets = {
        owner: set(rng.choices(range(30), range(30, 0, -1), k=rng.randint(1, 25)))
        for owner in range(60)
    }
    baskets |= {60: set(range(30)), 61: set(range(28))}
    counts = Counter(item for basket in baskets.values() for item in basket)
    expected = [
        (owner, rank, item, counts[item])
        for owner, basket in baskets.items()
        for rank, item in enumerate(
            sorted(counts.keys() - basket, key=lambda x: (-counts[x], x))[:4], 1
        )
    ]
    ownership_df = table(
        OWNERSHIP_SCHEMA,
        [(owner, item) for owner, basket in baskets.items() for item in basket],
    )
    assert (
        to_sorted_rows(
            by_popularity(ownership_df, 4).select("owner", "place", "item", "n_owners")
        )
        == expected
    )
