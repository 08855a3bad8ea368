"""Recommend items that an owner does not have yet.

``owns`` holds distinct bigint pairs of ``owner`` and ``item`` and is read several times; ``items`` holds
an ``id`` and a feature vector (``point``) per item. Each owner's recommendations are ranked by ``place``.
"""

import math
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, size

from ceteris.expressions import evaluate_once
from ceteris.frames import estimate_num_partitions
from ceteris.learning.ensembles import blend
from ceteris.neighbours.ballots import (
    as_baskets,
    closest_unowned,
    contenders,
    most_voted,
)
from ceteris.neighbours.points import neighbour_candidates
from ceteris.neighbours.sets import similar_owners
from ceteris.operators.joins import lookup
from ceteris.operators.ordering import assign_ids
from ceteris.operators.relational import top_k
from ceteris.parcels import apply_in_blocks
from ceteris.workspace import checkpoint, materialize

# Maximum items per list. Larger baskets are split across rows to keep the row size bounded.
LIST_ITEMS = 1_000
# Target total number of items, or votes, per block of owners.
BLOCK_ITEMS = 1_500_000


def by_popularity(owns: DataFrame, k: int) -> DataFrame:
    """Recommend the k items with the most owners (``n_owners``), as a baseline for other recommenders.

    An owner of n items only needs the n + k most popular as candidates, so the work is proportional to ``owns``.
    """
    item_counts = checkpoint(owns.groupBy("item").agg(expr("-count(*) AS rarity")))
    ranked = assign_ids(item_counts, ["rarity", "item"], "rank").selectExpr(
        "rank", "item", "-rarity AS n_owners"
    )
    owner_ranks = (
        owns.groupBy("owner")
        .count()
        .selectExpr("owner", f"explode(sequence(1L, count + {k})) AS rank")
    )
    unowned = lookup(checkpoint(owner_ranks), checkpoint(ranked), ["rank"]).join(
        owns, ["owner", "item"], "left_anti"
    )
    return top_k(unowned, ["rank"], k, ["owner"]).drop("rank")


def by_similar_owners(owns: DataFrame, k: int, neighbours: int = 10) -> DataFrame:
    """Recommend the k items owned by the most neighbours (``n_votes``), using user-based collaborative filtering."""
    return Recommender(owns, k, neighbours=neighbours).by_similar_owners()


def by_similar_items(owns: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Recommend the k items with the smallest ``distance`` to the mean feature vector of the owner's items."""
    return Recommender(owns, k, items).by_similar_items()


def by_both(
    owns: DataFrame,
    items: DataFrame,
    k: int,
    neighbours: int = 10,
    vote_weight: float = 0.5,
) -> DataFrame:
    """Recommend the k items with the highest hybrid ``score``, a weighted blend of two signals from 0 to 1.

    The signals are the fraction of neighbours who own the item and 1 / (1 + distance), which is 0 without features.
    """
    return Recommender(owns, k, items, neighbours).by_both(vote_weight)


class Recommender:
    """Collaborative, content-based and hybrid recommenders that share one owner search and one item search.

    Votes and candidate items far outnumber the recommendations, so they are shuffled to blocks of owners as compressed
    payloads, then counted and ranked within each block (:mod:`ceteris.neighbours.ballots`).
    """

    def __init__(
        self,
        owns: DataFrame,
        k: int,
        items: DataFrame | None = None,
        neighbours: int = 10,
    ):
        self.owns = owns
        self.k = k
        self.items = items
        self.neighbours = neighbours
        self._n_owned = owns.count()
        self._tasks = estimate_num_partitions(owns, self._n_owned)
        (n_dims,) = [0] if items is None else items.select(size("point")).first() or [1]
        self._axes = [f"x{dim}" for dim in range(n_dims)]
        self._baskets = materialize(self._in_lists())

    def by_similar_owners(self) -> DataFrame:
        """See :func:`by_similar_owners`."""
        votes = self._with_baskets(self._similar).select("owner", "items")
        schema = "owner bigint, best array<struct<item: bigint, n_votes: int>>"
        top_items = self._chosen(most_voted, [votes], self.neighbours, schema)
        return top_items.selectExpr("owner", "posexplode(best)").selectExpr(
            "owner", "col.*", "pos + 1 AS place"
        )

    def by_similar_items(self) -> DataFrame:
        """See :func:`by_similar_items`."""
        return self._closest

    def by_both(self, vote_weight: float = 0.5) -> DataFrame:
        """See :func:`by_both`. Candidates are pruned, but the result is the same as scoring all items.

        An item without votes qualifies only if it is among the k nearest. An item with one vote must be in that
        neighbour's top k among the items the owner lacks, and close enough to match the score of the k-th nearest.
        """

        def build_distance_sql(template: str) -> str:
            squares = (
                f"pow({template.format(dim)} - profile[{dim}], 2)"
                for dim in range(len(self._axes))
            )
            return f"sqrt({' + '.join(squares)})"

        def build_score_sql(n_votes: str, distance: str) -> str:
            proximity = f"ifnull(1 / (1 + rint({distance} * 1e9) / 1e9), 0)"
            return blend(
                {
                    f"{n_votes} / {self.neighbours}": vote_weight,
                    proximity: 1 - vote_weight,
                }
            )

        # Join the profile to the neighbour's basket to avoid shuffling item features with every vote.
        profiles = self._baskets.filter("list_no = 0").selectExpr(
            "owner", "size AS own_size", "profile"
        )
        pairs = self._similar.repartition(self._tasks, "owner").join(profiles, "owner")
        joined = self._with_baskets(
            pairs.join(self._reach(vote_weight), "owner", "left")
        )
        item_distance = build_distance_sql("x{}[at]")
        within_radius = f"reach IS NULL OR (abs(x0[at] - profile[0]) <= reach AND {item_distance} <= reach)"
        entry = f"named_struct('loss', -({build_score_sql('1', item_distance)}), 'item', items[at])"
        entries = f"transform(filter(sequence(0, size(items) - 1), at -> {within_radius}), at -> {entry})"
        n_shared = "int(rint(similarity * (size + own_size) / (1 + similarity)))"
        ranked = joined.withColumn(
            "lone",
            evaluate_once(
                expr(f"slice(sort_array({entries}), 1, {self.k} + {n_shared})")
            ),
        )
        votes = ranked.selectExpr(
            "owner", "items", "lone.item AS lone_items", "lone.loss AS lone_losses"
        )
        candidate_dfs = [votes, self._closest.select("owner", "item")]
        schema = "owner bigint, item bigint, n_votes int"
        candidates = materialize(
            self._chosen(contenders, candidate_dfs, self.neighbours, schema)
        )

        enriched = (
            self._with_points(candidates)
            .repartition(self._tasks, "owner")
            .join(profiles, "owner")
        )
        with_distance = enriched.selectExpr(
            "owner", "item", "n_votes", f"{build_distance_sql('point[{}]')} AS distance"
        )
        scored = with_distance.withColumn(
            "score", expr(build_score_sql("n_votes", "distance"))
        )
        return top_k(scored, [desc("score"), "item"], self.k, ["owner"])

    def _reach(self, vote_weight: float) -> DataFrame:
        """Return each owner's radius (``reach``) beyond which an item with one vote ranks below the k nearest.

        Owners without such a bound are omitted.
        """
        vote_boost = (
            f"{vote_weight / (1 - vote_weight)}D / {self.neighbours}"
            if 0 <= vote_weight < 1
            else "1"
        )
        # The tolerance accounts for the rounding of distances.
        min_proximity = f"1 / (1 + distance) - {vote_boost} - 1e-8 AS nearness"
        thresholds = self._closest.filter(col("place") == self.k).selectExpr(
            "owner", min_proximity
        )
        return thresholds.filter("nearness > 0").selectExpr(
            "owner", "1 / nearness - 1 AS reach"
        )

    def _with_baskets(self, pairs: DataFrame) -> DataFrame:
        """Join each pair to every item list of its ``other`` owner."""
        baskets = self._baskets.selectExpr(
            "owner AS other", "size", "items", *self._axes
        )
        pairs, baskets = (
            side.repartition(self._tasks, "other") for side in (pairs, baskets)
        )
        return pairs.join(baskets.hint("merge"), "other")

    def _with_points(self, rows: DataFrame) -> DataFrame:
        return lookup(
            rows, self.items.selectExpr("id AS item", "point"), ["item"], "left"
        )

    @cached_property
    def _similar(self) -> DataFrame:
        return similar_owners(self.owns, self.neighbours)

    @cached_property
    def _closest(self) -> DataFrame:
        owners = self._baskets.filter("list_no = 0 AND n_owned > 0")
        profiles = owners.selectExpr("owner AS id", "profile AS point", "n_owned")
        # Fetching n_owned + k leaves k after excluding owned items, and keeps the work proportional to ``owns``.
        candidates = neighbour_candidates(profiles, self.items, f"n_owned + {self.k}")
        candidates = candidates.selectExpr(
            "id AS owner", "neighbour_id AS item", "sqrt(squared_distance) AS distance"
        )
        schema = "owner bigint, item bigint, distance double, place int"
        return materialize(
            self._chosen(closest_unowned, [candidates], 1 + self.k, schema)
        )

    def _in_lists(self) -> DataFrame:
        """Group each owner's ``items`` and their coordinates into one or more lists."""
        holdings = self.owns
        schema = "owner bigint, list_no bigint, size bigint, items array<bigint>"
        if self._axes:
            holdings = self._with_points(holdings)
            schema += "".join(f", {axis} array<double>" for axis in self._axes)
            schema += ", n_owned bigint, profile array<double>"
        coordinates = [
            f"ifnull(point[{dim}], double('nan')) AS {axis}"
            for dim, axis in enumerate(self._axes)
        ]
        holdings = holdings.selectExpr(
            "bigint(owner) AS owner", "bigint(item) AS item", *coordinates
        )
        return self._by_owner(
            partial(as_baskets, list_items=LIST_ITEMS),
            [holdings],
            len(holdings.columns),
            schema,
        )

    def _chosen(
        self,
        select_fn: Callable,
        candidate_dfs: list[DataFrame],
        fanout: int,
        schema: str,
    ) -> DataFrame:
        """Apply ``select_fn`` to the baskets and ``candidate_dfs``, which have about ``fanout`` items per owned item."""
        tables = [self._baskets.select("owner", "items"), *candidate_dfs]
        return self._by_owner(partial(select_fn, k=self.k), tables, 1 + fanout, schema)

    def _by_owner(
        self, block_fn: Callable, tables: list[DataFrame], fanout: int, schema: str
    ) -> DataFrame:
        blocks_per_task = max(
            math.ceil(self._n_owned * fanout / BLOCK_ITEMS / self._tasks), 1
        )
        return apply_in_blocks(
            block_fn,
            tables,
            "owner",
            blocks_per_task * self._tasks,
            self._tasks,
            schema,
        )
