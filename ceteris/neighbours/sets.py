"""Exact top-k set similarity join: for each owner, find the k other owners with the most similar item sets.

Enumerating an item's owner pairs is quadratic in its frequency, so the search first counts overlaps on rare
items (:mod:`ceteris.neighbours.overlaps`). That resolves every pair unless both owners have popular items.
For those pairs, each owner's current k-th best similarity is a pruning threshold, ``floor`` (Xiao et al., 2009):

* **Prefix filter.** A candidate must share an item in the owner's prefix, which shrinks as the threshold rises.
* **Size filter.** A candidate's set can be neither much smaller nor much larger than the owner's.
* **Group splitting.** The remaining owners of a popular item are grouped by two shared items, then three and so
  on, for as long as that reduces the cost (:mod:`ceteris.neighbours.item_groups`).

No items or owners are dropped, and there is no limit on the number of popular items.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, lit

from ceteris.frames import estimate_num_partitions, get_shuffle_partitions
from ceteris.neighbours import item_groups as groups
from ceteris.neighbours.overlaps import top_k_by_jaccard, with_set_sizes
from ceteris.operators.joins import lookup
from ceteris.operators.relational import union_by_name, top_k
from ceteris.workspace import checkpoint, materialize

log = logging.getLogger(__name__)

# Groups with more members than this are pruned, and possibly split, before pairwise comparison.
CROWD = 128
# Item sets larger than this are never collected into an array; their overlaps are counted with joins.
LARGE_OWNER = 500
# Unsplittable groups first compare owners that could reach this similarity: near duplicates raise thresholds most.
NEAR_DUPLICATE_THRESHOLD = 0.8


def similar_owners(owner_items: DataFrame, k: int) -> DataFrame:
    """Return up to k rows per ``owner`` with ``other`` and their Jaccard ``similarity``. Ties go to the smaller id.

    ``owner_items`` must contain distinct bigint pairs of ``owner`` and ``item``. It is scanned several times.
    """
    return OwnerSearch(owner_items, k).best.drop("place")


class OwnerSearch:
    """A top-k search. ``best`` holds neighbours ranked by ``place``; ``visits`` counts memberships and comparisons."""

    def __init__(self, owner_items: DataFrame, k: int):
        self.k, n_rows = k, owner_items.count()
        num_partitions = estimate_num_partitions(owner_items, n_rows)
        large_owners = checkpoint(
            owner_items.groupBy("owner")
            .agg(count("*").alias("size"))
            .filter(col("size") > LARGE_OWNER)
        )
        item_counts = materialize(
            owner_items.select("item")
            .repartition(num_partitions, "item")
            .groupBy("item")
            .count()
            .filter("count > 1")
        )
        popular_items = item_counts.filter(col("count") > CROWD).select("item")
        has_popular = not popular_items.isEmpty()
        has_large = not large_owners.isEmpty()

        small_owner_items = (
            lookup(owner_items, large_owners, ["owner"], "left_anti")
            if has_large
            else owner_items
        )
        with_sizes = with_set_sizes(small_owner_items, n_rows)
        with_sizes = materialize(with_sizes) if has_popular or has_large else with_sizes
        overlap_input, counts = with_sizes, item_counts
        if has_popular:
            # Owners of popular items are compared by basket, so skip overlap counts for items that only they own.
            unresolved_owners = checkpoint(
                lookup(with_sizes, popular_items, ["item"], "left_semi")
                .select("owner")
                .distinct()
            )
            items = checkpoint(
                lookup(with_sizes, unresolved_owners, ["owner"], "left_anti")
                .select("item")
                .distinct()
            )
            overlap_input, counts = (
                lookup(rows, items, ["item"], "left_semi")
                for rows in (with_sizes, item_counts)
            )
        self.visits = counts.selectExpr(
            "ifnull(sum(double(count) * count), 0)"
        ).first()[0]
        self.best = materialize(top_k_by_jaccard(overlap_input, n_rows, self.visits, k))
        if has_popular:
            self._among_baskets(
                _baskets(
                    lookup(with_sizes, unresolved_owners, ["owner"], "left_semi"),
                    item_counts,
                )
            )
        if has_large:
            large_owner_items = checkpoint(lookup(owner_items, large_owners, ["owner"]))
            self._with_large_owners(large_owner_items, large_owner_items)
            self._with_large_owners(large_owner_items, with_sizes)
        log.info("found %d similar owners each in %.0f visits", k, self.visits)

    def _among_baskets(self, baskets: DataFrame) -> None:
        parents = baskets.selectExpr(
            "*", "'' AS path", "0 AS depth", "true AS asks", "true AS offered"
        )
        # An owner is a candidate for queries with any threshold, so its own must not exclude it from a group yet.
        parents = checkpoint(
            self._with_floors(parents).withColumns(
                {"own_floor": col("floor"), "floor": lit(0.0)}
            )
        )
        levels, unsplit_groups = [], []
        while True:
            levels.append(members := groups.subgroups(parents))
            sizes = groups.group_sizes(members).withColumn(
                "crowded", col("n_members") > CROWD
            )
            cost, has_large_groups = sizes.selectExpr(
                "sum(n_members + if(crowded, 0, visits))", "bool_or(crowded)"
            ).first()
            self.visits += cost or 0
            large_paths = sizes.filter("crowded").select("path")
            small_groups = (
                lookup(members, large_paths, ["path"], "left_anti")
                if has_large_groups
                else members
            )
            self._consider(
                groups.top_matches_beyond_path(
                    small_groups.withColumn("floor", greatest("floor", "own_floor")),
                    self.k,
                )
            )
            if not has_large_groups:
                break
            large_groups = self._filtered(
                lookup(members, large_paths, ["path"], "left_semi")
            )
            paths_to_split = groups.find_groups_to_split(large_groups)
            unsplit_groups.append(
                lookup(large_groups, paths_to_split, ["path"], "left_anti")
            )
            if paths_to_split.isEmpty():
                break
            parents = checkpoint(
                lookup(large_groups, paths_to_split, ["path"], "left_semi")
            )
        if unsplit_groups:
            self._in_tiles(
                union_by_name(unsplit_groups).filter(
                    f"{groups.MAX_OVERLAP_SQL} / size >= {NEAR_DUPLICATE_THRESHOLD}"
                )
            )
            self._in_tiles(union_by_name(unsplit_groups))
        queries, candidates = (
            union_by_name(levels).filter(role) for role in ("asks", "offered")
        )
        self._consider(
            groups.top_matches_on_path(self._with_floors(queries), candidates, self.k)
        )

    def _in_tiles(self, members: DataFrame) -> None:
        members = self._filtered(members.filter("size(rest) > 0"))
        if tiles := self._tiles(members):
            self._consider(groups.top_matches_beyond_path(tiles, self.k))

    def _with_large_owners(
        self, large_owner_items: DataFrame, other_items: DataFrame
    ) -> None:
        """Count overlaps between two tables of ``owner``, ``item`` and ``size``, for pairs passing the size filter."""
        queries = self._with_floors(large_owner_items).selectExpr(
            "owner", "size", "floor", "string(item) AS path"
        )
        size_bounds = queries.groupBy("path").agg(
            expr("floor(min(floor * size)) AS least"), F.min("size").alias("smallest")
        )
        candidates = self._with_floors(other_items).selectExpr(
            "owner", "size", "floor", "string(item) AS path"
        )
        candidates = lookup(candidates, checkpoint(size_bounds), ["path"]).filter(
            "size >= least OR size / smallest >= floor"
        )
        combined = union_by_name(
            [
                queries.withColumn("asks", lit(True)),
                candidates.withColumn("asks", lit(False)),
            ]
        )
        if not (
            tiles := self._tiles(
                checkpoint(
                    combined.selectExpr(*queries.columns, "asks", "NOT asks AS offered")
                )
            )
        ):
            return
        candidate_cols = [
            "path",
            "owner AS other",
            "size AS other_size",
            "floor AS other_floor",
        ]
        size_filter = "least(size, other_size) / greatest(size, other_size) >= least(floor, other_floor)"
        pairs = tiles.filter("asks").join(
            tiles.filter("offered").selectExpr(*candidate_cols).hint("merge"), "path"
        )
        pairs = pairs.filter(f"owner != other AND {size_filter}")
        overlaps = pairs.groupBy(
            "owner", "other", expr("size + other_size AS sizes")
        ).count()
        symmetric_pairs = "inline(array((owner AS owner, other AS other), (other AS owner, owner AS other)))"
        self._consider(
            overlaps.selectExpr(
                symmetric_pairs, "count / (sizes - count) AS similarity"
            )
        )

    def _tiles(self, members: DataFrame) -> DataFrame | None:
        """Split the groups into tiles, or return None if there are no pairs to compare."""
        sizes = groups.group_sizes(members)
        cost = sizes.agg(F.sum("visits")).first()[0] or 0
        self.visits += cost
        return groups.split_into_tiles(members, sizes) if cost else None

    def _filtered(self, members: DataFrame) -> DataFrame:
        return groups.prune_members(checkpoint(self._with_floors(members)), self.k)

    def _with_floors(self, rows: DataFrame) -> DataFrame:
        thresholds = self.best.filter(col("place") == self.k).selectExpr(
            "owner", "similarity AS floor"
        )
        return lookup(rows.drop("floor"), thresholds, ["owner"], "left").fillna(
            {"floor": 0.0}
        )

    def _consider(self, pairs: DataFrame) -> None:
        """Merge ``pairs`` into the top k. Similarity is never overestimated, so duplicate pairs keep the maximum."""
        grouped = self.best.drop("place").unionByName(pairs).groupBy("owner", "other")
        deduplicated = grouped.agg(F.max("similarity").alias("similarity"))
        self.best = checkpoint(
            top_k(deduplicated, [desc("similarity"), "other"], self.k, ["owner"])
        )


def _baskets(owner_items: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Return each owner's set ``size`` and, as ``rest``, the items shared with other owners, rarest first."""
    shared_items_sql = "sort_array(collect_list(if(count IS NULL, NULL, struct(count, item)))).item AS rest"
    with_counts = lookup(owner_items, item_counts, ["item"], "left").repartition(
        get_shuffle_partitions(owner_items), "owner"
    )
    return checkpoint(
        with_counts.groupBy("owner").agg(
            count("*").alias("size"), expr(shared_items_sql)
        )
    )
