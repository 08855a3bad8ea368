"""Candidate grouping and prefix filtering for the set similarity search between owners.

Items are ordered by ascending frequency. A group contains the owners of a ``path`` of ``depth`` items in that order,
and a member's ``rest`` is their suffix: the items after the path. Two owners' common items define one chain of nested
groups. In each of those, their overlap is the depth plus the overlap of their suffixes; any other group underestimates
it, which does not affect the result.

A member is a query (``asks``) with the similarity threshold ``floor``, a candidate (``offered``), or both.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ceteris.frames import find_group_starts, get_shuffle_partitions, rebatch_by_key
from ceteris.operators.joins import lookup
from ceteris.operators.relational import top_k
from ceteris.workspace import checkpoint

PAIRS_SCHEMA = "owner bigint, other bigint, similarity double"
# Approximate cost of adding an owner to one more group, measured in pairwise comparisons.
MEMBERSHIP_COST = 100
# Target number of queries, and of candidates, per tile.
TILE_OWNERS = 256

# Upper bound on a member's overlap with an owner whose common items begin with the group's path.
MAX_OVERLAP_SQL = "(depth + size(rest))"


def subgroups(members: DataFrame) -> DataFrame:
    """Expand members into groups one item deeper, using only the prefix of ``rest`` that can meet their threshold."""
    exploded = members.selectExpr("*", "posexplode(rest) AS (at, added)").filter(
        f"({MAX_OVERLAP_SQL} - at) / size >= floor"
    )
    child_exprs = {
        "path": "concat(path, ' ', added)",
        "depth": "depth + 1",
        "rest": "slice(rest, at + 2, size(rest))",
    }
    return exploded.selectExpr(
        *[f"{child_exprs.get(name, name)} AS {name}" for name in members.columns]
    )


def prune_members(members: DataFrame, k: int) -> DataFrame:
    """Keep queries that can meet their threshold and, as separate rows, candidates that can meet the group's lowest.

    The group's smallest set size gives a lower bound on the union. Candidates with the same suffix differ only in
    size, so only the k + 1 smallest are needed. ``members`` is read several times.
    """
    min_threshold = expr(
        f"min(if(asks AND {MAX_OVERLAP_SQL} / size >= floor, floor, NULL)) AS lowest"
    )
    bounds = (
        members.groupBy("path")
        .agg(min_threshold, F.min("size").alias("smallest"))
        .filter("lowest IS NOT NULL")
    )
    joined = lookup(members, checkpoint(bounds), ["path"])
    max_jaccard = (
        f"{MAX_OVERLAP_SQL} / (size + greatest(smallest - {MAX_OVERLAP_SQL}, 0))"
    )
    queries = joined.filter(f"asks AND {max_jaccard} >= floor").withColumn(
        "offered", lit(False)
    )
    candidates = top_k(
        joined.filter(f"offered AND {max_jaccard} >= lowest"),
        ["size", "owner"],
        k + 1,
        ["path", "rest"],
    )
    candidates = candidates.withColumns({"asks": lit(False), "floor": col("lowest")})
    return checkpoint(
        queries.select(members.columns).union(candidates.select(members.columns))
    )


def find_groups_to_split(members: DataFrame) -> DataFrame:
    """Return the ``path`` of each group whose subgroups would cost less than half of its own comparisons in total."""
    group_costs = members.groupBy("path").agg(
        expr("double(count_if(asks)) * count_if(offered) / 2 AS allowed"),
        expr(
            f"{MEMBERSHIP_COST} * sum(least(size(rest), floor({MAX_OVERLAP_SQL} - floor * size) + 1)) AS least"
        ),
    )
    eligible = checkpoint(
        group_costs.filter("least < allowed").select("path", "allowed")
    )
    children = subgroups(
        lookup(members, eligible, ["path"], "left_semi").withColumn(
            "parent", col("path")
        )
    )
    cost = expr(
        f"double(count_if(asks)) * count_if(offered) + {MEMBERSHIP_COST} * count(*) AS cost"
    )
    split_costs = (
        children.groupBy("parent", "path")
        .agg(cost)
        .groupBy("parent")
        .sum("cost")
        .toDF("path", "cost")
    )
    return checkpoint(
        eligible.join(split_costs, "path", "left")
        .filter("ifnull(cost, 0) < allowed")
        .select("path")
    )


def group_sizes(members: DataFrame) -> DataFrame:
    """Count ``n_members``, ``n_asks``, ``n_offers`` and pairwise comparisons (``visits``) per ``path``."""
    count_exprs = [
        "count(*) AS n_members",
        "count_if(asks) AS n_asks",
        "count_if(offered) AS n_offers",
    ]
    sizes = members.groupBy("path").agg(*map(expr, count_exprs))
    return checkpoint(sizes.selectExpr("*", "double(n_asks) * n_offers AS visits"))


def split_into_tiles(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Split groups into tiles so that each query-candidate pair falls in exactly one.

    The tile id is appended to ``path``. Queries and candidates must be separate rows.
    """
    grid_exprs = [
        f"ceil(n_asks / {TILE_OWNERS}) AS height",
        f"ceil(n_offers / {TILE_OWNERS}) AS width",
    ]
    with_grid = lookup(
        members, sizes.filter("visits > 0").selectExpr("path", *grid_exprs), ["path"]
    )
    replicated = with_grid.selectExpr(
        "*", "explode(sequence(0, if(asks, width, height) - 1)) AS across"
    )
    tile_id = "if(asks, pmod(xxhash64(owner), height) * width + across, across * width + pmod(xxhash64(owner), width))"
    return replicated.withColumn("path", expr(f"concat(path, '/', {tile_id})")).select(
        members.columns
    )


def top_matches_beyond_path(members: DataFrame, k: int) -> DataFrame:
    """Find each query's top k candidates among those sharing more than the path. Group sizes must be bounded."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "path"):
            if matches := list(_top_k_in_groups(batch, k)):
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*matches))),
                    ["owner", "other", "similarity"],
                )

    partitioned = members.filter("size(rest) > 0").repartition(
        get_shuffle_partitions(members), "path"
    )
    return partitioned.sortWithinPartitions(F.hash("path"), "path", "owner").mapInArrow(
        match_partition, PAIRS_SCHEMA
    )


def top_matches_on_path(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Match each query to its group's k + 1 smallest candidates, which outrank any other sharing only the path."""
    smallest = top_k(
        candidates.select("path", "owner", "size"), ["size", "owner"], k + 1, ["path"]
    )
    smallest = checkpoint(
        smallest.selectExpr("path", "owner AS other", "size AS other_size")
    )
    pairs = lookup(queries.filter("depth / size >= floor"), smallest, ["path"])
    scored = pairs.selectExpr("*", "depth / (size + other_size - depth) AS similarity")
    return scored.filter("owner != other AND similarity >= floor").select(
        "owner", "other", "similarity"
    )


def _top_k_in_groups(
    batch: pa.RecordBatch, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query's top k matches per group, by multiplying the member-item matrix by its transpose.

    Members must be sorted by id within each group, as that order breaks ties.
    """
    names = ["owner", "size", "depth", "floor", "asks", "offered"]
    owner, size, depth, threshold, is_query, is_candidate = (
        batch[name].to_numpy(zero_copy_only=False) for name in names
    )
    for batch_rows, item_indices in _iter_shared_items(batch):
        members, matrix_rows = np.unique(batch_rows, return_inverse=True)
        incidence = np.zeros((len(members), item_indices[-1] + 1), np.float32)
        incidence[matrix_rows, item_indices] = 1
        queries = members[is_query[members], None]
        candidates = members[is_candidate[members]]
        suffix_overlap = (
            incidence[is_query[members]] @ incidence[is_candidate[members]].T
        )
        overlap = depth[queries] + suffix_overlap.astype(int)
        similarity = overlap / (size[queries] + size[candidates] - overlap)
        similarity *= (
            (suffix_overlap > 0)
            & (owner[queries] != owner[candidates])
            & (similarity >= threshold[queries])
        )
        top_idx = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
        query, rank = np.nonzero(similarity[np.arange(len(queries))[:, None], top_idx])
        yield owner[queries[query, 0]], owner[
            candidates[top_idx[query, rank]]
        ], similarity[query, top_idx[query, rank]]


def _iter_shared_items(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per group, the row indices and zero-based item indices of suffix items that have multiple owners."""
    rows = pc.list_parent_indices(batch["rest"]).to_numpy()
    group_ids = np.searchsorted(
        find_group_starts(batch["path"]), np.arange(len(batch)), "right"
    )
    keys = (
        group_ids[rows] << 32
        | batch["rest"].flatten().dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(keys)
    keys, rows = keys[order], rows[order]
    is_first = np.diff(keys, prepend=-1) != 0
    starts = np.flatnonzero(is_first)
    owners = batch["owner"].to_numpy()[rows]
    is_shared = (
        np.minimum.reduceat(owners, starts) != np.maximum.reduceat(owners, starts)
    )[np.cumsum(is_first) - 1]
    rows, item_indices = rows[is_shared], np.cumsum(is_first[is_shared])
    bounds = [*np.flatnonzero(np.diff(group_ids[rows], prepend=-1)), len(rows)]
    return (
        (rows[start:stop], item_indices[start:stop] - item_indices[start])
        for start, stop in zip(bounds, bounds[1:])
    )
