"""Euclidean nearest-neighbour search with spatial partitioning and bounding-box pruning.

The corpus is partitioned into regions of bounded size (:mod:`ceteris.neighbours.layout`). Region boundaries are derived
from a sample of 48 rows per region, and bounding boxes from all rows. Each query searches its home region first, then
only the regions whose bounding box is within the k-th distance found there, so pruning never drops a neighbour.
Oversized regions are split, and queries to hot regions are salted.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size

from ceteris.frames import create_local_df
from ceteris.llm.sharded_search import SHARD_ROWS, Hits, ShardSearch, Vectors
from ceteris.neighbours.layout import Layout
from ceteris.neighbours.shard import DistanceRanking, to_point_matrix
from ceteris.operators.relational import top_k
from ceteris.workspace import checkpoint

_HITS_SCHEMA = "query_id long, vec_id long, score double"


def search_regions(
    corpus: DataFrame,
    queries: DataFrame,
    search_fn: ShardSearch,
    k: int,
    *,
    seed: int = 0,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each query's ``k`` nearest hits as ``query_id``, ``rank``, ``vec_id`` and ``score`` (the distance).

    Both inputs must have an ``id`` and a finite ``vector``. ``search_fn`` receives at most ``shard_rows`` rows of a
    region per call. Ties are broken by the smaller id, so only the first k + 1 of any identical vectors are searched.
    Duplicate ids are reduced to their smallest vector, and short vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_dims = corpus.unionByName(queries).agg(F.max(size("vector"))).first()[0] or 1
    hashed_points = _points(corpus, n_dims).selectExpr(
        "*", "xxhash64(1, point) AS high", "xxhash64(2, point) AS low"
    )
    corpus = checkpoint(
        top_k(hashed_points, ["id"], k + 1, ["high", "low"]).select("id", "point")
    )
    if not (n_rows := corpus.count()):
        return create_local_df(
            corpus.sparkSession,
            [],
            "query_id long, rank int, vec_id long, score double",
        )
    layout = Layout.of(corpus, n_rows, n_dims, k, 1.0, seed)
    regions = layout.place(corpus)
    assigned_queries = checkpoint(layout.place(_points(queries, n_dims)))

    def search_region(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        top_hits = Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        if len(query_table):
            query_table = query_table.sort_by("id")
            corpus_table = corpus_table.sort_by("id")
            query_vectors = _to_vectors(query_table)
            kth_distances = query_table["kth"].to_numpy()
            for start in range(0, len(corpus_table), shard_rows):
                shard_hits = search_fn(
                    _to_vectors(corpus_table.slice(start, shard_rows)),
                    query_vectors,
                    kth_distances,
                )
                top_hits, local_kth_distances = merge_nearest_hits(
                    [top_hits, shard_hits], query_vectors.ids, k
                )
                kth_distances = np.fmin(kth_distances, local_kth_distances)
            within_bound = ~(
                top_hits.score
                > kth_distances[np.searchsorted(query_vectors.ids, top_hits.query_id)]
            )
            top_hits = Hits(*(values[within_bound] for values in top_hits))
        return pa.table(top_hits._asdict())

    home_hits = checkpoint(
        layout.meet(
            assigned_queries.withColumn("kth", lit(None).cast("double")),
            regions,
            search_region,
            _HITS_SCHEMA,
        )
    )
    bounds = home_hits.groupBy(col("query_id").alias("id")).agg(
        expr(f"if(count(*) = {k}, max(score), NULL) AS kth")
    )
    bounded_queries = assigned_queries.join(
        bounds.hint("merge"), "id", "left"
    ).selectExpr(
        "id",
        "point",
        "kth",
        "shard AS home",
        "ifnull(kth * kth * (1 + 1e-12), double('inf')) AS bound",
        "kth IS NULL AS loose",
        f"{k + 1}L AS wanted",
    )
    routed_queries = (
        layout.route(checkpoint(bounded_queries), DistanceRanking())
        .filter("shard != home")
        .select("id", "point", "kth", "shard")
    )
    candidates = home_hits.union(
        layout.meet(routed_queries, regions, search_region, _HITS_SCHEMA)
    )
    return top_k(candidates, ["score", "vec_id"], k, ["query_id"], "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def merge_nearest_hits(
    hits: Sequence[Hits], query_ids: np.ndarray, k: int
) -> tuple[Hits, np.ndarray]:
    """Return the ``k`` nearest ``hits`` per query, and the k-th distance (or NaN) for the ascending ``query_ids``."""
    hit_query_ids, vec_ids, distances = map(np.concatenate, zip(*hits))
    order = np.lexsort((vec_ids, distances, hit_query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(
        hit_query_ids[order], hit_query_ids[order]
    )
    top_idx = order[ranks < k]
    kth_idx = order[ranks == k - 1]
    kth_distances = np.full(len(query_ids), np.nan)
    kth_distances[np.searchsorted(query_ids, hit_query_ids[kth_idx])] = distances[
        kth_idx
    ]
    return (
        Hits(hit_query_ids[top_idx], vec_ids[top_idx], distances[top_idx]),
        kth_distances,
    )


def _points(vectors: DataFrame, n_dims: int) -> DataFrame:
    padded_expr = f"concat(cast(vector AS array<double>), array_repeat(0D, {n_dims} - size(vector))) AS point"
    return (
        vectors.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .selectExpr("id", padded_expr)
    )


def _to_vectors(table: pa.Table) -> Vectors:
    return Vectors(table["id"].to_numpy(), to_point_matrix(table))
