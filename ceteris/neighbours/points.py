"""Distributed k-nearest-neighbour search for large query and corpus tables.

The corpus is partitioned into cells. A query first searches its own cell, which bounds the distance to its
k-th neighbour, and is then routed only to the cells within that bound. To keep task sizes bounded under
skew, duplicate points are limited to the k that can be selected, oversized cells are split into shards, and
the queries of hot shards are salted.

Both tables have a unique bigint ``id`` and a ``point``, an array of finite doubles.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ceteris.frames import create_local_df
from ceteris.neighbours.layout import Layout
from ceteris.neighbours.shard import DistanceRanking, search_shard, bound_queries
from ceteris.operators.relational import top_k
from ceteris.workspace import checkpoint

_BOUNDED_QUERY_SCHEMA = (
    "id bigint, point array<double>, wanted bigint, bound double, loose boolean"
)
_NEIGHBOUR_SCHEMA = (
    "id bigint, neighbour_id bigint, closeness double, squared_distance double"
)


def as_points(df: DataFrame, key: str, coordinates: Iterable[str]) -> DataFrame:
    """Select ``id`` and ``point`` columns from the SQL expressions in ``key`` and ``coordinates``."""
    coordinates_sql = (
        ", ".join(f"double({coordinate})" for coordinate in coordinates) or "0D"
    )
    return df.selectExpr(f"bigint({key}) AS id", f"array({coordinates_sql}) AS point")


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    ranking: DistanceRanking = DistanceRanking(),
    recall: float = 1.0,
    seed: int = 100,
) -> DataFrame:
    """Return ``neighbour_id``, ``closeness`` and ``squared_distance`` per query ``id`` and ``place`` from 1 to k.

    The search is exact unless ``recall`` is below 1. In that case it prunes the cells least likely to contain
    neighbours, calibrated to reach that recall on a sample of probe points.
    """
    candidates = neighbour_candidates(queries, corpus, k, ranking, recall, seed)
    return top_k(candidates, ["closeness", "neighbour_id"], k, ["id"])


def neighbour_graph(
    points: DataFrame, k: int, recall: float = 1.0, seed: int = 100
) -> DataFrame:
    """Build the k-NN graph of one table, excluding self-matches. See :func:`nearest_neighbours`."""
    candidates = neighbour_candidates(
        points, points, k + 1, DistanceRanking(), recall, seed
    )
    return top_k(
        candidates.filter("id != neighbour_id"),
        ["closeness", "neighbour_id"],
        k,
        ["id"],
    )


def neighbour_candidates(
    queries: DataFrame,
    corpus: DataFrame,
    n_neighbours: int | str,
    ranking: DistanceRanking = DistanceRanking(),
    recall: float = 1.0,
    seed: int = 100,
) -> DataFrame:
    """Return unranked candidates that include each query's ``n_neighbours`` nearest points.

    ``n_neighbours`` is an integer or a SQL expression over the query's columns.
    """
    queries = queries.selectExpr("id", "point", f"bigint({n_neighbours}) AS wanted")
    max_k = (
        n_neighbours
        if isinstance(n_neighbours, int)
        else queries.agg(F.max("wanted")).first()[0] or 1
    )
    corpus = checkpoint(_limit_duplicate_points(corpus, max_k))
    n_points, n_dims = corpus.selectExpr("count(*)", "max(size(point))").first()
    if not n_points:
        return create_local_df(corpus.sparkSession, [], _NEIGHBOUR_SCHEMA)
    layout = Layout.of(corpus, n_points, n_dims, max_k, recall, seed)
    shards = layout.place(corpus)
    bounded = checkpoint(
        layout.meet(layout.place(queries), shards, bound_queries, _BOUNDED_QUERY_SCHEMA)
    )
    routed = layout.route(bounded, ranking)
    return layout.meet(
        routed,
        shards,
        lambda query_rows, shard: search_shard(query_rows, shard, ranking),
        _NEIGHBOUR_SCHEMA,
    )


def _limit_duplicate_points(corpus: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct point. A 128-bit hash sorts far faster than the array."""
    hashed = corpus.selectExpr(
        "id", "point", "xxhash64(1, point) AS high", "xxhash64(2, point) AS low"
    )
    return top_k(hashed, ["id"], max_copies, ["high", "low"]).select("id", "point")
