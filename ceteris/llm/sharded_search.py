"""Sharded top-k vector search that uses the best scores so far to prune later shards.

Corpus rows are hash-partitioned by id into shards of bounded size, and queries into blocks, so duplicate
vectors are evenly distributed. Each task indexes one shard and searches it for one query block. Shards are
processed in waves of increasing size; after each wave, every query's k-th score becomes the threshold that
rows in later shards must beat. Nothing is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from ceteris.frames import get_shuffle_partitions
from ceteris.llm.columns import column
from ceteris.operators.relational import top_k
from ceteris.workspace import checkpoint

SHARD_ROWS = 8192
WAVE_GROWTH = 16


class Vectors(NamedTuple):
    """In-memory vectors, sorted by ascending id."""

    ids: np.ndarray
    matrix: np.ndarray


class Hits(NamedTuple):
    """Scored (query, corpus vector) pairs."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


# Takes a shard, a block of queries and each query's k-th score from earlier shards (NaN if it has none).
ShardSearch = Callable[[Vectors, Vectors, np.ndarray], Hits]


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a vector whose components are all finite."""
    vectors = df.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    return vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def search_shards(
    corpus: DataFrame,
    queries: DataFrame,
    search_fn: ShardSearch,
    k: int,
    *,
    best_first: Column,
    score_type: str,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs come from :func:`select_valid_vectors`. ``best_first`` is the sort order on ``score``; ties are broken
    by the smaller id. Duplicate ids are reduced to their smallest vector, and short vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus, n_shards, corpus_dims = _deduplicate_and_partition(
        corpus, "shard", shard_rows
    )
    queries, n_blocks, query_dims = _deduplicate_and_partition(
        queries, "block", shard_rows
    )
    n_dims = max(corpus_dims, query_dims)
    dtype = np.int64 if score_type == "long" else np.float64

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype))
        if shard.num_rows and block.num_rows:
            shard = shard.sort_by("id")
            block = block.sort_by("id")
            hits = search_fn(
                _to_vectors(shard, n_dims, dtype),
                _to_vectors(block, n_dims, dtype),
                block["kth"].to_numpy(),
            )
        return pa.table(hits._asdict())

    top_hits = None
    bounded_queries = queries.withColumn("kth", lit(None).cast("double"))
    for first_shard, last_shard in _iter_wave_ranges(n_shards):
        shards = corpus.filter(
            col("shard").between(first_shard, last_shard)
        ).withColumn("block", _explode_range(0, n_blocks - 1))
        # The query table is small but is replicated per shard, so repartition first to parallelise the explode.
        n_tasks = min(
            n_blocks * (last_shard - first_shard + 1), get_shuffle_partitions(corpus)
        )
        blocks = bounded_queries.repartition(n_tasks, "id").withColumn(
            "shard", _explode_range(first_shard, last_shard)
        )
        cogrouped = shards.groupBy("shard", "block").cogroup(
            blocks.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            search_shard, f"query_id long, vec_id long, score {score_type}"
        )
        candidates = (
            candidates
            if top_hits is None
            else candidates.unionByName(top_hits.drop("rank"))
        )
        top_hits = checkpoint(
            top_k(candidates, [best_first, "vec_id"], k, ["query_id"], "rank")
        )
        kth_scores = top_hits.filter(col("rank") == k).selectExpr(
            "query_id AS id", "double(score) AS kth"
        )
        bounded_queries = queries.join(kth_scores.hint("merge"), "id", "left")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _deduplicate_and_partition(
    vectors: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int, int]:
    """Return one row per id with its hash partition, the number of partitions and the maximum vector length."""
    deduplicated = checkpoint(
        vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    n_rows, n_dims = deduplicated.selectExpr("count(*)", "max(size(vector))").first()
    n_partitions = max(1, math.ceil(n_rows / rows_per_partition))
    return (
        deduplicated.withColumn(
            partition_col, pmod(xxhash64("id"), lit(n_partitions)).cast("int")
        ),
        n_partitions,
        n_dims or 1,
    )


def _iter_wave_ranges(n_shards: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive (first, last) shard range of each wave."""
    start, stop = 0, 1
    while start < n_shards:
        yield start, min(stop, n_shards) - 1
        start, stop = stop, stop * WAVE_GROWTH


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _to_vectors(table: pa.Table, n_dims: int, dtype: type) -> Vectors:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), n_dims), dtype)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return Vectors(table["id"].to_numpy(), matrix)
