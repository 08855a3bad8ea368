"""Exact near-duplicate detection by cosine similarity, using int8 quantization (:mod:`ceteris.llm.int8_tiles`).

Identical vectors are deduplicated first. Each group is then split into blocks, and each pair of its blocks forms a tile
whose size is bounded regardless of the group's size. Only the quantized vectors, a quarter of the size of floats, are
replicated to all of their tiles. A full vector is shuffled only to tiles where the error bounds cannot rule out a link.

Tiles emit a link count and a local component per vector instead of pairs. The number of dot products is quadratic in
a group's distinct vectors, so use a fine-grained grouping key, such as a cluster id.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    exists,
    expr,
    forall,
    ifnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from ceteris.frames import get_shuffle_partitions
from ceteris.llm.columns import salted_join, column
from ceteris.llm.components import connected_components
from ceteris.llm.int8_tiles import Coded, links, compute_candidate_mask
from ceteris.workspace import checkpoint

BLOCK_ROWS = 8192
MIN_BLOCK_ROWS = 128


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.98,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors in the same group whose double-precision cosine similarity is at least ``threshold``.

    Return one row per input row. ``n_links`` counts the other rows linked to it directly, ``component_id`` is the
    smallest id in its connected component, and ``kept`` is true if that is the row's own id. Without ``group_col``
    all rows form one group.

    A vector that is null, empty or zero, contains a null or non-finite element, or has a null group is never linked.
    Vectors of different lengths never link. Identical vectors always link. Duplicate rows count as separate vectors, so
    all rows with their component's smallest id are kept; a null id is the smallest only if there is no other. Other
    columns are ignored, and an empty input gives an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine")
    vector = column(vector_col)
    group = column(group_col) if group_col else lit(0)
    is_finite = forall(
        vector, lambda x: ifnull(F.abs(x.cast("double")) < float("inf"), lit(False))
    )
    digest = struct(
        xxhash64(group, vector).alias("high"),
        xxhash64(lit(1), vector, group).alias("low"),
    )
    hashed_df = df.select(
        column(id_col).alias("id"),
        vector.alias("vector"),
        struct(group.alias("name"), size(vector).alias("width")).alias("group"),
        when(
            group.isNotNull() & is_finite & exists(vector, lambda x: x != 0), digest
        ).alias("digest"),
    )
    vectors = _deduplicate_and_assign_blocks(
        hashed_df.filter("digest IS NOT NULL"), block_rows
    )
    tile_links = checkpoint(_find_links_in_tiles(vectors, threshold))
    components = checkpoint(
        _assign_components(
            vectors.select("node", "digest", "copies", "first_id"), tile_links
        )
    )
    return salted_join(
        hashed_df.select("id", "digest"), components, "digest", "left"
    ).select(
        col("id").alias(id_col),
        expr("ifnull(n_links, 0) AS n_links"),
        expr("ifnull(component_id, id) AS component_id"),
        expr("ifnull(component_id, id) <=> id AS kept"),
    )


def drop_near_duplicate_vectors(
    df: DataFrame, components: DataFrame, id_col: str = "vec_id"
) -> DataFrame:
    """Filter ``df`` to the ids marked as kept in ``components``, its result from :func:`find_near_duplicate_vectors`.

    Rows that share an id, including null, are all retained if any of them is kept, so no component is lost. Unlinked
    vectors are retained, all columns pass through unchanged regardless of name, and an empty input gives an empty result.
    """
    keep_flags = components.groupBy(column(id_col).alias("id")).agg(
        bool_or("kept").alias("stays")
    )
    keyed_df = df.select(column(id_col).alias("id"), struct("*").alias("row"))
    return salted_join(
        keyed_df,
        checkpoint(keep_flags.filter("NOT stays").select("id")),
        "id",
        "left_anti",
    ).select("row.*")


def _deduplicate_and_assign_blocks(df: DataFrame, block_rows: int) -> DataFrame:
    """Return one ``node`` per distinct vector, with its ``copies``, ``first_id``, ``block`` and ``n_blocks``."""
    agg_exprs = ["first(vector) AS vector", "count(*) AS copies", "min(id) AS first_id"]
    distinct_df = df.groupBy("digest", "group").agg(*map(expr, agg_exprs))
    distinct_df = checkpoint(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )
    # Use smaller blocks for small tables, so that a group with a third of the rows still has a tile for every task.
    target_block_rows = math.ceil(
        distinct_df.count() / 3 / math.sqrt(2 * get_shuffle_partitions(df))
    )
    block_rows = min(block_rows, max(target_block_rows, MIN_BLOCK_ROWS))
    group_sizes = distinct_df.groupBy("group").count().filter("count > 1")
    grid_exprs = [
        "group",
        "monotonically_increasing_id() AS group_no",
        f"int(ceil(count / {block_rows})) AS n_blocks",
    ]
    joined_df = salted_join(
        distinct_df, checkpoint(group_sizes.selectExpr(*grid_exprs)), "group", "left"
    )
    return joined_df.withColumn("block", expr("int(pmod(digest.low, n_blocks))"))


def _find_links_in_tiles(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``n_links`` and the local component ``root`` for each ``node`` and tile in which it has links."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        tile, n_left = _sort_by_block(tile)
        codes, scale, error = tile["coded"].combine_chunks().flatten()
        matrix = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(
            len(tile), -1
        )
        is_candidate = compute_candidate_mask(
            Coded(matrix, scale.to_numpy(), error.to_numpy()), n_left, threshold
        )
        return tile.select(["node", "other_block"]).filter(is_candidate)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        tile, n_left = _sort_by_block(tile)
        matrix = pc.list_flatten(tile["vector"]).to_numpy().reshape(len(tile), -1)
        n_links, root = links(matrix, tile["copies"].to_numpy(), n_left, threshold)
        return pa.table(
            {"node": tile["node"], "n_links": n_links, "root": tile["node"].take(root)}
        ).filter(n_links > 0)

    blocked_df = vectors.filter("n_blocks > 0").select(
        "node", "group_no", "block", "n_blocks", "vector", "copies"
    )
    quantized_df = blocked_df.withColumn("coded", _quantize_vector(col("vector"))).drop(
        "vector", "copies"
    )
    replicated_df = quantized_df.withColumn(
        "other_block", expr("explode(sequence(0, n_blocks - 1))")
    ).drop("n_blocks")
    candidates = _tiles(replicated_df).applyInArrow(
        filter_candidates, "node long, other_block int"
    )
    return _tiles(candidates.join(blocked_df, "node")).applyInArrow(
        verify_candidates, "node long, n_links long, root long"
    )


def _quantize_vector(vector: Column) -> Column:
    @arrow_udf("codes binary, scale float, error float")
    def quantize(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        codes, (scale, error) = np.empty(len(dims), object), np.empty(
            (2, len(dims)), np.float32
        )
        for dim in np.unique(dims):
            idx = np.flatnonzero(dims == dim)
            matrix, scale[idx], error[idx] = Coded.of(
                vectors.take(idx).flatten().to_numpy().reshape(-1, dim)
            )
            codes[idx] = np.fromiter(map(bytes, matrix), object)
        return pa.StructArray.from_arrays(
            [pa.array(codes, pa.binary()), scale, error], Coded._fields
        )

    return quantize(vector)


def _tiles(df: DataFrame) -> GroupedData:
    """Group rows by tile. Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing."""
    tiled_df = df.selectExpr(
        "*", "least(block, other_block) AS low", "greatest(block, other_block) AS high"
    )
    return tiled_df.repartition(
        get_shuffle_partitions(df), "group_no", "low", "high"
    ).groupBy("group_no", "low", "high")


def _sort_by_block(tile: pa.Table) -> tuple[pa.Table, int]:
    """Return the tile sorted by block, and the row count of its lower block."""
    return tile.sort_by("block"), pc.sum(pc.equal(tile["block"], tile["low"])).as_py()


def _assign_components(nodes: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` per ``digest`` for vectors that have exact duplicates or links."""
    labels = connected_components(tile_links.selectExpr("node AS a", "root AS b"))
    link_counts = (
        tile_links.groupBy("node")
        .agg(F.sum("n_links").alias("n_others"))
        .join(labels, "node")
    )
    members = nodes.join(link_counts, "node", "left").selectExpr(
        "digest",
        "first_id",
        "ifnull(label, node) AS label",
        "ifnull(n_others, 0) + copies - 1 AS n_links",
    )
    members = checkpoint(members.filter("n_links > 0"))
    component_ids = checkpoint(
        members.groupBy("label").agg(F.min("first_id").alias("component_id"))
    )
    return salted_join(members, component_ids, "label").select(
        "digest", "n_links", "component_id"
    )
