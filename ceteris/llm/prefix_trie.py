"""Build a prefix trie of conversation turns and compute the tokens saved by sharing each prefix.

The trie is built from digests, so the texts are not shuffled. Aggregating bottom-up (truncation peeling) one depth at
a time in Spark would need one shuffle per turn of the longest conversation. Instead, the paths are range-partitioned
and sorted once, and each partition is aggregated across all depths (:mod:`ceteris.llm.peeling`). Common prefixes cause
no skew, since even identical conversations can span partitions. Each partition leaves only two boundary paths with
partially aggregated nodes, which a second pass merges.
"""

import hashlib
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    expr,
    greatest,
    ifnull,
    left,
    lit,
    octet_length,
    row_number,
    sha2,
    shiftright,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ceteris.expressions import Expression, as_column
from ceteris.llm.columns import salted_join, column
from ceteris.llm.peeling import NODE_BYTES, PEELED_SCHEMA, STEP_DTYPE, peel
from ceteris.llm.tokenization import split_batches_by_size
from ceteris.workspace import checkpoint

ROOT = bytes(NODE_BYTES)
# Ids that differ only in this many low bits are collected into one list, which bounds the list size.
_LISTED_BITS = 16


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per distinct prefix of turns, and ``endings`` maps each ``conv_id`` to its final ``node``.

    ``node`` and ``parent`` are digests. A node's members are the conversations that start with its prefix: ``n_convs``
    is their count, ``conv_id`` their minimum id, and ``parent_conv_id`` the parent's minimum id. ``n_tokens`` is the
    size of the last of its ``depth`` turns. ``n_leaves`` counts the leaves in its subtree, including the node itself,
    and ``saved_tokens`` sums (n_convs - 1) * n_tokens over that subtree.

    ``turns`` has the ``parent`` of each non-root ``node`` and the ``role`` and ``text`` of its last turn. Together with
    ``endings``, it stores every conversation with shared turns deduplicated. Texts are shuffled only when it is read.
    """

    nodes: DataFrame
    endings: DataFrame
    turns: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    size: Expression | None = None,
) -> PrefixTrie:
    """Build the trie from one row per turn. Ids are integers; those found only in ``conversations`` end at the root.

    A turn is identified by its role, text and ``size``, which defaults to the text's UTF-8 byte length. A null role or
    text is treated as empty, and a null or negative size as 0. Turns are ordered by ``turn_col``, nulls first, with
    ties broken by role and digest. A duplicate row counts as another turn. Rows with a null id and extra columns are
    ignored. Texts are never truncated. If there are no conversations, the trie has no root.
    """
    role, text = (
        ifnull(column(name).cast("string"), lit("")) for name in (role_col, text_col)
    )
    n_tokens = (
        octet_length(text)
        if size is None
        else greatest(as_column(size).cast("int"), lit(0))
    )
    content = concat_ws(
        ":", n_tokens.cast("string"), octet_length(role).cast("string"), role, text
    )
    digest = unhex(left(sha2(content, 256), lit(2 * NODE_BYTES)))
    turn = F.struct(
        column(turn_col).alias("no"),
        role.alias("role"),
        digest.alias("digest"),
        n_tokens.alias("size"),
    )
    conv_id = column(id_col).cast("long").alias("conv_id")
    digests_df = turns.select(conv_id, turn.alias("turn"))
    if conversations is not None:
        digests_df = digests_df.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )

    grouped_df = (
        digests_df.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(expr("sort_array(collect_list(turn)) AS turns"))
    )
    paths_df = checkpoint(
        grouped_df.select(
            "conv_id", _build_path(col("turns.digest"), col("turns.size")).alias("path")
        )
    )
    initial_stats_expr = f"array(array(length(path) div {STEP_DTYPE.itemsize} - 1, conv_id, 1, 0, 0, 0, 0)) AS tallies"
    ranges_df = paths_df.repartitionByRange("path", "conv_id").selectExpr(
        "path", initial_stats_expr
    )
    first_pass_df = _peel_ranges(ranges_df, is_whole=False)
    boundary_nodes_df = _peel_ranges(
        first_pass_df.where("path IS NOT NULL")
        .select("path", "tallies")
        .repartition(1),
        is_whole=True,
    )

    combined_df = (
        first_pass_df.union(boundary_nodes_df)
        .where("node IS NOT NULL")
        .drop("path", "tallies")
    )
    deferred_parents_df = combined_df.where("waited > 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    needs_backfill = expr("parent_conv_id IS NULL AND depth > 0")
    backfilled_df = salted_join(
        combined_df.where(needs_backfill).drop("parent_conv_id"),
        checkpoint(deferred_parents_df),
        "parent",
    )
    nodes_df = (
        combined_df.where(~needs_backfill).unionByName(backfilled_df).drop("waited")
    )
    endings_df = paths_df.select(
        "conv_id", substring("path", -STEP_DTYPE.itemsize, NODE_BYTES).alias("node")
    )
    texts_df = turns.select(conv_id, turn.alias("turn"), text.alias("text")).where(
        "conv_id IS NOT NULL"
    )
    return PrefixTrie(nodes_df, endings_df, _join_last_turns(nodes_df, texts_df))


def compute_ending_digests(endings_df: DataFrame) -> DataFrame:
    """Compute ``ends_sha256``, the hash of the sorted, comma-separated ids of conversations ending at each ``node``.

    Each hash must be updated in order by a single task, which receives the ids preformatted in bounded chunks and
    processes one chunk at a time.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_node, hasher = None, None
        for batch in batches:
            digests = {}
            for node, chunk in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node == current_node:
                    hasher.update(b"," + chunk)
                    continue
                if hasher:
                    digests[current_node] = hasher.hexdigest()
                current_node, hasher = node, hashlib.sha256(chunk)
            if digests:
                yield pa.record_batch(
                    {"node": list(digests), "ends_sha256": list(digests.values())}
                )
        if hasher:
            yield pa.record_batch(
                {"node": [current_node], "ends_sha256": [hasher.hexdigest()]}
            )

    ids = expr(
        "binary(array_join(cast(sort_array(collect_list(conv_id)) AS array<string>), ',')) AS ids"
    )
    chunks_df = endings_df.groupBy(
        "node", shiftright("conv_id", _LISTED_BITS).alias("piece")
    ).agg(ids)
    sorted_df = chunks_df.repartition("node").sortWithinPartitions("node", "piece")
    return sorted_df.mapInArrow(hash_partition, "node binary, ends_sha256 string")


def _join_last_turns(nodes_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join each node to its last turn via its minimum ``conv_id``, so widely shared turns do not become hot keys."""
    depth = row_number().over(Window.partitionBy("conv_id").orderBy("turn"))
    numbered_df = texts_df.select("conv_id", depth.alias("depth"), "turn.digest")
    node_digests_df = nodes_df.select("node", "parent", "conv_id", "depth").join(
        numbered_df.hint("merge"), ["conv_id", "depth"]
    )
    deduplicated_df = texts_df.select(
        "conv_id", "turn.digest", "turn.role", "text"
    ).dropDuplicates(["conv_id", "digest"])
    return node_digests_df.join(
        deduplicated_df.hint("merge"), ["conv_id", "digest"]
    ).select("node", "parent", "role", "text")


def _build_path(digests: Column, sizes: Column) -> Column:
    """Encode a path as (node, size) steps from the root. Each node hashes its parent's and its last turn's digests."""

    def encode_path(turn_digests: list[bytes], turn_sizes: list[int]) -> bytes:
        node, steps = ROOT, [ROOT, struct.pack("<I", 0)]
        for turn_digest, size in zip(turn_digests, turn_sizes):
            node = hashlib.blake2b(node + turn_digest, digest_size=NODE_BYTES).digest()
            steps += node, struct.pack("<I", size)
        return b"".join(steps)

    @arrow_udf("binary")
    def encode_paths_udf(turn_digests: pa.Array, turn_sizes: pa.Array) -> pa.Array:
        return pa.array(
            map(encode_path, turn_digests.to_pylist(), turn_sizes.to_pylist()),
            pa.binary(),
        )

    return encode_paths_udf(digests, sizes)


def _peel_ranges(ranges_df: DataFrame, is_whole: bool) -> DataFrame:
    def peel_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return peel(split_batches_by_size(batches, "path"), is_whole)

    return checkpoint(
        ranges_df.sortWithinPartitions("path").mapInArrow(
            peel_partition, from_arrow_schema(PEELED_SCHEMA)
        )
    )
