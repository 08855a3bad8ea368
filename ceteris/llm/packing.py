"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Only the length histogram is collected to the driver. The packing plan built from it reserves rank ranges for
each length, and each piece is assigned to a sequence by its rank among pieces of the same length.
"""

import itertools
import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ceteris.frames import create_local_df
from ceteris.llm.columns import (
    column,
    get_columns_except,
    text_or_empty,
    add_running_total_by_hash,
)
from ceteris.llm.packing_plan import Pattern, plan_sequences
from ceteris.llm.tokenization import TokenizerFile, split_batches_by_size
from ceteris.workspace import checkpoint

ID_TYPE = np.dtype("<u4")
# The number of patterns is quadratic in this limit. Larger capacities use length buckets several tokens wide.
MAX_LENGTH_CLASSES = 1024
_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_RESERVATION_SCHEMA = (
    "size int, first_rank long, n_pieces long, per_sequence int, first_sequence long"
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split it if it exceeds ``capacity``, without a shuffle.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32 values). Only a document's first piece can be shorter than ``capacity``.
    A null or empty text yields only the end id. Duplicate rows and null ids are kept; other columns are ignored.
    """
    texts_df = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in split_batches_by_size(batches, "text"):
            yield _build_piece_batch(
                batch["doc_id"], encode(batch["text"]), capacity, end_id
            )

    return texts_df.mapInArrow(
        tokenize_partition,
        StructType(
            [texts_df.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)]
        ).toNullable(),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a 0-based ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Pieces of equal length are assigned by a hash of ``key_cols``, so the result does not depend on partitioning.
    Every row, including duplicates, is placed exactly once. All columns are shuffled, so drop ``ids`` first if only
    the placement is needed. Existing ``sequence_id`` and ``offset`` columns are replaced, and empty input returns
    no rows. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    bucket_width = math.ceil(capacity / MAX_LENGTH_CLASSES)
    n_buckets = capacity // bucket_width
    size = when(
        col("length").between(1, capacity),
        least(ceil(col("length") / bucket_width), lit(n_buckets)),
    )
    sized_df = checkpoint(
        pieces.select(struct("*").alias("row"), size.cast("int").alias("size"))
    )
    histogram = np.zeros(n_buckets + 1, np.int64)
    for size_class, n_pieces in sized_df.groupBy("size").count().collect():
        if size_class is None:
            raise ValueError(
                f"{n_pieces} pieces have no length between 1 and {capacity}"
            )
        histogram[size_class] = n_pieces

    # The plan is safe to broadcast: it has a few patterns per length class, regardless of the number of pieces.
    reservations_df = create_local_df(
        pieces.sparkSession,
        _iter_reservations(plan_sequences(histogram)),
        _RESERVATION_SCHEMA,
    )
    ranked_df = add_running_total_by_hash(
        sized_df, "1", "size", xxhash64(*[col("row")[name] for name in key_cols])
    )
    assigned_df = ranked_df.join(broadcast(reservations_df), "size").withColumn(
        "seat", expr("total_before - first_rank")
    )
    assigned_df = assigned_df.filter("seat >= 0 AND seat < n_pieces")
    assigned_df = assigned_df.withColumn(
        "sequence_id", expr("first_sequence + seat div per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("size"), "total_before"
    )
    offset = F.sum("row.length").over(sequence_window) - col("row.length")
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in get_columns_except(pieces, ["sequence_id", "offset"])
    ]
    return assigned_df.select(*passthrough_cols, "sequence_id", offset.alias("offset"))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    output_cols = {
        "ids": ids,
        "doc_ids": col("pieces.doc_id"),
        "lengths": col("pieces.length"),
    }
    return sequences_df.withColumns(output_cols).drop("pieces")


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    n_ids = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(n_ids), end_id).astype(
        ID_TYPE, copy=False
    )
    n_pieces = n_ids // capacity + 1
    doc_idx = np.repeat(np.arange(len(n_ids)), n_pieces)
    piece_idx = np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
    stop = (n_ids % capacity + 1)[doc_idx] + capacity * piece_idx
    length = np.minimum(stop, capacity)
    offsets = (ID_TYPE.itemsize * np.append(0, np.cumsum(length))).astype(np.int32)
    piece_tokens = pa.Array.from_buffers(
        pa.binary(), len(doc_idx), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    return pa.record_batch(
        [
            doc_ids.take(doc_idx),
            piece_idx.astype(np.int32),
            stop - length,
            length,
            piece_tokens,
        ],
        ["doc_id", "piece", "start", "length", "ids"],
    )


def _iter_reservations(plan: Counter[Pattern]) -> Iterator[dict[str, int]]:
    """Yield the reserved range of piece ranks and the first sequence id for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        for size, group in itertools.groupby(pattern):
            per_sequence = len(list(group))
            yield {
                "size": size,
                "first_rank": next_rank[size],
                "n_pieces": repeats * per_sequence,
                "per_sequence": per_sequence,
                "first_sequence": first_sequence,
            }
            next_rank[size] += repeats * per_sequence
        first_sequence += repeats
