"""Align two tokenizers over a corpus, counting the documents in which pairs of ids cover the same text span.

Most tokens of A align with the byte-identical token of B. A lookup array identifies these pairs, and tasks count them
in a dense, vocabulary-sized vector (``twins``). Only the remaining pairs are shuffled, after map-side aggregation.

Texts are encoded once, materialized in the shared directory and never shuffled. For scoring, tasks receive the count
vector and a capped number of the most frequent pairs. Links of rarer pairs are few and have no hot keys, so they are
joined instead.
"""

import math
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ceteris.frames import get_shuffle_partitions
from ceteris.llm.columns import column, text_or_empty
from ceteris.llm.token_groups import (
    AlignedTokenGroups,
    TokenLinks,
    Vocabularies,
    concat_by_offsets,
)
from ceteris.llm.tokenization import TokenizerFile, split_batches_by_size
from ceteris.models.rows import merge_partials
from ceteris.operators.relational import top_k
from ceteris.workspace import checkpoint, materialize

# Maximum number of pairs (16 bytes each) sent to every task.
SHARED_PAIRS = 1_000_000
# A task flushes its partial counts once it has buffered this many pairs.
HELD_PAIRS = 1_000_000
_SLICE_BYTES = 1 << 18
_COUNTS_SCHEMA = pa.schema(
    {"pair": pa.int64(), "n_docs": pa.int64(), "twins": pa.list_(pa.int64())}
)
_METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Alignment(NamedTuple):
    """Per-document metrics and pair counts from aligning two tokenizers.

    ``pairs`` has ``a_id``, ``b_id`` and ``n_docs``, the number of documents in which the two ids are linked.

    ``documents`` has ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``count_sum`` (the
    sum of pair counts over its links), ``n_best`` (the number of links whose pair has the highest count for its
    ``a_id``) and ``groups``, serialized as ``a1,a2|b1;a3|b2,b3``.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokens(
    docs: DataFrame,
    a: TokenizerFile,
    b: TokenizerFile,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Alignment:
    """Align both tokenizations of each full text, prefixed with a space, treating special tokens as plain text.

    A group ends at each token boundary shared by both tokenizers, and every A token in a group is linked to every B
    token in it. A text has no tokens and all-zero metrics if it is null or empty, or if either tokenizer fails to
    round-trip it exactly. Every row counts as a document, even with a null or duplicate id. Other columns are ignored,
    and empty input returns no rows.
    """
    tokenizer_vocabs = [(tokenizer, tokenizer.token_bytes()) for tokenizer in (a, b)]
    vocabularies = Vocabularies.of(*(tokens for _, tokens in tokenizer_vocabs))
    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    encoded = materialize(
        _encode_texts(
            texts, tokenizer_vocabs, _select_id_dtype(vocabularies)
        ).withColumn("row", monotonically_increasing_id())
    )
    identical_counts, other_pairs = _count_pairs(encoded, vocabularies)

    seen_ids = np.flatnonzero(identical_counts)
    identical_pairs = pa.table(
        {
            "a_id": seen_ids.astype(np.int32),
            "b_id": vocabularies.same[seen_ids],
            "n_docs": identical_counts[seen_ids],
        }
    )
    pairs = other_pairs.drop("pair").unionByName(
        docs.sparkSession.createDataFrame(identical_pairs)
    )
    return Alignment(
        _score_documents(encoded, vocabularies, identical_counts, other_pairs), pairs
    )


def vocabulary_map(
    pairs: DataFrame, a: TokenizerFile, b: TokenizerFile, k: int = 1
) -> DataFrame:
    """Return the top ``k`` B ids by document count for each ``a_id`` in an alignment's ``pairs``, ranked by ``place``.

    Ties prefer the byte-identical token, then the smaller id. The result includes each token's bytes (``a_bytes`` and
    ``b_bytes``) and ``share``, the pair's fraction of the total count for its ``a_id``, which is the weight for
    transferring an embedding or logit. Ids that never occur in the corpus are omitted. Only the vocabularies are
    broadcast, and each A id has at most one pair per B id.
    """
    for side, tokenizer in (("a", a), ("b", b)):
        tokens = tokenizer.token_bytes()
        vocabulary = pa.table(
            {
                f"{side}_id": np.arange(len(tokens), dtype=np.int32),
                f"{side}_bytes": tokens,
            }
        )
        pairs = pairs.join(
            broadcast(pairs.sparkSession.createDataFrame(vocabulary)), f"{side}_id"
        )
    weighted_pairs = pairs.withColumn(
        "share", expr("n_docs / sum(n_docs) OVER (PARTITION BY a_id)")
    )
    top_pairs = top_k(
        weighted_pairs,
        [desc("n_docs"), expr("a_bytes != b_bytes"), "b_id"],
        k,
        ["a_id"],
    )
    return top_pairs.select(
        "a_id", "place", "b_id", "n_docs", "share", "a_bytes", "b_bytes"
    )


def _select_id_dtype(vocabularies: Vocabularies) -> np.dtype:
    return np.dtype("<u2" if vocabularies.n_ids <= 2**16 else "<u4")


def _encode_texts(
    texts: DataFrame,
    tokenizer_vocabs: list[tuple[TokenizerFile, list[bytes]]],
    id_dtype: np.dtype,
) -> DataFrame:
    """Encode texts with both tokenizers, returning ``doc_id`` with ``a_ids`` and ``b_ids`` as packed bytes."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = [
            _PrefixSpaceEncoder(*tokenizer_vocab)
            for tokenizer_vocab in tokenizer_vocabs
        ]
        for batch in split_batches_by_size(batches, "text"):
            (a_ids, a_round_trips), (b_ids, b_round_trips) = (
                encoder.spell(batch["text"]) for encoder in encoders
            )
            is_valid = pc.and_(
                pc.and_(a_round_trips, b_round_trips), pc.not_equal(batch["text"], "")
            )
            packed_ids = [
                pc.if_else(is_valid, _pack_ids(ids, id_dtype), b"")
                for ids in (a_ids, b_ids)
            ]
            yield pa.record_batch(
                [batch["doc_id"], *packed_ids], ["doc_id", "a_ids", "b_ids"]
            )

    return texts.mapInArrow(
        encode_partition, _schema_with_doc_id(texts, "a_ids binary, b_ids binary")
    )


class _PrefixSpaceEncoder:
    """Encodes texts with a single prefix space, accounting for tokenizers that add it themselves."""

    def __init__(self, tokenizer: TokenizerFile, tokens: list[bytes]):
        self.encode = tokenizer.encoder(specials_as_text=True)
        self.tokens = pa.array(tokens)
        self.adds_blank = (
            self._bytes_of(self.encode(pa.array(["a"])))[0].as_py() == b" a"
        )

    def spell(self, texts: pa.StringArray) -> tuple[pa.ListArray, pa.BooleanArray]:
        """Return each text's token ids and whether they decode exactly to the space-prefixed text."""
        prefixed_texts = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        ids = self.encode(texts if self.adds_blank else prefixed_texts)
        return ids, pc.equal(self._bytes_of(ids), prefixed_texts.cast(pa.binary()))

    def _bytes_of(self, ids: pa.ListArray) -> pa.BinaryArray:
        return concat_by_offsets(self.tokens.take(ids.values), ids.offsets.to_numpy())


def _pack_ids(ids: pa.ListArray, id_dtype: np.dtype) -> pa.BinaryArray:
    buffers = ids.offsets.to_numpy() * np.int32(
        id_dtype.itemsize
    ), ids.values.to_numpy().astype(id_dtype)
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )


def _iter_aligned_batches(
    batches: Iterator[pa.RecordBatch], vocabularies: Vocabularies
) -> Iterator[tuple[pa.RecordBatch, AlignedTokenGroups]]:
    id_dtype = _select_id_dtype(vocabularies)
    for batch in split_batches_by_size(batches, "a_ids", _SLICE_BYTES):
        a_ids, b_ids = (
            np.frombuffer(b"".join(batch[name].to_pylist()), id_dtype)
            for name in ("a_ids", "b_ids")
        )
        yield batch, AlignedTokenGroups(
            vocabularies,
            a_ids,
            np.append(0, np.cumsum(_count_ids(batch["a_ids"], id_dtype))),
            b_ids,
        )


def _count_ids(packed_ids: pa.BinaryArray, id_dtype: np.dtype) -> np.ndarray:
    return pc.binary_length(packed_ids).to_numpy().astype(np.int64) // id_dtype.itemsize


def _count_pairs(
    encoded: DataFrame, vocabularies: Vocabularies
) -> tuple[np.ndarray, DataFrame]:
    """Count documents per pair: byte-identical pairs as a vector indexed by A id, and all others as a DataFrame."""
    n_ids = vocabularies.n_ids

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identical_counts, buffer = np.zeros(n_ids, np.int64), []
        for _, groups in _iter_aligned_batches(batches, vocabularies):
            identical_links, other_links = groups.links()
            identical_counts += np.bincount(
                _deduplicate_per_text(identical_links.text, identical_links.a, n_ids),
                minlength=n_ids,
            )
            buffer.append(
                np.unique_counts(
                    _deduplicate_per_text(
                        other_links.text,
                        other_links.a * n_ids + other_links.b,
                        n_ids**2,
                    )
                )
            )
            if sum(len(pair_keys) for pair_keys, _ in buffer) > 2 * HELD_PAIRS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0][0]) > HELD_PAIRS:
                    yield _build_counts_batch(*buffer.pop())
        if buffer:
            yield _build_counts_batch(*_merge_counts(buffer))
        if identical_counts.any():
            yield _build_counts_batch([None], [None], identical_counts)

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (
                vector.values.to_numpy()
                for batch in batches
                for vector in batch["twins"]
            ),
            np.zeros(n_ids, int),
        )
        yield pa.record_batch({"partial": [pickle.dumps(total)]})

    partial_counts = materialize(
        encoded.drop("doc_id").mapInArrow(
            count_partition, from_arrow_schema(_COUNTS_SCHEMA)
        )
    )
    count_vectors = (
        partial_counts.where("pair IS NULL")
        .select("twins")
        .repartition(math.isqrt(get_shuffle_partitions(encoded)))
    )
    identical_counts = merge_partials(
        count_vectors.mapInArrow(sum_vectors, "partial binary")
    )
    other_pairs = (
        partial_counts.where("pair IS NOT NULL")
        .groupBy("pair")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    other_pairs = other_pairs.selectExpr(
        "pair",
        f"int(pair div {n_ids}) AS a_id",
        f"int(pair % {n_ids}) AS b_id",
        "n_docs",
    )
    return (
        np.zeros(n_ids, np.int64) if identical_counts is None else identical_counts
    ), checkpoint(other_pairs)


def _deduplicate_per_text(
    text: np.ndarray, values: np.ndarray, n_values: int
) -> np.ndarray:
    keys = np.sort(text * n_values + values)
    return keys[np.diff(keys, prepend=-1) != 0] % n_values


def _merge_counts(partial_counts: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    pair_keys, counts = map(np.concatenate, zip(*partial_counts))
    codes, unique_keys = pd.factorize(pair_keys)
    return unique_keys, np.bincount(codes, counts).astype(np.int64)


def _build_counts_batch(
    pair_keys: np.ndarray, counts: np.ndarray, twins: np.ndarray | None = None
) -> pa.RecordBatch:
    count_vectors = pa.repeat(
        pa.scalar(twins, _COUNTS_SCHEMA.field("twins").type), len(pair_keys)
    )
    return pa.record_batch([pair_keys, counts, count_vectors], schema=_COUNTS_SCHEMA)


def _score_documents(
    encoded: DataFrame,
    vocabularies: Vocabularies,
    twins: np.ndarray,
    other_pairs: DataFrame,
) -> DataFrame:
    n_ids = vocabularies.n_ids
    id_dtype = _select_id_dtype(vocabularies)
    max_counts = twins.copy()
    np.maximum.at(
        max_counts,
        *(
            col.to_numpy()
            for col in other_pairs.groupBy("a_id").max("n_docs").toArrow().columns
        ),
    )
    rare_threshold = _find_rare_pair_threshold(other_pairs)
    frequent_pairs = (
        other_pairs.where(F.col("n_docs") >= rare_threshold)
        .select("pair", "n_docs")
        .toArrow()
    )
    # get_indexer returns -1 for a missing pair, which selects the appended count of 0.
    pair_keys = frequent_pairs["pair"].to_numpy()
    counts = np.append(frequent_pairs["n_docs"].to_numpy(), 0)

    def aggregate_link_metrics(
        links: TokenLinks, doc_counts: np.ndarray, n_texts: int
    ) -> np.ndarray:
        totals = np.zeros((3, n_texts), np.int64)
        for total, value in zip(
            totals, (1, doc_counts == max_counts[links.a], doc_counts)
        ):
            np.add.at(total, links.text, links.times * value)
        return totals

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_index = pd.Index(pair_keys)
        for batch, groups in _iter_aligned_batches(batches, vocabularies):
            identical_links, other_links = groups.links()
            totals = aggregate_link_metrics(
                identical_links, twins[identical_links.a], len(batch)
            )
            totals += aggregate_link_metrics(
                other_links,
                counts[pair_index.get_indexer(other_links.a * n_ids + other_links.b)],
                len(batch),
            )
            if rare_threshold:
                totals[1:] += [
                    batch[name].fill_null(0).to_numpy()
                    for name in ("n_best", "count_sum")
                ]
            sizes = (
                _count_ids(batch["a_ids"], id_dtype),
                _count_ids(batch["b_ids"], id_dtype),
                np.diff(groups.offsets),
            )
            yield pa.record_batch(
                [batch["doc_id"], *sizes, *totals, groups.written()],
                ["doc_id", *_METRIC_COLUMNS, "groups"],
            )

    if rare_threshold:
        rare_links = _get_unknown_links(encoded, vocabularies, pair_keys).join(
            other_pairs.where(F.col("n_docs") < rare_threshold), "pair"
        )
        max_counts_df = encoded.sparkSession.createDataFrame(
            pa.table({"a_id": np.arange(n_ids), "best": max_counts})
        )
        agg_exprs = [
            "sum(if(n_docs = best, times, 0)) AS n_best",
            "sum(n_docs * times) AS count_sum",
        ]
        rare_metrics = (
            rare_links.join(broadcast(max_counts_df), "a_id")
            .groupBy("row")
            .agg(*map(expr, agg_exprs))
        )
        encoded = encoded.join(rare_metrics, "row", "left")
    metrics_ddl = ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    return encoded.mapInArrow(
        score_partition, _schema_with_doc_id(encoded, f"{metrics_ddl}, groups string")
    )


def _find_rare_pair_threshold(pairs: DataFrame) -> int:
    """Return the smallest power-of-two count that at most ``SHARED_PAIRS`` pairs reach, or 0 if all pairs fit."""
    remaining_capacity = SHARED_PAIRS
    for bit_length, n_pairs in sorted(
        pairs.groupBy(expr("length(bin(n_docs))")).count().collect(), reverse=True
    ):
        remaining_capacity -= n_pairs
        if remaining_capacity < 0:
            return 1 << bit_length
    return 0


def _get_unknown_links(
    encoded: DataFrame, vocabularies: Vocabularies, known_pairs: np.ndarray
) -> DataFrame:
    """Return ``row``, ``pair`` and ``times`` for links that are neither byte-identical nor in ``known_pairs``."""

    def extract_unknown_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pair_index = pd.Index(known_pairs)
        for batch, groups in _iter_aligned_batches(batches, vocabularies):
            _, links = groups.links()
            pair_keys = links.a * vocabularies.n_ids + links.b
            link_batch = pa.record_batch(
                {
                    "row": batch["row"].take(links.text),
                    "pair": pair_keys,
                    "times": links.times,
                }
            )
            yield link_batch.filter(pair_index.get_indexer(pair_keys) < 0)

    return encoded.drop("doc_id").mapInArrow(
        extract_unknown_links, "row long, pair long, times long"
    )


def _schema_with_doc_id(rows: DataFrame, columns: str) -> StructType:
    return StructType([rows.schema["doc_id"], *StructType.fromDDL(columns)])
