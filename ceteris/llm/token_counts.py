"""Count tokens using a persistent cache, so each text is encoded only once per tokenizer."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    isnotnull,
    octet_length,
    sha2,
    substring,
    unhex,
)

from ceteris.llm.columns import SMALL_TABLE_BYTES, salted_join, column, text_or_empty
from ceteris.llm.tokenization import TokenizerFile, split_batches_by_size
from ceteris.sources.paths import path_exists
from ceteris.workspace import checkpoint

DIGEST_BYTES = 16
_CACHE_ENTRY_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """Token counts keyed by content digest, stored as Parquet under ``<cache_dir>/tokenizer=<version digest>``.

    The cache is append-only and uses Spark's commit protocol, so a failed run leaves no partially written entries.
    """

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer: TokenizerFile):
        self.spark = spark
        self.path = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer.version}"

    def entries(self) -> DataFrame:
        """Read the current cache entries. Concurrent runs may have written duplicate digests."""
        if path_exists(self.spark, self.path):
            return self.spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(self.path)
        return self.spark.range(0).selectExpr(
            "binary(NULL) AS digest", "id AS n_tokens"
        )

    def append(self, entries: DataFrame) -> None:
        entries.write.parquet(self.path, "append")


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a ``cache_hit`` flag for each row of ``docs``.

    Normalisation never affects a count: null is treated as empty text, and invalid UTF-8 becomes replacement
    characters. Each distinct uncached text is encoded once, in full, and its count is appended to the cache.
    Duplicate rows and null ids are kept, other columns are ignored, and empty input returns no rows and
    writes nothing.
    """
    cache = TokenCountCache(docs.sparkSession, cache_dir, tokenizer)
    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    texts = texts.withColumn(
        "digest", substring(unhex(sha2("text", 256)), 1, DIGEST_BYTES)
    )
    doc_digests = checkpoint(
        texts.select(
            "doc_id", "digest", octet_length("text").cast("long").alias("n_bytes")
        )
    )

    cache_lookup = (
        doc_digests.select("digest").distinct().join(cache.entries(), "digest", "left")
    )
    counts = checkpoint(
        cache_lookup.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    counts = counts.withColumn("cache_hit", isnotnull("n_tokens"))
    misses = counts.filter("NOT cache_hit").select("digest")
    if n_misses := misses.count():
        cache.append(
            _compute_token_counts(
                _get_uncached_texts(misses, n_misses, texts.select("digest", "text")),
                tokenizer,
            )
        )
        refreshed_counts = counts.drop("n_tokens").join(cache.entries(), "digest")
        counts = checkpoint(refreshed_counts.dropDuplicates(["digest"]))
    return salted_join(doc_digests, counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cache_hit"
    )


def _get_uncached_texts(
    misses: DataFrame, n_misses: int, texts: DataFrame
) -> DataFrame:
    """Return one text per uncached digest.

    Duplicates are combined map-side, and a small set of misses is broadcast to filter texts before the shuffle.
    """
    if n_misses * DIGEST_BYTES <= SMALL_TABLE_BYTES:
        return texts.join(broadcast(misses), "digest", "left_semi").dropDuplicates(
            ["digest"]
        )
    return texts.dropDuplicates(["digest"]).join(misses.hint("merge"), "digest")


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in split_batches_by_size(batches, "text"):
            n_tokens = encode(batch["text"]).value_lengths().cast(pa.int64())
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})

    return texts.mapInArrow(count_partition, _CACHE_ENTRY_SCHEMA)
