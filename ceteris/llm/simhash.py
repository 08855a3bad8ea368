"""Near-duplicate detection by SimHash (Charikar, 2002; Manku et al., 2007)."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, xxhash64

from ceteris.llm.columns import salted_join, column
from ceteris.llm.components import connected_components
from ceteris.llm.hamming_join import find_spanning_edges
from ceteris.llm.pigeonhole import BITS, unpack_fingerprints
from ceteris.workspace import checkpoint

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    ASCII letters are lower-cased and the text is split on ASCII whitespace. Each shingle of ``shingle_words`` words is
    joined with spaces and hashed with XXH64; a shorter text forms a single shingle. A bit is 1 if it is set in more
    than half of the hashes, counting duplicates. Null text or text without words returns 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    All fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives, and the component
    id is the smallest id in the connected component. Fingerprints are deduplicated first, so exact duplicates add
    almost no cost. Texts without words have fingerprint 0 and are matched like any other. Duplicate rows are kept; a
    row with a null id is assigned to its group but ignored when choosing the component id. Other columns are ignored,
    and empty input returns no rows.
    """
    fingerprint = simhash(column(text_col), shingle_words)
    doc_fingerprints = checkpoint(
        docs.select(column(id_col).alias("doc_id"), fingerprint.alias("fingerprint"))
    )
    labelled = checkpoint(_label_fingerprints(doc_fingerprints, max_distance))
    connected = labelled.filter("label IS NOT NULL")
    component_ids = checkpoint(
        connected.groupBy("label").agg(F.min("first_id").alias("component_id"))
    )
    singletons = labelled.filter("label IS NULL").select(
        "fingerprint", col("first_id").alias("component_id")
    )
    groups = checkpoint(
        salted_join(connected, component_ids, "label")
        .select("fingerprint", "component_id")
        .unionByName(singletons)
    )
    return salted_join(doc_fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row of ``docs`` per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last and ties broken by a hash of the text. Among rows with the
    same id and text, an arbitrary one is kept.
    """
    doc_id, text = column(id_col), column(text_col)
    sort_key = struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text).alias("content"),
    )
    doc_fingerprints = docs.select(
        sort_key.alias("doc_id"), simhash(text, shingle_words).alias("fingerprint")
    )
    groups = _label_fingerprints(doc_fingerprints, max_distance).groupBy(
        coalesce("label", "fingerprint")
    )
    canonical_keys = groups.agg(F.min("first_id").alias("key")).select("key")
    keyed_docs = docs.select(
        sort_key.alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return keyed_docs.join(canonical_keys.hint("merge"), "key").select("row.*")


def _label_fingerprints(doc_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest id (``first_id``) and component ``label``.

    The label is one of the component's fingerprints, or null if the fingerprint has no edges.
    """
    deduplicated = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    labels = connected_components(
        find_spanning_edges(deduplicated.select("fingerprint"), max_distance)
    )
    return deduplicated.join(
        labels.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(HASH_SEED),
        ),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_fingerprints(
            hashes[start : start + _SHINGLES_PER_BATCH]
        ).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )
