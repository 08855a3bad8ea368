"""Read WARC files into a DataFrame with one row per record."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from ceteris.llm.warc.records import (
    BLANK_LINE,
    CorruptArchiveError,
    Headers,
    parse_records,
    sha1_base32,
)
from ceteris.sources.streams import list_files, open_content

_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1000
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "content_type": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "declared_digest": pa.string(),
        "file": pa.string(),
        "error": pa.string(),
    }
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all uncompressed or gzipped archives under ``path``. Each file is streamed record by record in one task.

    Angle brackets are stripped from ids and URIs. An HTTP block is split into ``http_head`` and an undecoded
    ``payload``; any other block is stored entirely in ``payload``. ``payload_bytes`` and ``payload_digest`` (base32
    SHA-1) are computed, while ``declared_digest`` comes from the header. A corrupt file yields the records before
    the corruption, followed by one row with only ``file`` and ``error`` set. An empty file yields no rows.
    """
    records = list_files(spark, path).mapInArrow(
        _parse_archive_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("date", col("date").try_cast("timestamp"))


def _parse_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in _iter_archive_rows(path, content):
                rows.append(row)
                buffered_bytes += _ROW_BYTES + row.get("payload_bytes", 0)
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_archive_rows(path: str, content: pa.Scalar) -> Iterator[dict]:
    try:
        with open_content(content) as archive:
            for headers, block in parse_records(archive):
                yield _row(headers, block) | {"file": path}
    except CorruptArchiveError as error:
        yield {"file": path, "error": str(error)}


def _row(headers: Headers, block: bytes) -> dict:
    first_values = {name: values[0].strip("<>") for name, values in headers.items()}
    http_head, payload = None, block
    if first_values.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
    return {
        "record_id": first_values.get("warc-record-id"),
        "record_type": first_values.get("warc-type", "").lower(),
        "target_uri": first_values.get("warc-target-uri"),
        "date": first_values.get("warc-date"),
        "concurrent_to": [
            linked_id.strip("<>") for linked_id in headers.get("warc-concurrent-to", ())
        ],
        "refers_to": first_values.get("warc-refers-to"),
        "content_type": first_values.get("content-type"),
        "http_head": None if http_head is None else http_head.decode("latin-1"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32(payload),
        "declared_digest": first_values.get("warc-payload-digest"),
    }
