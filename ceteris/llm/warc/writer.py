"""Write pages to gzipped WARC files with payload deduplication."""

import uuid
import zlib
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
)

from ceteris.frames import run_concurrently
from ceteris.llm.columns import salted_join, column
from ceteris.llm.warc.records import GZIP_WBITS, format_record, sha1_base32
from ceteris.sources.paths import children, move
from ceteris.workspace import checkpoint

PAGE_ID_FIELD = "page-id"
# The standard WARC profile for a revisit whose payload matches an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DEFAULT_URL = "about:blank"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    pages_per_file: int = 20_000,
    gzip_level: int = 1,
) -> None:
    """Write a request, response and metadata record for each page to ``output_dir``, which must not exist yet.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the smallest id gets the response and the others get a revisit that refers to it. The metadata record stores
    the page id. Each record is a separate gzip member with an id derived from the page, so a retried task
    writes identical bytes.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and spaces and control characters in URLs
    are percent-encoded. Rows with the same id, URL and HTML produce identical records, which readers deduplicate.
    Null ids sort first. Other columns are ignored, and an empty DataFrame produces an empty archive.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(column(html_col).cast("binary"), lit(b""))
    rows = pages.select(
        struct(
            column(id_col).alias("id"), make_valid_utf8(column(url_col)).alias("url")
        ).alias("page"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    payload_groups = rows.filter(octet_length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = (
        payload_groups.agg(F.min("page").alias("original"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    rows = salted_join(rows, checkpoint(originals), "content", "left")

    @arrow_udf("binary")
    def serialize_captures(
        pages: pa.Array, originals: pa.Array, payloads: pa.Array
    ) -> pa.Array:
        fetches = zip(pages.to_pylist(), originals.to_pylist(), payloads)
        captures = (
            _build_capture_records(page, original or page, payload.as_py(), date)
            for page, original, payload in fetches
        )
        return pa.array(
            [_encode_gzip_members(records, gzip_level) for records in captures],
            pa.binary(),
        )

    # Spark's text writer preserves raw bytes and commits each file exactly once on any file system.
    lines = rows.select(
        serialize_captures("page", "original", "payload").cast("string")
    )
    lines.write.option("maxRecordsPerFile", pages_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    _rename_part_files(pages.sparkSession, output_dir)


def _build_capture_records(
    page: dict, original: dict, payload: bytes, date: str
) -> list[bytes]:
    digest = sha1_base32(payload)
    url = _format_target_uri(page)
    capture_id = _make_record_id("capture", page, digest)

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        extra_headers: dict[str, str],
        block: bytes,
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
        }
        return format_record(
            headers | extra_headers | {"Content-Type": content_type}, block
        )

    record_type, payload_headers = "response", {"WARC-Payload-Digest": f"sha1:{digest}"}
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if (original_id := _make_record_id("capture", original, digest)) != capture_id:
        record_type, payload = "revisit", b""
        payload_headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    link_headers = {"WARC-Concurrent-To": capture_id}
    request = f"GET {url} HTTP/1.0\r\n\r\n".encode()
    fields = (
        b""
        if page["id"] is None
        else f"{PAGE_ID_FIELD}: {quote(str(page['id']))}\r\n".encode()
    )
    return [
        build_record(
            "request",
            _make_record_id("request", page, digest),
            "application/http; msgtype=request",
            link_headers,
            request,
        ),
        build_record(
            record_type,
            capture_id,
            "application/http; msgtype=response",
            payload_headers,
            http_head.encode() + payload,
        ),
        build_record(
            "metadata",
            _make_record_id("metadata", page, digest),
            "application/warc-fields",
            link_headers,
            fields,
        ),
    ]


def _format_target_uri(page: dict) -> str:
    return quote(page["url"] or _DEFAULT_URL, _URL_SAFE_CHARS)


def _make_record_id(role: str, page: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((role, page['id'], page['url'], digest))).urn}>"


def _encode_gzip_members(records: list[bytes], level: int) -> bytes:
    """Compress each record as a gzip member, dropping the final zero byte that the writer's line separator restores.

    A member ends with the most significant byte of its size, which is zero for the short trailing metadata record.
    """
    return b"".join(zlib.compress(record, level, GZIP_WBITS) for record in records)[:-1]


def _rename_part_files(spark: SparkSession, output_dir: str) -> None:
    """Rename part files to ``.warc.gz`` concurrently, since renames are slow on object stores."""
    parts = [path for path in children(spark, output_dir) if path.endswith(".txt")]
    run_concurrently(
        spark,
        [
            partial(move, spark, part, part.removesuffix(".txt") + ".warc.gz")
            for part in parts
        ],
    )
