"""Test WARC round trips and capture assembly from third-party archives. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest

from ceteris.llm import jobs
from ceteris.llm.warc.captures import assemble_captures, metadata_field
from ceteris.llm.warc.reader import read_warc
from ceteris.llm.warc.writer import write_warc
from tests.support.tables import assert_same_table, to_sorted_rows, run_sql

PAGES_SCHEMA = "page_id long, url string, html string"
FAKE_WARC_HEADER = (
    "é\0\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n"
)


def record(
    record_type: str, record_id: str | None, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    headers = [
        f"warc-type:{record_type}",
        *([f"WARC-Record-ID: <{record_id}>"] if record_id else []),
    ]
    headers += [
        f"WARC-Concurrent-To:\r\n <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}\r\n\r\n"]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_pages_round_trip_as_nested_captures(spark, table, tmp_path):
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: no", FAKE_WARC_HEADER),
        (2, None, "long" * 5_000_000),
        (None, "u", "z"),
    ]
    pages_df = table(PAGES_SCHEMA, rows * 2).selectExpr(
        "*", "0 AS payload", "0 AS page"
    )
    write_warc(
        pages_df,
        str(tmp_path / "w"),
        fetched_at=datetime(2026, 3, 1, tzinfo=UTC),
        pages_per_file=2,
    )
    captures_df = assemble_captures(read_warc(spark, str(tmp_path / "w"))).withColumn(
        "page", metadata_field("Page-Id")
    )
    exprs = [
        "page",
        "response.target_uri",
        "string(response.payload)",
        "size(requests)",
        "unix_seconds(response.date)",
    ]
    assert to_sorted_rows(captures_df.selectExpr(*exprs)) == [
        (
            "1",
            "http://a.example/x%20y%0D%0AWARC-Type:%20no",
            FAKE_WARC_HEADER,
            1,
            1772323200,
        ),
        ("2", "about:blank", rows[1][2], 1, 1772323200),
        (None, "u", "z", 1, 1772323200),
    ]
    assert (
        captures_df.filter(
            "response.declared_digest = 'sha1:' || response.payload_digest"
        ).count()
        == 3
    )


def test_each_record_is_a_separate_gzip_member(table, tmp_path):
    pages_df = table(
        PAGES_SCHEMA, [(1, "a", "same"), (2, "b", "same"), (3, "c", "x"), (4, "d", "x")]
    )
    write_warc(pages_df, str(tmp_path / "w"), min_revisit_bytes=2)
    record_types = []
    for remaining in (path.read_bytes() for path in (tmp_path / "w").glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(31)
            content = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert (
                decompressor.eof
                and content.startswith(b"WARC/1.1\r\n")
                and content.endswith(b"\r\n\r\n")
            )
            record_types.append(content.split()[2].decode())
    assert sorted(record_types) == ["metadata"] * 4 + ["request"] * 4 + [
        "response"
    ] * 3 + ["revisit"]


def test_records_join_across_files_bidirectionally_and_transitively(
    spark, tmp_path, either_join
):
    ignored = [record("warcinfo", "i"), record("request", None)]
    file1 = [*ignored, record("response", "A", "qa"), record("metadata", "m2", "m1")]
    file2 = [
        record("request", "qa"),
        record("metadata", "m1", "qa"),
        record("request", "lost", "nowhere"),
    ]
    file3 = [
        record("revisit", "B"),
        record("response", "A2", "B"),
        record("request", "qb", "B"),
        file2[0],
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(file1))
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(b"".join(file2)))
    (tmp_path / "3.warc.gz").write_bytes(b"".join(map(gzip.compress, file3)))
    captures_df = assemble_captures(read_warc(spark, str(tmp_path)))
    assert to_sorted_rows(
        captures_df,
        "capture_id",
        "response.record_type",
        "requests.record_id",
        "metadata.record_id",
    ) == [
        ("A", "response", ["qa"], ["m1", "m2"]),
        ("A2", "response", [], []),
        ("B", "revisit", ["qb"], []),
        ("lost", None, ["lost"], []),
    ]


def test_assembles_long_chain_from_file_exceeding_binary_file_limit(
    spark, tmp_path, request
):
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 10)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    )
    chain = [
        record("response", "m0"),
        *(record("metadata", f"m{i + 1}", f"m{i}") for i in range(40)),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, chain)))
    captures_df = assemble_captures(read_warc(spark, str(tmp_path)))
    assert to_sorted_rows(captures_df.selectExpr("capture_id", "size(metadata)")) == [
        ("m0", 40)
    ]


def test_oversized_capture_is_split_without_data_loss(spark, tmp_path):
    metadata_records = [record("metadata", f"m{i}", "A") for i in range(500)]
    (tmp_path / "a.warc").write_bytes(
        b"".join([record("response", "A"), *metadata_records])
    )
    captures_df = assemble_captures(read_warc(spark, str(tmp_path)), max_companions=100)
    totals_df = captures_df.selectExpr(
        "count(*)",
        "count(response)",
        "sum(size(metadata))",
        "max(size(metadata)) < 150",
    )
    assert to_sorted_rows(totals_df) == [(5, 1, 500, True)]


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    good = record("resource", "good", block=b"fine")
    bad = record("resource", "bad", block=bytes(range(256)))
    # Deliberately corrupted archives.
    corrupted = [
        good + bad[:-50],
        good + b"junk",
        good + b"WARC/1.1\r\nContent-Length: -1\r\n\r\n",
    ]
    corrupted += [
        gzip.compress(good) + gzip.compress(bad)[:-40],
        gzip.compress(good) + b"\x1f\x8bno gzip",
    ]
    for i, content in enumerate([*corrupted, b""]):
        (tmp_path / f"{i}.warc").write_bytes(content)
    result_df = read_warc(spark, str(tmp_path)).selectExpr(
        "record_id", "error IS NOT NULL"
    )
    assert to_sorted_rows(result_df) == [("good", False)] * 5 + [(None, True)] * 5


@pytest.mark.parametrize("n_pages", [0, 300])
def test_job_reports_revisits_with_full_payload(
    spark, table, tmp_path, either_join, n_pages
):
    html_by_id = {
        i: [None, "", "hot é", "hot é", f"<p>{i % 70}</p>"][i % 5]
        for i in range(n_pages, 0, -1)
    }
    pages_df = table(
        PAGES_SCHEMA,
        [(i, f"http://a.example/{i % 9}", html) for i, html in html_by_id.items()],
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    payloads = {page_id: (html or "").encode() for page_id, html in html_by_id.items()}
    original_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = []
    for page_id, payload in sorted(payloads.items()):
        stored_as = (
            ("response", None)
            if original_ids[payload] == page_id
            else ("revisit", original_ids[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *stored_as,
            )
        )
    result = jobs.archived_pages(spark, str(tmp_path)).toArrow()
    assert to_sorted_rows(result) == expected
    assert_same_table(
        result, run_sql(str(tmp_path), jobs.get_sql_statement(jobs.archived_pages))
    )
