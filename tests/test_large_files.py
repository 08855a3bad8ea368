"""Tests for streaming reads of archives and XML files. All test files, including the corrupt ones, are synthetic."""

import gzip
import io
import random
import tarfile
import tracemalloc
import zipfile
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.types import StringType, StructType

from ceteris.sources.archives import (
    iter_archive_records,
    gzip_members,
    read_csv_folder,
    zip_members,
)
from ceteris.sources.lines import Layout
from ceteris.sources.streams import STREAM_FILES_SETTING, StorageError, list_files
from ceteris.sources.xml_documents import parse_xml_elements, iter_xml_records
from tests.support.tables import to_sorted_rows

LAYOUT = Layout("id int, noise string")
NAME_SCHEMA = StructType().add("name", StringType())


@pytest.fixture(params=["streamed beyond the largest cell", "in one cell"])
def either_reader(request, spark) -> Iterator[None]:
    read_inline = request.param == "in one cell"
    key, value = (
        (STREAM_FILES_SETTING, "false")
        if read_inline
        else ("spark.sql.sources.binaryFile.maxLength", "10")
    )
    spark.conf.set(key, value)
    yield
    spark.conf.unset(key)


def write_archives(folder: Path, n_records: int) -> None:
    rng = random.Random(5)
    text = "".join(f"{i},{rng.randbytes(500).hex()}\r" for i in range(n_records))
    (folder / "a b%20.csv.gz").write_bytes(gzip.compress(text.encode(), 1))
    (folder / "a.tgz").write_bytes(make_tar_gz({"a.csv": text.encode()}))
    with zipfile.ZipFile(
        folder / "a.zip", "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        archive.writestr("a.csv", text)


def make_tar_gz(
    members: dict[str, bytes], tar_format: int = tarfile.PAX_FORMAT
) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w", format=tar_format) as archive:
        for name, content in members.items():
            member = tarfile.TarInfo(name)
            member.size = len(content)
            archive.addfile(member, io.BytesIO(content))
    return gzip.compress(buffer.getvalue(), 1)


def make_file_reference(path: Path) -> pa.Scalar:
    return pa.scalar({"url": path.as_uri()})


def count_and_peak_bytes(records: Iterator[tuple]) -> tuple[int, int]:
    tracemalloc.start()
    try:
        return sum(1 for _ in records), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_loads_valid_archives_and_rejects_truncated_archives(
    spark, tmp_path, either_reader
):
    write_archives(tmp_path, 300)
    for path in list(tmp_path.iterdir()):
        path.with_stem("cut").write_bytes(path.read_bytes()[:-5])
    (tmp_path / "tiny.zip").write_bytes(b"PK")
    parsed = read_csv_folder(spark, str(tmp_path), LAYOUT, "id")
    assert to_sorted_rows(parsed.accepted, "id") == [(i // 3,) for i in range(900)]
    rejected_df = parsed.rejected.selectExpr(
        "substring_index(path, '/', -1)", "startswith(problem, 'unreadable')"
    )
    assert to_sorted_rows(rejected_df) == [
        ("cut.gz", True),
        ("cut.tgz", True),
        ("cut.zip", True),
        ("tiny.zip", True),
    ]


def test_large_archives_are_read_with_bounded_memory(tmp_path):
    write_archives(tmp_path, 40_000)
    for name, member_reader in (
        ("a b%20.csv.gz", gzip_members),
        ("a.tgz", gzip_members),
        ("a.zip", zip_members),
    ):
        n_records, peak_bytes = count_and_peak_bytes(
            iter_archive_records(
                make_file_reference(tmp_path / name), member_reader, 2, "id"
            )
        )
        assert (
            n_records == 40_000
            and peak_bytes < 8e6 < (tmp_path / name).stat().st_size / 2
        )


@pytest.mark.parametrize("tar_format", [tarfile.PAX_FORMAT, tarfile.GNU_FORMAT])
def test_reads_only_csv_members_of_tar_archive(tar_format):
    members = {
        "new/b.csv": b"id,noise\r1,x",
        "new/._b.csv": b"\xff",
        "notes.txt": b"8,y",
        "a.csv": b"id,noise\n2,z\n",
    }
    records = iter_archive_records(
        pa.scalar(make_tar_gz(members, tar_format)), gzip_members, 2, "id"
    )
    assert list(records) == [(1, "1,x", None), (2, "2,z", None)]


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA, "gzip", "tar"]
)
def test_single_byte_corruption_yields_all_records_or_none(method):
    records = [f"{i},{i**3}" for i in range(40)]
    content = "\n".join(records).encode()
    buffer = io.BytesIO()
    if method in ("gzip", "tar"):
        original, member_reader = (
            gzip.compress(content)
            if method == "gzip"
            else make_tar_gz({"a.csv": content})
        ), gzip_members
    else:
        with zipfile.ZipFile(buffer, "w", method) as archive:
            archive.writestr("a.csv", content)
        original, member_reader = buffer.getvalue(), zip_members
    for offset, byte in enumerate(original):
        corrupted = pa.scalar(
            original[:offset] + bytes([byte ^ 0x55]) + original[offset + 1 :]
        )
        assert [
            line
            for _, line, error in iter_archive_records(
                corrupted, member_reader, 2, "id"
            )
            if not error
        ] in (records, [])


def test_storage_failure_is_not_treated_as_corrupt_file(tmp_path):
    with pytest.raises(StorageError):
        list(
            iter_archive_records(
                make_file_reference(tmp_path / "gone.zip"), zip_members, 2, "id"
            )
        )
    with pytest.raises(StorageError):
        list(
            iter_xml_records(
                make_file_reference(tmp_path / "gone.xml"),
                "people",
                "person",
                NAME_SCHEMA,
            )
        )


def test_xml_parser_uses_declared_encoding_and_rejects_malformed_files(
    spark, tmp_path, either_reader
):
    people_xml = "".join(f"<person><name>é{i}</name></person>" for i in range(30_000))
    (tmp_path / "long.xml").write_text(
        f'<?xml version="1.0" encoding="latin1"?><people>{people_xml}</people>',
        "latin-1",
    )
    (tmp_path / "cut.xml").write_text(f"<people>{people_xml}</peop", "utf-8")
    (tmp_path / "nested.xml").write_text(
        "<person><person><name>inner</name></person><name>outer</name></person>"
    )
    parsed = parse_xml_elements(
        list_files(spark, str(tmp_path)), "people", "person", "name: string", "content"
    )
    expected = [(i + 1, f"é{i}") for i in range(30_000)] + [(1, "outer"), (2, "inner")]
    assert to_sorted_rows(parsed.accepted, "item_no", "item.name") == sorted(expected)
    assert [Path(row.path).name for row in parsed.rejected.collect()] == ["cut.xml"]


def test_large_xml_file_is_read_with_bounded_memory(tmp_path):
    path = tmp_path / "large.xml"
    path.write_text(
        f"<people>{f'<person><name>{"n" * 500}</name></person><note>{"x" * 500}</note>' * 20_000}</people>"
    )
    n_records, peak_bytes = count_and_peak_bytes(
        iter_xml_records(make_file_reference(path), "people", "person", NAME_SCHEMA)
    )
    assert n_records == 20_000 and peak_bytes < 3e6 < path.stat().st_size / 5
