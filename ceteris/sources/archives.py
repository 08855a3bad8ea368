"""Read CSV records from zip and gzip archives, including gzipped tar files.

Spark's built-in readers cannot open zip files, and a corrupt gzip file either fails the job or yields partial
data. Here a task streams each archive twice: first to validate it in full, then to emit its lines
for Spark to parse. Neither the archive nor its content has to fit in memory.
"""

import csv
import gzip
import io
import itertools
import lzma
import tarfile
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, regexp_replace
from pyspark.sql.types import StructType

from ceteris.expressions import evaluate_once
from ceteris.frames import create_local_df
from ceteris.operators.relational import union_by_name
from ceteris.sources.documents import ParseResult, get_passthrough_columns
from ceteris.sources.lines import Layout, read_lines, split_csv
from ceteris.sources.streams import list_files, open_content, parse_contents

CHECKED_CHARACTERS = 1 << 20

_RECORD_SCHEMA = "record_no int, text string, problem string"
_FORMAT_ERRORS = (zipfile.BadZipFile, tarfile.TarError, zlib.error, lzma.LZMAError)
_READ_ERRORS = (*_FORMAT_ERRORS, EOFError, OSError, RuntimeError, ValueError)
# Magic bytes for POSIX and GNU tar, and their offset in the header.
_TAR_MARKS = (b"ustar\0", b"ustar  \0")
_TAR_MARK_AT = 257

MemberReader = Callable[[IO[bytes]], Iterator[IO[bytes]]]


def zip_members(archive: IO[bytes]) -> Iterator[IO[bytes]]:
    """Yield the CSV members of a zip archive in filename order, skipping macOS resource forks."""
    with zipfile.ZipFile(archive) as zip_file:
        for member in sorted(zip_file.infolist(), key=lambda member: member.filename):
            if member.filename.endswith(
                ".csv"
            ) and "__MACOSX" not in member.filename.split("/"):
                yield zip_file.open(member)


def gzip_members(archive: IO[bytes]) -> Iterator[IO[bytes]]:
    """Yield the decompressed stream or, for a tar file, its CSV members in archive order, skipping resource forks."""
    gzip_file = gzip.GzipFile(fileobj=archive, mode="rb")
    is_tar = gzip_file.read(tarfile.BLOCKSIZE).startswith(_TAR_MARKS, _TAR_MARK_AT)
    gzip_file.seek(0)
    if not is_tar:
        yield gzip_file
        return
    with tarfile.open(fileobj=gzip_file, mode="r:") as tar_file:
        for member in tar_file:
            if (
                member.isfile()
                and member.name.endswith(".csv")
                and "/._" not in f"/{member.name}"
            ):
                yield tar_file.extractfile(member)
    # Read to EOF: tarfile stops silently at a corrupt header, and the gzip checksum comes after the padding.
    while padding := gzip_file.read(CHECKED_CHARACTERS):
        if padding.strip(b"\0"):
            raise tarfile.ReadError("data after the last readable member")


def parse_csv_archives(
    archives: DataFrame,
    content_col: str,
    layout: Layout,
    first_header_field: str,
    member_reader: MemberReader = zip_members,
) -> ParseResult:
    """Parse the CSV members of each archive into typed records with a 1-based ``record_no``.

    Lines may end in CR, LF or CRLF. Any line whose first field equals ``first_header_field`` is skipped as a header.
    ``content_col`` is a binary column or the content column from :func:`~ceteris.sources.streams.list_files`.
    """
    n_columns = len(StructType.fromDDL(layout.schema))
    lines = parse_contents(
        archives,
        content_col,
        lambda archive: iter_archive_records(
            archive, member_reader, n_columns, first_header_field
        ),
        _RECORD_SCHEMA,
    )
    return ParseResult(
        layout.parse(lines, split_csv()).rows,
        get_passthrough_columns(archives, content_col),
    )


def read_csv_folder(
    spark: SparkSession, folder: str, layout: Layout, first_header_field: str
) -> ParseResult:
    """Read all zip, gzip and plain CSV files under ``folder`` into typed records with their source ``path``.

    Extensions are case-insensitive. Empty files and unsupported file types are rejected with the reason.
    """

    def read_archives(pattern: str, member_reader: MemberReader) -> DataFrame:
        return parse_csv_archives(
            list_files(spark, folder, pattern),
            "content",
            layout,
            first_header_field,
            member_reader,
        ).rows

    lines = read_lines(spark, folder, "*.[cC][sS][vV]").drop("position")
    records = lines.withColumn("fields", evaluate_once(split_csv())).filter(
        get("fields", 0) != first_header_field
    )
    csv_df = layout.parse(records, col("fields")).rows
    archive_dfs = [
        read_archives("*.[zZ][iI][pP]", zip_members),
        read_archives("*.{[gG][zZ],[tT][gG][zZ]}", gzip_members),
    ]
    return ParseResult(
        union_by_name([*archive_dfs, csv_df, _find_skipped_files(spark, folder)]).drop(
            "record_no"
        ),
        ["path"],
    )


def _find_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``problem`` of empty or unsupported files. Spark scans silently skip empty files."""
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    all_paths = create_local_df(
        spark, [{"path": path} for path in files.inputFiles()], "path string"
    )
    normalized_path = regexp_replace("path", ":/+", ":/")
    non_empty_paths = files.select(col("_metadata.file_path").alias("path")).select(
        normalized_path.alias("filled")
    )
    problem_expr = (
        "CASE WHEN filled IS NULL THEN 'empty file' "
        "WHEN lower(substring_index(path, '.', -1)) NOT IN ('zip', 'gz', 'tgz', 'csv') "
        "THEN 'not a zip, gzip or CSV file' END"
    )
    validated_df = all_paths.join(
        non_empty_paths, normalized_path == col("filled"), "left"
    ).selectExpr("path", f"{problem_expr} AS problem")
    return validated_df.dropna()


def iter_archive_records(
    archive: pa.Scalar,
    member_reader: MemberReader,
    n_columns: int,
    first_header_field: str,
) -> Iterator[tuple]:
    """Yield ``(record_no, text, problem)`` for each record. Only records with ``n_columns`` fields are numbered."""

    def iter_text_streams() -> Iterator[io.TextIOWrapper]:
        with open_content(archive) as stream:
            yield from (
                io.TextIOWrapper(member, encoding="utf-8-sig")
                for member in member_reader(stream)
            )

    try:
        # Validate first: corruption may only surface at EOF, and a corrupt archive must not yield partial data.
        for text_stream in iter_text_streams():
            while text_stream.read(CHECKED_CHARACTERS):
                pass
    except _READ_ERRORS as error:
        yield None, None, f"unreadable archive: {error}"
        return
    record_numbers = itertools.count(1)
    for line in (
        line.removesuffix("\n")
        for text_stream in iter_text_streams()
        for line in text_stream
    ):
        first_field, n_fields = _first_field_and_width(line)
        if line and first_field != first_header_field:
            yield next(record_numbers) if n_fields == n_columns else None, line, None


def _first_field_and_width(line: str) -> tuple[str, int]:
    if '"' not in line:
        return line.partition(",")[0], line.count(",") + 1
    csv.field_size_limit(max(len(line), csv.field_size_limit()))
    fields = next(csv.reader([line]))
    return fields[0], len(fields)
