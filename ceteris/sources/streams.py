"""Read files and column values as byte streams in tasks, so parser memory does not grow with document size.

Spark lists and distributes the files, and each task opens its files through Arrow's file systems. Storage that
only Hadoop supports is read by Spark instead, which loads each file as a single value with a 2 GB limit. Set
``spark.ceteris.streamFiles`` to false to always use this fallback, for example when Arrow has no credentials.
"""

import io
import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ceteris.sources.documents import get_passthrough_columns
from ceteris.sources.paths import get_path_scheme

STREAM_FILES_SETTING = "spark.ceteris.streamFiles"
BATCH_RECORDS = 20_000
READ_BYTES = 1 << 20

# Maps each Hadoop URI scheme that Arrow supports to its Arrow equivalent.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


class StorageError(Exception):
    """A storage failure rather than a corrupt file. Parsers let it propagate so the task fails and is retried."""


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List non-empty files matching ``pattern``, each with a ``path`` and a ``content`` for :func:`open_content`."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    if (
        get_path_scheme(spark, folder) in _ARROW_SCHEMES
        and spark.conf.get(STREAM_FILES_SETTING, "true") == "true"
    ):
        return files_df.selectExpr(
            "path", "struct(_metadata.file_path AS url) AS content"
        )
    return files_df.select("path", "content")


def open_content(content: pa.Scalar) -> BinaryIO:
    """Open a listed file, or a binary or string value, as a seekable stream. Null yields an empty stream."""
    if not pa.types.is_struct(content.type):
        return io.BytesIO(content.as_buffer() or b"")
    scheme, _, location = content["url"].as_py().partition(":")
    try:
        fs, path = FileSystem.from_uri(f"{_ARROW_SCHEMES[scheme]}:{location}")
        return io.BufferedReader(
            _ArrowFileWrapper(fs.open_input_file(path)), READ_BYTES
        )
    except (OSError, ValueError) as error:
        raise StorageError(f"cannot open {scheme}:{location}") from error


def parse_contents(
    documents: DataFrame,
    content_col: str,
    parse_records: Callable[[pa.Scalar], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Return one row per tuple that ``parse_records`` yields, passing through the document's other columns.

    Tuples must match ``schema``. Rows are emitted in batches while the document is still being read.
    """
    passthrough_cols = get_passthrough_columns(documents, content_col)
    fields = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(fields).types
    output_cols = [*passthrough_cols, *fields.names]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, content in enumerate(batch[content_col]):
                for chunk in itertools.batched(parse_records(content), BATCH_RECORDS):
                    passthrough_arrays = [
                        pa.repeat(batch[name][row_index], len(chunk))
                        for name in passthrough_cols
                    ]
                    yield pa.record_batch(
                        [*passthrough_arrays, *map(pa.array, zip(*chunk), arrow_types)],
                        output_cols,
                    )

    return documents.mapInArrow(
        parse_batches,
        StructType([*(documents.schema[name] for name in passthrough_cols), *fields]),
    )


class _ArrowFileWrapper(io.RawIOBase):
    """Wraps an Arrow file to distinguish storage failures from out-of-range seeks caused by a corrupt document."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.size = file.size()
        self.position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self.position, io.SEEK_END: self.size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("a position before the start of the file")
        self.position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self.size - self.position)
        try:
            data = (
                self.file.read_at(bytes_to_read, self.position)
                if bytes_to_read > 0
                else b""
            )
        except OSError as error:
            raise StorageError("a read failed") from error
        buffer[: len(data)] = data
        self.position += len(data)
        return len(data)

    def close(self) -> None:
        self.file.close()
        io.RawIOBase.close(self)
