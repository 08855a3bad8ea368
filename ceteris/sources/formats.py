"""Read and write CSV, TSV, JSON, ORC and Parquet with options for lossless round trips."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.types import StructType

from ceteris.expressions import quoted
from ceteris.functions.parsing import parse_as

NULL_TOKEN = r"\N"

_DELIMITED_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMATS = {
    "csv": ("csv", _DELIMITED_OPTIONS),
    "tsv": ("csv", _DELIMITED_OPTIONS | {"sep": "\t"}),
    "json": ("json", {}),
    "orc": ("orc", {}),
    "parquet": ("parquet", {}),
}
# Gzip is not splittable (one task reads each file), so cap the records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "50000",
}
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Backslash escapes that keep each CSV or TSV record on a single line.
_ESCAPES = {"\\": r"\b", "\n": r"\n", "\r": r"\r"}


def write_as(df: DataFrame, path: str, file_format: str, gzip: bool = False) -> None:
    """Write ``df`` so that :func:`read_as` can restore it exactly.

    In CSV and TSV, nulls are written as ``\\N`` to distinguish them from empty strings, and line breaks are
    escaped to keep large files splittable. For external tools, use :func:`write_csv`, which applies standard quoting.
    ``gzip`` compresses the text formats; ORC and Parquet have built-in compression.
    """
    spark_format, options = _FORMATS[file_format]
    if spark_format == "csv":
        df = _replace_in_string_columns(df, list(_ESCAPES.items()))
    if gzip and spark_format in ("csv", "json"):
        options = options | _GZIP_OPTIONS
    df.write.save(
        path, spark_format, nullValue=NULL_TOKEN, **options, **_TIMESTAMP_OPTIONS
    )


def read_as(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read data written by :func:`write_as`, failing on any record that does not match ``schema``."""
    spark_format, options = _FORMATS[file_format]
    df = spark.read.load(
        path, spark_format, schema, mode="FAILFAST", nullValue=NULL_TOKEN, **options
    )
    if spark_format == "csv":
        df = _replace_in_string_columns(
            df, [(escaped, char) for char, escaped in reversed(_ESCAPES.items())]
        )
    return df


def convert(
    df: DataFrame, path: str, file_format: str, gzip: bool = False
) -> DataFrame:
    """Write ``df`` in ``file_format`` and read it back."""
    write_as(df, path, file_format, gzip)
    return read_as(df.sparkSession, path, file_format, df.schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Export standard CSV with a header, compatible with spreadsheets and statistics packages."""
    df.write.save(path, "csv", **_DELIMITED_OPTIONS)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    missing: Sequence[str] = ("NA",),
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header.

    ``schema`` selects columns by name, regardless of their order or any extra columns; values that cannot
    be cast become null. Without it, all columns are read and their types inferred. ``multiline``
    allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    reader = spark.read.options(
        **_DELIMITED_OPTIONS,
        inferSchema=schema is None,
        enforceSchema=False,
        multiLine=multiline,
    )
    try:
        df = reader.csv(path, nullValue=missing[0] if missing else None)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no CSV file at {path}") from None
        raise
    df = df.replace(list(missing), None) if len(missing) > 1 else df
    if schema is None:
        return df
    fields = StructType.fromDDL(schema)
    if missing_columns := [name for name in fields.names if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df.select(
        [
            parse_as(quoted(field.name), field.dataType).alias(field.name)
            for field in fields
        ]
    )


def _replace_in_string_columns(
    df: DataFrame, replacements: Sequence[tuple[str, str]]
) -> DataFrame:
    columns = {
        name: col(quoted(name)) for name, dtype in df.dtypes if dtype == "string"
    }
    for old, new in replacements:
        columns = {
            name: replace(column, lit(old), lit(new))
            for name, column in columns.items()
        }
    return df.withColumns(columns)
