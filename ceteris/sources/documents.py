"""A whole-file text reader and the result type returned by parsers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


@dataclass(frozen=True)
class ParseResult:
    """Accepted and rejected records in one DataFrame, so a single parse produces both.

    ``rows`` has a ``problem`` column (null for accepted records) and a ``raw`` column with the text of
    rejected records. ``origin`` lists the columns that identify each row's source.
    """

    rows: DataFrame
    origin: list[str]

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter("problem IS NULL").drop("problem", "raw")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter("problem IS NOT NULL").select(
            *self.origin, "problem", "raw"
        )


def get_passthrough_columns(documents: DataFrame, content_col: str) -> list[str]:
    """Return all column names except ``content_col``. Parsers copy these columns to every output row."""
    return [name for name in documents.columns if name != content_col]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each text file under ``folder`` as one row with ``path`` and ``body`` columns."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files.select(
        col("_metadata.file_path").alias("path"), col("value").alias("body")
    )
