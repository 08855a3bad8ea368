"""Read tables by name from a folder of Parquet datasets or a JDBC database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

DEFAULT_JDBC_CONNECTIONS = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a multi-file dataset."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


class TableSource(Protocol):
    """Provides tables by name. Downstream filters and projections are pushed down to the source."""

    def table(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetSource:
    """A folder with one Parquet dataset per table."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


@dataclass(frozen=True)
class DatabaseSource:
    """A JDBC source with filter and projection pushdown.

    Tables in ``split_by`` are read in ``connections`` range partitions of the given numeric or date
    column. Other tables use a single connection. ``names`` maps logical table names to database table names.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    split_by: Mapping[str, str] = field(default_factory=dict)
    connections: int = DEFAULT_JDBC_CONNECTIONS

    def table(self, name: str) -> DataFrame:
        table = self.names.get(name, name)
        partition_col = self.split_by.get(name)
        if partition_col is None:
            return self._load(table)
        # Compute the bounds in the database because Spark would fetch the entire column to find them.
        quoted_col = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(partition_col)
        bounds_df = self._load(
            f"(SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM {table}) extremes"
        )
        low, high = bounds_df.selectExpr("string(lowest)", "string(highest)").first()
        if low is None:
            return self._load(table)
        options = {
            "partitionColumn": partition_col,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        return self._load(table, **options)

    def _load(self, table: str, **options) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, dbtable=table, fetchsize="10000"
        )
        return reader.options(**self.properties).load(**options)


def open_source(
    spark: SparkSession, source: str | TableSource, **database_options
) -> TableSource:
    """Create a source from a folder path or a ``jdbc:`` URL. An existing source is returned unchanged.

    ``database_options`` are passed to :class:`DatabaseSource` and apply only to JDBC URLs.
    """
    if not isinstance(source, str):
        return source
    if source.startswith("jdbc:"):
        return DatabaseSource(spark, source, **database_options)
    return ParquetSource(spark, source)
