"""A Parquet table partitioned by period, so that partitions can be read or overwritten independently."""

import posixpath
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ceteris.sources.outputs import REPLACED_FOLDER
from ceteris.sources.paths import children, move, path_exists

# Spark's placeholder for a null value in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PeriodPartitionedTable:
    """A table with Hive-style partitioning on the integer column ``period``, such as a year.

    Period ranges are inclusive, and a bound of None leaves that end open. Rows with a null period are included
    only when both bounds are None. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    schema: StructType
    period: str

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self, first: int | None = None, last: int | None = None) -> DataFrame:
        """Read a range of periods. Partition pruning skips all other files."""
        return self._within(
            self.spark.read.schema(self.schema).parquet(self.path), first, last
        )

    def refresh(
        self, df: DataFrame, first: int | None = None, last: int | None = None
    ) -> None:
        """Overwrite a range of periods with the rows of ``df`` in that range. Other partitions are untouched.

        New files are fully staged before any partition changes, and the initial load is published in one move.
        Replaced partitions are archived under ``_replaced``, which readers ignore and the owner may clean up.
        If a refresh fails partway, rerun it.
        """
        staging_path = (
            f"{posixpath.dirname(self.path) or '.'}/_incoming-{uuid.uuid4().hex}"
        )
        # Rebalance so that small partitions get one file each and large ones are split across tasks.
        in_range_df = self._within(df.to(self.schema), first, last).hint(
            "rebalance", self.period
        )
        in_range_df.write.partitionBy(self.period).parquet(staging_path)
        if not self.exists():
            move(self.spark, staging_path, self.path)
            return
        archive_path = f"{self.path}/{REPLACED_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        old_partitions, new_partitions = (
            self._folders(folder, first, last) for folder in (self.path, staging_path)
        )
        for name in sorted(old_partitions | new_partitions):
            if name in old_partitions:
                move(self.spark, f"{self.path}/{name}", f"{archive_path}/{name}")
            if name in new_partitions:
                move(self.spark, f"{staging_path}/{name}", f"{self.path}/{name}")

    def _within(self, df: DataFrame, first: int | None, last: int | None) -> DataFrame:
        df = df if first is None else df.filter(col(self.period) >= first)
        return df if last is None else df.filter(col(self.period) <= last)

    def _folders(self, folder: str, first: int | None, last: int | None) -> set[str]:
        """Return the partition folder names for a range of periods."""

        def is_in_range(value: str) -> bool:
            if value == _NULL_PARTITION:
                return first is None and last is None
            return (first is None or first <= int(value)) and (
                last is None or int(value) <= last
            )

        name_parts = (
            posixpath.basename(child).partition("=")
            for child in children(self.spark, folder)
        )
        return {
            f"{column}={value}"
            for column, _, value in name_parts
            if column == self.period and is_in_range(value)
        }
