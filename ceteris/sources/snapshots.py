"""Versioned Parquet tables that allow reads during writes and tolerate interrupted writes.

Each change is a regular Spark write to a new folder under the next version number. It is committed once
Spark's ``_SUCCESS`` marker exists, so readers never see a partial write. Version numbers are contiguous,
so the latest is found by binary search without listing the history. Assumes a single writer.
Nothing is deleted here; ``superseded()`` lists the folders that are eligible for cleanup.
"""

import bisect
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ceteris.frames import create_local_df
from ceteris.operators.relational import deduplicate_by_key
from ceteris.sources.paths import children, path_exists


@dataclass(frozen=True)
class _VersionStore:
    """Version folders under ``path``, numbered from 1. Each holds one committed write and any failed attempts."""

    spark: SparkSession
    path: str

    def place(self, version: int) -> str:
        return f"{self.path}/v{version:09d}"

    def folder(self, version: int) -> str | None:
        attempts = children(self.spark, self.place(version))
        return next(
            (
                attempt
                for attempt in attempts
                if path_exists(self.spark, f"{attempt}/_SUCCESS")
            ),
            None,
        )

    def newest(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        upper = 1
        while self.folder(upper):
            upper *= 2
        return (
            bisect.bisect(
                range(upper),
                False,
                upper // 2 + 1,
                key=lambda version: not self.folder(version),
            )
            - 1
        )

    def write(self, version: int, df: DataFrame) -> str:
        folder = f"{self.place(version)}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return folder


class SnapshotTable:
    """A table where each write replaces the contents with a full snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = _VersionStore(spark, path)

    def exists(self) -> bool:
        return self.versions.folder(1) is not None

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"no table has been written to {self.versions.path}"
            )
        return self.spark.read.parquet(self.versions.folder(self.versions.newest()))

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new snapshot and read it back. ``df`` may be derived from :meth:`read`."""
        return self.spark.read.schema(df.schema).parquet(
            self.versions.write(self.versions.newest() + 1, df)
        )

    def superseded(self) -> list[str]:
        return [
            self.versions.place(version) for version in range(1, self.versions.newest())
        ]


class UpsertTable:
    """A merge-on-read table with one row per key: upserts write only their own rows, and reads deduplicate.

    The row with the greatest ``order_by`` is kept for each key, so upserts are idempotent and order-independent.
    Compaction is tiered: every ``fan_in``-th version merges the versions since the previous compaction, every
    ``fan_in``-th compaction merges those compacted versions, and so on. After n upserts, a read opens
    O(log n) folders and each row has been rewritten O(log n) times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        order_by: Sequence[str],
        fan_in: int = 10,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.versions = _VersionStore(spark, path)
        self.schema = schema
        self.keys = keys
        self.order_by = order_by
        self.fan_in = fan_in

    def read(self) -> DataFrame:
        versions = list(self._live(self.versions.newest()))
        if not versions:
            return create_local_df(self.spark, [], self.schema)
        return (
            deduplicate_by_key(self._rows(versions), self.keys, self.order_by)
            if len(versions) > 1
            else self._rows(versions)
        )

    def upsert(self, updates_df: DataFrame) -> None:
        version = self.versions.newest() + 1
        if versions_to_compact := [
            prior
            for prior in self._live(version - 1)
            if prior > version - self._span(version)
        ]:
            updates_df = self._rows(versions_to_compact).unionByName(updates_df)
        self.versions.write(
            version, deduplicate_by_key(updates_df, self.keys, self.order_by)
        )

    def superseded(self) -> list[str]:
        latest = self.versions.newest()
        return [
            self.versions.place(version)
            for version in sorted(set(range(1, latest)) - set(self._live(latest)))
        ]

    def _span(self, version: int) -> int:
        """Return the number of upserts a version covers, including its own."""
        return (
            1
            if version % self.fan_in
            else self.fan_in * self._span(version // self.fan_in)
        )

    def _live(self, version: int) -> Iterator[int]:
        """Yield the versions needed to reconstruct the table as of ``version``."""
        while version:
            yield version
            version -= self._span(version)

    def _rows(self, versions: list[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(self.versions.folder, versions)
        )
