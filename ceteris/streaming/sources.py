"""Streaming sources that read a landing folder or replay a stored table to backfill a streaming job."""

import math
import uuid
from collections.abc import Iterator

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, lit

from ceteris.functions.dates import to_epoch
from ceteris.sources.paths import children, is_file, move, path_exists, get_total_bytes

MAX_BATCH_BYTES = 16 << 30


class SourceChangedError(RuntimeError):
    """Raised when rows that a stream has already ingested are missing from its source."""


def read_landing_stream(
    spark: SparkSession, folder: str, schema: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using an explicit schema.

    Each micro-batch reads as many files as fit in ``batch_bytes``, and at least one.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    batches: int,
    staging_dir: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Replay every row of a Parquet table in about ``batches`` micro-batches, or more if limited by ``batch_bytes``.

    A restarted stream picks up newly added rows. A directory is read in place. A single file cannot be streamed,
    so rows that are not yet staged are copied to ``staging_dir``. If rows have been removed from the file,
    :class:`SourceChangedError` is raised, because a stream cannot retract them.
    """
    if is_file(spark, path):
        _stage_new_rows(spark.read.schema(schema).parquet(path), staging_dir, batches)
        path = staging_dir
    return read_landing_stream(
        spark,
        path,
        schema,
        min(get_total_bytes(spark, path) // batches + 1, batch_bytes),
    )


class OrderedReplay:
    """Replay a table with a unique ``key`` as a ``stream`` of micro-batches ordered by the UTC column ``time_col``.

    Watermarking is only correct when batches arrive in event-time order, but a table's files are unordered. Rows are
    therefore partitioned into time slices, which are moved into the stream's landing folder one at a time.
    """

    def __init__(self, df: DataFrame, key: str, time_col: str, folder: str):
        self.table = df
        self.key = key
        self.time = time_col
        self.folder = folder
        self.spark = df.sparkSession
        self.landing = f"{folder}/landing"
        self.stream = self.spark.readStream.schema(df.schema).parquet(
            f"{self.landing}/*"
        )

    def deliveries(self, n_slices: int) -> Iterator[None]:
        """Deliver new rows to the landing folder in about ``n_slices`` time slices, yielding after each.

        The caller should drain the stream at each yield. Yields at least once, so that a restarted stream can finish
        processing files delivered earlier.
        """
        df = self.table
        if children(self.spark, self.landing):
            landed_df = self.spark.read.schema(df.schema).parquet(f"{self.landing}/*")
            df = df.join(landed_df.select(self.key), self.key, "left_anti")
        df = df.withColumn(
            "_second", ifnull(to_epoch(col(self.time)), lit(0)).cast("double")
        )
        quantiles = df.approxQuantile(
            "_second", [i / n_slices for i in range(n_slices)], 0.1 / n_slices
        )
        splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
        sliced_df = (
            Bucketizer(splits=splits, inputCol="_second", outputCol="slice")
            .transform(df)
            .drop("_second")
        )
        pending_dir = f"{self.folder}/pending/{uuid.uuid4().hex}"
        sliced_df.withColumn("slice", col("slice").cast("int")).write.partitionBy(
            "slice"
        ).parquet(pending_dir)
        slice_paths = [
            path
            for i in range(len(splits))
            if path_exists(self.spark, path := f"{pending_dir}/slice={i}")
        ]
        for path in slice_paths:
            move(self.spark, path, f"{self.landing}/{uuid.uuid4().hex}")
            yield
        if not slice_paths:
            yield


def _stage_new_rows(df: DataFrame, staging_dir: str, batches: int) -> None:
    spark = df.sparkSession
    n_files = batches * max(df.rdd.getNumPartitions(), 1)
    if path_exists(spark, staging_dir):
        staged_df = spark.read.schema(df.schema).parquet(staging_dir)
        if n_missing := staged_df.exceptAll(df).count():
            raise SourceChangedError(
                f"{n_missing} rows in {staging_dir} have left the source; start again in a new folder"
            )
        if staged_df.count() == df.count():
            return
        df = df.exceptAll(staged_df)
    df.repartition(n_files).write.parquet(staging_dir, "append")
