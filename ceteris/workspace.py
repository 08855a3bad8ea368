"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame returned by :func:`checkpoint` in this process to its underlying RDD.
_CHECKPOINTS: WeakKeyDictionary = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared working directory, which must be configured unless Spark runs in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ceteris-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/ceteris-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, truncating its lineage and discarding its size estimate.

    Spark's built-in checkpoint preserves the estimate. Every join multiplies it, so a loop would square it repeatedly
    until query planning dominates the runtime. Without an estimate, join strategies are chosen from runtime statistics.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    checkpointed_jdf = df.checkpoint()._jdf
    rdd = checkpointed_jdf.queryExecution().logical().rdd()
    result = DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            rdd, checkpointed_jdf.schema(), False
        ),
        spark,
    )
    _CHECKPOINTS[result] = rdd
    return result


def cleanup_shuffle_files(df: DataFrame) -> None:
    """Delete the shuffle files of a ``df`` that has been checkpointed, without waiting for garbage collection."""
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)


def drop_checkpoint(df: DataFrame) -> None:
    """Delete the directory that :func:`checkpoint` created for ``df``, which must not be read afterwards.

    This is a no-op for any other DataFrame, including one derived from a checkpoint.
    """
    if (rdd := _CHECKPOINTS.pop(df, None)) is not None:
        spark = df.sparkSession
        checkpoint_dir = spark._jvm.org.apache.hadoop.fs.Path(
            rdd.getCheckpointFile().get()
        )
        checkpoint_dir.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            checkpoint_dir, True
        )


def materialize(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but for large DataFrames: write compressed Parquet so reads can prune columns."""
    path = new_run_folder(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
