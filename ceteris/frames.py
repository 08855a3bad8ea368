"""DataFrame utilities for moving small results between Python and Spark and controlling parallelism."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Training data gets one partition per 1,000 rows up to this cap, or one per 500,000 rows if that gives more.
SMALL_TABLE_PARTITIONS = 8
# Number of narrow numeric rows a task can sort or aggregate without spilling.
TASK_ROWS = 1_500_000


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local records. Fields not in ``schema`` are ignored and missing fields are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    struct = struct.toNullable()
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise ValueError rather than truncate if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame, n_rows: float) -> int:
    """Estimate the partitions needed to use all cores and sort or aggregate ``n_rows`` narrow rows without spilling."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort based only on the data, so training is reproducible on any cluster."""
    n_rows = df.count()
    n_partitions = max(
        min(SMALL_TABLE_PARTITIONS, n_rows // 1_000), n_rows // 500_000, 1
    )
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def find_group_starts(keys: pa.Array) -> np.ndarray:
    """Return the start index of each run of equal keys. Keys must be non-null."""
    key_changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.append(len(keys) > 0, key_changed))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition sorted by ``key`` so that no group is split across batches.

    A batch can hold many small groups, which avoids the one-batch-per-group overhead of a grouped UDF.
    """
    buffer = []
    for batch in filter(len, batches):
        last_group_start = find_group_starts(batch[key])[-1]
        if last_group_start or (buffer and buffer[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
