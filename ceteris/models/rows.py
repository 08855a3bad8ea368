"""Aggregate and score numeric DataFrames in NumPy blocks.

Cross-products of many columns are far faster through BLAS than as hundreds of SQL aggregates,
and repeated passes need no further Spark code generation.
"""

import functools
import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, spark_partition_id, struct

from ceteris.expressions import Expression
from ceteris.frames import cached

# Up to this many partial results are collected directly to the driver; more are first merged on the executors.
MAX_DIRECT_MERGE_PARTIALS = 32


def add(left: Any, right: Any) -> Any:
    """Add two numbers or arrays, or two identically nested sequences of them, element-wise."""
    if isinstance(left, (tuple, list)):
        return tuple(map(add, left, right))
    return left + right


def make_label_combiner(
    combine: Callable[[Any, Any], Any],
) -> Callable[[dict, dict], dict]:
    """Return a function that merges two dictionaries of summaries, applying ``combine`` where keys overlap."""
    return (
        lambda left, right: left
        | right
        | {key: combine(left[key], right[key]) for key in left if key in right}
    )


def split_by_label(block: np.ndarray) -> dict[int, np.ndarray]:
    """Group a block by its first column, a small integer label such as a fold, and drop that column."""
    return {
        int(label): block[block[:, 0] == label, 1:] for label in np.unique(block[:, 0])
    }


def merge_partials(
    partials_df: DataFrame, combine: Callable[[Any, Any], Any] = add
) -> Any:
    """Combine a column of pickled summaries, at most one per partition. Return None if there are none."""
    rdd = partials_df.rdd
    if rdd.getNumPartitions() <= MAX_DIRECT_MERGE_PARTIALS:
        summaries = [pickle.loads(partial) for (partial,) in rdd.collect()]
        return functools.reduce(combine, summaries) if summaries else None

    def merge(left, right):
        return (
            right if left is None else left if right is None else combine(left, right)
        )

    depth = math.ceil(math.log(rdd.getNumPartitions(), MAX_DIRECT_MERGE_PARTIALS))
    return rdd.map(lambda row: pickle.loads(row[0])).treeAggregate(
        None, merge, merge, depth
    )


@dataclass(frozen=True)
class NumericRows:
    """A DataFrame of ``width`` numbers per row, with a reader that converts its Arrow batches to matrices."""

    frame: DataFrame
    width: int
    read: Callable[[pa.RecordBatch], Iterable[np.ndarray]]

    @classmethod
    def of(cls, df: DataFrame, columns: Iterable[Expression]) -> "NumericRows":
        """Select ``columns`` from ``df``, keeping only the rows in which all of them are finite."""
        double_cols = _as_doubles(columns)

        def read_complete_rows(batch: pa.RecordBatch) -> list[np.ndarray]:
            block = as_matrix(batch.columns)
            return [block[np.isfinite(block).all(axis=1)]]

        return cls(df.select(double_cols), len(double_cols), read_complete_rows)

    @classmethod
    def of_runs(cls, df: DataFrame, run_col: Column, width: int) -> "NumericRows":
        """Wrap runs of rows that must stay contiguous and ordered. ``run_col`` is an array of arrays of doubles."""

        def flatten_runs(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [batch.column(0).flatten().flatten().to_numpy().reshape(-1, width)]

        return cls(df.select(run_col), width, flatten_runs)

    @contextmanager
    def cached(self) -> Iterator["NumericRows"]:
        """Cache the rows on the executors as binary blocks, for repeated passes."""
        read, width = self.read, self.width

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {"block": [block.tobytes() for block in read(batch)]}
                )

        def deserialize(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            return (
                np.frombuffer(block.as_buffer()).reshape(-1, width)
                for block in batch.column(0)
            )

        with cached(self.frame.mapInArrow(serialize, "block binary")) as blocks_df:
            yield NumericRows(blocks_df, width, deserialize)

    def reduce(
        self,
        summarize: Callable[[np.ndarray], Any],
        combine: Callable[[Any, Any], Any] = add,
    ) -> Any:
        """Summarise every block and combine the summaries in a single pass. Return None if there are no rows."""
        read = self.read

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = (
                summarize(block)
                for batch in batches
                for block in read(batch)
                if len(block)
            )
            if (first := next(summaries, None)) is not None:
                yield pa.record_batch(
                    {
                        "partial": [
                            pickle.dumps(functools.reduce(combine, summaries, first))
                        ]
                    }
                )

        return merge_partials(
            self.frame.mapInArrow(aggregate_partition, "partial binary"), combine
        )

    def reduce_by_label(
        self,
        summarize: Callable[[Iterator[np.ndarray]], Iterable[tuple[int, Any]]],
        combine: Callable[[Any, Any], Any],
        finalize: Callable[[int, Any], Any],
    ) -> dict[int, Any]:
        """Aggregate by label in a single pass, for summaries too large to collect to the driver.

        ``summarize`` produces one summary per label from a partition's blocks. Each label's summaries are combined
        on an executor, and only the output of ``finalize`` is collected.
        """
        read = self.read

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for label, summary in summarize(
                block for batch in batches for block in read(batch) if len(block)
            ):
                yield pa.record_batch(
                    {"label": [label], "partial": [pickle.dumps(summary)]}
                )

        def merge_and_finalize(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["label"].to_pylist(), batch["partial"])
            )
            for label, group in itertools.groupby(rows, lambda row: row[0]):
                merged = functools.reduce(
                    combine, (pickle.loads(partial.as_buffer()) for _, partial in group)
                )
                yield pa.record_batch(
                    {
                        "label": [label],
                        "result": [pickle.dumps(finalize(label, merged))],
                    }
                )

        partials_df = self.frame.mapInArrow(
            aggregate_partition, "label bigint, partial binary"
        )
        partials_df = partials_df.withColumn("origin", spark_partition_id())
        partitioned_df = partials_df.repartition("label").sortWithinPartitions(
            "label", "origin"
        )
        results = partitioned_df.mapInArrow(
            merge_and_finalize, "label bigint, result binary"
        ).collect()
        return {label: pickle.loads(result) for label, result in results}


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns of doubles into a matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def prepend_intercept(x: np.ndarray) -> np.ndarray:
    """Prepend a column of ones to ``x`` for the intercept."""
    return np.column_stack([np.ones(len(x), x.dtype), x])


def score_rows(
    columns: Iterable[Expression], score_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Return an array column of each row's scores from the vectorised ``score_fn``, or null for incomplete rows."""

    @arrow_udf("array<double>")
    def score_batch(rows: pa.Array) -> pa.Array:
        block = as_matrix(rows.flatten())
        incomplete = ~np.isfinite(block).all(axis=1)
        block[incomplete] = 0
        scores = np.asarray(score_fn(block), float).reshape(len(block), -1)
        offsets = np.arange(len(block) + 1, dtype=np.int32) * scores.shape[1]
        return pa.ListArray.from_arrays(
            offsets, scores.ravel(), mask=pa.array(incomplete)
        )

    return score_batch(struct(_as_doubles(columns)))


def _as_doubles(columns: Iterable[Expression]) -> list[Column]:
    return [
        (
            expr(f"double({column}) AS c{i}")
            if isinstance(column, str)
            else column.cast("double").alias(f"c{i}")
        )
        for i, column in enumerate(columns)
    ]
