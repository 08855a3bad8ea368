"""Apply user-defined Python functions (UDFs) per value, group or row using Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    pandas_udf,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    udf,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from ceteris.operators.joins import lookup
from ceteris.workspace import checkpoint

BATCH_ROWS = 50_000
MAX_GROUP_ROWS = 2_000_000


@dataclass(frozen=True)
class UserFunction:
    """A Python function and its Spark return type (the type of each yielded value when expanding rows)."""

    call: Callable[..., Any]
    returns: str


@dataclass(frozen=True)
class TableFunction:
    """A grouped map function returning a pandas DataFrame of any length with schema ``returns``, or None.

    ``condense`` is an optional combiner for groups too large for one task. It must reduce any subset of a group to
    fewer rows with the same columns, such that ``call`` gives the same result on the reduced rows as on the full group.
    """

    call: Callable[[pd.DataFrame], pd.DataFrame | None]
    returns: str
    condense: Callable[[pd.DataFrame], pd.DataFrame | None] | None = None


class GroupTooLargeError(ValueError):
    """Raised when a group is too large for one task and cannot be reduced to fit."""


def map_values(function: UserFunction, *columns: str) -> Column:
    """Apply ``function`` to ``columns`` as an Arrow-optimised scalar UDF."""
    return udf(function.call, function.returns, useArrow=True)(*columns)


def reduce_group(function: UserFunction, column: str, order_by: str) -> Column:
    """Return an aggregate that calls ``function`` on a pandas Series of each group's values, sorted by ``order_by``.

    Arbitrary functions do not support partial aggregation, so choose keys that keep group sizes bounded.
    """
    func = function.call

    # A scalar pandas UDF handles many groups per batch, avoiding a grouped UDF's overhead of one batch per group.
    @pandas_udf(function.returns)
    def reduce_batch(groups: pd.Series) -> pd.Series:
        return pd.Series([func(pd.Series(values)) for values in groups])

    return reduce_batch(
        sort_array(collect_list(struct(order_by, col(column).alias("_value"))))[
            "_value"
        ]
    )


def apply_groups(
    df: DataFrame,
    by: Sequence[str],
    function: TableFunction,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply ``function`` to each group, including its key columns, and prepend the keys to every output row.

    Null is a valid key, and row order is not guaranteed. To limit each task to roughly ``max_rows``, larger groups
    are salted and reduced in parallel with ``function.condense``, repeatedly if needed. If that is not possible,
    :class:`GroupTooLargeError` is raised; groups are never truncated. ``df`` is read twice.
    """
    return_schema = StructType.fromDDL(function.returns)
    max_size = None
    while True:
        oversized_df = checkpoint(
            df.groupBy(*by)
            .agg(count("*").alias("_rows"))
            .where(col("_rows") > max_rows)
        )
        prev_max_size = max_size
        max_size = oversized_df.agg(F.max("_rows")).first()[0]
        if not max_size:
            return _apply_per_group(df, by, by, function.call, return_schema)
        if not function.condense or (prev_max_size and max_size > 0.9 * prev_max_size):
            raise GroupTooLargeError(
                f"a group has {max_size:,} rows and cannot be condensed to {max_rows:,}"
            )
        # Hashing the source partition ID spreads even identical rows, and is deterministic across task retries.
        row_hash = xxhash64(spark_partition_id(), to_json(struct(*df.columns)))
        salted_df = lookup(df.withColumn("_draw", row_hash), oversized_df, by)
        salted_df = salted_df.withColumn(
            "_part", expr(f"pmod(_draw, ceil(_rows / {max_rows}))")
        ).drop("_draw", "_rows")
        reduced_df = checkpoint(
            _apply_per_group(
                salted_df, [*by, "_part"], by, function.condense, df.schema
            )
        )
        df = lookup(df, oversized_df, by, "left_anti").unionByName(reduced_df)


def expand_rows(df: DataFrame, function: UserFunction, output_col: str) -> DataFrame:
    """Call ``function`` on each row as a dict and emit the row once per yielded value, stored in ``output_col``."""
    func = function.call
    dtype = DataType.fromDDL(function.returns)
    arrow_type = to_arrow_type(dtype)

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_values = (
                (index, value)
                for index, row in enumerate(batch.to_pylist())
                for value in func(row)
            )
            while chunk := list(islice(indexed_values, BATCH_ROWS)):
                row_indices, values = zip(*chunk)
                yield batch.take(pa.array(row_indices)).append_column(
                    output_col, pa.array(values, arrow_type)
                )

    return df.mapInArrow(
        expand_batches, StructType([*df.schema, StructField(output_col, dtype)])
    )


def _apply_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    keys: Sequence[str],
    func: Callable,
    return_schema: StructType,
) -> DataFrame:
    """Apply ``func`` per group. Output ``keys`` bypass pandas, which casts integer columns with nulls to float."""
    value_schema = StructType(
        [field for field in return_schema.toNullable() if field.name not in keys]
    )
    arrow_schema = to_arrow_schema(value_schema)
    internal_cols = [name for name in group_cols if name not in keys]

    def apply_to_group(group: pa.Table) -> pa.Table:
        result_pdf = func(group.drop_columns(internal_cols).to_pandas())
        if result_pdf is None or result_pdf.empty:
            result_table = arrow_schema.empty_table()
        else:
            result_table = pa.Table.from_pandas(
                result_pdf, arrow_schema, preserve_index=False, nthreads=1
            )
        key_arrays = [pa.repeat(group[name][0], len(result_table)) for name in keys]
        return pa.table(
            [*key_arrays, *result_table.columns], [*keys, *result_table.column_names]
        )

    output_schema = StructType([*(df.schema[name] for name in keys), *value_schema])
    return df.groupBy(*group_cols).applyInArrow(apply_to_group, output_schema)
