"""Relational operators: deduplication, top-k, unions, column cleanup and SQL queries."""

import functools
from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    struct,
    trim,
    when,
)

from ceteris.expressions import Expression, as_column, quoted


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep: Literal["first", "last"] = "last",
) -> DataFrame:
    """Keep the first or last row per key in ``order_by`` order, with nulls sorting first.

    Ties are broken by the remaining columns, so the result never depends on input order. Partial
    aggregation means each task shuffles only one row per key, however many duplicates there are.
    """
    other_cols = [name for name in df.columns if name not in [*keys, *order_by]]
    agg_func = {"first": F.min, "last": F.max}[keep]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row")
    )
    return deduplicated_df.selectExpr(
        *[quoted(c) if c in keys else f"_row.{quoted(c)}" for c in df.columns]
    )


def top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    by: Sequence[str] = (),
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows overall or per group, numbered from 1 in ``rank_col``.

    Spark limits each group to ``k`` rows in every task before the shuffle.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def outside_range(
    value: Expression, low: Any, high: Any, keep_null: bool = True
) -> Column:
    """Negate an inclusive ``BETWEEN``, returning ``keep_null`` where the result would be null."""
    return coalesce(~as_column(value).between(low, high), lit(keep_null))


def union_by_name(
    dfs: Sequence[DataFrame] | Mapping[str, DataFrame], label_col: str = "source"
) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null. A mapping's keys are stored in ``label_col``."""
    if isinstance(dfs, Mapping):
        dfs = [df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()]
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def tag_samples(
    df: DataFrame, samples: Mapping[str, Expression], label_col: str
) -> DataFrame:
    """Emit each row once per sample whose condition it meets, to allow grouping by overlapping samples."""
    sample_names = array(
        *[when(as_column(condition), name) for name, condition in samples.items()]
    )
    return df.withColumn(label_col, explode(array_compact(sample_names)))


def drop_columns_by_prefix(df: DataFrame, *prefixes: str) -> DataFrame:
    """Drop the columns whose name starts with one of ``prefixes``."""
    return df.drop(*[name for name in df.columns if name.startswith(prefixes)])


def try_cast_columns(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    """Cast ``columns`` to ``dtype``; values that cannot be cast become null."""
    return df.withColumns({name: col(quoted(name)).try_cast(dtype) for name in columns})


def trim_text(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column."""
    return df.withColumns(
        {name: trim(quoted(name)) for name, dtype in df.dtypes if dtype == "string"}
    )


def query_views(
    spark: SparkSession,
    query: str,
    views: Mapping[str, DataFrame],
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``views`` as temporary views, then run ``query`` with its ``:name`` parameters bound to ``params``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, dict(params or {}))
