"""Exact ranks, quantiles and sequential ids, without sorting a whole group in one task.

A window over a whole group, like Spark's exact ``percentile``, moves all the group's values to a single
partition. This module range-partitions the rows into blocks instead. Each block is sorted independently and
offset by the total of the preceding blocks, which requires only one summary row per block.
"""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from ceteris.expressions import Expression, as_column, literal, quoted
from ceteris.frames import get_shuffle_partitions
from ceteris.operators.reshape import unpivot_numeric
from ceteris.workspace import checkpoint

MAX_BLOCKS = 8192
# Maximum rank error of the quantile sketch, as a fraction of the row count.
SKETCH_ERROR = 1e-4
BRACKET_MARGIN = 3 * SKETCH_ERROR
# Maximum number of distinct values to sort as a single block.
ONE_BLOCK = 200_000
# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def running_total(
    df: DataFrame,
    amount: Expression,
    by: Sequence[str],
    order_by: str,
    block: Expression,
) -> DataFrame:
    """Add ``total_before``, the sum of ``amount`` over the group's preceding rows, and ``group_total``.

    ``block`` must be non-decreasing in ``order_by``; each window sorts at most one block of one group.
    """
    summed = running_totals(
        df.withColumn("_amount", as_column(amount)), ["_amount"], by, order_by, block
    )
    return summed.withColumnsRenamed(
        {"_amount_before": "total_before", "_amount_total": "group_total"}
    ).drop("_amount")


def running_totals(
    df: DataFrame,
    amounts: Sequence[str],
    by: Sequence[str],
    order_by: str,
    block: Expression,
) -> DataFrame:
    """Compute :func:`running_total` for several columns at once, as ``<amount>_before`` and ``<amount>_total``."""
    rows = df.withColumn("_block", as_column(block))
    group_window = Window.partitionBy(*by)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = rows.groupBy(*by, "_block").agg(
        *[expr(f"ifnull(sum({name}), 0) AS {name}") for name in amounts]
    )
    # To avoid a join, give each block an offset row that sorts first and holds the total of the preceding blocks.
    offset_rows = block_totals.select(
        *by,
        "_block",
        *[F.sum(name).over(preceding_blocks).alias(name) for name in amounts],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts],
    )
    is_data_row = isnull(f"{amounts[0]}_total")
    preceding_rows = (
        Window.partitionBy(*by, "_block")
        .orderBy(is_data_row, order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = [
        coalesce(F.sum(name).over(preceding_rows), lit(0)).alias(f"{name}_before")
        for name in amounts
    ]
    sums += [
        F.max(f"{name}_total").over(preceding_rows).alias(f"{name}_total")
        for name in amounts
    ]
    combined = rows.unionByName(offset_rows, allowMissingColumns=True)
    return (
        combined.select(*map(quoted, df.columns), *sums, is_data_row.alias("_is_row"))
        .filter("_is_row")
        .drop("_is_row")
    )


def with_value_blocks(df: DataFrame) -> DataFrame:
    """Add ``block``, which buckets ``value`` into ascending ranges of similar row count. ``df`` is scanned twice."""
    n_blocks = min(2 * get_shuffle_partitions(df), MAX_BLOCKS)
    # The boundaries only affect load balancing. Results are exact wherever they fall.
    boundaries = df.approxQuantile(
        "value", [i / n_blocks for i in range(1, n_blocks)], 0.25 / n_blocks
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    return Bucketizer(splits=splits, inputCol="value", outputCol="block").transform(df)


def value_counts(df: DataFrame, value: Expression, by: Sequence[str] = ()) -> DataFrame:
    """Return the frequency ``n`` of each distinct non-missing ``value`` per group. The result is checkpointed."""
    values = df.select(*by, as_column(value).cast("double").alias("value")).dropna(
        subset="value"
    )
    return checkpoint(values.groupBy(*by, "value").agg(count("*").alias("n")))


def cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extend :func:`value_counts` with ``n_below``, the group's count of smaller values, and ``n_total``."""
    summed = running_total(
        with_value_blocks(counts), "n", by, "value", "int(block)"
    ).drop("block")
    return summed.withColumnsRenamed(
        {"total_before": "n_below", "group_total": "n_total"}
    )


def cumulative_counts_near(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute :func:`cumulative_counts` by ``variable``, exact at the given quantiles and approximate elsewhere.

    A sketch brackets each quantile. Values between brackets are rounded up to the next one, which preserves the
    requested quantiles and leaves very little to shuffle, at the cost of scanning ``df`` three times.
    """
    names = [f"_v{i}" for i in range(len(columns))]
    values = df.selectExpr(
        *[f"nanvl(double({quoted(column)}), NULL)" for column in columns]
    ).toDF(*names)
    non_null_counts = values.selectExpr(*[f"count({name})" for name in names]).first()
    # Only coarsen columns large enough for the bracket margin to span a few rows.
    if large_columns := [
        name for name, n in zip(names, non_null_counts) if n * SKETCH_ERROR > 2
    ]:
        values = _coarsen_values(values, large_columns, probabilities)
    stacked = unpivot_numeric(values.toDF(*columns), columns)

    bracket_fraction = 2 * (BRACKET_MARGIN + SKETCH_ERROR)
    if max(non_null_counts) * bracket_fraction * len(probabilities) > ONE_BLOCK:
        return cumulative_counts(
            value_counts(stacked, "value", ["variable"]), ["variable"]
        )
    counts = stacked.dropna().groupBy("variable", "value").agg(count("*").alias("n"))
    return counts.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY variable ORDER BY value) - n AS n_below",
        "sum(n) OVER (PARTITION BY variable) AS n_total",
    )


def _coarsen_values(
    values: DataFrame, names: list[str], probabilities: Sequence[float]
) -> DataFrame:
    bracket_probs = [
        min(max(p + sign * BRACKET_MARGIN, 0.0), 1.0)
        for p in probabilities
        for sign in (-1, 1)
    ]
    splits, coarsened_cols = [], {}
    for name, bounds in zip(
        names, values.approxQuantile(names, [*bracket_probs, 1.0, 1.0], SKETCH_ERROR)
    ):
        brackets = sorted(zip(bounds[::2], bounds[1::2]))
        edges = {
            edge
            for low, high in brackets
            for edge in (low, math.nextafter(high, math.inf))
        }
        starts = [-math.inf, *sorted(filter(math.isfinite, edges | {1.0}))]
        representatives = ", ".join(
            literal(_get_range_representative(start, brackets)) for start in starts
        )
        splits.append([*starts, math.inf])
        coarsened_cols[name] = expr(
            f"coalesce(get(array({representatives}), int({name}_range)), {name})"
        )
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=names,
        outputCols=[f"{name}_range" for name in names],
    )
    return (
        bucketizer.transform(values).withColumns(coarsened_cols).select(values.columns)
    )


def _get_range_representative(
    start: float, brackets: list[tuple[float, float]]
) -> float | None:
    """Return the next bracket's lower bound, or None if ``start`` is inside a bracket or past the last one."""
    low = next((low for low, high in brackets if high >= start), start)
    return low if low > start else None


def quantile(p: float) -> Column:
    """Build an aggregate over :func:`cumulative_counts` for the value at position p(n-1), linearly interpolated."""
    position = f"({literal(float(p))} * (n_total - 1))"
    low = f"max(if(n_below <= floor({position}), value, NULL))"
    high = f"max(if(n_below <= ceil({position}), value, NULL))"
    return expr(f"{low} + ({high} - {low}) * max({position} - floor({position}))")


def quantiles(
    df: DataFrame,
    value: Expression,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles per group, with one column for each name in ``probabilities``."""
    ranked = cumulative_counts(value_counts(df, value, by), by)
    return ranked.groupBy(*by).agg(
        *[quantile(p).alias(name) for name, p in probabilities.items()]
    )


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Assign consecutive ids to all rows in the given order."""
    # Use the source partition id as a tiebreaker so that rows with equal keys can spread over several partitions.
    partitioned = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *order_by, "_source"
    )
    ordered = partitioned.sortWithinPartitions(*order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    # Range boundaries are sampled, so checkpoint to fix them before counting the rows in each partition.
    indexed = checkpoint(ordered.drop("_source"))
    partition_id = f"int(shiftright(_place, {_ROW_INDEX_BITS}))"
    sizes = dict(indexed.groupBy(expr(partition_id)).count().collect())
    offsets = itertools.accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    offset_sql = (
        f"get(array({', '.join(f'{offset}L' for offset in offsets)}), {partition_id})"
    )
    return indexed.select(
        expr(f"{offset_sql} + _place % {1 << _ROW_INDEX_BITS}").alias(name), *df.columns
    )
