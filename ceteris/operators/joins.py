"""Joins that need more than ``DataFrame.join``: point-in-time joins, skewed joins and tiled cross joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ceteris.expressions import quoted
from ceteris.frames import estimate_num_partitions, get_shuffle_partitions

BROADCAST_BYTES = 32 << 20
KEY_BUCKETS = 4096
GRID_TILE_ROWS = 1_000
# Baseline row width in columns, used to scale the row count when sizing partitions.
NARROW_COLUMNS = 4


def join_valid_at(
    rows: DataFrame,
    intervals: DataFrame,
    on: str,
    at: str,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the intervals with the same key where ``start <= at <= end``; a null end is open-ended.

    Overlapping intervals produce multiple rows. The join key keeps this an equi-join, so adaptive query
    execution can split skewed partitions.
    """
    intervals = intervals.withColumnRenamed(on, "_key")
    join_condition = (
        f"{on} = _key AND {start} <= {at} AND ({end} IS NULL OR {at} <= {end})"
    )
    return rows.join(intervals, expr(join_condition), how).drop("_key", start, end)


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Equi-join two DataFrames, adding ``suffixes`` to non-key columns that appear on both sides."""
    overlapping_columns = (set(left.columns) & set(right.columns)) - set(on)
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in overlapping_columns})
        for side, suffix in zip((left, right), suffixes)
    )
    return left.join(right, list(on), how)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` that has few rows per key.

    The join is null-safe: null keys match, as in ``groupBy``. ``how`` is an inner or any left join. Adaptive
    query execution cannot split a skewed join with an aggregate on the same key, so skew is handled here: the
    table is broadcast if small, and otherwise the hot keys are salted. Estimating its size scans the table,
    so checkpoint it first if it is expensive to compute.
    """
    table = table.withColumn("_key", struct(*on)).drop(*on)
    rows = rows.withColumn("_key", struct(*on))
    table_bytes = table.selectExpr(
        f"sum({' + '.join(map(_field_size_sql, table.schema))})"
    ).first()[0]
    if (table_bytes or 0) <= broadcast_bytes:
        return rows.join(broadcast(table), "_key", how).drop("_key")
    return _salted_join(rows, table, how).drop("_key", "_salt")


def tiled_cross_join(
    left: DataFrame, right: DataFrame, tile_rows: int = GRID_TILE_ROWS
) -> DataFrame:
    """Cross join two DataFrames of distinct rows, both of any size. Each is scanned twice.

    The product is partitioned into tiles of about ``tile_rows`` rows per side, with the tile as the join key.
    """
    height, width = (1 + side.count() // tile_rows for side in (left, right))

    def assign_tiles(
        side: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return side.selectExpr(
            "*",
            f"pmod(xxhash64(*), {n_buckets}) AS {bucket_col}",
            f"explode(sequence(0L, {n_replicas - 1})) AS {replica_col}",
        )

    left_tiles = assign_tiles(left, "_row", height, "_column", width)
    right_tiles = assign_tiles(right, "_column", width, "_row", height)
    return left_tiles.join(right_tiles.hint("merge"), ["_row", "_column"]).drop(
        "_row", "_column"
    )


def _field_size_sql(field: StructField) -> str:
    """Return a SQL expression that estimates the size of the field's value in bytes."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8L + ifnull(octet_length({quoted(field.name)}), 0)"
    if isinstance(field.dataType, (StructType, ArrayType, MapType)):
        return f"8L + 2 * ifnull(octet_length(to_json({quoted(field.name)})), 0)"
    return "8L"


def _salted_join(rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
    bucket = expr(f"int(pmod(xxhash64(_key), {KEY_BUCKETS}))")
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    min_partitions = estimate_num_partitions(
        rows, sum(bucket_sizes.values()) * len(rows.columns) / NARROW_COLUMNS
    )
    num_partitions = max(get_shuffle_partitions(rows), min_partitions)
    rows_per_salt = max(
        1, sum(bucket_sizes.values()) // min(num_partitions, KEY_BUCKETS // 2)
    )
    salts_per_bucket = [
        str(1 + bucket_sizes.get(i, 0) // rows_per_salt) for i in range(KEY_BUCKETS)
    ]
    n_salts = get(expr(f"array({', '.join(salts_per_bucket)})"), bucket)
    # Salt by source partition id: it spreads even identical rows and is deterministic across task retries.
    salted = rows.withColumn("_salt", pmod(spark_partition_id(), n_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    if min_partitions > rows.sparkSession.sparkContext.defaultParallelism:
        # The join sorts each partition, so scale the partition count with the data rather than the session setting.
        salted, replicated = (
            side.repartition(num_partitions, "_key", "_salt")
            for side in (salted, replicated)
        )
    return salted.join(replicated.hint("merge"), ["_key", "_salt"], how)
