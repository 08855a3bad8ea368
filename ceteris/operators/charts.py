"""Aggregations for charts: histograms, kernel densities, 2D bins, box plots and binned scatter plots."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from ceteris.expressions import literal, quoted
from ceteris.features.scaling import QuantileBins
from ceteris.frames import create_local_df
from ceteris.functions.probability import normal_pdf
from ceteris.operators.joins import lookup
from ceteris.operators.ordering import (
    cumulative_counts,
    cumulative_counts_near,
    quantile,
    value_counts,
)
from ceteris.workspace import checkpoint

# Pre-aggregation bin width and kernel truncation radius, both in units of the bandwidth.
DENSITY_BIN_WIDTH = 1 / 64
KERNEL_CUTOFF = 10


def histogram(
    df: DataFrame, column: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n_rows``) in equal-width bins shared by all groups, including empty bins."""
    values = df.selectExpr(
        *map(quoted, by), f"double({quoted(column)}) AS value"
    ).dropna(subset="value")
    low, high = (
        bound or 0.0 for bound in values.agg(F.min("value"), F.max("value")).first()
    )
    bin_index = (
        f"floor({bins} * (value - {literal(low)}) / {literal(high - low)})"
        if high > low
        else "0"
    )
    bin_counts = values.groupBy(
        *by, expr(f"int(least({bin_index}, {bins - 1})) AS bin_no")
    ).agg(count("*").alias("n"))
    groups = bin_counts.groupBy(*by).agg(
        expr("map_from_entries(collect_list(struct(bin_no, n))) AS counts")
    )
    width = literal((high - low) / bins)
    return groups.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    ).selectExpr(
        *map(quoted, by),
        "bin_no",
        f"{literal(low)} + {width} * bin_no AS bin_low",
        f"{literal(low)} + {width} * (bin_no + 1) AS bin_high",
        "ifnull(try_element_at(counts, bin_no), 0) AS n_rows",
    )


def kernel_density(
    df: DataFrame, column: str, points: int = 512, bandwidth: float | None = None
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate at evenly spaced points from the minimum to the maximum value.

    The bandwidth defaults to Silverman's rule of thumb. Values are binned first, so the cost of evaluating the
    grid does not grow with the row count. Returns no rows if there are fewer than two distinct values.
    """
    values = checkpoint(df.selectExpr(f"double({quoted(column)}) AS value").dropna())
    n, low, high, stddev = values.selectExpr(
        "count(*)", "min(value)", "max(value)", "stddev(value)"
    ).first()
    if low == high:
        return create_local_df(
            df.sparkSession,
            [],
            "point_no int, x double, bandwidth double, density double",
        )
    bandwidth = bandwidth or _silverman_bandwidth(values, n, stddev)
    step = (high - low) / (points - 1)
    x = f"({literal(low)} + {literal(step)} * point_no)"

    binned = values.groupBy(
        expr(f"rint(value / {literal(bandwidth * DENSITY_BIN_WIDTH)})")
    ).agg(expr("count(*) AS weight"), expr("avg(value) AS centre"))
    position = f"(centre - {literal(low)}) / {literal(step)}"
    radius = literal(KERNEL_CUTOFF * bandwidth / step)
    support = f"sequence(floor(greatest({position} - {radius}, 0)), ceil(least({position} + {radius}, {points - 1})))"
    contributions = binned.selectExpr(
        "weight", "centre", f"explode({support}) AS point_no"
    ).select(
        "point_no",
        (normal_pdf(f"({x} - centre) / {literal(bandwidth)}") * col("weight")).alias(
            "height"
        ),
    )
    grid = df.sparkSession.range(points, numPartitions=1).selectExpr(
        "id AS point_no", "0D AS height"
    )
    summed = (
        contributions.unionByName(grid)
        .groupBy("point_no")
        .agg(F.sum("height").alias("height"))
    )
    return summed.selectExpr(
        "int(point_no) AS point_no",
        f"{x} AS x",
        f"{literal(bandwidth)} AS bandwidth",
        f"height / {literal(n * bandwidth)} AS density",
    )


def bin_2d(
    df: DataFrame,
    x: str,
    y: str,
    width: float,
    shapes: Sequence[str] = ("square", "hex"),
) -> DataFrame:
    """Count rows (``n_rows``) per non-empty cell (``cell_i``, ``cell_j``) for each grid ``shape``, in one scan.

    A point is assigned to the hexagon with the nearest centre; ties go to the lower, then the left one.
    """
    w = literal(width)
    row_height = literal(width * math.sqrt(3) / 2)

    def nearest_hex_in_row_sql(j: str) -> str:
        i = f"ceil(x / {w} - pmod({j}, 2) / 2 - 0.5D)"
        dx = f"(x - {w} * ({i} + pmod({j}, 2) / 2))"
        dy = f"(y - {j} * {row_height})"
        return f"struct({dx} * {dx} + {dy} * {dy} AS distance, {j} AS j, {i} AS i)"

    cell_exprs = {
        "square": f"struct(floor(x / {w}) AS i, floor(y / {w}) AS j)",
        "hex": f"least({nearest_hex_in_row_sql('below')}, {nearest_hex_in_row_sql('(below + 1)')})",
    }
    points = (
        df.selectExpr(f"{x} AS x", f"{y} AS y")
        .dropna()
        .withColumn("below", expr(f"floor(y / {row_height})"))
    )
    binned = points.selectExpr(*[f"{cell_exprs[shape]} AS {shape}" for shape in shapes])
    stack_args = ", ".join(f"'{shape}', {shape}.i, {shape}.j" for shape in shapes)
    stacked = binned.selectExpr(
        f"stack({len(shapes)}, {stack_args}) AS (shape, cell_i, cell_j)"
    )
    return stacked.groupBy("shape", "cell_i", "cell_j").agg(count("*").alias("n_rows"))


def box_stats(
    df: DataFrame, column: str, by: Sequence[str] = (), fence: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers within ``fence`` interquartile ranges and the outlier count beyond them."""
    counts = value_counts(df, quoted(column), by)
    quartile_exprs = [quantile(i / 4).alias(f"q{i}") for i in (1, 2, 3)]
    quartiles = checkpoint(
        cumulative_counts(counts, by).groupBy(*by).agg(*quartile_exprs)
    )
    is_inlier = f"value BETWEEN q1 - {literal(fence)} * (q3 - q1) AND q3 + {literal(fence)} * (q3 - q1)"
    stats = (
        lookup(counts, quartiles, by)
        .groupBy(*by, "q1", "q2", "q3")
        .agg(
            expr("sum(n) AS n_rows"),
            expr(f"min(if({is_inlier}, value, NULL)) AS whisker_low"),
            expr(f"max(if({is_inlier}, value, NULL)) AS whisker_high"),
            expr(f"sum(if({is_inlier}, 0, n)) AS n_outliers"),
        )
    )
    return stats.select(
        *by, "n_rows", "q1", "q2", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


def binscatter(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Compute the means of ``x`` and ``y`` within quantile bins of ``x``."""
    points = df.selectExpr(f"{x} AS x", f"{y} AS y").dropna()
    binned = QuantileBins({"x": "bin_no"}, bins).fit(points).transform(points)
    return binned.groupBy("bin_no").agg(
        count("*").alias("n_rows"), avg("x").alias("mean_x"), avg("y").alias("mean_y")
    )


def _silverman_bandwidth(values: DataFrame, n: int, stddev: float) -> float:
    q1, q3 = (
        cumulative_counts_near(values, ["value"], [0.25, 0.75])
        .agg(quantile(0.25), quantile(0.75))
        .first()
    )
    return 0.9 * n**-0.2 * (min(stddev, (q3 - q1) / 1.34) or stddev)
