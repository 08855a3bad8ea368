"""Measures of association between columns, each computed over the rows where both values are present."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ceteris.expressions import literal, quoted
from ceteris.features.scaling import QuantileBins
from ceteris.operators.joins import lookup
from ceteris.operators.ordering import cumulative_counts
from ceteris.workspace import checkpoint

PAIR_COLUMNS = ["var_a", "var_b"]


def pearson(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and the ``pearson`` correlation (null for a constant column) for every ordered pair."""
    both_vary = "min(x) < max(x) AND min(y) < max(y)"
    correlations = (
        _stack_column_pairs(df, columns)
        .groupBy("pair")
        .agg(
            count("*").alias("n_pairs"),
            expr(
                f"if({both_vary}, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))), NULL) AS pearson"
            ),
        )
    )
    return _to_symmetric_matrix(correlations, columns).fillna({"n_pairs": 0})


def spearman(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``spearman`` rank correlation for every ordered pair of columns, using average ranks for ties."""
    joint_counts = checkpoint(
        _stack_column_pairs(df, columns)
        .groupBy("pair", "x", "y")
        .agg(count("*").alias("n"))
    )
    stacked = joint_counts.selectExpr(
        "pair", "stack(2, 'x', x, 'y', y) AS (side, value)", "n"
    )
    marginal_counts = checkpoint(
        stacked.groupBy("pair", "side", "value").agg(F.sum("n").alias("n"))
    )
    ranks = checkpoint(cumulative_counts(marginal_counts, ["pair", "side"]))
    for side in "xy":
        centred_rank = f"n_below + (n - n_total) / 2 AS rank_{side}"
        rank_lookup = ranks.filter(col("side") == side).selectExpr(
            "pair", f"value AS {side}", centred_rank
        )
        joint_counts = lookup(joint_counts, rank_lookup, ["pair", side])
    denominator = "sqrt(sum(n * rank_x * rank_x) * sum(n * rank_y * rank_y))"
    correlations = joint_counts.groupBy("pair").agg(
        expr(f"try_divide(sum(n * rank_x * rank_y), {denominator}) AS spearman")
    )
    return _to_symmetric_matrix(correlations, columns)


def jaccard(df: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """Compute the intersection count, union count and Jaccard index for each pair of named SQL conditions."""

    def pair_counts_sql(a: str, b: str) -> str:
        first, second = f"({flags[a]})", f"({flags[b]})"
        return (
            f"struct({literal(a)} AS var_a, {literal(b)} AS var_b, count_if({first} AND {second}) AS n_both, "
            f"count_if(int({first}) + int({second}) > 0) AS n_either)"
        )

    pairs = ", ".join(
        itertools.starmap(pair_counts_sql, itertools.combinations(flags, 2))
    )
    counts = df.selectExpr(f"array({pairs}) AS pairs").selectExpr("inline(pairs)")
    return counts.withColumn("jaccard", expr("try_divide(n_both, n_either)"))


def fit_trend_lines(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), min_rows: int = 3
) -> DataFrame:
    """Return ``slope``, ``intercept`` and ``r2`` of each group's least-squares fit, or null where undefined."""
    points = df.selectExpr(*map(quoted, by), f"{x} AS x", f"{y} AS y").dropna(
        subset=["x", "y"]
    )
    can_fit = f"count(*) >= {min_rows} AND min(x) < max(x)"
    return points.groupBy(*by).agg(
        count("*").alias("n_rows"),
        expr(f"if({can_fit}, regr_slope(y, x), NULL) AS slope"),
        expr(f"if({can_fit}, regr_intercept(y, x), NULL) AS intercept"),
        expr(
            f"if({can_fit} AND min(y) < max(y), regr_slope(y, x) * regr_slope(x, y), NULL) AS r2"
        ),
    )


def transition_matrix(
    df: DataFrame, origin: str, destination: str, bins: int
) -> DataFrame:
    """Compute transitions between the quantile bins of ``origin`` (``from_bin``) and ``destination`` (``to_bin``).

    Each non-empty cell has ``n_rows`` and its ``probability`` conditional on ``from_bin``. ``mean_staying`` is the
    mean diagonal probability across origin bins. Window functions process at most ``bins ** 2`` rows.
    """
    rows = df.select(origin, destination).dropna()
    binned = (
        QuantileBins({origin: "from_bin", destination: "to_bin"}, bins)
        .fit(rows)
        .transform(rows)
    )
    cells = binned.groupBy("from_bin", "to_bin").agg(count("*").alias("n_rows"))
    cells = cells.withColumn(
        "probability",
        col("n_rows") / F.sum("n_rows").over(Window.partitionBy("from_bin")),
    )
    diagonal_mean = cells.selectExpr(
        "try_divide(sum(if(from_bin = to_bin, probability, 0)), count(DISTINCT from_bin))"
    )
    return cells.withColumn("mean_staying", diagonal_mean.scalar())


def _stack_column_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = list(itertools.combinations_with_replacement(map(quoted, columns), 2))
    values = ", ".join(
        f"{pair_id}, double({a}), double({b})" for pair_id, (a, b) in enumerate(pairs)
    )
    return df.selectExpr(f"stack({len(pairs)}, {values}) AS (pair, x, y)").dropna()


def _to_symmetric_matrix(pair_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map pair ids to column names in both orders, including pairs that had no rows."""
    cells = [
        f"({pair_id}, {literal(a)}, {literal(b)})"
        for pair_id, pair in enumerate(
            itertools.combinations_with_replacement(columns, 2)
        )
        for a, b in sorted({pair, pair[::-1]})
    ]
    pair_names = pair_stats.sparkSession.sql(f"VALUES {', '.join(cells)}").toDF(
        "pair", *PAIR_COLUMNS
    )
    return pair_names.join(pair_stats, "pair", "left").drop("pair")
