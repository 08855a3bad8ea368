"""OLS with one-way or two-way fixed effects and one-way or two-way clustered standard errors.

The fixed effects are never materialized as dummy columns. They are partialled out of the terms and the outcome,
which gives the same slopes and residuals (Frisch and Waugh, 1933). The first factor may have any number of levels,
as it is removed by subtracting group means. The second is solved for exactly, from a Gram matrix of its levels.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, avg, col, expr, isnotnull, when
from pyspark.sql.types import StructType

from ceteris.expressions import Expression, Terms, as_column, as_terms, literal
from ceteris.frames import collect_bounded, create_local_df
from ceteris.functions.parsing import finite_or_null
from ceteris.models.estimates import NoFit
from ceteris.models.moments import COLLINEARITY_TOLERANCE
from ceteris.operators.joins import lookup
from ceteris.workspace import checkpoint

MAX_SECOND_LEVELS = 1_000
# A column that retains less than this fraction of its sum of squares is fully absorbed, up to rounding error.
ABSORPTION_TOLERANCE = 1e-20


@dataclass(frozen=True)
class WithinFit:
    """Slope estimates, with a sandwich covariance and cluster count for each combination of cluster columns."""

    coefficients: dict[str, float]
    covariances: dict[frozenset[str], np.ndarray]
    n_clusters: dict[frozenset[str], int]
    n_obs: int
    within_r2: float

    def std_errors(self, *clusters: str) -> dict[str, float | None]:
        """Return one-way or multiway clustered standard errors (Cameron, Gelbach and Miller, 2011).

        Multiway clustering uses inclusion-exclusion to avoid double-counting rows that share several clusters.
        The resulting variance can be negative, in which case the standard error is None.
        """
        cov = sum(
            (-1) ** (len(cols) + 1) * self.covariances[frozenset(cols)]
            for cols in _nonempty_subsets(clusters)
        )
        return {
            term: math.sqrt(var) if var >= 0 else None
            for term, var in zip(self.coefficients, np.diag(cov))
        }


def within_ols(
    df: DataFrame,
    outcome: Expression,
    terms: Terms,
    effects: Sequence[str],
    clusters: Sequence[str],
) -> WithinFit:
    """Fit a fixed-effects regression on the complete rows. List the highest-cardinality factor first in ``effects``.

    Each covariance is scaled by G/(G-1) * (N-1)/(N-K) for G clusters, where K counts the slopes and one intercept.
    ``within_r2`` is relative to a model with only the fixed effects. Singleton groups are included in N and G.
    """
    if not 1 <= len(effects) <= 2 or not clusters:
        raise ValueError("name one or two effects and at least one cluster column")
    terms, group_cols = as_terms(terms), list(dict.fromkeys([*effects, *clusters]))
    values = [
        finite_or_null(as_column(value).cast("double"))
        for value in (*terms.values(), outcome)
    ]
    names = [f"_x{i}" for i in range(len(values))]
    design_df = df.select(
        *group_cols, *[value.alias(name) for value, name in zip(values, names)]
    ).dropna()
    design_df = checkpoint(design_df.withColumn("_raw", array(names)))
    if len(effects) == 2:
        design_df = _remove_second_factor_effects(design_df, names, *effects)
    demeaned_df = checkpoint(_demean(design_df, names, effects[0]))

    raw_ss_sql = ", ".join(f"sum(_raw[{i}] * _raw[{i}])" for i in range(len(names)))
    n, gram, raw_ss = demeaned_df.selectExpr(
        "count(*)", _cross_products_sql(names), f"array({raw_ss_sql})"
    ).first()
    if n <= len(names):
        raise NoFit("there are too few complete rows")
    slopes, bread, within_r2 = _solve_normal_equations(
        np.reshape(gram, (len(names), -1)), np.array(raw_ss)
    )

    residual_sql = " - ".join(
        [
            names[-1],
            *(f"{literal(slope)} * {name}" for slope, name in zip(slopes, names)),
        ]
    )
    score_sums = [
        expr(f"sum({name} * ({residual_sql})) AS {name}") for name in names[:-1]
    ]
    scores_df = demeaned_df.groupingSets(
        list(map(list, _nonempty_subsets(clusters))), *clusters
    ).agg(*score_sums)
    grouping_set = array_compact(
        array(*[when(isnotnull(name), name) for name in clusters])
    )
    covariances, n_clusters = {}, {}
    for cols, count, meat in (
        scores_df.groupBy(grouping_set)
        .agg(F.count("*"), expr(_cross_products_sql(names[:-1])))
        .collect()
    ):
        if count < 2:
            raise NoFit(f"there is only one cluster of {cols}")
        correction = count / (count - 1) * (n - 1) / (n - len(names))
        covariances[frozenset(cols)] = (
            correction * bread @ np.reshape(meat, bread.shape) @ bread
        )
        n_clusters[frozenset(cols)] = count
    return WithinFit(
        dict(zip(terms, slopes.tolist())), covariances, n_clusters, n, within_r2
    )


def _nonempty_subsets(names: Sequence[str]) -> list[tuple[str, ...]]:
    return [
        subset
        for size in range(1, len(names) + 1)
        for subset in itertools.combinations(names, size)
    ]


def _cross_products_sql(names: Sequence[str]) -> str:
    return f"array({', '.join(f'sum({min(a, b)} * {max(a, b)})' for a in names for b in names)})"


def _demean(design_df: DataFrame, names: Sequence[str], factor: str) -> DataFrame:
    means_df = design_df.groupBy(factor).agg(array(*map(avg, names)).alias("_shifts"))
    return _subtract_group_offsets(design_df, names, checkpoint(means_df), factor)


def _subtract_group_offsets(
    design_df: DataFrame, names: Sequence[str], offset_df: DataFrame, factor: str
) -> DataFrame:
    adjusted_cols = {
        name: col(name) - col("_shifts")[i] for i, name in enumerate(names)
    }
    return (
        lookup(design_df, offset_df, [factor])
        .withColumns(adjusted_cols)
        .drop("_shifts")
    )


def _remove_second_factor_effects(
    design_df: DataFrame, names: Sequence[str], first: str, second: str
) -> DataFrame:
    """Regress each column on both factors and subtract the estimated fixed effects of ``second``."""
    totals_df = (
        _demean(design_df, names, first)
        .groupBy(second)
        .agg(F.count("*"), array(*map(F.sum, names)))
    )
    level_rows = collect_bounded(
        totals_df,
        MAX_SECOND_LEVELS,
        f"levels of {second}; name the larger factor first",
    )
    if not level_rows:
        return design_df
    levels, counts, sums = zip(*level_rows)
    level_index = {level: i for i, level in enumerate(levels)}
    gram = np.diag(np.array(counts, float))

    # Group by pattern: many first-factor levels (e.g. firms) are observed at the same second-factor levels (years).
    cells = design_df.groupBy(first, col(second).alias("level")).count().groupBy(first)
    pattern_df = cells.agg(
        expr("sort_array(collect_list(struct(level, count))) AS cells"),
        expr("sum(count) AS n"),
    )
    weighted_df = pattern_df.groupBy("cells").agg(expr("sum(1 / n) AS weight"))
    pairs_df = weighted_df.selectExpr("*", "explode(cells) AS a").selectExpr(
        "weight", "a", "explode(cells) AS b"
    )
    for a, b, overlap in (
        pairs_df.groupBy("a.level", "b.level")
        .agg(expr("sum(weight * a.count * b.count)"))
        .collect()
    ):
        gram[level_index[a], level_index[b]] -= overlap

    # Effects are identified up to a constant per connected component. Any choice works, as the first factor absorbs it.
    scale = 1 / np.sqrt(np.array(counts, float))[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(gram * scale * scale.T)
    basis = (
        scale
        * eigenvectors[:, eigenvalues > 1e-10]
        / np.sqrt(eigenvalues[eigenvalues > 1e-10])
    )
    records = [
        {second: level, "_shifts": offsets}
        for level, offsets in zip(levels, (basis @ basis.T @ sums).tolist())
    ]
    schema = StructType(
        [design_df.schema[second], *StructType.fromDDL("_shifts array<double>")]
    )
    return _subtract_group_offsets(
        design_df,
        names,
        create_local_df(design_df.sparkSession, records, schema),
        second,
    )


def _solve_normal_equations(
    gram: np.ndarray, raw_sum_squares: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the slopes, the inverse of the terms' Gram matrix (X'X), and the within R-squared."""
    sum_squares = np.diag(gram)
    if (sum_squares <= ABSORPTION_TOLERANCE * raw_sum_squares).any():
        raise NoFit("the intercepts alone explain the outcome or a term")
    scale = np.outer(*2 * [1 / np.sqrt(sum_squares[:-1])])
    if np.linalg.eigvalsh(gram[:-1, :-1] * scale)[0] < COLLINEARITY_TOLERANCE:
        raise NoFit("terms are collinear")
    bread = np.linalg.inv(gram[:-1, :-1] * scale) * scale
    slopes = bread @ gram[:-1, -1]
    within_r2 = float(slopes @ gram[:-1, -1] / sum_squares[-1])
    if within_r2 > 1 - COLLINEARITY_TOLERANCE:
        raise NoFit("the fit is perfect")
    return slopes, bread, within_r2
