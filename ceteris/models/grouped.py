"""Per-group OLS regression, for any number of groups of any size.

Each group's moments are computed with built-in aggregates, so a large group is spread across many
tasks. The same aggregates serve as the state of a streaming regression.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ceteris.expressions import Expression, Terms, as_column, as_terms, literal
from ceteris.models.estimates import INTERCEPT, NoFit
from ceteris.models.linear import LeastSquares
from ceteris.models.moments import Moments
from ceteris.operators.joins import lookup
from ceteris.workspace import checkpoint

_FIT_SCHEMA = (
    "n_obs bigint, r2 double, adj_r2 double, "
    "estimates array<double>, variances array<double>, inverse_gram array<double>"
)


def ols_by_group(
    df: DataFrame,
    outcome: Expression,
    terms: Terms,
    group_cols: Sequence[str] = (),
    cluster: str | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Return one row per group and term with the OLS ``estimate``, ``std_error``, ``t_value``, ``n_obs`` and R-squared.

    Groups below ``min_rows`` or without a unique solution are dropped. ``cluster`` selects one-way clustered
    standard errors, scaled by G/(G-1) * (N-1)/(N-K); this requires at least two clusters and adds ``n_clusters``.
    """
    term_names = list(as_terms(terms))
    design_df = _build_design(df, outcome, terms, group_cols, cluster)
    fits_df = _solve_normal_equations(
        _aggregate_moments(design_df, len(term_names), group_cols), group_cols, min_rows
    )
    if cluster:
        fits_df = _with_clustered_variances(
            design_df, checkpoint(fits_df), len(term_names), group_cols
        )
    return _explode_terms(fits_df, term_names, group_cols)


def group_moments(
    df: DataFrame, outcome: Expression, terms: Terms, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the row count, means and covariances for each group of a batch or streaming DataFrame."""
    return _aggregate_moments(
        _build_design(df, outcome, terms, group_cols), len(terms), group_cols
    )


def ols_from_moments(
    moments_df: DataFrame, terms: Terms, group_cols: Sequence[str]
) -> DataFrame:
    """Fit OLS from the output of :func:`group_moments`, returning the same table as :func:`ols_by_group`."""
    return _explode_terms(
        _solve_normal_equations(moments_df, group_cols, 0), list(terms), group_cols
    )


def _build_design(
    df: DataFrame,
    outcome: Expression,
    terms: Terms,
    group_cols: Sequence[str],
    cluster: str | None = None,
) -> DataFrame:
    """Select complete rows, with the terms followed by the outcome as columns ``_x0``, ``_x1``, etc."""
    exprs = [*as_terms(terms).values(), outcome]
    columns = {f"_x{i}": as_column(expr).cast("double") for i, expr in enumerate(exprs)}
    if cluster:
        columns["_cluster"] = col(cluster)
    return (
        df.withColumns(columns)
        .select(*group_cols, *columns)
        .dropna(subset=list(columns))
    )


def _aggregate_moments(
    design_df: DataFrame, n_slopes: int, group_cols: Sequence[str]
) -> DataFrame:
    means_sql = ", ".join(f"avg(_x{i})" for i in range(n_slopes + 1))
    cov_sql = ", ".join(
        f"covar_pop(_x{i}, _x{j})" for i, j in zip(*np.triu_indices(n_slopes + 1))
    )
    return design_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n"),
        F.expr(f"array({means_sql}) AS means"),
        F.expr(f"array({cov_sql}) AS covariances"),
    )


def _solve_normal_equations(
    moments_df: DataFrame, group_cols: Sequence[str], min_rows: int
) -> DataFrame:
    fit_schema = StructType.fromDDL(_FIT_SCHEMA)
    schema = StructType([*moments_df.select(*group_cols).schema, *fit_schema])
    arrow_schema = to_arrow_schema(fit_schema)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = [
                _fit(**moments)
                for moments in batch.select(["n", "means", "covariances"]).to_pylist()
            ]
            fit_batch = pa.RecordBatch.from_pylist(fits, arrow_schema)
            output_batch = pa.record_batch(
                [*batch.select(group_cols).columns, *fit_batch.columns], schema.names
            )
            yield output_batch.filter(fit_batch["n_obs"].is_valid())

    return moments_df.where(f"n >= {max(min_rows, 1)}").mapInArrow(fit_batches, schema)


def _fit(n: int, means: list[float], covariances: list[float]) -> dict:
    upper_cov = np.zeros((len(means), len(means)))
    upper_cov[np.triu_indices(len(means))] = covariances
    try:
        fit = LeastSquares.solve(
            Moments(n, np.array(means), n * (upper_cov + np.triu(upper_cov, 1).T))
        )
    except NoFit:
        return {}
    arrays = {
        "estimates": fit.estimates,
        "variances": np.diag(fit.covariance),
        "inverse_gram": fit.inverse_gram,
    }
    return (
        {"n_obs": n}
        | fit.goodness()
        | {name: array.ravel().tolist() for name, array in arrays.items()}
    )


def _with_clustered_variances(
    design_df: DataFrame, fits_df: DataFrame, n_slopes: int, group_cols: Sequence[str]
) -> DataFrame:
    regressors = ["1D", *(f"_x{i}" for i in range(n_slopes))]
    k = len(regressors)
    residual_sql = f"_x{n_slopes} - ({' + '.join(f'estimates[{i}] * {x}' for i, x in enumerate(regressors))})"
    residuals_df = lookup(
        design_df, fits_df.select(*group_cols, "estimates"), group_cols
    ).withColumn("_residual", F.expr(residual_sql))
    scores_df = residuals_df.groupBy(*group_cols, "_cluster").agg(
        *[F.expr(f"sum({x} * _residual) AS _s{i}") for i, x in enumerate(regressors)]
    )
    products_sql = ", ".join(
        f"sum(_s{min(i, j)} * _s{max(i, j)})" for i in range(k) for j in range(k)
    )
    meat_df = scores_df.groupBy(struct(*group_cols).alias("_group")).agg(
        F.expr("count(*) AS n_clusters"), F.expr(f"array({products_sql}) AS _meat")
    )
    sandwich_sql = (
        f"aggregate(sequence(0, {k * k - 1}), 0D, (total, at) -> "
        f"total + inverse_gram[term * {k} + int(at DIV {k})] * _meat[at] * inverse_gram[term * {k} + at % {k}])"
    )
    correction_sql = f"n_clusters / (n_clusters - 1) * (n_obs - 1) / (n_obs - {k})"
    variances = F.expr(
        f"transform(sequence(0, {k - 1}), term -> greatest({sandwich_sql}, 0D) * {correction_sql})"
    )
    joined_df = fits_df.withColumn("_group", struct(*group_cols)).join(
        meat_df.where("n_clusters > 1"), "_group"
    )
    return joined_df.withColumn("variances", variances).drop("_group", "_meat")


def _explode_terms(
    fits_df: DataFrame, term_names: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    stack_args = ", ".join(
        f"{literal(name)}, estimates[{i}], sqrt(variances[{i}])"
        for i, name in enumerate([INTERCEPT, *term_names])
    )
    stat_cols = [
        name
        for name in ("n_obs", "n_clusters", "r2", "adj_r2")
        if name in fits_df.columns
    ]
    long_df = fits_df.select(
        *group_cols,
        F.expr(
            f"stack({len(term_names) + 1}, {stack_args}) AS (term, estimate, std_error)"
        ),
        *stat_cols,
    )
    return long_df.withColumn("t_value", F.expr("try_divide(estimate, std_error)"))
