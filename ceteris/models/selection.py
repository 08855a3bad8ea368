"""Heckman's (1979) two-step correction for an outcome that is observed only for some rows."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from ceteris.expressions import Expression, Terms, as_column, as_terms
from ceteris.models.distributions import inverse_mills
from ceteris.models.estimates import INTERCEPT, Estimates, IndexModel
from ceteris.models.glm import fit_index_model
from ceteris.models.likelihood import weighted_gram
from ceteris.models.linear import LeastSquares
from ceteris.models.moments import Moments, block_moments, merge_moments
from ceteris.models.rows import NumericRows

MILLS = "mills"


class SelectionModel(NamedTuple):
    """The selection and outcome equations. Both report ``sigma`` and ``rho``; ``rho`` is not clamped to [-1, 1]."""

    selection: IndexModel
    outcome: Estimates


def heckman(
    df: DataFrame, outcome: Expression, terms: Terms, selection_terms: Terms
) -> SelectionModel:
    """Fit a probit for whether ``outcome`` is observed, then least squares with the inverse Mills ratio added.

    Second-step standard errors are corrected for heteroskedasticity and for first-step estimation error.
    """
    terms = as_terms(terms)
    selection_terms = as_terms(selection_terms)
    outcome = as_column(outcome)
    x_start = 1 + len(selection_terms)
    columns = [
        outcome.isNotNull(),
        *selection_terms.values(),
        *terms.values(),
        coalesce(outcome, lit(0)),
    ]
    with NumericRows.of(df, columns).cached() as rows:
        full_moments = Moments.of(rows)
        probit = fit_index_model(
            rows, full_moments.select(slice(x_start)), "probit", "observed"
        )
        moments, gram = rows.reduce(
            lambda block: _compute_second_step_moments(block, probit.estimates),
            _merge_second_step_moments,
        )

    fit = LeastSquares.solve(Moments(*moments))
    k = len(fit.estimates)
    mills_slope = fit.estimates[-1]
    xdx, xdz = gram[:k, :k], gram[:k, k:]
    variance = (fit.residual_ss + mills_slope**2 * xdx[0, 0]) / fit.n
    adjustment = mills_slope**2 * (xdz @ probit.covariance @ xdz.T - xdx)
    statistics = {
        "sigma": math.sqrt(variance),
        "rho": float(mills_slope / math.sqrt(variance)),
    }
    return SelectionModel(
        IndexModel(
            coefficients=dict(
                zip([INTERCEPT, *selection_terms], probit.estimates.tolist())
            ),
            covariance=probit.covariance,
            n_obs=full_moments.n,
            statistics=statistics,
            terms=selection_terms,
            link="probit",
        ),
        Estimates(
            coefficients=dict(zip([INTERCEPT, *terms, MILLS], fit.estimates.tolist())),
            covariance=variance * fit.inverse_gram
            + fit.inverse_gram @ adjustment @ fit.inverse_gram,
            n_obs=fit.n,
            statistics=statistics,
        ),
    )


def _compute_second_step_moments(
    block: np.ndarray, probit_estimates: np.ndarray
) -> tuple:
    """Return the regression moments of a block's selected rows, and [X Z]'D[X Z] for the standard errors."""
    selected = block[block[:, 0] == 1]
    if not len(selected):
        return ()
    z = selected[:, : len(probit_estimates)]
    index = z @ probit_estimates
    mills = inverse_mills(index)
    x = np.column_stack([selected[:, len(probit_estimates) : -1], mills])
    xz = np.column_stack([z[:, 0], x, z])
    return block_moments(np.column_stack([x, selected[:, -1]])), weighted_gram(
        xz, mills * (mills + index)
    )


def _merge_second_step_moments(left: tuple, right: tuple) -> tuple:
    return (
        (merge_moments(left[0], right[0]), left[1] + right[1])
        if left and right
        else left or right
    )
