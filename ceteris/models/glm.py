"""Logit, probit and Poisson regression.

MLlib's generalised linear model does not expose the covariance matrix, which the selection model
needs, and does not report separation, where no maximum-likelihood estimate exists.
"""

import math
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from ceteris.expressions import Expression, Terms, as_column, as_terms
from ceteris.models.distributions import (
    inverse_mills,
    logistic,
    normal_log_cdf,
    normal_log_pdf,
)
from ceteris.models.estimates import INTERCEPT, IndexModel, NoFit
from ceteris.models.likelihood import (
    Maximum,
    Whitening,
    maximize_likelihood,
    weighted_gram,
)
from ceteris.models.moments import Moments
from ceteris.models.rows import NumericRows

Family = Literal["logit", "probit", "poisson"]
Information = Literal["expected", "observed"]


def glm(
    df: DataFrame,
    outcome: Expression,
    terms: Terms,
    family: Family,
    information: Information = "expected",
) -> IndexModel:
    """Fit a GLM by maximum likelihood on complete rows with a valid outcome: 0 or 1, or non-negative for Poisson."""
    terms = as_terms(terms)
    outcome = as_column(outcome).cast("double")
    is_valid = outcome >= 0 if family == "poisson" else outcome.isin(0.0, 1.0)
    with NumericRows.of(
        df, [when(is_valid, outcome), *terms.values()]
    ).cached() as rows:
        moments = Moments.of(rows)
        mle = fit_index_model(rows, moments, family, information)
    return IndexModel(
        coefficients=dict(zip([INTERCEPT, *terms], mle.estimates.tolist())),
        covariance=mle.covariance,
        n_obs=moments.n,
        statistics={"log_lik": mle.log_lik},
        terms=terms,
        link="log" if family == "poisson" else family,
    )


def fit_index_model(
    rows: NumericRows, moments: Moments, family: Family, information: Information
) -> Maximum:
    """Regress the first column of ``rows`` on the other leading columns covered by ``moments``."""
    whitening = Whitening.of(moments.select(slice(1, None)))
    n_cols = len(moments.mean)
    likelihood_terms = {
        "logit": _logit_terms,
        "probit": _probit_terms,
        "poisson": _poisson_terms,
    }[family]
    y_mean = moments.mean[0]
    if y_mean == 0 or (y_mean == 1 and family != "poisson"):
        raise NoFit("the outcome never varies")

    def compute_sums(block: np.ndarray, params: np.ndarray) -> tuple:
        x = whitening.design(block[:, 1:n_cols])
        log_lik, score, observed, expected = likelihood_terms(block[:, 0], x @ params)
        weights = (
            [observed]
            if information == "observed" or expected is observed
            else [observed, expected]
        )
        return (
            log_lik.sum(),
            score @ x,
            *(weighted_gram(x, weight) for weight in weights),
        )

    initial_params = np.zeros(n_cols)
    initial_params[0] = (
        math.log(y_mean) if family == "poisson" else math.log(y_mean / (1 - y_mean)) / 2
    )
    return maximize_likelihood(rows, compute_sums, initial_params).transformed(
        whitening.to_raw()
    )


# Each function below returns the per-row log-likelihood, score, observed information and expected information,
# with derivatives taken with respect to the linear predictor.


def _logit_terms(y: np.ndarray, index: np.ndarray) -> tuple:
    sign = 2 * y - 1
    error_prob = logistic(-sign * index)
    information = error_prob * (1 - error_prob)
    return -np.logaddexp(0, -sign * index), sign * error_prob, information, information


def _probit_terms(y: np.ndarray, index: np.ndarray) -> tuple:
    sign = 2 * y - 1
    log_lik = normal_log_cdf(sign * index)
    inv_mills = np.exp(normal_log_pdf(index) - log_lik)
    return (
        log_lik,
        sign * inv_mills,
        inv_mills * (inv_mills + sign * index),
        inv_mills * inverse_mills(-sign * index),
    )


def _poisson_terms(y: np.ndarray, index: np.ndarray) -> tuple:
    unique_counts, inverse_idx = np.unique(y, return_inverse=True)
    log_factorial = np.array([math.lgamma(count + 1) for count in unique_counts])[
        inverse_idx
    ]
    mean = np.exp(index)
    return y * index - mean - log_factorial, y - mean, mean, mean
