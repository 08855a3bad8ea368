"""Linear regression by least squares, maximum likelihood or gradient descent. Each needs one scan of the data."""

import math
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ceteris.expressions import Expression, Terms, as_terms
from ceteris.models.distributions import f_p_value
from ceteris.models.estimates import INTERCEPT, IndexModel, NoFit
from ceteris.models.moments import Moments
from ceteris.models.rows import NumericRows


class LeastSquares(NamedTuple):
    """The solution of the normal equations. The intercept, if any, comes first."""

    n: int
    estimates: np.ndarray
    inverse_gram: np.ndarray
    residual_ss: float
    total_ss: float
    intercept: bool

    @classmethod
    def solve(cls, moments: Moments, intercept: bool = True) -> "LeastSquares":
        """Regress the last column of ``moments`` on the others."""
        n, mean, scatter = moments
        if n < len(mean) + intercept:
            raise NoFit(f"{n} complete rows are too few")
        if not intercept:
            mean, scatter = np.zeros_like(mean), scatter + n * np.outer(mean, mean)
        whitening = Moments(n, mean, scatter).select(slice(-1)).whitening()
        inverse_gram = whitening @ whitening.T / n
        estimates = inverse_gram @ scatter[:-1, -1]
        residual_ss = max(float(scatter[-1, -1] - estimates @ scatter[:-1, -1]), 0.0)
        if intercept:
            to_raw = np.vstack([-mean[:-1], np.eye(len(estimates))])
            estimates = to_raw @ estimates
            inverse_gram = to_raw @ inverse_gram @ to_raw.T
            estimates[0] += mean[-1]
            inverse_gram[0, 0] += 1 / n
        return cls(
            n, estimates, inverse_gram, residual_ss, float(scatter[-1, -1]), intercept
        )

    @property
    def residual_df(self) -> int:
        return self.n - len(self.estimates)

    @property
    def covariance(self) -> np.ndarray:
        return self.inverse_gram * self.residual_ss / self.residual_df

    def goodness(self) -> dict[str, float | None]:
        """Return ``r2``, ``adj_r2`` and ``residual_se``. The first two are None for a constant outcome."""
        statistics = {
            "r2": None,
            "adj_r2": None,
            "residual_se": math.sqrt(self.residual_ss / self.residual_df),
        }
        if self.total_ss > 0:
            unexplained_fraction = self.residual_ss / self.total_ss
            statistics["r2"] = 1 - unexplained_fraction
            statistics["adj_r2"] = (
                1 - unexplained_fraction * (self.n - self.intercept) / self.residual_df
            )
        return statistics

    def f_test(self) -> dict[str, float]:
        """Run the F-test that all slopes are 0. Return an empty dict if the test is undefined."""
        n_slopes = len(self.estimates) - self.intercept
        if n_slopes == 0 or self.residual_ss == 0:
            return {}
        statistic = (
            max(self.total_ss - self.residual_ss, 0.0)
            / n_slopes
            / (self.residual_ss / self.residual_df)
        )
        return {
            "f_value": statistic,
            "f_p_value": f_p_value(statistic, n_slopes, self.residual_df),
        }


@dataclass(frozen=True)
class LinearProblem:
    """Sufficient statistics for a linear regression, reusable across fitting methods."""

    terms: dict[str, Expression]
    moments: Moments
    intercept: bool = True

    @classmethod
    def of(
        cls, df: DataFrame, outcome: Expression, terms: Terms, intercept: bool = True
    ) -> "LinearProblem":
        terms = as_terms(terms)
        return cls(
            terms, Moments.of(NumericRows.of(df, [*terms.values(), outcome])), intercept
        )

    def least_squares(self) -> IndexModel:
        """Fit by OLS with classical standard errors."""
        fit = LeastSquares.solve(self.moments, self.intercept)
        statistics = fit.goodness() | fit.f_test()
        return self._model(
            fit.estimates,
            statistics,
            covariance=fit.covariance,
            residual_df=fit.residual_df,
        )

    def maximum_likelihood(self) -> IndexModel:
        """Fit by closed-form maximum likelihood under normal errors, reporting ``sigma`` and ``log_lik``."""
        fit = LeastSquares.solve(self.moments, self.intercept)
        variance = fit.residual_ss / fit.n
        if variance == 0:
            raise NoFit("the fit is perfect, so the likelihood has no maximum")
        log_lik = -fit.n / 2 * (math.log(2 * math.pi * variance) + 1)
        statistics = {"sigma": math.sqrt(variance), "log_lik": log_lik}
        return self._model(
            fit.estimates, statistics, covariance=fit.inverse_gram * variance
        )

    def gradient_descent(
        self, learning_rate: float, tolerance: float = 1e-12, max_steps: int = 5000
    ) -> IndexModel:
        """Minimise the MSE by full-batch gradient descent from zero, reporting ``steps`` and ``converged``.

        The full gradient is a linear function of the moments, so iterations do not rescan the data.
        """
        n, mean, scatter = self.moments
        if n == 0:
            raise NoFit("there are no complete rows")
        if self.intercept:
            mean = np.append(1.0, mean)
            scatter = np.pad(scatter, (1, 0))
        second_moments = scatter / n + np.outer(mean, mean)
        estimates = np.zeros(len(mean) - 1)
        steps = 0
        max_update = math.inf
        while steps < max_steps and max_update >= tolerance:
            update = (
                2
                * learning_rate
                * (second_moments[:-1, -1] - second_moments[:-1, :-1] @ estimates)
            )
            estimates = estimates + update
            steps = steps + 1
            max_update = float(np.abs(update).max())
            if max_update > 1e100:
                raise NoFit(f"gradient descent diverges at rate {learning_rate}")
        return self._model(
            estimates, {"steps": steps, "converged": max_update < tolerance}
        )

    def _model(
        self, estimates: np.ndarray, statistics: dict, **inference: Any
    ) -> IndexModel:
        term_names = [INTERCEPT] * self.intercept + list(self.terms)
        coefficients = dict(zip(term_names, estimates.tolist()))
        return IndexModel(
            coefficients=coefficients,
            n_obs=self.moments.n,
            statistics=statistics,
            terms=self.terms,
            **inference,
        )


def ols(
    df: DataFrame, outcome: Expression, terms: Terms, intercept: bool = True
) -> IndexModel:
    """Fit OLS on complete rows. A 0/1 outcome gives the linear probability model."""
    return LinearProblem.of(df, outcome, terms, intercept).least_squares()
