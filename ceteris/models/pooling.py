"""Pooled hypothesis tests and confidence intervals for a model fitted to multiply imputed data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np

from ceteris.models.distributions import (
    MAX_DEGREES_OF_FREEDOM,
    critical_value,
    f_p_value,
    two_sided_p_value,
)
from ceteris.models.estimates import Estimates, NoFit


@dataclass(frozen=True)
class PooledFit:
    """Mean ``estimates`` of the ``terms``, with their covariance ``within`` and ``between`` imputations."""

    terms: list[str]
    estimates: np.ndarray
    within: np.ndarray
    between: np.ndarray
    n_imputations: int
    n_obs: int
    complete_df: float

    @classmethod
    def of(cls, fits: Sequence[Estimates | None]) -> "PooledFit":
        """Pool fits of any estimator. Every imputation needs a fit, as dropping failures would bias the result."""
        if len(fits) < 2 or any(fit is None or fit.covariance is None for fit in fits):
            raise NoFit(
                "pooling needs two or more copies, each with a fit and its covariance"
            )
        terms = list(fits[0].coefficients)
        if any(list(fit.coefficients) != terms for fit in fits):
            raise NoFit("the fits differ in their terms")
        estimates = np.array([list(fit.coefficients.values()) for fit in fits])
        within = np.mean([fit.covariance for fit in fits], axis=0)
        if not (within.diagonal() > 0).all():
            raise NoFit("a term has no sampling variance")
        between = np.atleast_2d(np.cov(estimates.T))
        complete_dof = fits[0].residual_df or MAX_DEGREES_OF_FREEDOM
        return cls(
            terms,
            estimates.mean(axis=0),
            within,
            between,
            len(fits),
            fits[0].n_obs,
            complete_dof,
        )

    def records(self, level: float = 0.95) -> list[dict[str, Any]]:
        """Return a t test and confidence interval per term, using Barnard and Rubin's (1999) degrees of freedom.

        ``variance_increase`` is the relative increase in variance due to missing data, and ``missing_info`` is the
        fraction of missing information. ``simulation_error`` is the Monte Carlo standard error of the estimate.
        """
        return [self._record(i, level) for i in range(len(self.terms))]

    def joint_test(self, terms: Sequence[str]) -> dict[str, float]:
        """Run an F test that the coefficients of ``terms`` are all zero (Li, Raghunathan and Rubin, 1991)."""
        idx = [self.terms.index(term) for term in terms]
        estimates = self.estimates[idx]
        within = self.within[np.ix_(idx, idx)]
        added = self._added()[np.ix_(idx, idx)]
        k = len(idx)
        between_dof = len(idx) * (self.n_imputations - 1)
        variance_increase = max(
            float(np.trace(np.linalg.solve(within, added))) / k,
            1 / MAX_DEGREES_OF_FREEDOM,
        )
        f_value = float(estimates @ np.linalg.solve(within, estimates)) / (
            k * (1 + variance_increase)
        )
        if between_dof > 4:
            df2 = (
                4
                + (between_dof - 4)
                * (1 + (1 - 2 / between_dof) / variance_increase) ** 2
            )
        else:
            df2 = between_dof * (1 + 1 / k) * (1 + 1 / variance_increase) ** 2 / 2
        df2 = float(min(df2, self.complete_df))
        return {
            "f_value": f_value,
            "df1": k,
            "df2": df2,
            "p_value": f_p_value(f_value, k, df2),
        }

    def _added(self) -> np.ndarray:
        """Return the covariance added by missing data, corrected for the finite number of imputations."""
        return (1 + 1 / self.n_imputations) * self.between

    def _record(self, i: int, level: float) -> dict[str, Any]:
        estimate = float(self.estimates[i])
        within = float(self.within[i, i])
        added = float(self._added()[i, i])
        std_error = math.sqrt(within + added)
        added_fraction = added / (within + added)
        observed_dof = (
            (self.complete_df + 1)
            / (self.complete_df + 3)
            * self.complete_df
            * within
            / (within + added)
        )
        dof = 1 / (added_fraction**2 / (self.n_imputations - 1) + 1 / observed_dof)
        margin = critical_value(level, dof) * std_error
        return {
            "term": self.terms[i],
            "estimate": estimate,
            "std_error": std_error,
            "t_value": estimate / std_error,
            "df": dof,
            "p_value": two_sided_p_value(estimate / std_error, dof),
            "conf_low": estimate - margin,
            "conf_high": estimate + margin,
            "variance_increase": added / within,
            "missing_info": added_fraction + (1 - added_fraction) * 2 / (dof + 3),
            "simulation_error": math.sqrt(self.between[i, i] / self.n_imputations),
            "n_obs": self.n_obs,
            "n_imputations": self.n_imputations,
        }
