"""Distributed maximum-likelihood estimation using Newton's method. Each step takes one pass over the data."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from ceteris.models.estimates import NoFit
from ceteris.models.moments import Moments
from ceteris.models.rows import NumericRows, prepend_intercept

MAX_PASSES = 80
STEP_TOLERANCE = 1e-8
# Steps are capped at this value plus the largest absolute value among the current parameters.
MAX_STEP_SIZE = 5.0
# Curvature below this fraction of its initial value indicates that the estimates are diverging.
CURVATURE_TOLERANCE = 1e-10


class Whitening(NamedTuple):
    """A transform that makes the intercept and terms orthogonal and equally scaled."""

    mean: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> "Whitening":
        return cls(moments.mean, moments.whitening())

    def design(self, x: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept column followed by the whitened terms."""
        return prepend_intercept((x - self.mean) @ self.matrix)

    def to_raw(self) -> np.ndarray:
        """Return the matrix that maps :meth:`design` coefficients to an intercept and slopes on the original scale."""
        transform = np.pad(self.matrix, (1, 0))
        transform[0] = np.append(1.0, -self.mean @ self.matrix)
        return transform


class Maximum(NamedTuple):
    estimates: np.ndarray
    covariance: np.ndarray
    log_lik: float

    def transformed(self, matrix: np.ndarray) -> "Maximum":
        return Maximum(
            matrix @ self.estimates, matrix @ self.covariance @ matrix.T, self.log_lik
        )


def maximize_likelihood(
    rows: NumericRows,
    compute_sums: Callable[[np.ndarray, np.ndarray], tuple],
    initial_params: np.ndarray,
) -> Maximum:
    """Maximise a log-likelihood summed over blocks of rows.

    ``compute_sums(block, params)`` returns a block's log-likelihood, score and observed information. An optional
    fourth item is an information matrix to use for the covariance instead.
    """

    def evaluate(params: np.ndarray) -> tuple:
        def evaluate_block(block: np.ndarray) -> tuple:
            with np.errstate(all="ignore"):
                return compute_sums(block, params)

        return rows.reduce(evaluate_block)

    params, totals, step = initial_params, evaluate(initial_params), None
    min_curvature = CURVATURE_TOLERANCE * np.abs(totals[2]).max()
    for _ in range(MAX_PASSES):
        log_lik, score, information = totals[:3]
        if step is None:
            eigenvalues, eigenvectors = np.linalg.eigh(information)
            if np.abs(eigenvalues).min() <= min_curvature:
                raise NoFit(
                    "did not converge: the likelihood has no unique, finite maximum"
                )
            # Absolute eigenvalues ensure an ascent direction where the likelihood is not concave.
            step = eigenvectors @ (score @ eigenvectors / np.abs(eigenvalues))
            if np.abs(step).max() < STEP_TOLERANCE and eigenvalues.min() > 0:
                return Maximum(params + step, np.linalg.inv(totals[-1]), float(log_lik))
            step /= max(
                1.0, np.abs(step).max() / (MAX_STEP_SIZE + np.abs(params).max())
            )
        trial_totals = evaluate(params + step)
        if (
            trial_totals[0] >= log_lik - 1e-12 * abs(log_lik)
            and np.isfinite(trial_totals[2]).all()
        ):
            params, totals, step = params + step, trial_totals, None
        else:
            step = step / 2
    raise NoFit(f"did not converge in {MAX_PASSES} passes")


def weighted_gram(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted Gram matrix, ``x.T @ diag(weights) @ x``."""
    return (x * weights[:, None]).T @ x
