"""Expectation-maximization (EM) for mixtures whose log-densities are linear in per-row sufficient statistics.

A mixture is represented by its expected sufficient statistics: for each class, the mean over all rows of the
class probability times the statistics. The first statistic is 1, so the first column holds the class weights.
"""

import logging
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ceteris.models.estimates import NoFit
from ceteris.models.rows import NumericRows

log = logging.getLogger(__name__)

MAX_PASSES = 5_000
HISTORY_SIZE = 8


@dataclass(frozen=True)
class MixtureFamily:
    """``statistics`` maps rows to sufficient statistics. ``coefficients`` maps expected statistics to each
    class's linear coefficients for log(weight * density), and raises NoFit if none exist.
    """

    statistics: Callable[[np.ndarray], np.ndarray]
    coefficients: Callable[[np.ndarray], np.ndarray]

    def step(
        self, rows: NumericRows, expected_stats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one EM pass for one or more mixtures and return the mean log-likelihood and updated statistics."""
        statistics = self.statistics
        coefficients = self.coefficients(expected_stats)

        def summarize_block(block: np.ndarray) -> tuple:
            return len(block), *run_e_step(
                statistics(block), np.ones(len(block)), coefficients
            )

        n_rows, log_lik, sums = rows.reduce(summarize_block)
        return log_lik / n_rows, sums / n_rows

    def converge(
        self,
        rows: NumericRows,
        expected_stats: np.ndarray,
        tolerance: float,
        warmup_steps: int = 0,
    ) -> np.ndarray:
        """Iterate until every expected statistic changes by less than ``tolerance``.

        Standard EM can take thousands of passes. After ``warmup_steps``, Anderson acceleration (Anderson, 1965)
        extrapolates from recent iterates. An extrapolated step is rejected if it lowers the likelihood.
        """
        history: deque[tuple] = deque(maxlen=HISTORY_SIZE)
        best_log_lik, em_stats = -np.inf, expected_stats
        for iteration in range(MAX_PASSES):
            log_lik, updated_stats = self.step(rows, expected_stats)
            if expected_stats is not em_stats and not log_lik >= best_log_lik - 1e-13:
                expected_stats = em_stats
                history.clear()
                continue
            if np.abs(updated_stats - expected_stats).max() < tolerance:
                return updated_stats
            history.append(
                (updated_stats.ravel(), (updated_stats - expected_stats).ravel())
            )
            best_log_lik = log_lik
            em_stats = updated_stats
            expected_stats = updated_stats
            if iteration >= warmup_steps and len(history) > 2:
                expected_stats = self._extrapolated(history, em_stats)
        log.warning("EM did not converge in %d passes", MAX_PASSES)
        return em_stats

    def _extrapolated(self, history: deque, em_stats: np.ndarray) -> np.ndarray:
        iterates, residuals = map(np.array, zip(*history))
        weights = np.linalg.lstsq(
            np.diff(residuals, axis=0).T, residuals[-1], rcond=1e-10
        )[0]
        candidate = em_stats - (weights @ np.diff(iterates, axis=0)).reshape(
            em_stats.shape
        )
        try:
            self.coefficients(candidate)
        except NoFit:
            return em_stats
        return candidate


def compute_posteriors(
    statistics: np.ndarray, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return posterior probabilities indexed by class and row, and each row's log-density."""
    log_joint = coefficients @ statistics.T
    max_log_joint = log_joint.max(axis=-2, keepdims=True)
    unnormalized = np.exp(log_joint - max_log_joint)
    normalizer = unnormalized.sum(axis=-2, keepdims=True)
    return unnormalized / normalizer, (max_log_joint + np.log(normalizer))[..., 0, :]


def run_e_step(
    statistics: np.ndarray, weights: np.ndarray, coefficients: np.ndarray
) -> tuple:
    """Return the weighted sums of the log-likelihood and expected sufficient statistics for a block of rows."""
    posteriors, log_density = compute_posteriors(statistics, coefficients)
    return log_density @ weights, (posteriors * weights) @ statistics
