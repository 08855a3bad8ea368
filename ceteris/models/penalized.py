"""Ridge, lasso and elastic net, solved exactly for every penalty from moments computed in a single scan."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from ceteris.expressions import Expression, Terms
from ceteris.models.estimates import INTERCEPT, IndexModel, NoFit
from ceteris.models.linear import LinearProblem

log = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class PenalizedModel(IndexModel):
    """Original-scale coefficients for prediction, and the ``standardized`` ones that the penalty applies to."""

    standardized: dict[str, float]

    def standardized_records(self) -> list[dict[str, Any]]:
        return [
            record | {"estimate": self.standardized[record["term"]]}
            for record in self.records()
        ]


def elastic_net(
    df: DataFrame, outcome: Expression, terms: Terms, penalty: float, mixture: float
) -> PenalizedModel:
    """Minimise SSE/(2n) + penalty * (mixture * sum|b| + (1 - mixture)/2 * sum b^2).

    A mixture of 1 is the lasso and 0 is ridge. Terms are scaled to unit population standard deviation. The
    outcome is not scaled, whereas MLlib rescales it and therefore also the ridge penalty.
    """
    return elastic_net_path(df, outcome, terms, [penalty], mixture)[0]


def elastic_net_path(
    df: DataFrame,
    outcome: Expression,
    terms: Terms,
    penalties: Sequence[float],
    mixture: float,
) -> list[PenalizedModel]:
    """Fit an :func:`elastic_net` model for each penalty."""
    problem = LinearProblem.of(df, outcome, terms)
    n, mean, scatter = problem.moments
    if n == 0:
        raise NoFit("there are no complete rows")
    predictors = problem.moments.select(slice(-1))
    term_names = [INTERCEPT, *problem.terms]
    scale = predictors.inverse_deviation(ddof=0)
    correlation = predictors.correlation()
    xty = scatter[:-1, -1] * scale / n

    def build_model(penalty: float, slopes: np.ndarray) -> PenalizedModel:
        loss = (
            scatter[-1, -1] / (2 * n) - slopes @ xty + slopes @ correlation @ slopes / 2
        )
        regularizer = (
            mixture * np.abs(slopes).sum() + (1 - mixture) / 2 * slopes @ slopes
        )
        raw_slopes = slopes * scale
        return PenalizedModel(
            coefficients=dict(
                zip(
                    term_names,
                    np.append(mean[-1] - mean[:-1] @ raw_slopes, raw_slopes).tolist(),
                )
            ),
            standardized=dict(zip(term_names, np.append(mean[-1], slopes).tolist())),
            n_obs=n,
            statistics={
                "penalty": penalty,
                "objective": float(loss + penalty * regularizer),
            },
            terms=problem.terms,
        )

    return list(
        map(
            build_model,
            penalties,
            regularization_path(correlation, xty, penalties, mixture),
        )
    )


def regularization_path(
    gram: np.ndarray, xty: np.ndarray, penalties: Sequence[float], mixture: float
) -> np.ndarray:
    """Return the slopes for each penalty, solving from the largest to the smallest with warm starts."""
    path = np.zeros((len(penalties), len(xty)))
    slopes = np.zeros(len(xty))
    for i in np.argsort(penalties)[::-1]:
        ridge_gram = gram + penalties[i] * (1 - mixture) * np.eye(len(xty))
        path[i] = slopes = minimize_l1(
            ridge_gram, xty, np.full(len(xty), penalties[i] * mixture), slopes
        )
    return path


def minimize_l1(
    gram: np.ndarray, xty: np.ndarray, weights: np.ndarray, initial_slopes: np.ndarray
) -> np.ndarray:
    """Minimise b'Gb/2 - xty'b + sum(weights * |b|) over b with an active-set method (Osborne et al., 2000)."""
    gram = gram + 1e-13 * np.eye(len(xty))
    slopes = initial_slopes.copy()
    signs = np.sign(initial_slopes)
    for _ in range(50 * len(xty) + 1):
        active = (signs != 0) | (weights == 0)
        candidate = np.zeros(len(xty))
        candidate[active] = np.linalg.solve(
            gram[active][:, active], (xty - weights * signs)[active]
        )
        sign_changes = np.flatnonzero((weights > 0) & (candidate * signs < 0))
        if len(sign_changes):
            step_sizes = slopes[sign_changes] / (
                slopes[sign_changes] - candidate[sign_changes]
            )
            slopes += step_sizes.min() * (candidate - slopes)
            slopes[sign_changes[step_sizes.argmin()]] = signs[
                sign_changes[step_sizes.argmin()]
            ] = 0
            continue
        slopes = candidate
        gradient = xty - gram @ candidate
        kkt_violation = np.where(active, 0, np.abs(gradient) - weights)
        if not (kkt_violation > 1e-13).any():
            break
        signs[kkt_violation.argmax()] = np.sign(gradient[kkt_violation.argmax()])
    else:
        log.warning(
            "the active set of a penalised fit did not settle; its terms may be nearly collinear"
        )
    return slopes
