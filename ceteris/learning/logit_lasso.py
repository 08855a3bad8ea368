"""L1-penalised logistic regression over a grid of penalties, fitted with the proximal Newton method."""

import logging
from collections.abc import Sequence

import numpy as np

from ceteris.learning.tuning import FoldView, Folds, TuningResult, build_param_grid
from ceteris.models.distributions import logistic
from ceteris.models.likelihood import weighted_gram
from ceteris.models.penalized import minimize_l1
from ceteris.models.rows import prepend_intercept

log = logging.getLogger(__name__)

MAX_PASSES = 100
TOLERANCE = 1e-7


def tune_logit_lasso(folds: Folds, penalties: Sequence[float]) -> TuningResult:
    """Tune a lasso logistic regression. Scoring adds ``probability``.

    Minimises mean log loss plus ``penalty`` times the L1 norm of the standardised slopes.
    """
    penalties = sorted(penalties, reverse=True)
    fits = folds.fits()
    l1_weights = np.outer(penalties, np.arange(len(fits[0].columns) + 1) > 0)
    accepted = proposed = np.zeros((len(fits), *l1_weights.shape))
    best_objective = np.full(accepted.shape[:2], np.inf)
    for _ in range(MAX_PASSES):
        loss, gradient, hessian = _compute_loss_derivatives(folds, fits, proposed)
        objective = loss + (l1_weights * np.abs(proposed)).sum(axis=-1)
        improved = objective <= best_objective + 1e-12
        accepted, best_objective = np.where(
            improved[..., None], proposed, accepted
        ), np.minimum(objective, best_objective)
        proposed = (accepted + proposed) / 2
        for model_idx in zip(*np.nonzero(improved)):
            linear_term = hessian[model_idx] @ accepted[model_idx] - gradient[model_idx]
            warm_start = proposed[model_idx[0], max(model_idx[1] - 1, 0)]
            proposed[model_idx] = minimize_l1(
                hessian[model_idx], linear_term, l1_weights[model_idx[1]], warm_start
            )
        step = proposed - accepted
        converged = np.einsum("fsi,fsij,fsj->fs", step, hessian, step) < TOLERANCE
        if converged.all():
            accepted = proposed
            break
    else:
        log.warning(
            "%d of %d logits had not converged after %d passes",
            np.sum(~converged),
            converged.size,
            MAX_PASSES,
        )

    def predict_proba(
        features: np.ndarray, fit_idx: int, grid_slice: slice
    ) -> np.ndarray:
        return logistic(
            prepend_intercept(fits[fit_idx].standardize(features))
            @ accepted[fit_idx, grid_slice].T
        )

    return folds.tuned(
        build_param_grid(penalty=penalties),
        predict_proba,
        "probability",
        0.5,
        converged,
    )


def _compute_loss_derivatives(
    folds: Folds, fits: list[FoldView], coefficients: np.ndarray
) -> list[np.ndarray]:
    """Return the mean log loss, gradient and Hessian of every model, indexed by fit and penalty."""

    def evaluate_fit(
        block: np.ndarray, fit: FoldView, coefficient_path: np.ndarray
    ) -> tuple:
        x, y = fit.training(block)
        x = prepend_intercept(x)
        logits = coefficient_path @ x.T
        probs = logistic(logits)
        hessians = np.array(
            [weighted_gram(x, weights) for weights in probs * (1 - probs)]
        )
        return (
            (np.logaddexp(0, logits).sum(axis=1) - logits @ y) / fit.n,
            (probs - y) @ x / fit.n,
            hessians / fit.n,
        )

    sums = folds.rows.reduce(
        lambda block: [evaluate_fit(block, *model) for model in zip(fits, coefficients)]
    )
    return [np.array(values) for values in zip(*sums)]
