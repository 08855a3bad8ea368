"""Batched L-BFGS optimization for multiple models that share each pass over the data."""

import logging
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

HISTORY_SIZE = 10
MAX_PASSES = 500
# A model has converged when its total improvement over this many consecutive accepted steps is below the tolerance.
PATIENCE = 3


class DescentResult(NamedTuple):
    """Final parameters and convergence flag for each model."""

    position: np.ndarray
    converged: np.ndarray


def descend_together(
    evaluate: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    start: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> DescentResult:
    """Minimize one loss per row of ``start`` until its relative improvement drops below ``tolerance``.

    The reference loss is floored at a quarter of the initial loss; otherwise a perfect fit would never converge.
    ``evaluate(params, active)`` returns losses and gradients in a single pass and may skip inactive models.
    When a step is rejected, the model keeps its parameters and backtracks in the next pass, so no model blocks
    on another's line search. A warning is logged if any models have not converged after ``max_passes``.
    """
    active = np.ones(start.shape[:-1], bool)
    params, (loss, gradient) = start, evaluate(start, active)
    step_size = np.ones_like(loss)
    inv_hessian_scale = np.ones_like(loss)
    loss_floor = loss / 4
    improvements = np.full((PATIENCE, *loss.shape), np.inf)
    history: deque[tuple] = deque(maxlen=HISTORY_SIZE)
    for n_passes in range(1, max_passes + 1):
        direction = _compute_search_direction(gradient, history, inv_hessian_scale)
        slope = np.vecdot(direction, gradient)
        active &= (
            improvements.sum(axis=0) > tolerance * np.maximum(loss, loss_floor)
        ) & (-slope * step_size > 1e-7 * loss)
        if n_passes == max_passes or not active.any():
            break
        step = step_size[..., None] * direction
        new_loss, new_gradient = evaluate(params + step, active)
        accepted = active & (new_loss <= loss + 1e-4 * step_size * slope)
        step, grad_delta = (
            np.where(accepted[..., None], delta, 0)
            for delta in (step, new_gradient - gradient)
        )
        curvature = np.vecdot(step, grad_delta)
        has_curvature = curvature > 1e-14
        history.append(
            (
                step,
                grad_delta,
                np.divide(
                    1, curvature, out=np.zeros_like(curvature), where=has_curvature
                ),
            )
        )
        np.divide(
            curvature,
            np.vecdot(grad_delta, grad_delta),
            out=inv_hessian_scale,
            where=has_curvature,
        )
        improvements = np.where(
            accepted, np.stack([*improvements[1:], loss - new_loss]), improvements
        )
        params, gradient, loss = (
            params + step,
            gradient + grad_delta,
            np.where(accepted, new_loss, loss),
        )
        step_size = np.where(accepted, 1.0, step_size / 4)
    if active.any():
        log.warning(
            "%d of %d models were still improving after %d passes",
            active.sum(),
            active.size,
            max_passes,
        )
    return DescentResult(params, ~active)


def _compute_search_direction(
    gradient: np.ndarray, history: deque, inv_hessian_scale: np.ndarray
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta, rho in reversed(history):
        alphas.append(rho * np.vecdot(step, direction))
        direction = direction - alphas[-1][..., None] * grad_delta
    direction = direction * inv_hessian_scale[..., None]
    for (step, grad_delta, rho), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - rho * np.vecdot(grad_delta, direction))[..., None] * step
        )
    return direction
