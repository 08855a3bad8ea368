"""Neural networks with one hidden layer of logistic units. Supports weight decay, which MLlib's perceptron lacks.

A logistic unit is equivalent to a shifted tanh unit, but with twice the weights. Training uses the tanh form,
which converges in far fewer passes because its activations are zero-centred, and penalises the logistic weights.
"""

from collections.abc import Sequence

import numpy as np

from ceteris.learning.descent import MAX_PASSES, descend_together
from ceteris.learning.tuning import Folds, TuningResult, build_param_grid
from ceteris.models.distributions import logistic
from ceteris.models.rows import prepend_intercept
from ceteris.neighbours.cells import groups

# Small enough for the activations of all networks to fit in the CPU cache.
CHUNK_ROWS = 192


def tune_network(
    folds: Folds,
    hidden_units: Sequence[int],
    penalties: Sequence[float],
    tolerance: float = 1e-3,
    max_passes: int = MAX_PASSES,
    seed: int = 100,
) -> TuningResult:
    """Tune the hidden layer size and weight decay. Scoring adds ``probability``.

    Minimises total log loss plus ``penalty`` times the sum of squared weights. Each network trains until its
    relative loss improvement is below ``tolerance`` and is skipped in later passes.
    """
    grid = build_param_grid(hidden_units=hidden_units, penalty=penalties)
    fits = folds.fits()
    # Each network is stored as a matrix with one row per hidden unit: output weight, bias and input weights.
    # The last row holds the unpenalised output bias. Smaller networks are zero-padded.
    unit_mask = np.arange(max(hidden_units) + 1) < np.array(
        [[setting["hidden_units"]] for setting in grid]
    )
    shape = (len(fits), *unit_mask.shape, len(fits[0].columns) + 2)
    decay = 4 * np.outer(
        [1 / fit.n for fit in fits], [setting["penalty"] for setting in grid]
    )
    decay = decay[..., None] * np.repeat(unit_mask, shape[-1], axis=1)

    def evaluate_objective(
        params: np.ndarray, is_active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        networks = params.reshape(shape).astype(np.float32)
        models = [
            (fit, weights[active], unit_mask[active])
            for fit, weights, active in zip(fits, networks, is_active)
            if active.any()
        ]
        sums = folds.rows.reduce(
            lambda block: [
                _compute_loss_and_gradient(*fit.training(block), weights, mask, fit.n)
                for fit, weights, mask in models
            ]
        )
        loss = np.zeros(is_active.shape)
        gradient = np.zeros(shape)
        loss[is_active], gradient[is_active] = map(np.concatenate, zip(*sums))
        return (
            loss + np.vecdot(decay * params, params),
            gradient.reshape(params.shape) + 2 * decay * params,
        )

    initial_weights = (
        np.random.default_rng(seed).normal(scale=0.5, size=shape[1:])
        * unit_mask[..., None]
    )
    initial_weights[..., 1:] /= np.sqrt(shape[-1])
    result = descend_together(
        evaluate_objective,
        np.broadcast_to(initial_weights, shape).reshape(decay.shape),
        tolerance,
        max_passes,
    )
    fitted_weights = result.position.reshape(shape)

    def predict_proba(
        features: np.ndarray, fit_idx: int, grid_slice: slice
    ) -> np.ndarray:
        networks = fitted_weights[fit_idx, grid_slice]
        mask = unit_mask[grid_slice]
        hidden = np.tanh(
            networks[mask][:, 1:]
            @ prepend_intercept(fits[fit_idx].standardize(features)).T
        )
        return logistic(_OutputLayer(networks, mask).log_odds(hidden)).T

    return folds.tuned(grid, predict_proba, "probability", 0.5, result.converged)


class _OutputLayer:
    """Output layer for multiple networks. Networks of similar size are batched when summing over hidden units."""

    def __init__(self, networks: np.ndarray, unit_mask: np.ndarray):
        self.weights = networks[..., :1][unit_mask]
        self.biases = networks[:, -1, :1]
        # Unit ids start at 1. Id 0 is zero padding for the smaller networks in a batch.
        sizes = unit_mask.sum(axis=1)
        unit_ids = np.cumsum(unit_mask).reshape(unit_mask.shape) * unit_mask
        self.batches = [
            (indices, unit_ids[indices, : sizes[indices].max()].T)
            for _, indices in groups((sizes - 1) // 8)
        ]

    def log_odds(self, hidden: np.ndarray) -> np.ndarray:
        """Compute logits of shape (networks, rows) from hidden activations of shape (units, rows)."""
        weighted, sums = (
            np.empty((n, hidden.shape[1]), hidden.dtype)
            for n in (1 + len(hidden), len(self.biases))
        )
        weighted[0] = 0
        np.multiply(hidden, self.weights, out=weighted[1:])
        for indices, unit_ids in self.batches:
            sums[indices] = _sum_over_units(weighted.take(unit_ids, axis=0))
        return sums + self.biases


def _sum_over_units(terms: np.ndarray) -> np.ndarray:
    """Sum an array of shape (units, networks, rows) over the unit axis.

    Training amplifies rounding errors, so the summation order is fixed: the first unit is added last, and the
    others are accumulated into eight partial sums that are added pairwise, followed by any remainder.
    """
    first, rest = terms[0], terms[1:]
    if not (n_aligned := len(rest) // 8 * 8):
        return first + rest.sum(axis=0)
    partial_sums = sum(
        (rest[start : start + 8] for start in range(8, n_aligned, 8)), rest[:8]
    )
    while len(partial_sums) > 1:
        partial_sums = partial_sums[::2] + partial_sums[1::2]
    return first + sum(rest[n_aligned:], partial_sums[0])


def _compute_loss_and_gradient(
    x: np.ndarray, y: np.ndarray, networks: np.ndarray, unit_mask: np.ndarray, n: int
) -> tuple:
    """Return this block's contribution to each network's mean log loss and gradient over ``n`` training rows."""
    x = prepend_intercept(x.astype(networks.dtype))
    y = y.astype(networks.dtype)
    unit_weights = networks[unit_mask]
    unit_to_network = np.nonzero(unit_mask)[0]
    output_layer = _OutputLayer(networks, unit_mask)
    loss = np.zeros(len(networks))
    gradient = np.zeros_like(networks)
    unit_gradient = np.zeros_like(unit_weights)
    for start in range(0, len(x), CHUNK_ROWS):
        rows = x[start : start + CHUNK_ROWS]
        labels = y[start : start + CHUNK_ROWS]
        hidden = unit_weights[:, 1:] @ rows.T
        logits = output_layer.log_odds(np.tanh(hidden, out=hidden))
        tanh_output = np.tanh(logits / 2)
        output_error = tanh_output / 2 + (0.5 - labels)
        backprop_error = output_error[unit_to_network]
        unit_gradient[:, 0] += np.vecdot(backprop_error, hidden)
        backprop_error *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        unit_gradient[:, 1:] += backprop_error @ rows
        gradient[:, -1, 0] += output_error.sum(axis=1)
        loss += (np.maximum(logits, 0) - np.log((1 + np.abs(tanh_output)) / 2)).sum(
            axis=1
        ) - logits @ labels
    unit_gradient[:, 1:] *= unit_weights[:, :1]
    gradient[unit_mask] = unit_gradient
    return loss / n, gradient.astype(float) / n
