"""Tests that training optimizations reduce computation without changing results."""

import numpy as np
import pytest

from ceteris.learning import kernel_svm, network
from ceteris.learning.tuning import NO_FOLD, FoldView


class SingleBlockStub:
    """Stub for the cached training rows and their folds, so each training pass runs in-process."""

    def __init__(self):
        x = np.random.default_rng(40).normal(size=(400, 2))
        self.block, self.rows = (
            np.column_stack([np.arange(400) % 2, x[:, 0] * x[:, 1] > 0, x]),
            self,
        )

    def reduce(self, summarize, combine=None):
        return summarize(self.block)

    def fits(self, for_distances=False) -> list[FoldView]:
        sizes = {0: 200, 1: 200, NO_FOLD: 400}
        return [
            FoldView(fold, n, np.arange(2), np.zeros(2), np.ones(2))
            for fold, n in sizes.items()
        ]

    def tuned(self, grid, score, *_) -> np.ndarray:
        return np.array(
            [score(self.block[:, 2:], fit_index, slice(None)) for fit_index in range(3)]
        )


def test_skips_kernel_computation_for_converged_svms(monkeypatch):
    calls = []
    original_hinge = kernel_svm._hinge
    original_descend = kernel_svm.descend_together
    monkeypatch.setattr(
        kernel_svm, "_hinge", lambda *args: calls.append(1) or original_hinge(*args)
    )

    def train() -> tuple[np.ndarray, int]:
        calls.clear()
        return kernel_svm.tune_kernel_svm(
            SingleBlockStub(), [1.0, 100.0], [0.5, 1024.0], landmarks=20
        ), len(calls)

    def descend_without_skipping(evaluate, *args):
        return original_descend(
            lambda params, active_mask: evaluate(params, np.ones_like(active_mask)),
            *args
        )

    scores, call_count = train()
    monkeypatch.setattr(kernel_svm, "descend_together", descend_without_skipping)
    baseline_scores, baseline_call_count = train()
    assert (
        np.array_equal(scores, baseline_scores)
        and call_count < 0.7 * baseline_call_count
    )


@pytest.mark.parametrize("n_rows", [0, 1, 192])
def test_vectorized_output_layer_exactly_matches_row_wise_summation(n_rows):
    rng = np.random.default_rng(41)
    hidden_sizes = np.array([1, 1, 2, 7, 7, 8, 9, 9, 10, 10, 3, 20])
    unit_mask = np.arange(21) < hidden_sizes[:, None]
    weights = rng.normal(size=(*unit_mask.shape, 4)).astype(np.float32)
    activations = rng.normal(size=(hidden_sizes.sum(), n_rows)).astype(np.float32)
    expected = (
        np.add.reduceat(
            activations * weights[..., :1][unit_mask],
            np.cumsum(hidden_sizes) - hidden_sizes,
        )
        + weights[:, -1, :1]
    )
    layer = network._OutputLayer(weights, unit_mask)
    assert len(layer.batches) == 3 and np.array_equal(
        layer.log_odds(activations), expected
    )
