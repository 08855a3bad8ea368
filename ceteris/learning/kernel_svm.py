"""RBF-kernel support vector machines whose training cost is linear in the number of rows.

Uses the Nystroem approximation (Williams and Seeger, 2001): the decision function is spanned by kernels
centred on a fixed number of randomly sampled training rows, while all rows contribute to the soft-margin loss.
Model arrays are indexed by fit, sigma and cost.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from ceteris.learning.descent import MAX_PASSES, descend_together
from ceteris.learning.sketch import sample_distinct_rows
from ceteris.learning.tuning import FoldView, Folds, TuningResult, build_param_grid
from ceteris.models.rows import NumericRows
from ceteris.neighbours.cells import squared_distances

N_LANDMARKS = 160


def tune_kernel_svm(
    folds: Folds,
    costs: Sequence[float],
    sigmas: Sequence[float],
    landmarks: int = N_LANDMARKS,
    tolerance: float = 1e-3,
    max_passes: int = MAX_PASSES,
    seed: int = 100,
) -> TuningResult:
    """Tune an SVM with the kernel exp(-``rbf_sigma`` * distance^2). Scoring adds the decision value as ``score``.

    Minimises |w|^2/2 + ``margin_cost`` * total squared hinge loss. More ``landmarks`` improve the kernel
    approximation. Each model trains until its relative loss improvement is below ``tolerance``, and a kernel
    is computed only while an active model needs it.
    """
    basis = _KernelBasis.drawn(folds, sigmas, landmarks, seed)
    # Divide each loss by cost * n and precondition it so that its least-squares counterpart has an
    # identity Hessian. It then converges in a few passes.
    train_sizes = np.array([fit.n for fit in basis.fits]).reshape(-1, 1, 1, 1)
    penalty_matrices = (basis.norms() / train_sizes)[:, :, None] / np.reshape(
        costs, (-1, 1, 1)
    )
    full_mask = np.ones(penalty_matrices.shape[:2], bool)
    gram_matrices = (
        basis.sum_over(
            folds.rows,
            lambda kernel, signs, model_idx: _compute_gram_matrix(kernel),
            full_mask,
        )
        / train_sizes
    )
    preconditioner = _compute_inverse_cholesky(
        penalty_matrices + 2 * gram_matrices[:, :, None]
    )

    def evaluate_objective(
        params: np.ndarray, is_active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = _batch_matvec(preconditioner.mT, params)

        def evaluate_hinge(
            kernel: np.ndarray, signs: np.ndarray, model_idx: tuple[int, int]
        ) -> np.ndarray:
            return _hinge(kernel, signs, weights[model_idx])

        sums = (
            basis.sum_over(folds.rows, evaluate_hinge, is_active.any(axis=-1))
            / train_sizes
        )
        penalty_grad = _batch_matvec(penalty_matrices, weights)
        return sums[..., 0] + np.vecdot(weights, penalty_grad) / 2, _batch_matvec(
            preconditioner, sums[..., 1:] + penalty_grad
        )

    result = descend_together(
        evaluate_objective, np.zeros(preconditioner.shape[:-1]), tolerance, max_passes
    )
    fitted_weights = _batch_matvec(preconditioner.mT, result.position)

    def score(features: np.ndarray, fit_idx: int, grid_slice: slice) -> np.ndarray:
        kernels = basis.kernels(basis.fits[fit_idx].standardize(features), fit_idx)
        return np.hstack(
            [
                kernel @ weights.T
                for kernel, weights in zip(kernels, fitted_weights[fit_idx])
            ]
        )[:, grid_slice]

    return folds.tuned(
        build_param_grid(rbf_sigma=sigmas, margin_cost=costs),
        score,
        "score",
        0.0,
        result.converged,
    )


@dataclass(frozen=True)
class _KernelBasis:
    """Kernel landmarks for each fit, sampled from that fit's training rows."""

    fits: list[FoldView]
    sigmas: Sequence[float]
    landmarks: np.ndarray

    @classmethod
    def drawn(
        cls, folds: Folds, sigmas: Sequence[float], size: int, seed: int
    ) -> "_KernelBasis":
        fits = folds.fits(for_distances=True)
        samples = folds.rows.reduce(
            lambda block: [
                sample_distinct_rows(fit.training(block)[0], size, seed) for fit in fits
            ],
            lambda left, right: [
                sample_distinct_rows(np.vstack(pair), size, seed)
                for pair in zip(left, right)
            ],
        )
        return cls(
            fits,
            sigmas,
            np.array([sample[: min(map(len, samples))] for sample in samples]),
        )

    def kernels(
        self,
        x: np.ndarray,
        fit_idx: int,
        dtype: type = float,
        sigmas: Sequence[float] | None = None,
    ) -> Iterator[np.ndarray]:
        """Yield a row-by-landmark kernel matrix with a leading intercept column for each sigma (default: all)."""
        distances = np.zeros((len(x), 1 + self.landmarks.shape[1]), dtype)
        distances[:, 1:] = squared_distances(x, self.landmarks[fit_idx])
        np.maximum(distances, 0, out=distances)
        for sigma in self.sigmas if sigmas is None else sigmas:
            exponent = distances * -sigma
            yield np.exp(np.maximum(exponent, -40, out=exponent), out=exponent)

    def norms(self) -> np.ndarray:
        """Return the |w|^2 penalty matrix for each fit and sigma. The intercept is not penalised."""
        landmark_kernels = (
            self.kernels(landmarks, fit_idx)
            for fit_idx, landmarks in enumerate(self.landmarks)
        )
        return np.array(
            [
                [np.pad(kernel[:, 1:], (1, 0)) for kernel in kernels]
                for kernels in landmark_kernels
            ]
        )

    def sum_over(
        self, rows: NumericRows, summarize: Callable, wanted: np.ndarray
    ) -> np.ndarray:
        """Sum ``summarize(kernel, signs, (fit_idx, sigma_idx))`` over each fit's training rows in one pass.

        Fit and sigma combinations excluded by the ``wanted`` mask are skipped and returned as zero.
        """

        def summarize_fit(block: np.ndarray, fit_idx: int) -> list[np.ndarray]:
            (x, y), sigma_indices = self.fits[fit_idx].training(block), np.flatnonzero(
                wanted[fit_idx]
            )
            signs = (2 * y[:, None] - 1).astype(np.float32)
            kernels = self.kernels(
                x, fit_idx, np.float32, [self.sigmas[i] for i in sigma_indices]
            )
            return [
                summarize(kernel, signs, (fit_idx, i))
                for i, kernel in zip(sigma_indices, kernels)
            ]

        fit_indices = np.flatnonzero(wanted.any(axis=1))
        results = np.array(
            rows.reduce(
                lambda block: [
                    stats for i in fit_indices for stats in summarize_fit(block, i)
                ]
            )
        )
        sums = np.zeros((*wanted.shape, *results.shape[1:]))
        sums[wanted] = results
        return sums


def _compute_gram_matrix(kernel: np.ndarray) -> np.ndarray:
    kernel_float64 = kernel.astype(float)
    return kernel_float64.T @ kernel_float64


def _hinge(kernel: np.ndarray, signs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total squared hinge loss, followed by its gradient, for each row of ``weights``."""
    slack = np.maximum(1 - signs * (kernel @ weights.T.astype(kernel.dtype)), 0)
    return np.column_stack(
        [np.square(slack).sum(axis=0, dtype=float), (-2 * signs * slack).T @ kernel]
    )


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...ij,...j->...i", matrices, vectors)


def _compute_inverse_cholesky(matrices: np.ndarray) -> np.ndarray:
    """Return a triangular R such that R M R' = I for each matrix M in a batch. M may be nearly singular.

    Avoids LAPACK, which would start threads for every small matrix and stall under CPU contention.
    """
    factors = np.zeros_like(matrices)
    for j in range(matrices.shape[-1]):
        projection = _batch_matvec(factors[..., :j, :j], matrices[..., j, :j])
        factors[..., j, :j], factors[..., j, j] = (
            -_batch_matvec(factors[..., :j, :j].mT, projection),
            1,
        )
        factors[..., j, :] /= np.sqrt(
            np.maximum(matrices[..., j, j] - np.vecdot(projection, projection), 0)
            + 1e-9
        )[..., None]
    return factors
