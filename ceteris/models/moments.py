"""Sufficient statistics for linear models: counts, means and centred cross-products."""

import functools
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from ceteris.models.estimates import NoFit
from ceteris.models.rows import NumericRows, make_label_combiner, split_by_label

# Standard deviations (relative to the mean) and correlation eigenvalues below these thresholds are rounding noise.
CONSTANT_TOLERANCE = 1e-12
COLLINEARITY_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """Row count, column means and scatter matrix. ``scatter`` is centred, so large offsets lose no precision."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: NumericRows) -> "Moments":
        empty_moments = 0, np.zeros(rows.width), np.zeros((rows.width, rows.width))
        return cls(*(rows.reduce(block_moments, merge_moments) or empty_moments))

    @classmethod
    def by_label(cls, rows: NumericRows) -> dict[int, "Moments"]:
        """Group by the first column, a low-cardinality label, and compute the moments of the other columns."""
        moments_by_label = rows.reduce(
            lambda block: {
                label: block_moments(group)
                for label, group in split_by_label(block).items()
            },
            make_label_combiner(merge_moments),
        )
        return {
            label: cls(*moments_by_label[label])
            for label in sorted(moments_by_label or {})
        }

    @classmethod
    def pooled(cls, partials: Iterable["Moments"]) -> "Moments":
        return cls(*functools.reduce(merge_moments, partials))

    def select(self, columns: slice | np.ndarray) -> "Moments":
        return Moments(self.n, self.mean[columns], self.scatter[columns][:, columns])

    def deviation(self, ddof: int = 1) -> np.ndarray:
        """Return the standard deviations, with exactly 0 for constant columns."""
        std = np.sqrt(np.diag(self.scatter) / max(self.n - ddof, 1))
        return np.where(std > CONSTANT_TOLERANCE * np.abs(self.mean), std, 0.0)

    def inverse_deviation(self, ddof: int = 1) -> np.ndarray:
        """Return the scale factors that standardise centred columns, with 0 for constant columns."""
        std = self.deviation(ddof)
        return np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)

    def correlation(self) -> np.ndarray:
        scale = self.inverse_deviation(ddof=0)
        return self.scatter * np.outer(scale, scale) / max(self.n, 1)

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix, which decorrelates centred data and scales it to unit variance."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.correlation())
        if self.n == 0 or (eigenvalues < COLLINEARITY_TOLERANCE).any():
            raise NoFit(
                "terms are constant or collinear"
                if self.n
                else "there are no complete rows"
            )
        return (
            self.inverse_deviation(ddof=0)[:, None]
            * eigenvectors
            / np.sqrt(eigenvalues)
        )


def block_moments(block: np.ndarray) -> tuple:
    shifted = block - block[0]
    offset = shifted.mean(axis=0)
    shifted -= offset
    return len(block), block[0] + offset, shifted.T @ shifted


def merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    (n_left, mean_left, scatter_left), (n_right, mean_right, scatter_right) = (
        left,
        right,
    )
    n = n_left + n_right
    delta = mean_right - mean_left
    scatter_between = np.outer(delta, delta) * (n_left * n_right / n)
    return (
        n,
        mean_left + delta * (n_right / n),
        scatter_left + scatter_right + scatter_between,
    )
