"""Principal component analysis (PCA) on the correlation matrix."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from ceteris.expressions import literal, quoted
from ceteris.models.moments import Moments
from ceteris.models.rows import NumericRows


@dataclass(frozen=True)
class PCAResult:
    """Fitted PCA. ``loadings`` has one row per variable and one column per component, by descending eigenvalue."""

    variables: list[str]
    moments: Moments
    eigenvalues: np.ndarray
    loadings: np.ndarray

    def records(self) -> list[dict[str, Any]]:
        """Return one record per (component, variable) pair. Components are numbered from 1."""
        variance_shares = self.eigenvalues / self.eigenvalues.sum()
        return [
            {
                "component": component,
                "variable": name,
                "loading": loading,
                "eigenvalue": value,
                "variance_share": share,
            }
            for component, (value, share, vector) in enumerate(
                zip(self.eigenvalues, variance_shares, self.loadings.T), 1
            )
            for name, loading in zip(self.variables, vector)
        ]

    def scores(self, n_components: int | None = None) -> dict[str, str]:
        """Build SQL for the scores ``pc1``, ``pc2``, ... of the first ``n_components`` components."""
        centered = [
            f"({quoted(name)} - {literal(mean)})"
            for name, mean in zip(self.variables, self.moments.mean)
        ]
        weights = self.loadings.T * self.moments.inverse_deviation()
        return {
            f"pc{component}": " + ".join(
                f"{literal(weight)} * {sql}"
                for weight, sql in zip(component_weights, centered)
            )
            for component, component_weights in enumerate(weights[:n_components], 1)
        }


def fit_pca(df: DataFrame, columns: Sequence[str]) -> PCAResult:
    """Fit PCA on complete rows, excluding constant columns. Each component's largest-magnitude loading is positive."""
    moments = Moments.of(NumericRows.of(df, map(quoted, columns)))
    nonconstant = np.flatnonzero(moments.deviation())
    moments = moments.select(nonconstant)
    values, vectors = np.linalg.eigh(moments.correlation())
    signs = [np.sign(vector[np.abs(vector).argmax()]) for vector in vectors.T]
    return PCAResult(
        [columns[i] for i in nonconstant],
        moments,
        np.maximum(values[::-1], 0),
        (vectors * signs)[:, ::-1],
    )
