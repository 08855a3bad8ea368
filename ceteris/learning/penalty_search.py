"""Cross-validated ridge and lasso on orthogonal polynomial features, computed from a single scan.

The scan reduces each fold to the triangular factor of its raw powers. Refitting the polynomials without
a fold, scaling them, fitting any penalty and scoring the held-out fold are all small matrix products
of those factors, so there is no leakage between folds and no step rescans the data.
"""

import functools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ceteris.expressions import Expression, literal
from ceteris.features.polynomials import PowerBasis
from ceteris.models.estimates import NoFit
from ceteris.models.penalized import regularization_path
from ceteris.models.rows import NumericRows, make_label_combiner, split_by_label


@dataclass(frozen=True)
class PolynomialModel:
    """A refitted model, stored as weights on the power basis."""

    basis: PowerBasis
    weights: np.ndarray
    penalty: float
    cv_rmse: float

    def expression(self) -> str:
        """Return the prediction as a SQL expression."""
        terms = [
            self.basis.expression(name, [0.0, *self.weights[positions[1:]]])
            for name, positions in self.basis.positions().items()
        ]
        return " + ".join([literal(self.weights[0]), *terms])

    def rmse(self, summary: tuple | None) -> float | None:
        """Return the RMSE on rows summarised by :meth:`PenaltySearch.summarize`."""
        return summary and float(_compute_rmse(summary, self.weights[:, None])[0])


@dataclass(frozen=True)
class PenaltySearch:
    """Cross-validated penalty search over per-fold summaries of a training set."""

    basis: PowerBasis
    outcome: Expression
    folds: dict[int, tuple]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        outcome: Expression,
        degrees: Mapping[str, int],
        fold: Expression,
    ) -> "PenaltySearch":
        """Summarise each fold, expanding each column into polynomials up to its degree (1 is the column itself)."""
        basis = PowerBasis.of(df, degrees)
        folds = NumericRows.of(df, [fold, *basis.scores.values(), outcome]).reduce(
            lambda block: {
                fold_id: basis.summarize(rows)
                for fold_id, rows in split_by_label(block).items()
            },
            make_label_combiner(basis.merge),
        )
        if len(folds or {}) < 2:
            raise NoFit("cross-validation needs rows in at least two folds")
        return cls(basis, outcome, dict(sorted(folds.items())))

    def training(self, held_out: int | None = None) -> tuple:
        """Return the merged summary of all folds except ``held_out``. Its first item is the row count."""
        return functools.reduce(
            self.basis.merge,
            (stats for fold, stats in self.folds.items() if fold != held_out),
        )

    def summarize(self, df: DataFrame) -> tuple | None:
        """Summarise another dataset, such as a test set, for model scoring."""
        rows = NumericRows.of(df, [*self.basis.scores.values(), self.outcome])
        return rows.reduce(self.basis.summarize, self.basis.merge)

    def curve(self, penalties: Sequence[float], mixture: float) -> np.ndarray:
        """Return the held-out RMSE for each penalty, averaged over folds."""
        errors = [
            _compute_rmse(stats, self._fit(self.training(fold), penalties, mixture))
            for fold, stats in self.folds.items()
        ]
        return np.mean(errors, axis=0)

    def best(self, penalties: Sequence[float], mixture: float) -> PolynomialModel:
        """Refit on all folds using the penalty with the lowest cross-validated RMSE."""
        curve = self.curve(penalties, mixture)
        penalty = penalties[curve.argmin()]
        return PolynomialModel(
            self.basis,
            self._fit(self.training(), [penalty], mixture)[:, 0],
            penalty,
            curve.min(),
        )

    def _fit(
        self, summary: tuple, penalties: Sequence[float], mixture: float
    ) -> np.ndarray:
        """Return the fitted weights on the power basis, with one column per penalty."""
        n, factor, _ = summary
        powers, outcome = factor[:, :-1], factor[:, -1]
        identity = np.eye(powers.shape[1])
        positions = self.basis.positions()
        # Scaling an orthonormal polynomial by sqrt(n) gives it a population standard deviation of 1.
        blocks = [
            identity[:, positions[name]] @ coefs
            for name, coefs in self.basis.orthonormal(summary).items()
        ]
        to_features = math.sqrt(n) * np.hstack([identity[:, :0], *blocks])
        features = powers @ to_features
        weights = (
            to_features
            @ regularization_path(
                features.T @ features / n, outcome @ features / n, penalties, mixture
            ).T
        )
        weights[0] += powers[:, 0] @ outcome / n
        return weights


def _compute_rmse(summary: tuple, weights: np.ndarray) -> np.ndarray:
    n, factor, _ = summary
    return np.linalg.norm(
        factor[:, :-1] @ weights - factor[:, -1:], axis=0
    ) / math.sqrt(n)
