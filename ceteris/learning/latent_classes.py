"""Latent class analysis: naive Bayes with unobserved class labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from ceteris.expressions import Expression, as_terms
from ceteris.features.dummies import build_dummy_expressions, collect_factor_levels
from ceteris.learning.em import MixtureFamily, compute_posteriors
from ceteris.models.estimates import NoFit
from ceteris.models.moments import Moments
from ceteris.models.rows import NumericRows, score_rows

TOLERANCE = 1e-10
PLAIN_EM_STEPS = 5
# A class variance below this fraction of the overall variance is treated as zero.
COLLAPSE_THRESHOLD = 1e-12


@dataclass(frozen=True)
class _Encoding:
    """Encodes rows as sufficient statistics: a constant 1, z-scores, squared z-scores and dummy variables.

    Rows must start with the numeric features, followed by the dummy variables.
    """

    mean: np.ndarray
    deviation: np.ndarray
    dummies: int

    def statistics(self, block: np.ndarray) -> np.ndarray:
        n_numeric = len(self.mean)
        z = (block[:, :n_numeric] - self.mean) / self.deviation
        return np.column_stack(
            [
                np.ones(len(block)),
                z,
                z * z,
                block[:, n_numeric : n_numeric + self.dummies],
            ]
        )

    def parameters(self, totals: np.ndarray) -> tuple:
        """Return each class's weight, z-score means and variances, and factor level probabilities."""
        if not (totals[:, 0] > 0).all():
            raise NoFit("a class has lost all its rows")
        means, mean_squares, level_probs = np.split(
            totals[:, 1:] / totals[:, :1], [len(self.mean), 2 * len(self.mean)], axis=1
        )
        if (mean_squares - means**2 <= COLLAPSE_THRESHOLD).any() or (
            level_probs < 0
        ).any():
            raise NoFit("a deviation has fallen to 0")
        return totals[:, 0], means, mean_squares - means**2, level_probs

    def coefficients(self, totals: np.ndarray) -> np.ndarray:
        weights, means, variances, level_probs = self.parameters(totals)
        constant = np.log(weights) - 0.5 * (
            np.log(variances) + means**2 / variances
        ).sum(axis=1)
        return np.column_stack(
            [
                constant,
                means / variances,
                -0.5 / variances,
                np.log(np.maximum(level_probs, 1e-300)),
            ]
        )


@dataclass(frozen=True)
class LatentClassModel:
    """A fitted latent class model. Classes are numbered from 1 in the order their initial probabilities were given."""

    terms: dict[str, Expression]
    encoding: _Encoding
    totals: np.ndarray
    n_obs: int

    def records(self) -> list[dict[str, Any]]:
        """Return one record per class.

        Each has ``class_share``, ``<column>_mean``, ``<column>_sd`` and the probability of each 'factor=level'.
        """
        weights, means, variances, level_probs = self.encoding.parameters(self.totals)
        numeric_cols = list(self.terms)[: means.shape[1]]
        levels = list(self.terms)[means.shape[1] :]
        names = [
            "class_share",
            *(f"{name}_mean" for name in numeric_cols),
            *(f"{name}_sd" for name in numeric_cols),
            *levels,
        ]
        scale = self.encoding.deviation
        values = np.column_stack(
            [
                weights,
                self.encoding.mean + scale * means,
                scale * np.sqrt(variances),
                level_probs,
            ]
        )
        return [
            {"class_no": i, "n_obs": self.n_obs} | dict(zip(names, row))
            for i, row in enumerate(values, 1)
        ]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``class_probabilities``, an array with one entry per class."""
        encoding = self.encoding
        coefficients = self.encoding.coefficients(self.totals)

        def score_block(block: np.ndarray) -> np.ndarray:
            return compute_posteriors(encoding.statistics(block), coefficients)[0].T

        return df.withColumn(
            "class_probabilities", score_rows(self.terms.values(), score_block)
        )


def latent_classes(
    df: DataFrame,
    factors: Sequence[str],
    numbers: Sequence[str],
    start: Sequence[Expression],
) -> LatentClassModel:
    """Run EM to convergence from each row's ``start`` probabilities, given as one expression per class.

    Assumes that, within a class, all features are independent and the numeric ones are normally distributed.
    """
    terms = as_terms(numbers) | build_dummy_expressions(
        collect_factor_levels(df, factors), drop_first=False
    )
    n_features = len(terms)
    with NumericRows.of(df, [*terms.values(), *start]).cached() as rows:
        moments = Moments.of(rows).select(slice(len(numbers)))
        if not moments.n or not moments.deviation().all():
            raise NoFit("there are no complete rows, or a number never varies")
        encoding = _Encoding(
            moments.mean, moments.deviation(), n_features - len(numbers)
        )
        totals = (
            rows.reduce(
                lambda block: block[:, n_features:].T @ encoding.statistics(block)
            )
            / moments.n
        )
        family = MixtureFamily(encoding.statistics, encoding.coefficients)
        totals = family.converge(rows, totals, TOLERANCE, PLAIN_EM_STEPS)
    encoding.parameters(totals)
    return LatentClassModel(terms, encoding, totals, moments.n)
