"""Full-covariance Gaussian mixture models with multiple initialisations. MLlib supports only one."""

import math
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ceteris.expressions import Expression, Terms, as_terms
from ceteris.functions.probability import LOG_SQRT_TWO_PI
from ceteris.learning.em import MixtureFamily, run_e_step, compute_posteriors
from ceteris.learning.sketch import Sketch, find_nearest_centre
from ceteris.models.estimates import NoFit
from ceteris.models.rows import NumericRows, score_rows, prepend_intercept

N_STARTS = 40
SKETCH_STEPS = 150
N_CANDIDATES = 6
CANDIDATE_PASSES = 4
TOLERANCE = 1e-4
# A variance below this means a component has collapsed onto tied values. Assumes roughly unit-scale terms.
VARIANCE_FLOOR = 1e-6


@dataclass(frozen=True)
class GaussianMixture:
    """A fitted Gaussian mixture. Components are numbered from 1, ordered by the first coordinate of their mean."""

    terms: dict[str, Expression]
    totals: np.ndarray

    def records(self) -> list[dict[str, Any]]:
        """Return one record per component with its number, ``weight`` and mean."""
        weights, means, _ = _estimate_parameters(self.totals)
        return [
            {"component": component, "weight": weight} | dict(zip(self.terms, mean))
            for component, (weight, mean) in enumerate(zip(weights, means), 1)
        ]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the most probable ``component``, the posteriors ``p1``, ``p2``, ... and ``log_density``."""
        coefficients = _compute_coefficients(self.totals)

        def score_block(block: np.ndarray) -> np.ndarray:
            posteriors, log_density = compute_posteriors(
                _compute_sufficient_statistics(block), coefficients
            )
            return np.column_stack(
                [posteriors.argmax(axis=0) + 1, *posteriors, log_density]
            )

        names = [*(f"p{i + 1}" for i in range(len(coefficients))), "log_density"]
        column_exprs = {"component": "int(_placed[0])"} | {
            name: f"_placed[{i}]" for i, name in enumerate(names, 1)
        }
        scored_df = df.withColumn(
            "_placed", score_rows(self.terms.values(), score_block)
        )
        return scored_df.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        ).drop("_placed")


def gaussian_mixture(
    df: DataFrame, terms: Terms, k: int, seed: int = 100
) -> GaussianMixture:
    """Fit a mixture to the complete rows by maximum likelihood, preferring non-degenerate solutions."""
    terms = as_terms(terms)
    family = MixtureFamily(_compute_sufficient_statistics, _compute_coefficients)
    with NumericRows.of(df, terms.values()).cached() as rows:
        candidates = _select_candidates(
            Sketch.of(rows, seed, _compute_sufficient_statistics),
            len(terms),
            k,
            np.random.default_rng(seed),
        )
        for _ in range(CANDIDATE_PASSES if len(candidates) > 1 else 0):
            log_lik, candidates = family.step(rows, candidates)
            candidates = candidates[np.lexsort((-log_lik, _is_degenerate(candidates)))]
        fits = []
        for candidate in candidates:
            fits.append(family.converge(rows, candidate, TOLERANCE))
            if not _is_degenerate(fits[-1]):
                break
    totals = min(fits, key=_is_degenerate)
    return GaussianMixture(
        terms, totals[np.argsort(_estimate_parameters(totals)[1][:, 0])]
    )


def _select_candidates(
    sketch: Sketch, n_features: int, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run EM on the sketch and return the best distinct optima. Rows in the same cell share their posteriors."""
    weights = sketch.weights / sketch.weights.sum()
    feature_sketch = Sketch(sketch.weights, sketch.means[:, 1 : n_features + 1])
    posteriors = rng.dirichlet(np.ones(k), (N_STARTS, len(weights)))
    for start in posteriors[: N_STARTS // 2]:
        start += (
            100
            * np.eye(k)[
                find_nearest_centre(
                    feature_sketch.means, feature_sketch.spread_out(k, rng)
                )
            ]
        )
    totals = (
        (posteriors / posteriors.sum(axis=2, keepdims=True)).mT * weights
    ) @ sketch.means
    for _ in range(SKETCH_STEPS):
        log_lik, totals = run_e_step(
            sketch.means, weights, _compute_coefficients(totals)
        )
    order = np.lexsort((-log_lik, _is_degenerate(totals)))
    is_distinct = np.abs(np.diff(log_lik[order], prepend=np.inf)) > 1e-4
    return totals[order[is_distinct][:N_CANDIDATES]]


def _compute_sufficient_statistics(block: np.ndarray) -> np.ndarray:
    """Return the flattened outer product of [1, row] with itself for each row."""
    augmented = prepend_intercept(block)
    return (augmented[:, :, None] * augmented[:, None, :]).reshape(len(block), -1)


def _estimate_parameters(
    totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate component weights, means and covariances from the sufficient statistics."""
    dim = math.isqrt(totals.shape[-1])
    weights = np.maximum(totals[..., 0], 1e-300)
    moments = (totals / weights[..., None]).reshape(*weights.shape, dim, dim)
    means = moments[..., 0, 1:]
    return (
        weights,
        means,
        moments[..., 1:, 1:] - means[..., :, None] * means[..., None, :],
    )


def _is_degenerate(totals: np.ndarray) -> np.ndarray:
    return (np.linalg.eigvalsh(_estimate_parameters(totals)[2]) <= VARIANCE_FLOOR).any(
        axis=(-2, -1)
    )


def _compute_coefficients(totals: np.ndarray) -> np.ndarray:
    if (totals[..., 0] < 0).any():
        raise NoFit("a component has negative weight")
    weights, means, covariances = _estimate_parameters(totals)
    variances, eigenvectors = np.linalg.eigh(covariances)
    variances = np.maximum(variances, VARIANCE_FLOOR)
    whitening = eigenvectors / np.sqrt(variances)[..., None, :]
    affine_transform = np.concatenate(
        [-means[..., None, :] @ whitening, whitening], axis=-2
    )
    quadratic = -0.5 * affine_transform @ affine_transform.mT
    quadratic[..., 0, 0] += np.log(weights) - (
        0.5 * np.log(variances) + LOG_SQRT_TWO_PI
    ).sum(axis=-1)
    return quadratic.reshape(totals.shape)
