"""A fixed-size, weighted summary of a dataset for comparing many random initialisations cheaply.

This follows the initialisation of k-means|| (Bahmani et al., 2012). The summary only supplies starting
values; every fit is completed on the full dataset.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from ceteris.models.estimates import NoFit
from ceteris.models.rows import NumericRows

SKETCH_CELLS = 400


class Sketch(NamedTuple):
    """The row count and mean of each Voronoi cell."""

    weights: np.ndarray
    means: np.ndarray

    @classmethod
    def of(
        cls,
        rows: NumericRows,
        seed: int,
        transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> "Sketch":
        """Group rows by their nearest randomly sampled centre. ``transform`` maps rows to the values to average."""
        centres = rows.width and rows.reduce(
            lambda block: sample_distinct_rows(block, SKETCH_CELLS, seed),
            lambda left, right: sample_distinct_rows(
                np.vstack([left, right]), SKETCH_CELLS, seed
            ),
        )
        if not isinstance(centres, np.ndarray):
            raise NoFit("there are no complete rows that differ")

        def aggregate_block(block: np.ndarray) -> tuple:
            return aggregate_by_label(
                find_nearest_centre(block, centres), transform(block), len(centres)
            )

        weights, sums = rows.reduce(aggregate_block)
        return cls(weights[weights > 0], sums[weights > 0] / weights[weights > 0, None])

    def spread_out(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Choose ``k`` initial centres by greedy k-means++ seeding, or fewer if there are not enough cells."""
        chosen = []
        sq_distances = np.inf
        sampling_weights = self.weights
        while len(chosen) < k and sampling_weights.any():
            candidates = rng.choice(
                len(sampling_weights),
                3 if chosen else 1,
                p=sampling_weights / sampling_weights.sum(),
            )
            new_sq_distances = np.minimum(
                sq_distances,
                np.square(self.means - self.means[candidates, None]).sum(axis=2),
            )
            best = (new_sq_distances @ self.weights).argmin()
            chosen.append(candidates[best])
            sq_distances = new_sq_distances[best]
            sampling_weights = new_sq_distances[best] * self.weights
        return self.means[chosen]


def sample_distinct_rows(points: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Return up to ``size`` distinct rows with the smallest hashes (bottom-k sampling).

    Samples are mergeable: sampling the combined per-block samples gives a sample of the whole table.
    """
    hashes = np.full(len(points), seed, np.uint64)
    for bits in points.astype(np.float32).view(np.uint32).T:
        hashes = (hashes ^ bits) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return points[np.unique(hashes, return_index=True)[1][:size]]


def find_nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre by Euclidean distance."""
    return (np.vecdot(centres, centres) - points @ (2 * centres.T)).argmin(axis=1)


def aggregate_by_label(
    labels: np.ndarray, values: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and the column sums of ``values`` for each label."""
    return np.bincount(labels, minlength=k), np.column_stack(
        [np.bincount(labels, column, k) for column in values.T]
    )
