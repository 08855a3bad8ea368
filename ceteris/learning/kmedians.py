"""Outlier-robust k-medians clustering using Manhattan distance and exact medians."""

import logging

import numpy as np
from pyspark.sql import DataFrame

from ceteris.expressions import Terms, as_terms
from ceteris.learning.kmeans import (
    MAX_PASSES,
    N_STARTS,
    TOLERANCE,
    Clustering,
    assign_clusters,
)
from ceteris.learning.sketch import Sketch, aggregate_by_label
from ceteris.models.rows import NumericRows

log = logging.getLogger(__name__)

MEDIAN_BINS = 4096


def kmedians(df: DataFrame, terms: Terms, k: int, seed: int = 100) -> Clustering:
    """Cluster the complete rows, starting from the best random restart."""
    terms = as_terms(terms)
    with NumericRows.of(df, terms.values()).cached() as rows:
        sketch = Sketch.of(rows, seed)
        centres, search_radius = (
            _select_initial_centres(sketch, k, np.random.default_rng(seed)),
            sketch.means.std(axis=0) / 8,
        )
        for _ in range(MAX_PASSES):
            prev_centres, centres = centres, _compute_medians(
                rows, centres, search_radius
            )
            n_reassigned, sizes, deviations = _compute_cluster_stats(
                rows, prev_centres, centres
            )
            if n_reassigned <= TOLERANCE * sizes.sum():
                break
        else:
            log.warning("k-medians did not converge in %d iterations", MAX_PASSES)
    return Clustering.numbered(
        terms, np.abs, prev_centres, centres, sizes, deviations.sum(axis=1)
    )


def _select_initial_centres(
    sketch: Sketch, k: int, rng: np.random.Generator
) -> np.ndarray:
    order = np.argsort(sketch.means, axis=0)
    sorted_means = np.take_along_axis(sketch.means, order, axis=0)

    def fit_on_sketch(centres: np.ndarray) -> tuple[float, np.ndarray]:
        for _ in range(MAX_PASSES):
            labels = assign_clusters(sketch.means, centres, np.abs)
            prev_centres = centres
            weights = sketch.weights * (labels == np.arange(len(centres))[:, None])
            cum_weights = np.cumsum(weights[:, order], axis=1)
            centres = np.take_along_axis(
                sorted_means,
                (2 * cum_weights >= cum_weights[:, -1:]).argmax(axis=1),
                axis=0,
            )
            if (centres == prev_centres).all():
                break
        return (
            sketch.weights @ np.abs(sketch.means - centres[labels]).sum(axis=1),
            centres,
        )

    return min(
        (fit_on_sketch(sketch.spread_out(k, rng)) for _ in range(N_STARTS)),
        key=lambda result: result[0],
    )[1]


def _compute_cluster_stats(
    rows: NumericRows, prev_centres: np.ndarray, centres: np.ndarray
) -> tuple:
    """Return the number of reassigned rows, and each cluster's size and total absolute deviation per column."""

    def aggregate_block(block: np.ndarray) -> tuple:
        labels = assign_clusters(block, prev_centres, np.abs)
        n_reassigned = (labels != assign_clusters(block, centres, np.abs)).sum()
        return n_reassigned, *aggregate_by_label(
            labels, np.abs(block - centres[labels]), len(prev_centres)
        )

    return rows.reduce(aggregate_block)


def _compute_medians(
    rows: NumericRows, centres: np.ndarray, search_radius: np.ndarray
) -> np.ndarray:
    """Compute the exact median for each cluster and column without a shuffle.

    Each pass builds a fine-grained histogram around the previous median. If the median falls inside a bin
    with several distinct values, the next pass narrows the range to that bin.
    """
    medians = np.full(centres.shape, np.nan)
    low = centres - search_radius
    high = centres + search_radius
    while np.isnan(medians).any():
        counts, bin_min, bin_max = _compute_histograms(rows, centres, low, high)
        for idx in zip(*np.nonzero(np.isnan(medians))):
            cum_counts = np.cumsum(counts[idx])
            lower_bin, upper_bin = np.searchsorted(
                cum_counts, [(cum_counts[-1] + 1) // 2, cum_counts[-1] // 2 + 1]
            )
            if cum_counts[-1] == 0:
                medians[idx] = centres[idx]
            elif (
                lower_bin != upper_bin
                or bin_min[idx][lower_bin] == bin_max[idx][lower_bin]
            ):
                medians[idx] = (bin_max[idx][lower_bin] + bin_min[idx][upper_bin]) / 2
            else:
                low[idx], high[idx] = bin_min[idx][lower_bin], bin_max[idx][lower_bin]
    return medians


def _compute_histograms(
    rows: NumericRows, centres: np.ndarray, low: np.ndarray, high: np.ndarray
) -> list[np.ndarray]:
    """Return the count, min and max per cluster, column and bin, including underflow and overflow bins."""
    shape = (*centres.shape, MEDIAN_BINS + 3)
    range_width = np.where(high > low, high - low, 1.0)

    def aggregate_block(block: np.ndarray) -> tuple:
        labels = assign_clusters(block, centres, np.abs)
        inner_bins = np.floor((block - low[labels]) / range_width[labels] * MEDIAN_BINS)
        bins = 1 + np.select(
            [block < low[labels], block > high[labels]],
            [-1, MEDIAN_BINS + 1],
            inner_bins,
        ).astype(int)
        flat_indices = np.ravel_multi_index(
            (labels[:, None], np.arange(shape[1]), bins), shape
        ).ravel()
        bin_min = np.full(np.prod(shape), np.inf)
        bin_max = np.full(np.prod(shape), -np.inf)
        np.minimum.at(bin_min, flat_indices, block.ravel())
        np.maximum.at(bin_max, flat_indices, block.ravel())
        return np.bincount(flat_indices, minlength=len(bin_min)), bin_min, bin_max

    def merge(left: tuple, right: tuple) -> tuple:
        return (
            left[0] + right[0],
            np.minimum(left[1], right[1]),
            np.maximum(left[2], right[2]),
        )

    return [
        statistic.reshape(shape) for statistic in rows.reduce(aggregate_block, merge)
    ]
