"""Exact search for the best Gini split of many nodes at once, using histograms of bounded size.

A probe is a histogram request for one predictor over one value range, restricted to one node's rows. Gain is
convex in the left-side counts, so a bin's counts give an upper bound on the gain of any split inside it.
Only bins that might beat the current best split are refined as new probes in the next pass.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Approximate bin budget shared by all probes in a pass.
MAX_BINS = 1 << 21
MIN_BINS_PER_PROBE = 16


class Probes(NamedTuple):
    """Value ranges sorted by node, feature and ``low``, with the node's row and positive counts below each range."""

    node: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rows_below: np.ndarray
    ones_below: np.ndarray

    @classmethod
    def of(cls, records: list[tuple]) -> "Probes":
        return cls(*map(np.array, zip(*sorted(records))))

    def bins_each(self, max_levels: int) -> int:
        """Return the number of bins per probe, always enough to give each factor level its own bin."""
        return max(MAX_BINS // len(self.node), MIN_BINS_PER_PROBE, 2 * max_levels)

    def histograms(
        self, nodes: np.ndarray, x: np.ndarray, labels: np.ndarray, n_bins: int
    ) -> tuple:
        """Aggregate rows by bin and return the non-empty bins as the arrays used to build :class:`Bins`."""
        binned = self.binned(nodes, x, n_bins)
        return merge_bins(
            *[
                (keys, np.ones_like(keys), labels[mask].astype(int), values, values)
                for mask, keys, values in binned
            ]
        )

    def binned(self, nodes: np.ndarray, x: np.ndarray, n_bins: int) -> Iterator[tuple]:
        """For each feature, yield a mask of the rows that fall in a probe, with their bin keys and values."""
        for feature in np.unique(self.feature):
            indices = np.flatnonzero(self.feature == feature)
            values = x[:, feature]
            # Complex numbers sort by their real part first, so they act as a composite (node, value) key.
            probe = indices[
                np.searchsorted(
                    self.node[indices] + 1j * self.low[indices],
                    nodes + 1j * values,
                    "right",
                )
                - 1
            ]
            in_probe = (
                (self.node[probe] == nodes)
                & (self.low[probe] <= values)
                & (values <= self.high[probe])
            )
            probe, values = probe[in_probe], values[in_probe]
            widths = np.where(self.high > self.low, self.high - self.low, 1)[probe]
            bin_offsets = np.minimum(
                (values - self.low[probe]) / widths * n_bins, n_bins - 1
            ).astype(int)
            yield in_probe, probe * n_bins + bin_offsets, values


def merge_bins(*parts: tuple) -> tuple:
    """Merge partial histograms by bin key. Each holds the keys, two arrays of sums, then one or two min/max pairs."""
    keys, *columns = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    ufuncs = (np.add, np.add, np.minimum, np.maximum, np.minimum, np.maximum)
    return keys[order[starts]], *(
        ufunc.reduceat(column[order], starts) for ufunc, column in zip(ufuncs, columns)
    )


class Bins(NamedTuple):
    """Non-empty bins grouped by ``probe``, with each bin's row count, outcome sum, and min and max feature value."""

    probe: np.ndarray
    rows: np.ndarray
    ones: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def in_cutting_order(
        cls, merged: tuple, n_bins: int, is_factor: np.ndarray
    ) -> "Bins":
        """Order numeric bins by value and factor levels by positive rate.

        The best subset of levels is a prefix of this order (Breiman et al., 1984).
        """
        bins = cls(merged[0] // n_bins, *merged[1:])
        order = np.lexsort((is_factor[bins.probe] * bins.ones / bins.rows, bins.probe))
        return cls(*(column[order] for column in bins))

    def left_of_cuts(self, probes: Probes) -> tuple[np.ndarray, np.ndarray]:
        """Return the left child's row count and outcome sum for a split after each bin."""
        first_bin = np.searchsorted(self.probe, self.probe)

        def cumsum_by_probe(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            totals = np.cumsum(counts)
            return offsets[self.probe] + totals - (totals - counts)[first_bin]

        return cumsum_by_probe(self.rows, probes.rows_below), cumsum_by_probe(
            self.ones, probes.ones_below
        )


def gini_gain(
    left_rows: np.ndarray,
    left_positives: np.ndarray,
    rows: np.ndarray,
    positives: np.ndarray,
) -> np.ndarray:
    """Return half the decrease in row-weighted Gini impurity, or 0 where either side is empty."""
    right_rows = rows - left_rows
    rate_diff = left_positives / np.maximum(left_rows, 1) - (
        positives - left_positives
    ) / np.maximum(right_rows, 1)
    return np.square(rate_diff) * (left_rows / rows) * right_rows
