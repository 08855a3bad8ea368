"""Plan an exact Hamming distance search using the generalised pigeonhole principle (Qin et al., 2018).

Split the 64 bits into m parts and assign them thresholds of at least -1 that sum to d - m + 1. Two fingerprints
within Hamming distance d then differ, in some part, by no more than that part's threshold. Any such allocation
finds every matching pair, so each fingerprint uses the one with the lowest estimated cost.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np

BITS = 64
# Approximate costs of shuffling one probe and of looking up one key in a task, relative to checking one candidate.
PROBE_COST = 100
LOOKUP_COST = 8

Part = tuple[int, ...]


def unpack_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def project(fingerprints: np.ndarray, bits: Part) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into an integer key."""
    keys = np.zeros(len(fingerprints), np.int64)
    for position, bit in enumerate(bits):
        keys |= ((fingerprints >> bit) & 1) << position
    return keys


def generate_flip_masks(width: int, n_flipped: int) -> np.ndarray:
    """Return all masks of ``width`` bits with exactly ``n_flipped`` bits set."""
    bit_combinations = itertools.combinations(range(width), n_flipped)
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def probing_cost(width: int, prefix_bits: int, distance: int) -> int:
    """Estimate the cost of probing all keys exactly ``distance`` bits away. Only prefix bit flips are shuffled."""
    return PROBE_COST * math.comb(
        min(prefix_bits, width), distance
    ) + LOOKUP_COST * math.comb(width, distance)


def group_bits(correlation: np.ndarray, n_parts: int) -> list[Part]:
    """Group bits into equal-width parts, growing each greedily by correlation from the most correlated remaining pair.

    Correlated bits cause skewed buckets. Grouping them in one part lets a low threshold there avoid those buckets.
    """
    affinity = np.abs(correlation) - np.eye(BITS) * 2
    unassigned, parts = list(range(BITS)), []
    for remaining_parts in range(n_parts, 0, -1):
        width = len(unassigned) // remaining_parts
        part = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(affinity[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(tuple(part))
    return parts


def split_into_halves(parts: list[Part]) -> list[Part]:
    """Split each part into two halves, preserving order. The halves are narrow enough for exact histograms."""
    return [
        half
        for part in parts
        for half in (part[: len(part) // 2], part[len(part) // 2 :])
    ]


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find minimum-cost thresholds per row and part by dynamic programming over ``costs[row, part, threshold + 1]``.

    Thresholds range from -1 to d, and each row's thresholds sum to d - m + 1.
    """
    n_rows, n_parts, n_levels = costs.shape
    min_costs, choices = costs[:, 0], [
        np.broadcast_to(np.arange(n_levels), (n_rows, n_levels))
    ]
    for part in range(1, n_parts):
        totals = [
            costs[:, part, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(n_levels)
        ]
        choices.append(np.column_stack([total.argmin(axis=1) for total in totals]))
        min_costs = np.column_stack([total.min(axis=1) for total in totals])
    levels = np.empty((n_rows, n_parts), np.int64)
    remaining_budget = np.full(n_rows, n_levels - 1)
    for part in reversed(range(n_parts)):
        levels[:, part] = choices[part][np.arange(n_rows), remaining_budget]
        remaining_budget -= levels[:, part]
    return levels - 1


@dataclass(frozen=True)
class SearchPlan:
    """The bit ``parts`` of a Hamming search and the statistics used to estimate its cost.

    For each half of a part, ``shares[half][key, d]`` is the fraction of fingerprints exactly d bits from ``key``.
    """

    parts: list[Part]
    shares: list[np.ndarray]
    n_fingerprints: int
    max_distance: int

    @classmethod
    def from_histograms(
        cls, parts: list[Part], histograms: list[np.ndarray], max_distance: int
    ) -> "SearchPlan":
        total = int(histograms[0].sum())
        shares = [
            _count_by_distance(histogram / max(total, 1), max_distance)
            for histogram in histograms
        ]
        return cls(parts, shares, total, max_distance)

    def thresholds(
        self, fingerprints: np.ndarray, prefix_bits: int = BITS
    ) -> np.ndarray:
        """Return each fingerprint's cheapest thresholds. Candidate estimates assume a part's halves are independent."""
        distributions = [
            shares[project(fingerprints, half)]
            for half, shares in zip(split_into_halves(self.parts), self.shares)
        ]
        costs = np.zeros((len(fingerprints), len(self.parts), self.max_distance + 2))
        for part_idx, (part, low, high) in enumerate(
            zip(self.parts, distributions[::2], distributions[1::2])
        ):
            for distance in range(self.max_distance + 1):
                n_candidates = self.n_fingerprints * (
                    low[:, : distance + 1] * high[:, distance::-1]
                ).sum(axis=1)
                costs[:, part_idx, distance + 1] = n_candidates + probing_cost(
                    len(part), prefix_bits, distance
                )
        return allocate_thresholds(costs.cumsum(axis=2))


def _count_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Compute the histogram mass at each exact Hamming distance from each key, one bit at a time."""
    keys = np.arange(len(histogram))
    table = np.zeros((len(histogram), max_distance + 1), np.float32)
    table[:, 0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        table[:, 1:] += table[keys ^ (1 << bit), :-1]
    return table
