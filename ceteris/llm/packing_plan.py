"""Build a sequence packing plan from a length histogram using non-negative least squares (Krell et al., 2021).

A pattern lists the piece lengths packed into one sequence, and a plan maps each pattern to its repeat count.
The problem size depends only on the capacity, not on the number of documents.
"""

import itertools
from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]

# Candidate cutoffs, as fractions of the capacity. Shorter pieces are reserved for packing the residual.
_RESERVED_FRACTIONS = (0, 1 / 16, 1 / 8, 1 / 4, 1 / 3)
_STEPS_PER_ROUND = 100
# The fit stops once a round reduces the squared error by less than this fraction, or by less than half a piece.
_TOLERANCE = 1e-4


def plan_sequences(histogram: np.ndarray) -> Counter[Pattern]:
    """Return pattern counts that cover exactly ``histogram[n]`` pieces of each length n, from 1 to the capacity.

    When one length dominates, exact patterns can use up the short pieces needed to fill gaps in the residual.
    The fit is therefore also rounded with short-piece patterns zeroed out, and the plan with the fewest sequences
    is returned.
    """
    capacity = len(histogram) - 1
    patterns = enumerate_full_patterns(capacity)
    repeats = fit_repeats(patterns, histogram)
    min_lengths = np.where(patterns > 0, patterns, capacity).min(axis=1)

    def build_candidate_plan(reserved_fraction: float) -> Counter[Pattern]:
        plan, residual = round_repeats(
            patterns, repeats * (min_lengths >= reserved_fraction * capacity), histogram
        )
        return plan + pack_best_fit(residual)

    return min(map(build_candidate_plan, _RESERVED_FRACTIONS), key=Counter.total)


def enumerate_full_patterns(capacity: int) -> np.ndarray:
    """Return all patterns of up to three pieces that fill a sequence exactly, longest piece first, zero-padded."""
    second, third = np.mgrid[: capacity // 2 + 1, : capacity // 3 + 1].reshape(2, -1)
    first = capacity - second - third
    return np.column_stack([first, second, third])[
        (first >= second) & (second >= third)
    ]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimize the squared error against ``histogram``.

    The working set starts with the one- and two-piece patterns. Each round optimizes over that set, drops patterns
    whose count reached zero and adds the pattern with the steepest descent for each length. The solution is
    sparse, so little is lost in rounding.
    """
    repeats = np.zeros(len(patterns))
    working_set = np.flatnonzero(patterns[:, 2] == 0)
    error = np.inf
    while True:
        repeats[working_set] = _descend(
            patterns[working_set], repeats[working_set], histogram
        )
        shortfall = _compute_shortfall(
            patterns[working_set], repeats[working_set], histogram
        )
        error, prev_error = shortfall @ shortfall, error
        if prev_error - error <= max(_TOLERANCE * error, 0.25):
            return repeats
        descent = shortfall[patterns].sum(axis=1)
        max_descent = np.zeros(len(histogram))
        np.maximum.at(max_descent, patterns.ravel(), descent.repeat(3))
        is_selected = (descent > 0) & (descent[:, None] == max_descent[patterns]).any(
            axis=1
        )
        working_set = np.flatnonzero((repeats > 0) | is_selected)


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Counter, np.ndarray]:
    """Round repeats down to counts the available pieces can fill. Return the plan and the residual histogram."""
    plan, residual = Counter(), histogram.copy()
    int_repeats = np.floor(repeats + 1e-3).astype(np.int64)
    for idx in sorted(np.flatnonzero(int_repeats), key=lambda idx: -int_repeats[idx]):
        pattern = tuple(int(length) for length in patterns[idx] if length)
        if count := int(
            min(
                int_repeats[idx],
                *(residual[length] // pattern.count(length) for length in pattern),
            )
        ):
            plan[pattern] = count
            np.subtract.at(residual, list(pattern), count)
    return plan, residual


def pack_best_fit(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack with best-fit decreasing, processing equal-length pieces and identical sequences in bulk."""
    capacity = len(histogram) - 1
    bins_by_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    bins_by_space[capacity].append(((), int(histogram.sum())))
    for length in range(capacity, 0, -1):
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space = next(
                space
                for space in range(length, capacity + 1)
                if bins_by_space.get(space)
            )
            pattern, n_open = bins_by_space[free_space].pop()
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_open, n_remaining // per_sequence)
            if n_open > n_filled:
                bins_by_space[free_space].append((pattern, n_open - n_filled))
            bins_by_space[free_space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, n_filled)
            )
            n_remaining -= per_sequence * n_filled
    plan = Counter()
    for pattern, count in itertools.chain.from_iterable(bins_by_space.values()):
        plan[pattern] += count
    del plan[()]
    return plan


def _compute_shortfall(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    shortfall = histogram - np.bincount(
        patterns.ravel(), repeats.repeat(3), len(histogram)
    )
    shortfall[0] = 0
    return shortfall


def _descend(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run projected gradient descent with momentum. Patterns whose lengths are widely shared take smaller steps."""
    usage_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    usage_counts[0] = 0
    step_size = 1 / usage_counts[patterns].sum(axis=1)
    lookahead = repeats
    first, second, third = patterns.T.copy()
    for i in range(_STEPS_PER_ROUND):
        shortfall = _compute_shortfall(patterns, lookahead, histogram)
        updated = np.maximum(
            lookahead
            + step_size * (shortfall[first] + shortfall[second] + shortfall[third]),
            0,
        )
        repeats, lookahead = updated, updated + i / (i + 3) * (updated - repeats)
    return repeats
