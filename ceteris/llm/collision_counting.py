"""Approximate nearest neighbour search using query-aware LSH with collision counting (Huang et al., 2015).

Each random projection of a shard is stored as a sorted array. A row collides with a query in a projection when
it falls in a window centred on the query. Nearby rows collide in most projections, so distances are computed only
for rows whose collision count reaches a threshold. Widening the windows replaces rehashing at
a larger radius ("virtual rehashing"). The rows in a window are stored as a bitset, so collisions are counted for
64 rows per operation and for many queries at once.
"""

import functools
import math

import numpy as np
from pyspark.sql import DataFrame

from ceteris.llm.regional_search import merge_nearest_hits, search_regions
from ceteris.llm.sharded_search import SHARD_ROWS, Hits, Vectors, select_valid_vectors

# Window half-width in search radii. Values around this ratio best separate near rows from far ones.
WINDOW_RADIUS_RATIO = 1.15
RADIUS_GROWTH = 1.25
# Initial radius for queries with no distance limit, as a fraction of the spread of the shard's projections.
_INITIAL_RADIUS = 1 / 16
# Segments per sorted array. Windows are widened to segment boundaries, which can only add collisions.
_N_SEGMENTS = 256
_WORDS_PER_BATCH = 1 << 18


def approximate_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.97,
    projections: int = 128,
    seed: int = 0,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the exact Euclidean distance as a double. Every row is indexed, and each true neighbour is
    found with probability at least ``recall``, regardless of the data; more ``projections`` leave fewer candidates
    to verify. The row with the query's own id is excluded, and ties go to the smaller id. Rows are partitioned
    spatially, and a query skips regions farther away than the k-th distance found in its own region.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are deduplicated
    by id, keeping the smallest vector. Short and empty vectors are zero-padded. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    corpus, queries = (
        select_valid_vectors(df, id_col, vector_col) for df in (corpus, queries)
    )
    threshold = compute_collision_threshold(projections, recall)
    search_fn = functools.partial(
        _search_shard, k=k, projections=projections, threshold=threshold, seed=seed
    )
    return search_regions(
        corpus, queries, search_fn, k, seed=seed, shard_rows=shard_rows
    )


def compute_collision_threshold(projections: int, recall: float) -> int:
    """Return the highest collision count that a row at the search radius reaches with probability >= ``recall``."""
    p = math.erf(WINDOW_RADIUS_RATIO / math.sqrt(2))
    tail_prob = 0.0
    for count in range(projections, 0, -1):
        log_comb = math.log(math.comb(projections, count))
        tail_prob += math.exp(
            log_comb + count * math.log(p) + (projections - count) * math.log1p(-p)
        )
        if tail_prob >= recall:
            return count
    return 0


def _search_shard(
    shard: Vectors,
    queries: Vectors,
    kth: np.ndarray,
    *,
    k: int,
    projections: int,
    threshold: int,
    seed: int,
) -> Hits:
    return SortedProjections(shard, projections, threshold, seed).nearest(
        queries, np.fmin(kth, np.inf), k
    )


class SortedProjections:
    """A shard's index: the first and last value of each projection segment, and a bitset of the preceding rows."""

    def __init__(self, shard: Vectors, projections: int, threshold: int, seed: int):
        self.shard = shard
        self.threshold = threshold
        self.n_verified = 0
        self.directions = np.random.default_rng(seed).standard_normal(
            (projections, shard.matrix.shape[1])
        )
        values = self.directions @ shard.matrix.T
        n = len(shard.ids)
        order = np.argsort(values, axis=1)
        values = np.take_along_axis(values, order, axis=1)
        self.spread = np.median(values[:, 3 * n // 4] - values[:, n // 4])

        stride = math.ceil(n / _N_SEGMENTS)
        self.n_words = math.ceil(n / 64)
        starts = np.arange(0, n, stride)
        self.array_no = np.arange(projections)[:, None]
        # Complex numbers sort by their real part first, so one binary search covers all projections at once.
        self.firsts = (self.array_no + 1j * values[:, starts]).ravel()
        self.lasts = (
            self.array_no + 1j * values[:, np.minimum(starts + stride, n) - 1]
        ).ravel()
        bitsets = np.zeros((projections, len(starts) + 1, self.n_words), np.uint64)
        word_idx = np.ravel_multi_index(
            (self.array_no, 1 + np.arange(n) // stride, order >> 6), bitsets.shape
        )
        np.add.at(
            bitsets.ravel(),
            word_idx.ravel(),
            np.uint64(1) << (order & 63).ravel().astype(np.uint64),
        )
        self.rows_before = np.bitwise_or.accumulate(
            bitsets, axis=1, out=bitsets
        ).reshape(-1, self.n_words)

    def nearest(self, queries: Vectors, max_radii: np.ndarray, k: int) -> Hits:
        """Return up to ``k`` neighbours per query, searching no farther than its entry in ``max_radii``."""
        batch_size = max(1, _WORDS_PER_BATCH // (len(self.directions) * self.n_words))
        batches = [
            slice(start, start + batch_size)
            for start in range(0, len(max_radii), batch_size)
        ]
        hits = [
            self._rehashed(
                queries.ids[batch], queries.matrix[batch], max_radii[batch], k
            )
            for batch in batches
        ]
        return Hits(*map(np.concatenate, zip(*hits)))

    def _rehashed(
        self,
        query_ids: np.ndarray,
        query_vectors: np.ndarray,
        max_radii: np.ndarray,
        k: int,
    ) -> Hits:
        """Search by virtual rehashing, growing each query's radius until it reaches its k-th distance or maximum."""
        centres = self.directions @ query_vectors.T
        unverified = query_ids[:, None] != self.shard.ids
        scales = (
            np.full(len(query_ids), self.spread)
            if self.spread
            else np.linalg.norm(query_vectors, axis=1)
        )
        radii = np.where(
            np.isfinite(max_radii),
            max_radii,
            _INITIAL_RADIUS * np.where(scales > 0, scales, 1),
        )
        top_hits = Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        active = np.arange(len(query_ids))
        while len(active):
            active_idx, row_idx = np.nonzero(
                self._frequent(centres[:, active], radii[active]) & unverified[active]
            )
            unverified[active[active_idx], row_idx] = False
            distances = self._distances(query_vectors, active[active_idx], row_idx)
            in_range = distances <= max_radii[active[active_idx]]
            new_hits = Hits(
                active[active_idx[in_range]],
                self.shard.ids[row_idx[in_range]],
                distances[in_range],
            )
            top_hits, kth = merge_nearest_hits(
                [top_hits, new_hits], np.arange(len(query_ids)), k
            )
            max_radii = np.fmin(max_radii, kth)
            active = active[
                (radii < max_radii)[active] & unverified[active].any(axis=1)
            ]
            radii = np.minimum(radii * RADIUS_GROWTH, max_radii)
        return top_hits._replace(query_id=query_ids[top_hits.query_id])

    def _frequent(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a query-by-row mask of the pairs whose collision count reaches the threshold."""
        # Pad the windows, since projections of identical vectors may differ by floating-point error.
        half_width = WINDOW_RADIUS_RATIO * radii + 1e-12 * np.abs(centres).max(axis=0)
        lower = (
            np.searchsorted(
                self.lasts, self.array_no + 1j * (centres - half_width), "left"
            )
            + self.array_no
        )
        upper = (
            np.searchsorted(
                self.firsts, self.array_no + 1j * (centres + half_width), "right"
            )
            + self.array_no
        )
        candidate_bits = threshold_bit_counts(
            self.rows_before[upper] ^ self.rows_before[lower], self.threshold
        )
        return np.unpackbits(
            candidate_bits.astype("<u8").view(np.uint8),
            1,
            len(self.shard.ids),
            "little",
        ).view(bool)

    def _distances(
        self, query_vectors: np.ndarray, queries: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        self.n_verified += len(row_idx)
        distances = np.empty(len(row_idx))
        step = max(1, _WORDS_PER_BATCH // 8 // query_vectors.shape[1])
        for start in range(0, len(row_idx), step):
            diffs = (
                self.shard.matrix[row_idx[start : start + step]]
                - query_vectors[queries[start : start + step]]
            )
            distances[start : start + step] = np.square(diffs, out=diffs).sum(axis=1)
        return np.sqrt(distances)


def threshold_bit_counts(bitsets: np.ndarray, threshold: int) -> np.ndarray:
    """Return the bits that are set in at least ``threshold`` of the ``bitsets``, along the first axis.

    Counts are bit-sliced, with one bit plane per binary digit, and are summed pairwise with a ripple-carry adder.
    """
    padding = np.zeros(
        ((1 << (len(bitsets) - 1).bit_length()) - len(bitsets), *bitsets.shape[1:]),
        bitsets.dtype,
    )
    planes = [np.concatenate([bitsets, padding]) if len(padding) else bitsets]
    while half := len(planes[0]) // 2:
        carry = planes[0][:half] & planes[0][half:]
        sums = [planes[0][:half] ^ planes[0][half:]]
        for plane in planes[1:]:
            partial_sum = plane[:half] ^ plane[half:]
            sums.append(partial_sum ^ carry)
            carry = (plane[:half] & plane[half:]) | (partial_sum & carry)
        planes = [*sums, carry]
    meets_threshold = ~np.zeros_like(bitsets[0])
    for bit_pos, plane in enumerate(planes):
        meets_threshold = (
            meets_threshold & plane[0]
            if threshold >> bit_pos & 1
            else meets_threshold | plane[0]
        )
    return meets_threshold
