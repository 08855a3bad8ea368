"""Blockwise cosine similarity on int8-quantized vectors, with guaranteed error bounds.

A unit vector u is stored as ``scale`` times integer ``codes``, and ``error`` is the norm of the quantization
residual. By the Cauchy-Schwarz inequality, the dot product of two quantized vectors is within e + f + e * f of their
cosine similarity, where e and f are their errors. Only pairs whose bounds straddle the threshold are recomputed in
double precision.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ceteris.llm.components import build_spanning_stars

MAX_INT8_CODE = 127
# Added to every quantization error to cover single-precision rounding in the estimate and its margin.
ROUNDING_TOLERANCE = 1e-6
# Number of dot products held in memory at a time.
STRIP_CELLS = 1 << 20


class Coded(NamedTuple):
    """Int8-quantized vectors. Each field has one row or entry per vector."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Coded":
        """Normalize and quantize ``vectors``, which must be finite and non-zero."""
        vectors, norms = _rescale_with_norms(vectors)
        normalized = vectors / norms[:, None]
        scale = (np.abs(normalized).max(axis=1) / MAX_INT8_CODE).astype(np.float32)
        codes = np.rint(normalized / scale[:, None])
        error = (
            np.linalg.norm(normalized - codes * scale[:, None], axis=1)
            + ROUNDING_TOLERANCE
        )
        return cls(codes.astype(np.int8), scale, error.astype(np.float32))


class Strip(NamedTuple):
    """A subset of a tile's ``rows`` and ``columns``, with masks of pairs that ``may`` or ``must`` meet the threshold."""

    rows: np.ndarray
    columns: np.ndarray
    may: np.ndarray
    must: np.ndarray


def iter_strips(quantized: Coded, n_left: int, threshold: float) -> Iterator[Strip]:
    """Yield strips comparing the first ``n_left`` vectors with the rest, or with each other if there are no others."""
    # BLAS has no integer matmul, but float arithmetic is exact on integers as long as the sums fit in the mantissa.
    n, dim = quantized.codes.shape
    codes = quantized.codes.astype(
        np.float32 if dim * MAX_INT8_CODE**2 < 2**24 else np.float64
    )
    rows_per_strip = max(1, STRIP_CELLS // n)
    for start in range(0, n_left, rows_per_strip):
        rows = np.arange(start, min(start + rows_per_strip, n_left))
        first_col = n_left if n_left < n else start
        estimates = codes[rows] @ codes[first_col:].T
        estimates *= quantized.scale[first_col:]
        if n_left == n:
            estimates[np.tril_indices(len(rows))] = -np.inf
        upper_bound = estimates.max(axis=1) * quantized.scale[
            rows
        ] + _compute_error_margin(
            quantized.error[rows], quantized.error[first_col:].max()
        )
        if (has_candidate := upper_bound >= threshold).any():
            rows = rows[has_candidate]
            delta = estimates[has_candidate] * quantized.scale[rows, None] - threshold
            margin = _compute_error_margin(
                quantized.error[rows, None], quantized.error[first_col:]
            )
            yield Strip(
                rows, np.arange(first_col, n), delta >= -margin, delta >= margin
            )


def compute_candidate_mask(
    quantized: Coded, n_left: int, threshold: float
) -> np.ndarray:
    """Return a mask of the vectors that may have a match within the tile."""
    is_candidate = np.zeros(len(quantized.codes), bool)
    for strip in iter_strips(quantized, n_left, threshold):
        is_candidate[strip.rows] |= strip.may.any(axis=1)
        is_candidate[strip.columns] |= strip.may.any(axis=0)
    return is_candidate


def links(
    vectors: np.ndarray, copy_counts: np.ndarray, n_left: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's link count within the tile, weighted by ``copy_counts``, and its component root.

    The root is the lowest index in the connected component. Links are counted and merged one strip at a time, so even
    a tile full of near-duplicates produces one result per vector.
    """
    quantized, (vectors, norms) = Coded.of(vectors), _rescale_with_norms(vectors)
    n_links = np.zeros(len(vectors))
    root = np.arange(len(vectors))
    for rows, columns, candidates, linked in iter_strips(quantized, n_left, threshold):
        borderline_pairs = np.argwhere(candidates & ~linked)
        for batch in np.array_split(
            borderline_pairs,
            1 + len(borderline_pairs) * vectors.shape[1] // STRIP_CELLS,
        ):
            row_idx, col_idx = batch.T
            a, b = rows[row_idx], columns[col_idx]
            linked[row_idx, col_idx] = (
                np.vecdot(vectors[a], vectors[b]) / (norms[a] * norms[b]) >= threshold
            )
        n_links[rows] += linked @ copy_counts[columns].astype(float)
        n_links[columns] += copy_counts[rows].astype(float) @ linked
        root = _merge_components(root, rows, columns, linked)
    return n_links.astype(np.int64), root


def _compute_error_margin(error: np.ndarray, other: np.ndarray) -> np.ndarray:
    return error + other * (1 + error)


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as rescaled doubles, along with their L2 norms.

    Scaling by powers of two preserves cosine similarity and prevents overflow when squaring.
    """
    vectors = vectors.astype(float)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.vecdot(vectors, vectors))


def _merge_components(
    root: np.ndarray, rows: np.ndarray, columns: np.ndarray, linked: np.ndarray
) -> np.ndarray:
    """Merge components, using one link per row and per column in each pass, until no link spans two components."""
    while (cross_links := linked & (root[rows, None] != root[columns])).any():
        row_mask = cross_links.any(axis=1)
        col_mask = cross_links.any(axis=0)
        a = np.append(rows[row_mask], rows[cross_links.argmax(axis=0)[col_mask]])
        b = np.append(columns[cross_links.argmax(axis=1)[row_mask]], columns[col_mask])
        root_map, (new_roots, old_roots) = np.arange(len(root)), build_spanning_stars(
            root[a], root[b]
        )
        root_map[old_roots] = new_roots
        root = root_map[root]
    return root
