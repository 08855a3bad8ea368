"""Compute byte code lengths using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

An n-gram is a byte and its preceding context, packed into an integer with the last byte least significant.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

MAX_ORDER = 6
CHUNK_BYTES = 1 << 20
# Pads the context before a text's first byte. This value never occurs in UTF-8.
START_MARKER = b"\xff"


class NgramChunk(NamedTuple):
    """A chunk of n-grams, where the n-grams of text ``rows[i]`` begin at offset ``starts[i]``."""

    rows: np.ndarray
    starts: np.ndarray
    grams: np.ndarray


def iter_ngram_chunks(
    texts: Iterable[bytes], order: int, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[NgramChunk]:
    """Yield bounded-size chunks with one n-gram per input byte. A long text spans multiple chunks."""
    rows, pieces, n_bytes = [], [], 0
    for row, text in enumerate(texts):
        padded = START_MARKER * order + text
        for start in range(0, len(text), chunk_bytes):
            rows.append(row)
            pieces.append(padded[start : start + order + chunk_bytes])
            n_bytes += len(pieces[-1])
            if n_bytes >= chunk_bytes:
                yield _build_chunk(rows, pieces, order)
                rows, pieces, n_bytes = [], [], 0
    if rows:
        yield _build_chunk(rows, pieces, order)


def _build_chunk(rows: list[int], pieces: list[bytes], order: int) -> NgramChunk:
    """Build an n-gram chunk from pieces whose first ``order`` bytes serve only as context."""
    sizes = np.array([len(piece) for piece in pieces])
    offsets = np.cumsum(sizes) - sizes
    byte_windows = np.ndarray(
        sizes.sum(), ">i8", b"".join([bytes(7), *pieces]), strides=(1,)
    )
    ngrams = np.delete(
        _last_bytes(byte_windows, order + 1),
        (offsets[:, None] + np.arange(order)).ravel(),
    )
    return NgramChunk(np.array(rows), offsets - order * np.arange(len(rows)), ngrams)


def _last_bytes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n) - 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted ``keys``, returning an index for each query and a mask of exact matches."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


class _Level:
    """The nodes of a context tree at one depth, stored as sorted arrays."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        depth: int,
        parent: "_Level | None",
    ):
        self.grams, ngram_indices = np.unique(
            _last_bytes(ngrams, depth + 1), return_inverse=True
        )
        self.counts = np.bincount(ngram_indices, counts)
        self.contexts, context_indices = np.unique(self.grams >> 8, return_inverse=True)
        self.totals = np.bincount(context_indices, self.counts)
        self.n_symbols = np.bincount(context_indices)
        # Escaping from a node excludes its symbols, which removes this count from its parent's total.
        self.excluded = np.zeros(len(self.contexts))
        if parent:
            parent_indices, _ = _search_sorted_keys(
                parent.grams, _last_bytes(self.grams, depth)
            )
            self.excluded = np.bincount(context_indices, parent.counts[parent_indices])


class ContextTree:
    """Static counts of the bytes that follow each context of up to ``order`` bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_Level] = []
        for depth in range(order + 1):
            self.levels.append(
                _Level(ngrams, counts, depth, self.levels[-1] if depth else None)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, using escape method C with full exclusion.

        Coding starts in the longest known context and escapes to shorter ones until the byte is found. A node's
        escape count is its number of distinct symbols. Unseen bytes share the remaining probability uniformly.
        """
        bits, excluded_counts, n_excluded_symbols = np.zeros((3, len(ngrams)))
        uncoded = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(uncoded)
            suffixes = _last_bytes(ngrams[rows], depth + 1)
            nodes, context_found = _search_sorted_keys(level.contexts, suffixes >> 8)
            rows = rows[context_found]
            suffixes = suffixes[context_found]
            nodes = nodes[context_found]
            ngram_indices, ngram_found = _search_sorted_keys(level.grams, suffixes)
            escape_count = level.n_symbols[nodes] - n_excluded_symbols[rows]
            total = level.totals[nodes] - excluded_counts[rows] + escape_count
            # Escaping from a node whose symbols are all excluded costs zero bits.
            bits[rows] += np.log2(
                np.maximum(total, 1)
                / np.where(
                    ngram_found,
                    level.counts[ngram_indices],
                    np.maximum(escape_count, 1),
                )
            )
            excluded_counts[rows], n_excluded_symbols[rows] = (
                level.excluded[nodes],
                level.n_symbols[nodes],
            )
            uncoded[rows[ngram_found]] = False
        bits[uncoded] += np.log2(256 - n_excluded_symbols[uncoded])
        return bits
