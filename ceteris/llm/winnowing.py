"""Line-level document fingerprinting using winnowing (Schleimer et al., 2003).

A window is the shortest run of lines that meets the threshold, extending forwards or backwards from a given line.
Its minimum line hash is a fingerprint. This depends only on the window's content, so duplicate runs that meet
the threshold always share a fingerprint, and the windows within such a run cover all of its lines.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class RunThreshold:
    """The minimum size of a run of lines: either ``min_lines`` lines or ``min_words`` words."""

    min_lines: int
    min_words: int

    def __post_init__(self):
        if min(self.min_lines, self.min_words) < 1:
            raise ValueError("a run needs at least one line and one word")

    def is_window(self, word_counts: Sequence[int]) -> bool:
        """Return whether the run meets the threshold but falls below it without its first or its last line."""
        return self._counts(word_counts) and not (
            self._counts(word_counts[1:]) and self._counts(word_counts[:-1])
        )

    def _counts(self, word_counts: Sequence[int]) -> bool:
        return len(word_counts) >= self.min_lines or sum(word_counts) >= self.min_words

    def fingerprints(
        self, hashes: Sequence[bytes], word_counts: Sequence[int]
    ) -> list[int]:
        """Return the positions holding the minimum hash of any window, breaking ties by first occurrence."""
        positions = set()
        for start in range(len(hashes)):
            for stop in range(start + 1, min(start + self.min_lines, len(hashes)) + 1):
                if self.is_window(word_counts[start:stop]):
                    positions.add(hashes.index(min(hashes[start:stop]), start))
        return sorted(positions)

    def extensions(
        self, hashes: Sequence[bytes], word_counts: Sequence[int], position: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the first and last line index of each window whose fingerprint is at ``position``."""
        for first in range(position, max(position - self.min_lines, -1), -1):
            if first < position and hashes[first] <= hashes[position]:
                return
            for last in range(position, min(first + self.min_lines, len(hashes))):
                if hashes[last] < hashes[position]:
                    break
                if self.is_window(word_counts[first : last + 1]):
                    yield first, last
