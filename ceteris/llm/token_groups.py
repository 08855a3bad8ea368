"""Split two tokenizations of the same bytes into aligned groups and extract their token links, for a batch of texts."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Separator after a serialized id: before another id of the same side, the other side, the next group, or end of text.
SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True)
class Vocabularies:
    """Token byte lengths for tokenizers A and B. ``same`` maps each A id to the byte-identical B id, or -1."""

    a_lengths: np.ndarray
    b_lengths: np.ndarray
    same: np.ndarray

    @classmethod
    def of(cls, a_tokens: list[bytes], b_tokens: list[bytes]) -> "Vocabularies":
        """Build the lookup arrays. Duplicate tokens in B map to the last id, since byte-fallback tokens come first."""
        b_token_to_id = {token: token_id for token_id, token in enumerate(b_tokens)}
        lengths = (
            np.array(list(map(len, tokens)), np.int32)
            for tokens in (a_tokens, b_tokens)
        )
        return cls(
            *lengths,
            np.array([b_token_to_id.get(token, -1) for token in a_tokens], np.int32),
        )

    @property
    def n_ids(self) -> int:
        """The larger vocabulary size, an exclusive upper bound on the ids of both tokenizers."""
        return max(len(self.a_lengths), len(self.b_lengths))

    @cached_property
    def spellings(self) -> pa.StringArray:
        return pa.array(
            [
                f"{token_id}{separator}"
                for token_id in range(self.n_ids)
                for separator in SEPARATORS
            ]
        )


class TokenizerGroups(NamedTuple):
    """One tokenizer's ``ids`` concatenated across texts, with each group's ``last`` token index and size."""

    ids: np.ndarray
    last: np.ndarray
    sizes: np.ndarray

    def distinct(
        self, group_mask: np.ndarray, n_ids: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the occurrences of each distinct id in each group selected by ``group_mask``.

        Returns the group indices (among the selected groups), token ids and counts.
        """
        group_idx = np.repeat(np.arange(group_mask.sum()), self.sizes[group_mask])
        keys, counts = np.unique(
            group_idx * n_ids + self.ids[np.repeat(group_mask, self.sizes)],
            return_counts=True,
        )
        return *np.divmod(keys, n_ids), counts


class TokenLinks(NamedTuple):
    """Linked ids ``a`` and ``b`` with their ``text`` index and count (``times``). A pair may repeat within a text."""

    text: np.ndarray
    a: np.ndarray
    b: np.ndarray
    times: np.ndarray


class AlignedTokenGroups:
    """Aligned token groups for a batch of texts. A group ends at each token boundary shared by A and B."""

    def __init__(
        self,
        vocabularies: Vocabularies,
        a_ids: np.ndarray,
        a_offsets: np.ndarray,
        b_ids: np.ndarray,
    ):
        end_offsets = np.cumsum(vocabularies.a_lengths[a_ids]), np.cumsum(
            vocabularies.b_lengths[b_ids]
        )
        boundary_counts = np.zeros(1 + end_offsets[0].max(initial=0), np.int8)
        for token_ends in end_offsets:
            boundary_counts[token_ends] += 1
        last_indices = (
            np.flatnonzero(boundary_counts[token_ends] == 2)
            for token_ends in end_offsets
        )
        self.a, self.b = (
            TokenizerGroups(ids, last_idx, np.diff(last_idx, prepend=-1))
            for ids, last_idx in zip((a_ids, b_ids), last_indices)
        )
        self.vocabularies, self.offsets = vocabularies, np.searchsorted(
            self.a.last, a_offsets
        )

    def links(self) -> tuple[TokenLinks, TokenLinks]:
        """Return the links between byte-identical tokens and, separately, all other links.

        Most groups have one token per side and are resolved by the ``same`` lookup alone. The remaining groups take
        the cross product of distinct ids only, so a long run of a few tokens with no shared boundary stays cheap.
        """
        a_to_b = self.vocabularies.same
        n_ids = self.vocabularies.n_ids
        text_idx = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        last_a = self.a.ids[self.a.last]
        last_b = self.b.ids[self.b.last]
        is_exact_match = (self.a.sizes == 1) & (a_to_b[last_a] == last_b)
        one_to_one = TokenLinks(
            text_idx[is_exact_match],
            last_a[is_exact_match],
            last_b[is_exact_match],
            np.ones(is_exact_match.sum(), np.int64),
        )

        (a_group_idx, a_ids, a_counts), (b_group_idx, b_ids, b_counts) = (
            self.a.distinct(~is_exact_match, n_ids),
            self.b.distinct(~is_exact_match, n_ids),
        )
        b_group_sizes = np.bincount(b_group_idx)
        a_idx = np.repeat(np.arange(len(a_ids)), b_group_sizes[a_group_idx])
        b_idx = (
            np.cumsum(b_group_sizes)[a_group_idx]
            - np.cumsum(b_group_sizes[a_group_idx])
        )[a_idx] + np.arange(len(a_idx))
        cross_links = TokenLinks(
            text_idx[~is_exact_match][a_group_idx][a_idx],
            a_ids[a_idx],
            b_ids[b_idx],
            a_counts[a_idx] * b_counts[b_idx],
        )
        is_identical = a_to_b[cross_links.a] == cross_links.b
        identical_columns = (
            np.append(column, cross_column[is_identical])
            for column, cross_column in zip(one_to_one, cross_links)
        )
        return TokenLinks(*identical_columns), TokenLinks(
            *(column[~is_identical] for column in cross_links)
        )

    def written(self) -> pa.StringArray:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a = self.a
        b = self.b
        n_separators = len(SEPARATORS)
        codes = np.empty(len(a.ids) + len(b.ids), np.int32)
        is_a = np.repeat(
            np.tile([True, False], len(a.sizes)),
            np.column_stack([a.sizes, b.sizes]).ravel(),
        )
        codes[is_a], codes[~is_a] = a.ids, b.ids
        codes *= n_separators
        group_ends = a.last + b.last + 1
        codes[group_ends - b.sizes] += SEPARATORS.index("|")
        codes[group_ends] += SEPARATORS.index(";")
        text_starts = np.append(0, group_ends + 1)[self.offsets]
        codes[np.unique(text_starts[text_starts > 0]) - 1] += SEPARATORS.index(
            ""
        ) - SEPARATORS.index(";")
        return concat_by_offsets(self.vocabularies.spellings.take(codes), text_starts)


def concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the elements between consecutive ``offsets`` without copying their data.

    ``values`` must be an unsliced string or binary array.
    """
    _, offsets_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int32)[offsets]
    return pa.Array.from_buffers(
        values.type, len(offsets) - 1, [None, pa.py_buffer(byte_offsets), data_buffer]
    )
