"""Count the items that owners share, using an inverted index from each item to its owners.

Owners are partitioned into blocks, where their pairs are counted and ranked, so baskets are never shuffled. Posting
lists dominate the shuffle, so each is truncated: an owner receives only the owners of smaller sets, and at least the
k + 1 smallest, which outrank any other sharing only this item. A pair that shares more items is counted exactly in the
larger owner's block, which also emits the mirrored pair for the smaller owner.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ceteris.frames import estimate_num_partitions, find_group_starts
from ceteris.neighbours.cells import (
    top_k_per_group,
    groups,
    kth_smallest_upper_bound,
    places,
)
from ceteris.parcels import apply_in_blocks, block_of, packed, unpacked

# Target number of owner pairs per block, counted once per common item.
BLOCK_VISITS = 2_000_000
# Target number of owner-item rows per block when building posting lists.
DEALT_HOLDINGS = 500_000

_PAIRS_SCHEMA = "owner bigint, other bigint, similarity double"


def with_set_sizes(owner_items: DataFrame, n_holdings: int) -> DataFrame:
    """Add the ``size`` of the owner's full set to each ``owner`` and ``item``. No owner may have very many items."""

    def add_sizes(holdings: pa.Table) -> pa.Table:
        holdings = holdings.sort_by([("owner", "ascending"), ("item", "ascending")])
        sizes = np.diff(
            find_group_starts(holdings["owner"].combine_chunks()), append=len(holdings)
        )
        return holdings.append_column("size", pa.array(np.repeat(sizes, sizes)))

    pairs = owner_items.selectExpr("bigint(owner) AS owner", "bigint(item) AS item")
    n_tasks = estimate_num_partitions(owner_items, n_holdings)
    n_blocks = _round_up_block_count(n_holdings / DEALT_HOLDINGS, n_tasks)
    return apply_in_blocks(
        add_sizes,
        [pairs],
        "owner",
        n_blocks,
        n_tasks,
        "owner bigint, item bigint, size bigint",
    )


def top_k_by_jaccard(
    holdings: DataFrame, n_holdings: int, n_comparisons: float, k: int
) -> DataFrame:
    """Return each ``owner``'s top k ``other`` owners by Jaccard ``similarity`` on the given items, ranked by ``place``.

    ``holdings`` has distinct pairs of ``owner`` and ``item``, with the ``size`` of the owner's full set. No item may
    have many owners; ``n_comparisons`` estimates the sum of the squared owner counts of all items.
    """
    n_tasks = estimate_num_partitions(holdings, n_holdings)
    n_item_blocks = _round_up_block_count(n_holdings / DEALT_HOLDINGS, n_tasks)
    n_blocks = _round_up_block_count(
        (n_comparisons + n_holdings) / BLOCK_VISITS, n_tasks
    )
    build_payloads = partial(_build_block_payloads, n_blocks=n_blocks, k=k)
    payloads = apply_in_blocks(
        build_payloads,
        [holdings],
        "item",
        n_item_blocks,
        n_tasks,
        "block int, lists binary",
    )
    by_block = payloads.repartitionById(n_tasks, "block").groupBy("block")
    pairs = by_block.applyInArrow(
        lambda block: _count_block_overlaps(block, n_blocks, k), _PAIRS_SCHEMA
    )
    # Each mirrored pair accounts for at least four comparisons.
    n_rank_blocks = _round_up_block_count(n_blocks / 4, n_tasks)
    return apply_in_blocks(
        partial(_rank_pairs, k=k),
        [pairs],
        "owner",
        n_rank_blocks,
        n_tasks,
        f"{_PAIRS_SCHEMA}, place int",
    )


def _build_block_payloads(holdings: pa.Table, n_blocks: int, k: int) -> pa.Table:
    """Serialize, for each block, the truncated posting lists that contain any of its owners."""
    holdings = holdings.sort_by([("item", "ascending"), ("owner", "ascending")])
    owner = holdings["owner"].to_numpy()
    size = holdings["size"].to_numpy()
    starts = find_group_starts(holdings["item"].combine_chunks())
    lengths = np.diff(starts, append=len(owner))
    list_ids = np.repeat(np.arange(len(starts)), lengths)
    rank = np.empty_like(size)
    payloads = []
    rank[np.lexsort((size, list_ids))] = places(lengths)
    for block, rows in groups(block_of(owner, n_blocks)):
        run_starts = np.flatnonzero(np.diff(list_ids[rows], prepend=-1))
        block_lists = list_ids[rows[run_starts]]
        max_rank = np.maximum(np.maximum.reduceat(rank[rows], run_starts), k)
        postings = _concat_ranges(starts[block_lists], lengths[block_lists])
        selected = postings[rank[postings] <= np.repeat(max_rank, lengths[block_lists])]
        columns = (
            np.minimum(max_rank + 1, lengths[block_lists]),
            owner[selected],
            size[selected],
        )
        payloads.append((block, packed(list(map(pa.array, columns)))))
    return pa.table(list(map(pa.array, zip(*payloads))), ["block", "lists"])


def _count_block_overlaps(payloads: pa.Table, n_blocks: int, k: int) -> pa.Table:
    """Return the local top k matches of each owner in a block, plus the mirrored pairs for smaller owners.

    Similarity to an owner with a larger set may be underestimated, but is never overestimated.
    """
    deserialized = (
        unpacked(payload.as_buffer(), [pa.int64()] * 3) for payload in payloads["lists"]
    )
    lengths, owners, sizes = map(pa.concat_arrays, zip(*deserialized))
    lengths = lengths.to_numpy()
    encoded = owners.dictionary_encode()
    ids = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(int)
    size = np.zeros_like(ids)
    size[codes] = sizes.to_numpy()

    query_rows = np.flatnonzero(
        (block_of(ids, n_blocks) == payloads["block"][0].as_py())[codes]
    )
    query_codes, query_idx = np.unique(codes[query_rows], return_inverse=True)
    ends = np.cumsum(lengths)
    list_ids = np.searchsorted(ends, query_rows, "right")
    pair_keys = (
        np.repeat(query_idx << 32, lengths[list_ids])
        | codes[_concat_ranges((ends - lengths)[list_ids], lengths[list_ids])]
    )
    pairs, overlap = np.unique(pair_keys, return_counts=True)
    query_idx, other = pairs >> 32, pairs & 0xFFFFFFFF
    owner = query_codes[query_idx]
    similarity = overlap / (size[owner] + size[other] - overlap) * (owner != other)

    cutoff = kth_smallest_upper_bound(
        query_idx, 1 - similarity, np.minimum(np.bincount(query_idx), k)
    )
    candidates = np.flatnonzero(
        (1 - similarity <= cutoff[query_idx]) & (similarity > 0)
    )
    top_idx = candidates[
        top_k_per_group(
            query_idx[candidates], [-similarity[candidates], ids[other[candidates]]], k
        )[0]
    ]
    multi_item = np.flatnonzero((overlap > 1) & (similarity > 0))
    mirrored = multi_item[size[other[multi_item]] <= size[owner[multi_item]]]
    sides = np.append(owner[top_idx], other[mirrored]), np.append(
        other[top_idx], owner[mirrored]
    )
    return pa.table(
        {
            "owner": ids[sides[0]],
            "other": ids[sides[1]],
            "similarity": similarity[np.append(top_idx, mirrored)],
        }
    )


def _rank_pairs(pairs: pa.Table, k: int) -> pa.Table:
    """Deduplicate pairs by highest similarity and return the top k per owner. Ties go to the smaller id."""
    pairs = pairs.group_by(["owner", "other"], use_threads=False).aggregate(
        [("similarity", "max")]
    )
    owner, other, similarity = (
        pairs[name].to_numpy() for name in ("owner", "other", "similarity_max")
    )
    top_idx, rank = top_k_per_group(
        np.unique(owner, return_inverse=True)[1], [-similarity, other], k
    )
    return pa.table(
        {
            "owner": owner[top_idx],
            "other": other[top_idx],
            "similarity": similarity[top_idx],
            "place": rank,
        }
    )


def _round_up_block_count(n_blocks: float, n_tasks: int) -> int:
    """Round ``n_blocks`` up to a positive multiple of ``n_tasks``, so each task gets the same number of blocks."""
    return n_tasks * max(math.ceil(n_blocks / n_tasks), 1)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts, lengths) + places(lengths)
