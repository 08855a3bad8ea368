"""Per-task candidate generation and ranking for recommenders, applied to one block of owners at a time.

``baskets`` and ``ballots`` both have an ``owner`` and a list of ``items``. A basket lists the owner's items. A ballot
lists the items of one of the owner's neighbours, each of which counts as a vote.
"""

import numpy as np
import pyarrow as pa

from ceteris.frames import find_group_starts
from ceteris.neighbours.cells import top_k_per_group, places


def as_baskets(holdings: pa.Table, list_items: int) -> pa.Table:
    """Group each owner's items into sorted, deduplicated lists of at most ``list_items`` entries.

    Input rows have ``owner``, ``item`` and optional coordinates (NaN if unknown). Every output row includes the
    owner's item count as ``size``. With coordinates, it also includes their lists, the number of items with known
    coordinates as ``n_owned``, and their centroid as ``profile``.
    """
    holdings = holdings.sort_by([("owner", "ascending"), ("item", "ascending")])
    owner, item, *coordinates = (column.to_numpy() for column in holdings.columns)
    is_first = np.append(True, owner[1:] != owner[:-1])
    owner_idx = np.cumsum(is_first) - 1
    unique = np.flatnonzero(is_first | np.append(True, item[1:] != item[:-1]))
    sizes = np.bincount(owner_idx[unique])
    list_no, offset = np.divmod(places(sizes), list_items)
    starts = np.flatnonzero(offset == 0)
    list_owner = owner_idx[unique[starts]]

    def chunk(values: np.ndarray) -> pa.ListArray:
        return _to_list_array(starts, pa.array(values[unique], from_pandas=True))

    data = {
        "owner": owner[unique[starts]],
        "list_no": list_no[starts],
        "size": sizes[list_owner],
        "items": chunk(item),
    }
    if coordinates:
        known = ~np.isnan(coordinates[0])
        n_owned = np.bincount(owner_idx[known], minlength=len(sizes))[list_owner]
        sums = np.column_stack(
            [
                np.bincount(owner_idx[known], coord[known], len(sizes))
                for coord in coordinates
            ]
        )
        means = sums[list_owner] / np.where(n_owned, n_owned, np.nan)[:, None]
        profile = _to_list_array(
            np.arange(len(means)) * len(coordinates),
            pa.array(means.ravel(), from_pandas=True),
        )
        data |= dict(
            zip(holdings.column_names[2:], map(chunk, coordinates)),
            n_owned=n_owned,
            profile=profile,
        )
    return pa.table(data)


def closest_unowned(baskets: pa.Table, found: pa.Table, k: int) -> pa.Table:
    """Return each owner's k nearest unowned items in ``found`` by rounded ``distance``, with the rank as ``place``."""
    owned, keys = _PairEncoder((baskets, "items"), (found, "item")).sides
    unowned = np.flatnonzero(~_isin_sorted(keys, owned))
    top, rank = top_k_per_group(
        keys[unowned] >> 32,
        [np.rint(found["distance"].to_numpy()[unowned] * 1e9), keys[unowned]],
        k,
    )
    return found.take(unowned[top]).append_column("place", pa.array(rank))


def most_voted(baskets: pa.Table, ballots: pa.Table, k: int) -> pa.Table:
    """Return each owner's top k unowned items by vote count as ``best``, breaking ties by the smaller item."""
    encoder = _PairEncoder((baskets, "items"), (ballots, "items"))
    voted, n_votes = _count_unowned_votes(*encoder.sides)
    top, _ = top_k_per_group(voted >> 32, [-n_votes], k)
    rows = encoder.with_votes(voted[top], n_votes[top])
    starts = find_group_starts(rows["owner"])
    top_items = _to_list_array(starts, rows.drop_columns("owner").to_struct_array())
    return pa.table({"owner": rows["owner"].take(starts), "best": top_items})


def contenders(
    baskets: pa.Table, ballots: pa.Table, closest: pa.Table, k: int
) -> pa.Table:
    """Return each owner's candidate items with their ``n_votes``.

    Candidates are the unowned items with multiple votes, the top k with a single vote, and those in ``closest``.
    A ballot's ``lone_items`` could qualify on its vote alone, and are ranked by ``lone_losses`` (lower is better).
    """
    encoder = _PairEncoder(
        (baskets, "items"),
        (ballots, "items"),
        (ballots, "lone_items"),
        (closest, "item"),
    )
    owned, votes, eligible, nearest = encoder.sides
    voted, n_votes = _count_unowned_votes(owned, votes)
    single_vote = np.flatnonzero(_isin_sorted(eligible, voted[n_votes == 1]))
    losses = ballots["lone_losses"].combine_chunks().flatten().to_numpy()
    top, _ = top_k_per_group(
        eligible[single_vote] >> 32, [losses[single_vote], eligible[single_vote]], k
    )
    selected = np.append(
        np.flatnonzero(n_votes > 1), np.searchsorted(voted, eligible[single_vote[top]])
    )
    unvoted = np.unique(nearest[~_isin_sorted(nearest, voted)])
    return pa.table(
        encoder.with_votes(
            np.append(voted[selected], unvoted),
            np.pad(n_votes[selected], (0, len(unvoted))),
        )
    )


class _PairEncoder:
    """Encodes (owner, item) pairs as order-preserving integer keys. ``sides`` holds the keys for each input column."""

    def __init__(self, *columns: tuple[pa.Table, str]):
        owners, lengths, items = [], [], []
        for table, name in columns:
            column = table[name].combine_chunks()
            column = (
                column
                if pa.types.is_list(column.type)
                else _to_list_array(np.arange(len(column)), column)
            )
            owners.append(table["owner"].to_numpy())
            lengths.append(column.value_lengths().to_numpy())
            items.append(column.flatten().to_numpy())
        self.owners, owner_idx = np.unique(np.concatenate(owners), return_inverse=True)
        self.items, item_idx = np.unique(np.concatenate(items), return_inverse=True)
        keys = np.repeat(owner_idx << 32, np.concatenate(lengths)) | item_idx
        self.sides = np.split(keys, np.cumsum(list(map(len, items)))[:-1])

    def with_votes(self, keys: np.ndarray, n_votes: np.ndarray) -> pa.RecordBatch:
        columns = [
            self.owners[keys >> 32],
            self.items[keys & 0xFFFFFFFF],
            n_votes.astype(np.int32),
        ]
        return pa.record_batch(columns, ["owner", "item", "n_votes"])


def _count_unowned_votes(
    owned: np.ndarray, votes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of the unowned pairs that received votes, and their vote counts."""
    voted, n_votes = np.unique(votes, return_counts=True)
    is_unowned = ~_isin_sorted(voted, owned)
    return voted[is_unowned], n_votes[is_unowned]


def _isin_sorted(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    lookup_keys = np.sort(lookup_keys)
    return np.append(lookup_keys, -1)[np.searchsorted(lookup_keys, keys)] == keys


def _to_list_array(starts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
