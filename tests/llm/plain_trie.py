"""Reference prefix trie, built by enumerating every prefix of every conversation."""

import hashlib
from collections import Counter, defaultdict


def expected_trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return the expected trie report rows for conversations given as lists of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_leaves = Counter()
    bytes_saved = Counter()
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        n_leaves[prefix] += not n_children[prefix]
        if prefix:
            bytes_saved[prefix] += (len(ids_by_prefix[prefix]) - 1) * len(
                prefix[-1][1].encode()
            )
            n_leaves[prefix[:-1]] += n_leaves[prefix]
            bytes_saved[prefix[:-1]] += bytes_saved[prefix]

    def build_row(prefix: tuple, ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = len(ids), n_children[prefix], n_leaves[prefix], bytes_saved[prefix]
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        return (
            ids[0],
            len(prefix),
            parent_id,
            *counts,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(
        (build_row(*node) for node in ids_by_prefix.items()), key=lambda row: row[:2]
    )
