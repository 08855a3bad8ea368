"""Bottom-up trie aggregation (truncation peeling) within one range partition of sorted paths.

A ``path`` lists a conversation's nodes from the root down. Peeling starts at the maximum depth. At each depth, the
conversations that end there are combined with the nodes propagated from below, their stats are aggregated by node,
and each node is truncated by one turn. Nodes are therefore discovered and aggregated in the same step.

Sorting the paths makes every subtree contiguous, so only nodes on the first or last path of a range can have members
outside it. These nodes are not finalized: their partial stats stay on the two boundary paths for a later pass to merge.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

NODE_BYTES = 16
STEP_DTYPE = np.dtype([("node", f"S{NODE_BYTES}"), ("size", "<u4")])
# Stats for the node at one depth of a path. ``conv_id`` is aggregated with min, and the columns after it with sum.
# ``waited`` flags a node deferred on a boundary path, whose children may have been finalized without its ``conv_id``.
STATS_COLUMNS = [
    "depth",
    "conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "waited",
]
PEELED_SCHEMA = pa.schema(
    {"node": pa.binary(), "parent": pa.binary()}
    | dict.fromkeys([*STATS_COLUMNS, "parent_conv_id", "n_tokens"], pa.int64())
    | {"path": pa.binary(), "tallies": pa.list_(pa.list_(pa.int64()))}
)

_DEPTH, _FIRST, _MEMBERS, _CHILDREN, _LEAVES, _SAVED, _WAITED = range(
    len(STATS_COLUMNS)
)


def peel(chunks: Iterable[pa.RecordBatch], is_whole: bool) -> Iterator[pa.RecordBatch]:
    """Yield finalized nodes from consecutive chunks of ``path`` and ``tallies``, holding one chunk in memory at a time.

    The two boundary paths are yielded last, unless ``is_whole`` is set, in which case they are finalized too.
    """
    boundaries = []
    for chunk in chunks:
        batch = pa.concat_batches(
            [*boundaries, _pad_to_schema(dict(zip(chunk.column_names, chunk.columns)))]
        )
        nodes, *boundaries = _peel_chunk(batch, keep_borders=True)
        yield nodes
    for batch in boundaries:
        yield _peel_chunk(batch, keep_borders=False)[0] if is_whole else batch


def _peel_chunk(
    chunk: pa.RecordBatch, keep_borders: bool
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the finalized nodes, and the first and last paths with the partial stats of their deferred nodes.

    A node is identified by one of its positions in the flattened steps, so its parent is at the previous position.
    """
    paths = chunk["path"].to_pylist()
    steps = np.frombuffer(b"".join(paths), STEP_DTYPE)
    offsets = np.cumsum([0, *map(len, paths)]) // STEP_DTYPE.itemsize
    boundaries = (
        [steps["node"][: offsets[1]], steps["node"][offsets[-2] :]]
        if keep_borders
        else []
    )

    input_stats = (
        chunk["tallies"].flatten().flatten().to_numpy().reshape(-1, len(STATS_COLUMNS))
    )
    input_positions = (
        offsets[chunk["tallies"].value_parent_indices().to_numpy()]
        + input_stats[:, _DEPTH]
    )
    rows_by_depth = np.split(
        np.argsort(input_stats[:, _DEPTH]),
        np.cumsum(np.bincount(input_stats[:, _DEPTH]))[:-1],
    )

    positions = input_positions[:0]
    stats = input_stats[:0]
    finalized, deferred = [], [[], []]
    parent_conv_ids = np.zeros(len(steps), np.int64)
    is_parent_final = np.zeros(len(steps), bool)
    for depth, rows in reversed(list(enumerate(rows_by_depth))):
        children = positions
        positions, stats, group_indices = _aggregate_by_node(
            steps["node"],
            np.append(children - 1, input_positions[rows]),
            np.vstack([stats, input_stats[rows]]),
            depth,
        )
        is_final = np.ones(len(positions), bool)
        for boundary_stats, boundary, idx in zip(deferred, boundaries, (0, -1)):
            if (
                len(positions)
                and is_final[idx]
                and depth < len(boundary)
                and boundary[depth] == steps["node"][positions[idx]]
            ):
                is_final[idx], stats[idx, _WAITED] = False, 1
                boundary_stats.append(stats[idx].tolist())
        parents = group_indices[: len(children)]
        parent_conv_ids[children], is_parent_final[children] = (
            stats[parents, _FIRST],
            is_final[parents],
        )

        positions = positions[is_final]
        stats = stats[is_final]
        stats[:, _LEAVES] += stats[:, _CHILDREN] == 0
        stats[:, _SAVED] += (stats[:, _MEMBERS] - 1) * steps["size"][positions]
        finalized.append((positions, stats.copy()))
        stats[:, _CHILDREN], stats[:, _WAITED] = 1, 0

    positions, stats = map(np.concatenate, zip(*finalized))
    nodes = dict(zip(STATS_COLUMNS, stats.T)) | {
        "node": _as_binary(steps["node"][positions]),
        "parent": _as_binary(
            steps["node"][positions - 1], missing=stats[:, _DEPTH] == 0
        ),
        "parent_conv_id": pa.array(
            parent_conv_ids[positions], mask=~is_parent_final[positions]
        ),
        "n_tokens": steps["size"][positions].astype(np.int64),
    }
    return _pad_to_schema(nodes), _pad_to_schema(
        {"path": [paths[0], paths[-1]], "tallies": deferred}
    )


def _aggregate_by_node(
    nodes: np.ndarray, positions: np.ndarray, stats: np.ndarray, depth: int
) -> tuple:
    """Return a position and aggregated stats per distinct node, in order, and each input position's group index."""
    order = np.argsort(positions)
    positions, stats = positions[order], stats[order]
    is_group_start = np.append(True, nodes[positions[1:]] != nodes[positions[:-1]])[
        : len(positions)
    ]
    group_starts = np.flatnonzero(is_group_start)
    group_indices = np.empty_like(order)
    group_indices[order] = np.cumsum(is_group_start) - 1
    merged = np.add.reduceat(stats, group_starts)
    merged[:, _DEPTH], merged[:, _FIRST] = depth, np.minimum.reduceat(
        stats[:, _FIRST], group_starts
    )
    return positions[group_starts], merged, group_indices


def _as_binary(nodes: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    return pa.array(nodes, pa.binary(NODE_BYTES), mask=missing).cast(pa.binary())


def _pad_to_schema(columns: dict) -> pa.RecordBatch:
    """Build a batch in the schema shared by node and path rows, filling missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in PEELED_SCHEMA
        ],
        schema=PEELED_SCHEMA,
    )
