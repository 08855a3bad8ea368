"""Exact Hamming distance self-join of fingerprints that avoids an all-pairs comparison.

Each fingerprint is stored once per part and probes the keys within its thresholds (see
:mod:`ceteris.llm.pigeonhole`). A key's first bits, its *prefix*, determine its cell. A probe is shuffled once for each
cell within its threshold, and the remaining bits are flipped inside the task. Skewed cells are split into tiles. Each
tile is verified by one task, which emits a spanning forest rather than every pair in a dense group.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from ceteris.frames import get_shuffle_partitions
from ceteris.llm.columns import salted_join
from ceteris.llm.components import build_spanning_stars
from ceteris.llm.pigeonhole import (
    BITS,
    Part,
    SearchPlan,
    generate_flip_masks,
    group_bits,
    split_into_halves,
    project,
    unpack_fingerprints,
)
from ceteris.workspace import checkpoint

STORED_ROWS_PER_TILE = 1 << 18
PROBES_PER_STORED = 8
# Rows that share a key are compared pairwise, so they count this many times more towards a tile's capacity.
SKEW_WEIGHT = 128
_FINGERPRINTS_PER_TASK = 10_000
_ROWS_PER_BATCH = 1 << 19
# A cell id packs the part index above this many prefix bits.
_PART_SHIFT = BITS // 2


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    rows_per_tile: int = STORED_ROWS_PER_TILE,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be checkpointed, with distinct longs in ``fingerprint``. ``n_parts`` affects only performance;
    by default thresholds average under 1, or under 2 beyond half a billion fingerprints, where keys must be wider.
    """
    n_rows = fingerprints.count()
    # Each eight-byte fingerprint expands into dozens of probes, so size tasks by probe count rather than input bytes.
    n_tasks = min(
        1 + n_rows // _FINGERPRINTS_PER_TASK, get_shuffle_partitions(fingerprints)
    )
    fingerprints = checkpoint(fingerprints.repartition(n_tasks))
    prefix_bits = (max(2 * n_rows // rows_per_tile, n_tasks // 2)).bit_length()
    n_parts = n_parts or max(
        2, math.ceil((max_distance + 1) / (2 if n_rows <= 1 << 29 else 3))
    )
    if not 2 <= n_parts <= BITS // 2:
        raise ValueError(f"n_parts must be between 2 and {BITS // 2}")
    prefix_bits = min(prefix_bits, BITS // n_parts)
    plan = _build_search_plan(
        fingerprints,
        group_bits(_compute_bit_correlation(fingerprints), n_parts),
        max_distance,
    )
    suffix_widths = [len(part) - prefix_bits for part in plan.parts]

    def verify_tile(tile: pa.Table) -> pa.Table:
        suffix_width = suffix_widths[tile["cell"][0].as_py() >> _PART_SHIFT]
        return pa.table(
            _verify_tile_candidates(tile, suffix_width, max_distance), ["a", "b"]
        )

    tiles = _assign_tiles(
        checkpoint(_explode_join_keys(fingerprints, plan, prefix_bits)),
        prefix_bits,
        rows_per_tile,
    )
    # The rows are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    tiles = tiles.repartition(get_shuffle_partitions(tiles), "cell", "tile")
    return tiles.groupBy("cell", "tile").applyInArrow(verify_tile, "a long, b long")


def _compute_bit_correlation(fingerprints: DataFrame) -> np.ndarray:
    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.column_stack(
                [
                    unpack_fingerprints(batch["fingerprint"].to_numpy()),
                    np.ones(batch.num_rows),
                ]
            )
            sums += bits.T @ bits
        yield pa.record_batch({"cell": np.arange(sums.size), "n": sums.ravel()})

    sums = _sum_by_cell(
        fingerprints.mapInArrow(sum_cross_products, "cell long, n double"),
        (BITS + 1) ** 2,
    )
    moments = sums.reshape(BITS + 1, -1) / max(sums[-1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    std_devs = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(std_devs, std_devs)


def _build_search_plan(
    fingerprints: DataFrame, parts: list[Part], max_distance: int
) -> SearchPlan:
    """Build a search plan from a key histogram for each half of each part, with at most 65,536 bins per half."""
    offsets = np.cumsum([0, *(1 << len(half) for half in split_into_halves(parts))])
    bin_exprs = [
        f"{offset} + "
        + " + ".join(
            f"{1 << bit_pos} * bit_get(fingerprint, {bit})"
            for bit_pos, bit in enumerate(half)
        )
        for offset, half in zip(offsets, split_into_halves(parts))
    ]
    counts = _sum_by_cell(
        fingerprints.selectExpr(
            f"explode(array({', '.join(bin_exprs)})) AS cell", "1 AS n"
        ),
        offsets[-1],
    )
    return SearchPlan.from_histograms(
        parts, np.split(counts, offsets[1:-1]), max_distance
    )


def _sum_by_cell(df: DataFrame, n_cells: int) -> np.ndarray:
    sums = df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(sums["cell"].to_numpy(), sums["n"].to_numpy(), n_cells)


def _explode_join_keys(
    fingerprints: DataFrame, plan: SearchPlan, prefix_bits: int
) -> DataFrame:
    """Return one row per fingerprint and part, with its ``threshold`` and its join key as ``cell`` and ``suffix``."""

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for part_idx, (part, thresholds) in enumerate(
                zip(plan.parts, plan.thresholds(values, prefix_bits).T)
            ):
                suffixes, prefixes = np.divmod(project(values, part), 1 << prefix_bits)
                columns = [
                    part_idx << _PART_SHIFT | prefixes,
                    thresholds.astype(np.int8),
                    suffixes,
                    values,
                ]
                yield pa.record_batch(
                    columns, ["cell", "threshold", "suffix", "fingerprint"]
                )

    return fingerprints.mapInArrow(
        generate_keys, "cell long, threshold byte, suffix long, fingerprint long"
    )


def _route_to_cells(df: DataFrame, prefix_bits: int) -> DataFrame:
    """Replicate each row to every ``cell`` within its ``threshold``, reducing the threshold by the bits flipped."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            thresholds = batch["threshold"].to_numpy()
            for n_flipped, source_idx, cells in _within(
                batch["cell"].to_numpy(), thresholds, prefix_bits
            ):
                payload = (
                    batch.drop_columns(["cell", "threshold"]).take(source_idx).columns
                )
                yield pa.record_batch(
                    [cells, thresholds[source_idx] - n_flipped, *payload],
                    batch.schema.names,
                )

    return df.mapInArrow(route_batches, df.schema.toNullable())


def _within(
    keys: np.ndarray, thresholds: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield all keys within each key's threshold, in bounded batches of (flip count, source indices, new keys)."""
    for n_flipped in range(min(int(thresholds.max(initial=-1)), width) + 1):
        masks = generate_flip_masks(width, n_flipped)
        eligible_idx = np.flatnonzero(thresholds >= n_flipped)
        for row_idx in np.array_split(
            eligible_idx, 1 + len(eligible_idx) * len(masks) // _ROWS_PER_BATCH
        ):
            yield n_flipped, np.tile(row_idx, len(masks)), (
                masks[:, None] ^ keys[row_idx]
            ).ravel()


def _assign_tiles(
    keyed_df: DataFrame, prefix_bits: int, rows_per_tile: int
) -> DataFrame:
    """Assign stored rows (threshold -1) and probes to tiles, so each probe shares one tile with each row of its cell."""
    entries = keyed_df.withColumn("threshold", lit(-1).cast("byte")).union(
        _route_to_cells(keyed_df, prefix_bits)
    )
    joined_df = salted_join(
        entries,
        checkpoint(_compute_tile_grids(keyed_df, prefix_bits, rows_per_tile)),
        "cell",
        "left",
    )
    joined_df = joined_df.fillna(1, ["height", "width"]).withColumn(
        "draw", xxhash64("fingerprint")
    )
    replicated_df = joined_df.withColumn(
        "copy", expr("explode(sequence(0, if(threshold < 0, width, height) - 1))")
    )
    tile_expr = "if(threshold < 0, pmod(draw, height) + height * copy, copy + height * pmod(draw, width)) AS tile"
    return replicated_df.selectExpr(
        "cell", tile_expr, "threshold", "suffix", "fingerprint"
    )


def _compute_tile_grids(
    keyed_df: DataFrame, prefix_bits: int, rows_per_tile: int
) -> DataFrame:
    """Return the tile grid ``height`` and ``width`` for each cell that is oversized or has hot keys.

    The L2 norm of the per-key row counts bounds the number of candidates, by the Cauchy-Schwarz inequality.
    Aggregated counts are routed instead of probes, so the probes are generated only once.
    """
    key_counts = keyed_df.groupBy("cell", "threshold", "suffix").count()
    load_expr = f"greatest(sum(count), {SKEW_WEIGHT} * sqrt(sum(double(count) * (count - 1)))) AS load"
    loads = checkpoint(key_counts.groupBy("cell", "threshold").agg(expr(load_expr)))
    probe_loads = _route_to_cells(loads, prefix_bits).selectExpr("cell", "0D", "load")
    combined_loads = loads.selectExpr("cell", "load AS stored", "0D AS probes").union(
        probe_loads
    )
    grids = combined_loads.groupBy("cell").agg(
        expr(f"int(1 + sum(stored) / {rows_per_tile}) AS height"),
        expr(f"int(1 + sum(probes) / {rows_per_tile * PROBES_PER_STORED}) AS width"),
    )
    return grids.filter("height > 1 OR width > 1")


def _verify_tile_candidates(
    tile: pa.Table, suffix_width: int, max_distance: int
) -> list[np.ndarray]:
    """Verify a tile's candidate pairs and return the roots and leaves of the stars spanning the matches."""
    roots = leaves = np.empty(0, np.int64)
    for a, b in _iter_candidate_pairs(tile.sort_by("suffix"), suffix_width):
        is_match = (a < b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance)
        if is_match.any():
            roots, leaves = build_spanning_stars(
                np.append(roots, a[is_match]), np.append(leaves, b[is_match])
            )
    return [roots, leaves]


def _iter_candidate_pairs(
    tile: pa.Table, suffix_width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches pairing each probe with the stored fingerprints whose suffix is within its threshold."""
    suffixes, values, thresholds = (
        tile[name].to_numpy() for name in ("suffix", "fingerprint", "threshold")
    )
    stored_values = values[thresholds < 0]
    if not len(stored_values):
        return
    keys, offsets, counts = np.unique(
        suffixes[thresholds < 0], return_index=True, return_counts=True
    )
    for _, source_idx, probe_keys in _within(suffixes, thresholds, suffix_width):
        key_idx = np.minimum(np.searchsorted(keys, probe_keys), len(keys) - 1)
        match_idx = np.flatnonzero(keys[key_idx] == probe_keys)
        _, batch_starts = np.unique(
            np.cumsum(counts[key_idx[match_idx]]) // _ROWS_PER_BATCH, return_index=True
        )
        for probe_idx in np.split(match_idx, batch_starts[1:]):
            n = counts[key_idx[probe_idx]]
            stored_idx = np.arange(n.sum()) + (
                offsets[key_idx[probe_idx]] - np.cumsum(n) + n
            ).repeat(n)
            yield values[source_idx[probe_idx]].repeat(n), stored_values[stored_idx]
