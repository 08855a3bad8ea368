"""Spatial partitioning: assign corpus points to shards and route queries to the shards they must search.

A top-level tree of cells is built from a bounded sample and shipped with the tasks. A corpus that needs more
cells gets a second level: one subtree per cell, built on the executors and stored in a table.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from ceteris.functions.random import uniform
from ceteris.models.rows import NumericRows
from ceteris.neighbours.cells import Cells, merge_extents, places, squared_distances
from ceteris.neighbours.shard import DistanceRanking, to_point_matrix
from ceteris.operators.joins import lookup
from ceteris.workspace import checkpoint

# Target minimum and maximum rows per task, for each side of a cogroup.
TASK_ROWS = (1_000, 50_000)
SMALL_CORPUS_CELLS = 16
TOP_CELLS = 4_096
SAMPLE_PER_CELL = 48
NUM_PROBES = 300
ROUTING_ROWS = 2_000

CogroupFunction = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class _ShardTree:
    """A tree of cells, each split into one or more shards. Shard ids start at ``first_shard``."""

    cells: Cells
    shards: np.ndarray
    first_shard: int = 0
    reach: float = 1.0

    def place(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cell = self.cells.locate(to_point_matrix(batch))
        id_hash = (batch["id"].to_numpy() * 0x2545F4914F6CDD1D) >> 32
        yield batch.append_column(
            "shard", self._shard(cell, id_hash % self.shards[cell])
        )

    def route(
        self, batch: pa.RecordBatch, ranking: DistanceRanking
    ) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), ROUTING_ROWS):
            chunk = batch.slice(start, ROUTING_ROWS)
            points = to_point_matrix(chunk)
            bound = chunk["bound"].to_numpy().copy()
            loose_idx = np.flatnonzero(chunk["loose"])
            covering_bound = self.cells.covering(
                points[loose_idx], chunk["wanted"].to_numpy()[loose_idx]
            )
            bound[loose_idx] = np.minimum(bound[loose_idx], covering_bound)
            chunk = chunk.set_column(
                chunk.schema.get_field_index("bound"), "bound", pa.array(bound)
            )
            search_bound = ranking.widen(bound) * np.where(
                chunk["loose"], 1, self.reach
            )
            own_cell_distance = self.cells.gap(points, self.cells.locate(points))
            row, cell = self.cells.within(
                points, np.maximum(search_bound, own_cell_distance)
            )
            shard_counts = self.shards[cell]
            shard = self._shard(np.repeat(cell, shard_counts), places(shard_counts))
            yield chunk.take(np.repeat(row, shard_counts)).append_column("shard", shard)

    def _shard(self, cell: np.ndarray, part: np.ndarray) -> pa.Array:
        return pa.array(
            self.first_shard + (np.cumsum(self.shards) - self.shards)[cell] + part
        )


@dataclass(frozen=True)
class Layout:
    """Shard layout of a corpus: the ``top`` tree and, for a very large corpus, ``subtrees`` keyed by top-level cell."""

    top: _ShardTree
    subtrees: DataFrame | None = None

    @classmethod
    def of(
        cls, corpus: DataFrame, n: int, width: int, k: int, recall: float, seed: int
    ) -> "Layout":
        """Build a layout for ``n`` points in ``width`` dimensions, targeting ``recall`` of the ``k`` nearest.

        The cells depend only on the points and the seed, so an approximate search is reproducible on any cluster.
        """
        n_cells = math.ceil(n / _rows_per_task(n, SMALL_CORPUS_CELLS))
        n_top_cells = min(n_cells, TOP_CELLS)
        with_draws = corpus.withColumn("draw", uniform(["id"], seed, "cells"))

        def sample_corpus(cells: int) -> DataFrame:
            return with_draws.filter(
                col("draw") < max(SAMPLE_PER_CELL * cells, NUM_PROBES) / n
            )

        sample = to_point_matrix(sample_corpus(n_top_cells).toArrow().sort_by("draw"))
        cells = Cells.split(sample, 1.4 * len(sample) / n_top_cells)
        rows = NumericRows.of_runs(corpus, array("point"), width)
        sizes, low, high = rows.reduce(cells.extents, merge_extents)
        cells = cells.bounded(sizes, low, high)
        radius_fraction = (
            1.0
            if recall >= 1
            else _calibrate_radius_fraction(rows, cells, sample[:NUM_PROBES], k, recall)
        )
        if n_cells == n_top_cells:
            return cls(_ShardTree(cells, _shard_counts(sizes), reach=radius_fraction))
        top = _ShardTree(cells, np.ones_like(sizes), reach=radius_fraction)
        return cls(top, _build_subtrees(top, sample_corpus(n_cells), corpus, width))

    def place(self, points: DataFrame) -> DataFrame:
        """Add the ``shard`` that each point belongs to."""
        return self._addressed(points, _ShardTree.place)

    def route(self, queries: DataFrame, ranking: DistanceRanking) -> DataFrame:
        """Replicate each query to every ``shard`` of its own cell and of the cells within its ``bound``."""
        return self._addressed(queries, lambda tree, batch: tree.route(batch, ranking))

    def meet(
        self,
        queries: DataFrame,
        shard_data: DataFrame,
        cogroup_fn: CogroupFunction,
        schema,
    ) -> DataFrame:
        """Cogroup queries with ``shard_data`` by shard and apply ``cogroup_fn``. Salting bounds the queries per task."""
        counts = queries.groupBy("shard").count()
        cores = queries.sparkSession.sparkContext.defaultParallelism
        with_salts, n_tasks = (
            _plan_salts_with_literals(counts)
            if self.subtrees is None
            else _plan_salts_with_join(counts)
        )
        salted_sides = [
            with_salts(queries).withColumn(
                "task", expr("first_task + pmod(hash(id), salts)")
            ),
            with_salts(shard_data).withColumn(
                "task", expr("explode(sequence(first_task, first_task + salts - 1))")
            ),
        ]
        left, right = (
            side.drop("first_task", "salts")
            .repartitionById(max(cores, n_tasks // 8), "task")
            .groupBy("task", "shard")
            for side in salted_sides
        )
        return left.cogroup(right).applyInArrow(cogroup_fn, schema)

    def _addressed(self, df: DataFrame, assign_shards: Callable) -> DataFrame:
        top = self.top
        columns = df.columns
        schema = df.selectExpr("*", "bigint(NULL) AS shard").schema.toNullable()

        def apply_top_tree(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (part for batch in batches for part in assign_shards(top, batch))

        def apply_subtree(rows: pa.Table, serialized: pa.Table) -> pa.Table:
            tree = _deserialize_tree(serialized)
            batches = rows.select(columns).to_batches()
            return pa.Table.from_batches(
                part for batch in batches for part in assign_shards(tree, batch)
            )

        coarse = df.mapInArrow(apply_top_tree, schema)
        return (
            coarse
            if self.subtrees is None
            else Layout(top).meet(coarse, self.subtrees, apply_subtree, schema)
        )


def _rows_per_task(n: int, n_tasks: int) -> float:
    """Return the rows per task that split ``n`` rows into ``n_tasks``, clipped to ``TASK_ROWS`` to fit in memory."""
    return float(np.clip(n / n_tasks, *TASK_ROWS))


def _shard_counts(sizes: np.ndarray) -> np.ndarray:
    return 1 + sizes // (2 * TASK_ROWS[1])


def _plan_salts_with_literals(
    query_counts: DataFrame,
) -> tuple[Callable[[DataFrame], DataFrame], int]:
    """Return a function that adds each shard's ``salts`` and ``first_task``, and the total number of tasks.

    The counts are collected to the driver, so this only suits the few shards of a single tree.
    """
    count_by_shard = dict(query_counts.collect())
    counts = np.array(
        [
            count_by_shard.get(shard, 0)
            for shard in range(max(count_by_shard, default=0) + 1)
        ]
    )
    cores = query_counts.sparkSession.sparkContext.defaultParallelism
    salts = np.ceil(counts / _rows_per_task(counts.sum(), 2 * cores)).astype(int)
    columns = {
        name: expr(f"get(from_json('{values.tolist()}', 'array<int>'), int(shard))")
        for name, values in {
            "salts": salts,
            "first_task": np.cumsum(salts) - salts,
        }.items()
    }
    return lambda rows: rows.withColumns(columns).filter("salts > 0"), int(salts.sum())


def _plan_salts_with_join(
    query_counts: DataFrame,
) -> tuple[Callable[[DataFrame], DataFrame], int]:
    """Like :func:`_plan_salts_with_literals`, but join a lookup table to support any number of shards."""
    salts_sql = f"int(ceil(count / {TASK_ROWS[1]})) AS salts"
    salt_plan = checkpoint(
        query_counts.selectExpr(
            "shard", salts_sql, "shiftrightunsigned(hash(shard), 2) AS first_task"
        )
    )
    return (
        lambda rows: lookup(rows, salt_plan, ["shard"]),
        salt_plan.selectExpr("ifnull(sum(salts), 0)").first()[0],
    )


def _build_subtrees(
    top: _ShardTree, sample: DataFrame, corpus: DataFrame, width: int
) -> DataFrame:
    """Build a subtree per top-level cell from the sample, then fit its bounding boxes to the full corpus."""
    schema = "shard bigint, tree binary"

    def build_subtree(rows: pa.Table) -> pa.Table:
        cells = Cells.split(to_point_matrix(rows.sort_by("id")), 1.4 * SAMPLE_PER_CELL)
        return _serialize_tree(rows["shard"][:1], cells, np.ones_like(cells.child))

    def fit_bounds(boxes: pa.Table, serialized: pa.Table) -> pa.Table:
        cells = _deserialize_tree(serialized).cells
        nodes = boxes["node"].to_numpy()
        sizes, low, high = cells.extents(np.zeros((0, width)))
        sizes[nodes], low[nodes], high[nodes] = (
            boxes["n"],
            to_point_matrix(boxes, "min"),
            to_point_matrix(boxes, "max"),
        )
        return _serialize_tree(
            serialized["shard"], cells.bounded(sizes, low, high), _shard_counts(sizes)
        )

    initial_trees = checkpoint(
        Layout(top).place(sample).groupBy("shard").applyInArrow(build_subtree, schema)
    )
    assigned = (
        Layout(top, initial_trees)
        .place(corpus)
        .selectExpr("shard >> 32 AS cell", f"shard % {1 << 32} AS node", "point")
    )
    bound_exprs = [
        f"array({', '.join(f'{agg}(point[{dim}])' for dim in range(width))}) AS {agg}"
        for agg in ("min", "max")
    ]
    boxes = assigned.groupBy("cell", "node").agg(
        *map(expr, ["count(*) AS n", *bound_exprs])
    )
    return checkpoint(
        boxes.groupBy("cell")
        .cogroup(initial_trees.groupBy("shard"))
        .applyInArrow(fit_bounds, schema)
    )


def _serialize_tree(
    top_cell: pa.ChunkedArray, cells: Cells, shard_counts: np.ndarray
) -> pa.Table:
    return pa.table(
        {"shard": top_cell, "tree": [pickle.dumps((vars(cells), shard_counts))]}
    )


def _deserialize_tree(serialized: pa.Table) -> _ShardTree:
    cells, shard_counts = pickle.loads(serialized["tree"][0].as_py())
    return _ShardTree(
        Cells(**cells), shard_counts, first_shard=serialized["shard"][0].as_py() << 32
    )


def _calibrate_radius_fraction(
    rows: NumericRows, cells: Cells, probes: np.ndarray, k: int, recall: float
) -> float:
    """Return the smallest fraction of the search bound at which the probe points reach the target ``recall``."""
    probe_cells = cells.locate(probes)

    def select_nearest(
        distances: np.ndarray, cell: np.ndarray, local_distances: np.ndarray
    ) -> tuple:
        top_idx = np.argpartition(distances, min(k, distances.shape[1]) - 1)[:, :k]
        return (
            np.take_along_axis(distances, top_idx, 1),
            np.take_along_axis(cell, top_idx, 1),
            np.sort(local_distances)[:, :k],
        )

    def search_block(block: np.ndarray) -> tuple:
        distances = squared_distances(probes, block)
        cell = np.broadcast_to(cells.locate(block), distances.shape)
        return select_nearest(
            distances, cell, np.where(cell == probe_cells[:, None], distances, np.inf)
        )

    _, cell, local_distances = rows.reduce(
        search_block,
        lambda left, right: select_nearest(*map(np.hstack, zip(left, right))),
    )
    fractions = np.column_stack(
        [cells.gap(probes, column) for column in cell.T]
    ) / np.maximum(local_distances[:, -1:], 1e-12)
    # Exclude self-matches: each probe is a corpus point and always finds itself.
    fractions = np.sort(fractions)[:, 1:]
    # Round up so that floating-point error in the distances, which depends on partitioning, does not affect the result.
    return (
        float(np.clip(np.ceil(1e4 * np.quantile(fractions, recall)) / 1e4, 1e-4, 1))
        if fractions.size
        else 1.0
    )
