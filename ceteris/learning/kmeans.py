"""k-means with random restarts, fitting several k in shared passes. MLlib supports one initialisation and one k."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ceteris.expressions import Expression, Terms, as_terms
from ceteris.learning.sketch import Sketch, aggregate_by_label, find_nearest_centre
from ceteris.models.rows import NumericRows, score_rows

log = logging.getLogger(__name__)

N_STARTS = 30
MAX_PASSES = 300
# A fit has converged when at most this fraction of rows would be reassigned to another cluster.
TOLERANCE = 0.0005


@dataclass(frozen=True)
class Clustering:
    """A fitted clustering model.

    Rows are assigned to the nearest of ``sites``; ``centres`` holds the exact centres of the resulting clusters.
    ``distance`` maps the differences between a row and a centre to per-coordinate distances, and ``spreads`` holds
    the total distance per cluster. Clusters are numbered from 1, ordered by the first coordinate of their centre.
    """

    terms: dict[str, Expression]
    distance: Callable[[np.ndarray], np.ndarray]
    sites: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    spreads: np.ndarray

    @classmethod
    def numbered(cls, terms, distance, sites, centres, sizes, spreads) -> "Clustering":
        order = [i for i in np.lexsort(centres.T[::-1]) if sizes[i]]
        return cls(
            terms, distance, sites[order], centres[order], sizes[order], spreads[order]
        )

    def records(self) -> list[dict[str, Any]]:
        """Return one record per cluster with its number, size, total distance (``spread``) and centre."""
        return [
            {"cluster_no": cluster_no, "cluster_size": size, "spread": spread}
            | dict(zip(self.terms, centre))
            for cluster_no, (size, spread, centre) in enumerate(
                zip(self.sizes, self.spreads, self.centres), 1
            )
        ]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``cluster_no``, ``cluster_size`` and the ``distance`` to the cluster's centre."""
        distance = self.distance
        sites = self.sites
        centres = self.centres
        sizes = self.sizes

        def score_block(block: np.ndarray) -> np.ndarray:
            labels = assign_clusters(block, sites, distance)
            return np.column_stack(
                [
                    labels + 1,
                    sizes[labels],
                    distance(block - centres[labels]).sum(axis=1),
                ]
            )

        scored_df = df.withColumn(
            "_placed", score_rows(self.terms.values(), score_block)
        )
        column_exprs = {
            "cluster_no": "int(_placed[0])",
            "cluster_size": "bigint(_placed[1])",
            "distance": "_placed[2]",
        }
        return scored_df.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        ).drop("_placed")


def assign_clusters(
    points: np.ndarray, centres: np.ndarray, distance: Callable
) -> np.ndarray:
    """Return the index of each point's nearest centre. Tie-breaking does not depend on the order of the centres."""
    order = np.lexsort(centres.T)
    distances = sum(
        distance(column - coords[:, None])
        for column, coords in zip(points.T, centres[order].T)
    )
    return order[distances.argmin(axis=0)]


def kmeans(
    df: DataFrame,
    terms: Terms,
    k: int,
    seed: int = 100,
    start: np.ndarray | None = None,
) -> Clustering:
    """Cluster the complete rows by squared Euclidean distance, starting from ``start`` or the best random restart."""
    terms = as_terms(terms)
    with NumericRows.of(df, terms.values()).cached() as rows:
        if start is None:
            start = _select_initial_centres(
                Sketch.of(rows, seed), k, np.random.default_rng(seed)
            )
        return _run_lloyd(rows, terms, [np.asarray(start, float)], TOLERANCE)[0]


def kmeans_path(
    df: DataFrame,
    terms: Terms,
    ks: Sequence[int],
    seed: int = 100,
    tolerance: float = 0.01,
) -> dict[int, Clustering]:
    """Fit a model for each k in ascending order, such that inertia never increases with k."""
    terms, ks, rng = as_terms(terms), sorted(ks), np.random.default_rng(seed)
    with NumericRows.of(df, terms.values()).cached() as rows:
        sketch = Sketch.of(rows, seed)
        models = _run_lloyd(
            rows,
            terms,
            [_select_initial_centres(sketch, k, rng) for k in ks],
            tolerance,
        )
        for i, k in enumerate(ks[1:], 1):
            if models[i].spreads.sum() > models[i - 1].spreads.sum():
                # Duplicate centres start as empty clusters, which then split the smaller fit's highest-inertia ones.
                start = np.resize(models[i - 1].centres, (k, rows.width))
                (models[i],) = _run_lloyd(rows, terms, [start], tolerance)
    return dict(zip(ks, models))


def _select_initial_centres(
    sketch: Sketch, k: int, rng: np.random.Generator
) -> np.ndarray:
    weighted_stats = np.column_stack(
        [sketch.weights, sketch.means * sketch.weights[:, None]]
    )

    def fit_on_sketch(centres: np.ndarray) -> tuple[float, np.ndarray]:
        for _ in range(MAX_PASSES):
            labels = find_nearest_centre(sketch.means, centres)
            prev_centres = centres
            sums = aggregate_by_label(labels, weighted_stats, len(centres))[1]
            centres = np.divide(
                sums[:, 1:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
            )
            if (centres == prev_centres).all():
                break
        return (
            sketch.weights @ np.square(sketch.means - centres[labels]).sum(axis=1),
            centres,
        )

    return min(
        (fit_on_sketch(sketch.spread_out(k, rng)) for _ in range(N_STARTS)),
        key=lambda result: result[0],
    )[1]


def _run_lloyd(
    rows: NumericRows, terms: dict, starts: list[np.ndarray], tolerance: float
) -> list[Clustering]:
    """Run Lloyd's algorithm on all rows. Each pass also counts the rows reassigned by the previous update."""
    models: dict[int, Clustering] = {}
    can_stop = [False] * len(starts)
    active_runs = {i: (start, start) for i, start in enumerate(starts)}
    for _ in range(MAX_PASSES):
        steps = list(active_runs.values())
        sums = rows.reduce(
            lambda block, steps=steps: [
                _compute_lloyd_sums(block, *step) for step in steps
            ]
        )
        for (i, (_, centres)), (n_reassigned, sizes, totals) in zip(
            list(active_runs.items()), sums
        ):
            if can_stop[i] and n_reassigned <= tolerance * sizes.sum():
                del active_runs[i]
                continue
            shifts = totals[:, :-1] / np.maximum(sizes, 1)[:, None]
            inertias = np.maximum(totals[:, -1] - sizes * np.vecdot(shifts, shifts), 0)
            models[i] = Clustering.numbered(
                terms, np.square, centres, centres + shifts, sizes, inertias
            )
            active_runs[i] = centres, _reseed_empty_cluster(
                centres + shifts, sizes, inertias * (inertias > 1e-9 * totals[:, -1])
            )
            can_stop[i] = np.array_equal(active_runs[i][1], centres + shifts)
        if not active_runs:
            break
    else:
        log.warning("k-means did not converge in %d passes", MAX_PASSES)
    return [models[i] for i in range(len(starts))]


def _reseed_empty_cluster(
    centres: np.ndarray, sizes: np.ndarray, inertias: np.ndarray
) -> np.ndarray:
    """Reseed one empty cluster, if any, by splitting the cluster with the highest non-zero inertia."""
    if sizes.all() or not inertias.any():
        return centres
    split_idx = inertias.argmax()
    direction = np.random.default_rng(sizes).normal(size=centres.shape[1])
    perturbation = 1e-3 * np.sqrt(inertias[split_idx] / sizes[split_idx]) * direction
    centres[[sizes.argmin(), split_idx]] = centres[split_idx] + [
        perturbation,
        -perturbation,
    ]
    return centres


def _compute_lloyd_sums(
    block: np.ndarray, prev_centres: np.ndarray, centres: np.ndarray
) -> tuple:
    labels = assign_clusters(block, centres, np.square)
    offsets = block - centres[labels]
    sizes, totals = aggregate_by_label(
        labels, np.column_stack([offsets, np.vecdot(offsets, offsets)]), len(centres)
    )
    return (
        (labels != assign_clusters(block, prev_centres, np.square)).sum(),
        sizes,
        totals,
    )
