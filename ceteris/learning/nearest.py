"""k-nearest neighbours classification by majority vote."""

import functools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ceteris.expressions import literal
from ceteris.frames import run_concurrently
from ceteris.learning.tuning import FoldView, Folds, TuningResult, build_param_grid
from ceteris.neighbours.points import as_points, nearest_neighbours


def tune_knn(folds: Folds, ks: Sequence[int]) -> TuningResult:
    """Tune ``k``. Scoring adds ``probability``, the fraction of neighbours with label 1.

    Runs one exact search per fold for the largest k; each smaller k reuses the nearest of those results.
    """
    data = folds.data
    *validation_fits, refit = folds.fits(for_distances=True)
    # Pack the label into the lowest bit of each training row's id to avoid a join to look up neighbour labels.
    labelled_id = f"shiftleft(bigint({data.key}), 1) | {data.label}"

    def find_neighbours(
        query_df: DataFrame, query_id: str, fit: FoldView, k: int
    ) -> DataFrame:
        scaled_features = [
            (
                f"({feature} - {literal(centre)}) * {literal(scale)}"
                if (centre, scale) != (0, 1)
                else feature
            )
            for feature, centre, scale in zip(
                folds.features.values(), fit.centre, fit.scale
            )
        ]
        train_points = as_points(
            data.frame.filter(col(data.fold) != fit.held_out),
            labelled_id,
            scaled_features,
        )
        return nearest_neighbours(
            as_points(query_df, query_id, scaled_features), train_points, k
        )

    def evaluate_fold(fit: FoldView) -> list[float]:
        neighbours_df = find_neighbours(
            data.frame.filter(col(data.fold) == fit.held_out), labelled_id, fit, max(ks)
        )
        votes_expr = "sum(neighbour_id & 1) OVER (PARTITION BY id ORDER BY place ROWS UNBOUNDED PRECEDING)"
        outcomes_df = neighbours_df.selectExpr(
            "place", f"int(int(2 * {votes_expr} > place) = id & 1) AS correct"
        )
        accuracy_by_k = dict(outcomes_df.groupBy("place").avg("correct").collect())
        return [accuracy_by_k[min(k, fit.n)] for k in ks]

    def predict(df: DataFrame, best_idx: int) -> DataFrame:
        grouped_neighbours = find_neighbours(df, data.key, refit, ks[best_idx]).groupBy(
            col("id").alias(data.key)
        )
        probabilities_df = grouped_neighbours.agg(
            expr("avg(neighbour_id & 1) AS probability")
        )
        return df.join(probabilities_df, data.key).withColumn(
            "predicted", expr("int(probability > 0.5)")
        )

    fold_accuracies = run_concurrently(
        data.frame.sparkSession,
        [functools.partial(evaluate_fold, fit) for fit in validation_fits],
    )
    return TuningResult(
        build_param_grid(k=ks), np.mean(fold_accuracies, axis=0), predict
    )
