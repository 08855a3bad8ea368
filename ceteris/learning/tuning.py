"""Shared utilities for cross-validating and tuning binary classifiers."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ceteris.expressions import as_terms
from ceteris.features.dummies import build_dummy_expressions, collect_factor_levels
from ceteris.frames import repartition_deterministically
from ceteris.models.estimates import NoFit
from ceteris.models.moments import Moments
from ceteris.models.rows import NumericRows, score_rows

NO_FOLD = -1

ParamSetting = dict[str, Any]


def build_param_grid(**values: Sequence) -> list[ParamSetting]:
    """Return every combination of the given parameter values."""
    return [
        dict(zip(values, combination))
        for combination in itertools.product(*values.values())
    ]


def log_spaced(low: float, high: float, count: int) -> list[float]:
    return np.logspace(np.log10(low), np.log10(high), count).tolist()


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with no missing values, a unique bigint ``key``, a 0/1 ``label`` and a zero-based ``fold``."""

    frame: DataFrame
    key: str
    numbers: Sequence[str]
    factors: Sequence[str] = ()
    label: str = "label"
    fold: str = "fold"

    @contextmanager
    def folds(self) -> Iterator["Folds"]:
        """Encode and cache the rows for reuse across classifiers."""
        levels = collect_factor_levels(self.frame, self.factors)
        features = as_terms(self.numbers) | build_dummy_expressions(
            levels, drop_first=False
        )
        baselines = (
            features.keys() - build_dummy_expressions(levels).keys() - set(self.numbers)
        )
        partitioned_df = repartition_deterministically(self.frame, [self.key])
        with NumericRows.of(
            partitioned_df, [self.fold, self.label, *features.values()]
        ).cached() as rows:
            moments = {
                fold: stats.select(slice(1, None))
                for fold, stats in Moments.by_label(rows).items()
            }
            if len(moments) < 2:
                raise NoFit("cross-validation needs rows in at least two folds")
            yield Folds(
                self,
                levels,
                features,
                np.array([name in baselines for name in features]),
                rows,
                moments,
            )


class FoldView(NamedTuple):
    """One model's training split: all folds except ``held_out``, standardised with that split's statistics."""

    held_out: int
    n: int
    columns: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def standardize(self, features: np.ndarray) -> np.ndarray:
        return (features[:, self.columns] - self.centre) * self.scale

    def training(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the standardised features and the labels of a block, excluding the held-out fold."""
        train_rows = block[block[:, 0] != self.held_out]
        return self.standardize(train_rows[:, 2:]), train_rows[:, 1]


@dataclass(frozen=True)
class TuningResult:
    """A parameter grid with its cross-validated accuracies, and the best setting refitted on all training rows.

    ``n_unfinished`` counts the fits that reached the iteration limit without converging.
    """

    grid: list[ParamSetting]
    accuracies: np.ndarray
    scorer: Callable[[DataFrame, int], DataFrame]
    n_unfinished: int = 0

    @property
    def best(self) -> int:
        return int(np.argmax(self.accuracies))

    @property
    def setting(self) -> ParamSetting:
        return self.grid[self.best]

    @property
    def cv_accuracy(self) -> float:
        return float(self.accuracies[self.best])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add columns for the model's score, the ``predicted`` class, the best parameters and ``cv_accuracy``."""
        constants = self.setting | {"cv_accuracy": self.cv_accuracy}
        return self.scorer(df, self.best).withColumns(
            {name: lit(value) for name, value in constants.items()}
        )


@dataclass(frozen=True)
class Folds:
    """Cached row blocks holding the fold, the label, the numeric features and a dummy for every factor level."""

    data: TrainingSet
    levels: dict[str, list[str]]
    features: dict[str, str]
    is_baseline: np.ndarray
    rows: NumericRows
    moments: dict[int, Moments]

    def fits(self, for_distances: bool = False) -> list[FoldView]:
        """Return one view per held-out fold, followed by a view for the refit on all rows.

        With ``for_distances``, only numeric features are standardised and all dummies stay 0/1. Otherwise, as in the
        penalised regressions, features are scaled to unit population standard deviation and first levels are dropped.
        """
        columns = np.flatnonzero(~self.is_baseline | for_distances)
        is_unscaled = (columns >= len(self.data.numbers)) & for_distances
        views = []
        for held_out in [*self.moments, NO_FOLD]:
            pooled = Moments.pooled(
                stats for fold, stats in self.moments.items() if fold != held_out
            ).select(columns)
            scale = pooled.inverse_deviation(ddof=1 if for_distances else 0)
            views.append(
                FoldView(
                    held_out,
                    pooled.n,
                    columns,
                    np.where(is_unscaled, 0, pooled.mean),
                    np.where(is_unscaled, 1, scale),
                )
            )
        return views

    def tuned(
        self,
        grid: list[ParamSetting],
        score_fn: Callable[[np.ndarray, int, slice], np.ndarray],
        score_col: str,
        threshold: float,
        converged: np.ndarray = np.True_,
    ) -> TuningResult:
        """Evaluate trained models on their held-out folds in a single pass.

        ``score_fn(features, fit_idx, settings)`` returns a column per setting. Scores above ``threshold`` predict class 1.
        """
        folds = list(self.moments)
        features = list(self.features.values())

        def count_correct(block: np.ndarray) -> np.ndarray:
            fold_rows = [block[block[:, 0] == fold] for fold in folds]
            predictions = [
                score_fn(rows[:, 2:], i, slice(None)) > threshold
                for i, rows in enumerate(fold_rows)
            ]
            return np.array(
                [
                    (pred == rows[:, 1:2]).sum(axis=0)
                    for pred, rows in zip(predictions, fold_rows)
                ]
            )

        def add_predictions(df: DataFrame, best_idx: int) -> DataFrame:
            scores = score_rows(
                features,
                lambda block: score_fn(
                    block, len(folds), slice(best_idx, best_idx + 1)
                ),
            )
            return df.withColumn(score_col, scores[0]).withColumn(
                "predicted", (col(score_col) > threshold).cast("int")
            )

        fold_sizes = np.array([[stats.n] for stats in self.moments.values()])
        return TuningResult(
            grid,
            (self.rows.reduce(count_correct) / fold_sizes).mean(axis=0),
            add_predictions,
            int(np.sum(~converged)),
        )
