"""MLlib decision tree, bagging, random forest and gradient boosting models, plus prediction blending."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from ceteris.expressions import literal
from ceteris.features.base import DeriveColumns
from ceteris.frames import cached, run_concurrently, repartition_deterministically
from ceteris.models.estimates import NoFit

BINS = 128
ENSEMBLES = ["bagged_pred", "forest_pred", "boosted_pred"]
PREDICTIONS = ["tree_pred", *ENSEMBLES, "blend_pred"]


def fit_tree_ensembles(
    df: DataFrame,
    outcome: str,
    features: Sequence[str],
    depth: int = 7,
    trees: int = 12,
    boosting_depth: int = 4,
    boosting_rate: float = 0.4,
    bins: int = BINS,
    seed: int = 100,
) -> PipelineModel:
    """Fit a pipeline that adds the ``PREDICTIONS`` columns. The last is the mean of the three ensembles.

    For a 0/1 outcome, the predictions estimate the positive-class probability. MLlib only considers splits at the
    edges of ``bins`` quantile bins per feature; see :mod:`ceteris.learning.tree` for a single tree with exact splits.
    """
    common_params = {
        "labelCol": outcome,
        "minInstancesPerNode": 5,
        "maxBins": bins,
        "seed": seed,
    }
    forest_params = common_params | {"maxDepth": depth, "numTrees": trees}
    estimators = [
        DecisionTreeRegressor(
            predictionCol="tree_pred", maxDepth=depth, **common_params
        ),
        RandomForestRegressor(
            predictionCol="bagged_pred", featureSubsetStrategy="all", **forest_params
        ),
        RandomForestRegressor(
            predictionCol="forest_pred",
            featureSubsetStrategy="onethird",
            **forest_params,
        ),
        # Halve the learning rate because MLlib fits the squared-error gradient, which is twice the residual.
        GBTRegressor(
            predictionCol="boosted_pred",
            maxDepth=boosting_depth,
            maxIter=trees,
            stepSize=boosting_rate / 2,
            **common_params,
        ),
    ]
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    complete_df = repartition_deterministically(
        df.select(outcome, *features).dropna(), [outcome, *features]
    )
    with cached(
        assembler.transform(complete_df).select(outcome, "features")
    ) as train_df:
        if not train_df.count():
            raise NoFit("there are no complete rows")
        models = run_concurrently(
            df.sparkSession,
            [functools.partial(estimator.fit, train_df) for estimator in estimators],
        )
    return PipelineModel(
        [
            assembler,
            *models,
            DeriveColumns({"blend_pred": blend(dict.fromkeys(ENSEMBLES, 1))}),
        ]
    )


def blend(weights: Mapping[str, float]) -> str:
    """Build SQL for a weighted average of predictions. ``weights`` maps each SQL expression to its weight."""
    weighted_sum = " + ".join(
        f"{literal(float(weight))} * ({prediction})"
        for prediction, weight in weights.items()
    )
    return f"({weighted_sum}) / {literal(float(sum(weights.values())))}"
