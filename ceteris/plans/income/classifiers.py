"""Classifiers that predict whether income exceeds 50,000, evaluated on a shared train/test split."""

import functools
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ceteris.features.base import DeriveColumns
from ceteris.features.dummies import DummyEncoder
from ceteris.frames import run_concurrently, create_local_df
from ceteris.functions.probability import zero_below
from ceteris.learning.descent import MAX_PASSES
from ceteris.learning.ensembles import BINS, PREDICTIONS, fit_tree_ensembles
from ceteris.learning.kernel_svm import N_LANDMARKS, tune_kernel_svm
from ceteris.learning.logit_lasso import tune_logit_lasso
from ceteris.learning.metrics import classification_metrics, roc_curve
from ceteris.learning.naive_bayes import naive_bayes
from ceteris.learning.nearest import tune_knn
from ceteris.learning.network import tune_network
from ceteris.learning.tree import tree_rules, tune_tree
from ceteris.learning.tuning import Folds, TrainingSet, TuningResult, log_spaced
from ceteris.models.estimates import attempt
from ceteris.operators.reshape import unpivot_numeric
from ceteris.plans.catalog import job
from ceteris.plans.income.records import (
    FACTORS,
    NUMBERS,
    complete_cases,
    read_census,
    recoded,
)
from ceteris.sources.outputs import OutputFolder
from ceteris.workspace import checkpoint

Tuner = Callable[[Folds], TuningResult]


def build_tuners(
    seed: int = 100, max_passes: int = MAX_PASSES, landmarks: int = N_LANDMARKS
) -> dict[str, Tuner]:
    """Return a tuner for each algorithm, configured with its hyperparameter grid."""
    svm_grid = [0.25, 0.5, 1.0, 2.0, 4.0, 1024.0]
    complexity_grid = [0.001, 0.05075, 0.1005, 0.15025, 0.2]
    train_options = {"seed": seed, "max_passes": max_passes}
    return {
        "logit": lambda folds: tune_logit_lasso(folds, log_spaced(1e-10, 1, 50)),
        "tree": lambda folds: tune_tree(
            folds, [5, 10, 15, 20], [10, 20, 30, 40, 50], complexity_grid
        ),
        "nnet": lambda folds: tune_network(
            folds, range(1, 11), log_spaced(1e-10, 1, 10), **train_options
        ),
        "knn": lambda folds: tune_knn(folds, range(1, 31)),
        "svm": lambda folds: tune_kernel_svm(
            folds, svm_grid, svm_grid, landmarks, **train_options
        ),
    }


@job
def income_logit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test records with an L1-penalised logit, tuning the penalty by cross-validation."""
    return _predict_test_set(
        spark, data_dir, build_tuners()["logit"], "probability double, penalty double"
    )


@job
def income_logit_cv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated accuracy of the L1-penalised logit for each penalty in the grid."""
    records = [
        params | {"cv_accuracy": accuracy, "is_best": i == tuning_result.best}
        for tuning_result in attempt(
            _on_folds, _read_recoded_census(spark, data_dir), [build_tuners()["logit"]]
        )
        or []
        for i, (params, accuracy) in enumerate(
            zip(tuning_result.grid, tuning_result.accuracies)
        )
    ]
    return create_local_df(
        spark, records, "penalty double, cv_accuracy double, is_best boolean"
    )


@job
def income_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test records with a decision tree, tuning depth, node size and pruning by cross-validation."""
    return _predict_test_set(
        spark,
        data_dir,
        build_tuners()["tree"],
        "tree_depth int, min_n int, cost_complexity double",
    )


@job
def income_tree_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    tree_depth: int = 20,
    min_n: int = 10,
    cost_complexity: float = 0.001,
) -> DataFrame:
    """Fit a pruned decision tree for high income and return each node with its threshold or left-branch levels."""
    train_df = recoded(read_census(spark, data_dir)).filter("NOT is_test")
    nodes = (
        attempt(
            tree_rules,
            train_df,
            "label",
            NUMBERS,
            FACTORS,
            tree_depth,
            min_n,
            cost_complexity,
        )
        or []
    )
    schema = (
        "node_id bigint, variable string, threshold double, left_levels string, "
        "n_rows bigint, n_ones bigint, predicted int"
    )
    return create_local_df(spark, nodes, schema).withColumnRenamed("n_ones", "n_high")


@job
def income_neural_net(
    spark: SparkSession, data_dir: str, *, seed: int = 100, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Classify test records with a small neural network, tuning hidden units and weight decay by cross-validation."""
    extra_fields_ddl = "hidden_units int, probability double, penalty double"
    return _predict_test_set(
        spark, data_dir, build_tuners(seed, max_passes)["nnet"], extra_fields_ddl
    )


@job
def income_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test records with k-nearest neighbours, tuning k by cross-validation."""
    return _predict_test_set(
        spark, data_dir, build_tuners()["knn"], "k int, probability double"
    )


@job
def income_kernel_svm(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = 100,
    max_passes: int = MAX_PASSES,
    landmarks: int = N_LANDMARKS,
) -> DataFrame:
    """Classify test records with an RBF-kernel SVM, tuning cost and kernel width by cross-validation."""
    extra_fields_ddl = "score double, margin_cost double, rbf_sigma double"
    return _predict_test_set(
        spark,
        data_dir,
        build_tuners(seed, max_passes, landmarks)["svm"],
        extra_fields_ddl,
    )


@job
def income_classifier_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    from_files: bool = False,
    complete_only: bool = False,
    seed: int = 100,
    max_passes: int = MAX_PASSES,
    landmarks: int = N_LANDMARKS,
) -> DataFrame:
    """Tune five classifiers on the same folds, refit each with its best hyperparameters, and compare their accuracy.

    With ``from_files``, ``data_dir`` contains headerless CSV files. ``complete_only`` uses the rows and terms
    of the complete-case design matrix instead of the recoded records. The saved summary also counts the
    fits that reached ``max_passes`` without converging.
    """
    preprocess = complete_cases if complete_only else recoded
    people = checkpoint(preprocess(read_census(spark, data_dir, from_files)))
    split_counts = (
        people.selectExpr(
            "count_if(NOT is_test) AS n_train", "count_if(is_test) AS n_test"
        )
        .first()
        .asDict()
    )

    def tune_and_evaluate(name: str, tuner: Tuner, folds: Folds) -> dict:
        tuning_result = tuner(folds)
        test_metrics = classification_metrics(
            tuning_result.predict(people.filter("is_test")), "label", "predicted"
        ).first()
        search_summary = {
            "algorithm": name,
            "best_params": json.dumps(tuning_result.setting),
            "n_settings": len(tuning_result.grid),
        }
        scores = {
            "cv_accuracy": tuning_result.cv_accuracy,
            "test_accuracy": test_metrics.accuracy,
        }
        return (
            search_summary
            | scores
            | split_counts
            | {"n_unfinished": tuning_result.n_unfinished}
        )

    tuning_tasks = [
        functools.partial(tune_and_evaluate, *item)
        for item in build_tuners(seed, max_passes, landmarks).items()
    ]
    results = attempt(_on_folds, people, tuning_tasks) or []
    schema = (
        "algorithm string, best_params string, n_settings int, cv_accuracy double, test_accuracy double, "
        "n_train bigint, n_test bigint"
    )
    output = OutputFolder(spark, out_dir)
    output.save_summary("leaderboard_summary", results)
    return output.save("leaderboard", create_local_df(spark, results, schema))


@job
def income_tree_ensembles(
    spark: SparkSession, data_dir: str, *, seed: int = 100, bins: int = BINS
) -> DataFrame:
    """Compare test set classification metrics for a tree, bagging, a random forest, boosting and their blend."""
    people = _read_recoded_census(spark, data_dir)
    dummies = DummyEncoder(FACTORS, drop_first=False).learn(
        people.filter("NOT is_test")
    )
    features = {f"level_{i}": term for i, term in enumerate(dummies.values())}
    people = DeriveColumns(features).transform(people)
    train_df = people.filter("NOT is_test")
    model = attempt(
        fit_tree_ensembles,
        train_df,
        "label",
        [*NUMBERS, *features],
        bins=bins,
        seed=seed,
    )
    if model:
        scores = unpivot_numeric(
            model.transform(people.filter("is_test")), PREDICTIONS, ["label"]
        )
    else:
        scores = create_local_df(spark, [], "label int, variable string, value double")
    predictions = scores.selectExpr(
        "replace(variable, '_pred') AS model", "label", "int(value > 0.5) AS predicted"
    )
    return classification_metrics(predictions, "label", "predicted", ["model"]).drop(
        "n_unscored"
    )


@job
def income_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test records with naive Bayes on categorical and numeric features."""
    people = recoded(read_census(spark, data_dir))
    scored = naive_bayes(
        people.filter("NOT is_test"), "label", FACTORS, NUMBERS
    ).predict(people.filter("is_test"))
    probabilities = scored.select(
        "person_id", "label", zero_below("probability").alias("probability")
    )
    return probabilities.selectExpr("*", "int(probability > 0.5) AS predicted")


@job
def income_confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and derived metrics for the naive Bayes classifier."""
    return classification_metrics(
        income_naive_bayes(spark, data_dir), "label", "predicted"
    )


@job
def income_roc_curve(
    spark: SparkSession, data_dir: str, *, decimals: int = 6
) -> DataFrame:
    """Compute the naive Bayes ROC curve, precision, F1 and AUC, using each rounded probability as a threshold."""
    return roc_curve(
        income_naive_bayes(spark, data_dir), "label", f"round(probability, {decimals})"
    )


def _read_recoded_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(recoded(read_census(spark, data_dir)))


def _on_folds(people: DataFrame, uses: list[Callable[[Folds], object]]) -> list:
    with TrainingSet(
        people.filter("NOT is_test"), "person_id", NUMBERS, FACTORS
    ).folds() as folds:
        return run_concurrently(
            people.sparkSession, [functools.partial(task, folds) for task in uses]
        )


def _predict_test_set(
    spark: SparkSession, data_dir: str, tuner: Tuner, extra_fields_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(
        f"person_id bigint, label int, predicted int, {extra_fields_ddl}, cv_accuracy double"
    )
    people = _read_recoded_census(spark, data_dir)
    tuning_results = attempt(_on_folds, people, [tuner])
    return (
        tuning_results[0].predict(people.filter("is_test")).select(schema.names)
        if tuning_results
        else create_local_df(spark, [], schema)
    )
