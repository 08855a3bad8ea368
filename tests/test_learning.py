"""Tests for the learning algorithms on small datasets with known solutions."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from ceteris.learning.components import fit_pca
from ceteris.learning.gaussian_mixture import gaussian_mixture
from ceteris.learning.kernel_svm import tune_kernel_svm
from ceteris.learning.kmeans import kmeans
from ceteris.learning.kmedians import kmedians
from ceteris.learning.latent_classes import latent_classes
from ceteris.learning.logit_lasso import tune_logit_lasso
from ceteris.learning.metrics import (
    classification_metrics,
    regression_metrics,
    roc_curve,
)
from ceteris.learning.naive_bayes import naive_bayes
from ceteris.learning.nearest import tune_knn
from ceteris.learning.network import tune_network
from ceteris.learning.tree import tune_tree
from ceteris.learning.tuning import TrainingSet
from ceteris.models.estimates import NoFit
from tests.support.tables import assert_rows, to_sorted_rows


@pytest.fixture(scope="module")
def ring() -> pd.DataFrame:
    """Return data that is not linearly separable: the label is 1 inside an off-centre circle or for red points."""
    rng = np.random.default_rng(9)
    u, v = rng.uniform(-2, 2, (2, 2400))
    colour = rng.choice(["blue", "green", "red"], 2400, p=[0.45, 0.45, 0.1])
    label = (((u - 0.3) ** 2 + v**2 < 2) | (colour == "red")).astype(int)
    ids = np.arange(2400)
    return pd.DataFrame(
        {
            "id": ids,
            "u": u,
            "v": 1000 * v,
            "colour": colour,
            "label": label,
            "fold": ids % 3,
        }
    )


@pytest.fixture(scope="module")
def rows(spark, ring):
    return spark.createDataFrame(ring)


@pytest.fixture(scope="module")
def folds(rows):
    with TrainingSet(
        rows.where("id < 2100"), "id", ["u", "v"], ["colour"]
    ).folds() as cv_folds:
        yield cv_folds


@pytest.mark.parametrize(
    "tune, winner",
    [
        (
            lambda folds: tune_tree(folds, [1, 12], [2, 2000], [0.001, 0.9]),
            (12, 2, 0.001),
        ),
        (lambda folds: tune_network(folds, [1, 6], [1e-4, 100.0]), (6, 1e-4)),
        (lambda folds: tune_kernel_svm(folds, [1e-4, 10.0], [0.5, 1e4]), (0.5, 10.0)),
    ],
)
def test_tuning_selects_hyperparameters_that_fit_nonlinear_boundary(
    rows, folds, tune, winner
):
    tuned = tune(folds)
    assert tuple(tuned.setting.values()) == winner
    assert tuned.accuracies.min() < 0.7 and tuned.cv_accuracy > 0.94
    assert (
        classification_metrics(
            tuned.predict(rows.where("id >= 2100")), "label", "predicted"
        )
        .first()
        .accuracy
        > 0.94
    )


@pytest.mark.parametrize(
    "tune, grid",
    [(tune_network, ([2, 5], [0.01])), (tune_kernel_svm, ([10.0, 1e3], [1.0]))],
)
def test_training_converges_or_logs_reaching_max_passes(folds, caplog, tune, grid):
    assert tune(folds, *grid).n_unfinished == 0 and not caplog.text
    assert tune(folds, *grid, max_passes=3).n_unfinished == 8
    assert "8 of 8 models were still improving after 3 passes" in caplog.text


def test_logit_lasso_satisfies_optimality_conditions(rows, folds):
    fitted = tune_logit_lasso(folds, [0.03]).predict(rows.where("id < 2100")).toPandas()
    x = np.column_stack(
        [fitted.u, fitted.v, fitted.colour == "green", fitted.colour == "red"]
    )
    gradient = (
        (fitted.label - fitted.probability)
        @ ((x - x.mean(axis=0)) / x.std(axis=0))
        / len(x)
    )
    assert_allclose(fitted.probability.mean(), fitted.label.mean(), atol=1e-6)
    assert_allclose(gradient[[0, 3]], 0.03, atol=1e-6)
    assert (np.abs(gradient[[1, 2]]) < 0.03).all()


def test_knn_accuracies_match_brute_force(ring, folds):
    train, accuracies = ring[ring.id < 2100], []
    for _, held_out in train.groupby("fold"):
        fold_train = train.drop(held_out.index)
        scaled = np.column_stack(
            [
                train[["u", "v"]] / fold_train[["u", "v"]].std(),
                pd.get_dummies(train.colour),
            ]
        )
        order = [
            np.argsort(np.square(scaled[fold_train.index] - point).sum(axis=1))
            for point in scaled[held_out.index]
        ]
        votes = fold_train.label.to_numpy()[order]
        accuracies.append(
            [
                np.mean((votes[:, :k].mean(axis=1) > 0.5) == held_out.label)
                for k in (1, 4, 25)
            ]
        )
    assert_allclose(tune_knn(folds, [1, 4, 25]).accuracies, np.mean(accuracies, axis=0))


def test_network_is_deterministic_and_scores_unseen_categories(rows, folds):
    unseen_df = rows.limit(20).selectExpr("u", "v", "'violet' AS colour")
    with TrainingSet(
        folds.data.frame.repartition(5), "id", ["u", "v"], ["colour"]
    ).folds() as repartitioned_folds:
        networks = [
            tune_network(cv_folds, [3], [0.1], max_passes=8)
            for cv_folds in (folds, repartitioned_folds)
        ]
    first, second = (to_sorted_rows(network.predict(unseen_df)) for network in networks)
    assert first == second and all(None not in row for row in first)


@pytest.mark.parametrize("inline_levels", [100, 2])
def test_naive_bayes_handles_zero_probabilities_and_underflow(
    table, monkeypatch, inline_levels
):
    monkeypatch.setattr("ceteris.learning.naive_bayes.INLINE_LEVELS", inline_levels)
    train_rows = [
        (0, "both", -1.0, 1.0),
        (0, "zero", 1.0, 1.0),
        (1, "both", 1.0, 2.0),
        (1, "one", 3.0, 5.0),
    ]
    model = naive_bayes(
        table("label int, s string, x double, flat double", train_rows),
        "label",
        ["s"],
        ["x", "flat"],
    )
    cases = [
        ("both", 1.0, 0.5),
        ("both", 1e3, 1.0),
        ("zero", 1e3, 0.0),
        ("one", -1e3, 1.0),
        ("unseen", 1.0, None),
    ]
    assert_rows(
        model.predict(table("s string, x double", [case[:2] for case in cases])), cases
    )


def test_undefined_metrics_are_null(table):
    predictions_df = table("y int, guess int", [(0, 0), (0, 0), (1, None)])
    assert to_sorted_rows(classification_metrics(predictions_df, "y", "guess")) == [
        (0, 0, 0, 2, 1, 1.0, None, 1.0, None, None)
    ]
    assert to_sorted_rows(regression_metrics(predictions_df, "y", "guess")) == [
        (2, 0.0, 0.0, 0.0, None)
    ]


@pytest.fixture(scope="module")
def blobs() -> pd.DataFrame:
    rng = np.random.default_rng(10)
    labels = rng.choice(3, 3001, p=[0.7, 0.25, 0.05])
    points = np.array([[-9, 0], [0, 9], [9, 0]])[labels] + rng.normal(size=(3001, 2))
    return pd.DataFrame({"truth": labels + 1, "x": points[:, 0], "y": points[:, 1]})


def test_clustering_algorithms_recover_imbalanced_clusters(spark, blobs):
    df = spark.createDataFrame(blobs)
    by_cluster = blobs.groupby("truth")
    kmeans_model, kmedians_model, gmm = (
        fit(df, ["x", "y"], 3) for fit in (kmeans, kmedians, gaussian_mixture)
    )
    assert_allclose(kmeans_model.centres, by_cluster.mean())
    assert np.array_equal(kmedians_model.centres, by_cluster.median())
    assert_allclose(
        [record["weight"] for record in gmm.records()],
        by_cluster.size() / len(blobs),
        atol=1e-6,
    )
    assert (
        gmm.assign(kmedians_model.assign(df))
        .where("cluster_no != truth OR component != truth")
        .count()
        == 0
    )


@pytest.mark.parametrize("side", [-1, 1])
def test_kmedians_is_exact_with_ties_and_near_ties(table, side):
    values = side * np.concatenate(
        [np.linspace(-5, -1, 300), [0.25] * 300, 0.25 + np.logspace(-14, 0, 300)]
    )
    assert kmedians(table("x double", values), ["x"], 1).centres == [[side * 0.25]]


def test_kmeans_converges_to_local_optimum_from_initial_centres(table):
    corners_df = table(
        "x double, y double", [(0.0, 0.0), (0.0, 1.0), (9.0, 0.0), (9.0, 1.0)]
    )
    assert kmeans(corners_df, ["x", "y"], 2, start=[[4, 0], [4, 1]]).spreads.sum() == 81
    assert kmeans(corners_df, ["x", "y"], 2).spreads.sum() == 1


def test_kmeans_reseeds_initially_empty_clusters(spark, blobs):
    clustering = kmeans(
        spark.createDataFrame(blobs), ["x", "y"], 3, start=[[0, 0], [0, 0], [900, 900]]
    )
    assert len(clustering.sizes) == 3 and clustering.sizes.sum() == len(blobs)


def test_unsupervised_models_handle_degenerate_inputs(table):
    df = table("x double, flat double", [(0.0, 0.1), (1.0, 0.1), (None, 0.1)] * 5)
    for fit in (kmeans, kmedians):
        assert list(fit(df, ["x", "flat"], 3).sizes) == [5, 5]
        with pytest.raises(NoFit):
            fit(df.limit(0), ["x"], 3)
    assignments_df = gaussian_mixture(df, ["x"], 2).assign(df.distinct())
    assert to_sorted_rows(assignments_df, "x", "component") == [
        (0, 1),
        (1, 2),
        (None, None),
    ]
    assert fit_pca(df, ["flat", "x"]).variables == ["x"]
    assert fit_pca(df.limit(0), ["x"]).records() == []
    with pytest.raises(NoFit, match="deviation"):
        latent_classes(df, [], ["x"], ["0.1 + 0.8 * x", "0.9 - 0.8 * x"])


def test_roc_curve_groups_tied_scores_and_gives_them_half_weight_in_auc(table):
    rows = [
        (1, 0.9),
        (1, 0.5),
        (0, 0.5),
        (0, 0.0),
        (0, -0.0),
        (None, 0.7),
        (1, None),
        (0, float("nan")),
    ]
    scored_df = table("label int, score double", rows)
    curve = roc_curve(scored_df, "label", "score").orderBy("point_no").collect()
    assert [tuple(row[:4]) for row in curve] == [
        (1, 0.9, 1, 0),
        (2, 0.5, 2, 1),
        (3, 0.0, 2, 3),
    ]
    assert tuple(curve[1][4:]) == pytest.approx((1, 1 / 3, 2 / 3, 4 / 5, 5.5 / 6))
    single_class_curve = roc_curve(
        scored_df.where("label = 1"), "label", "score"
    ).collect()
    assert {(row.false_positive_rate, row.auc) for row in single_class_curve} == {
        (None, None)
    }
