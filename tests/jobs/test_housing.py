"""Test the housing models and clustering jobs against reference implementations."""

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose

from ceteris.plans.housing import home_values, similarity
from ceteris.plans.housing.home_values import CONTINUOUS_PREDICTORS
from ceteris.plans.housing.tracts import PREDICTORS
from tests.support.cart import build_regression_nodes
from tests.support.tables import assert_rows
from tests.support.textbook import (
    best_clustering_cost,
    best_mixture_log_lik,
    coordinate_descent,
    least_squares,
    mixture_em_step,
    orthonormal_polynomials,
    with_intercept,
    z_scores,
)


def load_valid_tracts(tables) -> pd.DataFrame:
    tracts = tables.read("tracts").dropna().query("medv > 0").sort_values("tract_id")
    return tracts.assign(
        y=np.log(tracts.medv),
        is_test=tracts.tract_id % 5 == 0,
        fold=tracts.tract_id % 6,
    )


def standardized(tables, columns) -> np.ndarray:
    return z_scores(tables.read("tracts").sort_values("tract_id")[columns].dropna())


def penalized_predictions(
    train: pd.DataFrame, eval_df: pd.DataFrame, penalties, is_lasso: bool
) -> list[np.ndarray]:
    """Fit the feature transforms and one model per penalty on ``train`` only, then predict on ``eval_df``."""

    def build_features(df: pd.DataFrame) -> np.ndarray:
        polynomials = [
            orthonormal_polynomials(train[name].to_numpy(), df[name].to_numpy(), 6)
            for name in CONTINUOUS_PREDICTORS
        ]
        return np.column_stack(
            [*polynomials, df[CONTINUOUS_PREDICTORS].prod(axis=1), df.chas]
        )

    x_raw = build_features(train)
    x, x_eval = (
        (features - x_raw.mean(axis=0)) / x_raw.std(axis=0)
        for features in (x_raw, build_features(eval_df))
    )
    gram = x.T @ x / len(x)
    xty = x.T @ train.y / len(x)
    slopes = [
        (
            coordinate_descent(gram, xty, penalty, 0)
            if is_lasso
            else np.linalg.solve(gram + penalty * np.eye(74), xty)
        )
        for penalty in penalties
    ]
    return [train.y.mean() + x_eval @ beta for beta in slopes]


def penalized_rmse(
    train: pd.DataFrame, eval_df: pd.DataFrame, penalties, is_lasso: bool = False
) -> list[float]:
    return [
        np.sqrt(np.mean((eval_df.y - y_pred) ** 2))
        for y_pred in penalized_predictions(train, eval_df, penalties, is_lasso)
    ]


def cross_validate_penalties(
    train: pd.DataFrame, penalties, is_lasso: bool = False
) -> np.ndarray:
    errors = [
        penalized_rmse(train[train.fold != fold], holdout, penalties, is_lasso)
        for fold, holdout in train.groupby("fold")
    ]
    return np.mean(errors, axis=0)


def test_housing_recipe_features(tables):
    tracts = load_valid_tracts(tables)
    results = dict(
        list(
            tables.run(home_values.housing_recipe_features)
            .sort_values("tract_id")
            .groupby("variable")
        )
    )
    for name in CONTINUOUS_PREDICTORS:
        expected = orthonormal_polynomials(
            tracts[name][~tracts.is_test].to_numpy(), tracts[name].to_numpy(), 6
        )
        assert_allclose(
            results[name].loc[:, "p1":"p6"], expected, rtol=1e-8, atol=1e-12
        )
    assert_allclose(
        results["rm"].interaction, tracts[CONTINUOUS_PREDICTORS].prod(axis=1)
    )
    assert list(results["rm"].is_test) == list(tracts.is_test)


def test_housing_ridge_cv_curve(tables):
    result = tables.run(home_values.housing_ridge_cv_curve)
    assert_allclose(result.penalty, 10.0 ** (-10 + 10 * np.arange(50) / 49))
    assert_allclose(
        result.cv_rmse,
        cross_validate_penalties(
            load_valid_tracts(tables).query("not is_test"), result.penalty
        ),
    )


def test_housing_penalized_study(tables):
    tracts = load_valid_tracts(tables)
    train = tracts[~tracts.is_test]
    test = tracts[tracts.is_test]
    result = tables.run(home_values.housing_penalized_study)
    assert list(result.model) == ["lasso", "ridge"]
    for row in result.itertuples():
        is_lasso, penalty_idx = row.model == "lasso", home_values.PENALTIES.index(
            row.penalty
        )
        nearby_rmse = cross_validate_penalties(
            train,
            home_values.PENALTIES[max(penalty_idx - 1, 0) : penalty_idx + 2],
            is_lasso,
        )
        errors = [
            penalized_rmse(train, df, [row.penalty], is_lasso)[0]
            for df in (train, test)
        ]
        assert_allclose(
            [row.cv_rmse, row.train_rmse, row.test_rmse],
            [nearby_rmse.min(), *errors],
            rtol=1e-6,
        )
        assert (row.n_train, row.n_test, row.n_features) == (len(train), len(test), 74)


def test_housing_delivery_scoring(tables):
    train = load_valid_tracts(tables).query("not is_test")
    loaded = tables.run(home_values.housing_file_load)
    scored = tables.run(home_values.housing_delivery_scoring).merge(loaded)
    assert len(scored) == 2 * len(loaded)
    assert list(scored.predicted.isna()) == list(scored[PREDICTORS].isna().any(axis=1))
    assert_allclose(scored.log_medv, np.log(scored.medv.where(scored.medv > 0)))
    for (model, penalty), group in scored.dropna(subset="predicted").groupby(
        ["model", "penalty"]
    ):
        assert_allclose(
            group.predicted,
            penalized_predictions(train, group, [penalty], model == "lasso")[0],
            1e-4,
            1e-4,
        )


def test_housing_elastic_net(tables):
    tracts = load_valid_tracts(tables)
    x_raw = tracts[PREDICTORS].to_numpy()
    y = tracts.y.to_numpy()
    x = (x_raw - x_raw.mean(axis=0)) / x_raw.std(axis=0)
    slopes = coordinate_descent(x.T @ x / len(x), x.T @ y / len(x), 0.005, 0.005)
    result = tables.run(home_values.housing_elastic_net)
    assert_allclose(result.estimate, [y.mean(), *slopes], rtol=1e-7)
    loss = np.mean((y - y.mean() - x @ slopes) ** 2) / 2
    assert_allclose(
        result.objective, loss + 0.005 * np.abs(slopes).sum() + 0.0025 * slopes @ slopes
    )


def test_housing_lasso_path(tables):
    tracts = load_valid_tracts(tables)
    x_raw = tracts[PREDICTORS].to_numpy()
    y = tracts.y.to_numpy()
    x = (x_raw - x_raw.mean(axis=0)) / x_raw.std(axis=0)
    path = list(tables.run(home_values.housing_lasso_path).groupby("penalty"))
    assert len(path) == 50
    for penalty, model in path[::7]:
        assert_allclose(
            model.estimate[1:],
            coordinate_descent(x.T @ x / len(x), x.T @ y / len(x), penalty, 0),
            1e-7,
        )


def test_housing_ols_holdout(tables):
    tracts = load_valid_tracts(tables)
    x = with_intercept(
        tracts[PREDICTORS], tracts.crim * tracts.nox, tracts.dis**2, tracts.nox**2
    )
    errors = (
        tracts.y - x @ least_squares(x[~tracts.is_test], tracts.y[~tracts.is_test]).beta
    )
    result = tables.run(home_values.housing_ols_holdout).set_index("split_name")
    for name, mask in (("train", ~tracts.is_test), ("test", tracts.is_test)):
        mse = np.mean(errors[mask] ** 2)
        expected = [
            mask.sum(),
            mse,
            mse**0.5,
            errors[mask].abs().mean(),
            1 - mse / tracts.y[mask].var(ddof=0),
        ]
        assert_allclose(result.loc[name], expected)


def test_linear_fit_comparison(tables):
    tracts = load_valid_tracts(tables)
    x = with_intercept(z_scores(tracts[PREDICTORS]))
    y = tracts.y.to_numpy()
    n = len(tracts)
    fit = least_squares(x, y)
    gd_beta = np.zeros(14)
    n_steps = 0
    update = np.ones(1)
    while n_steps < 5000 and np.abs(update).max() >= 1e-12:
        update = 0.03 / n * 2 * (y - x @ gd_beta) @ x
        gd_beta, n_steps = gd_beta + update, n_steps + 1
    sigma = np.sqrt(np.mean(fit.residuals**2))
    result = tables.run(home_values.linear_fit_comparison)
    estimates = result[["ols_estimate", "std_error", "gd_estimate", "mle_estimate"]].T
    assert_allclose(estimates, [fit.beta, fit.errors, gd_beta, fit.beta], rtol=1e-7)
    log_lik = np.sum(
        -np.log(sigma * np.sqrt(2 * np.pi)) - (fit.residuals / sigma) ** 2 / 2
    )
    assert_allclose(
        result.loc[0, "mle_sigma":].astype(float), [sigma, log_lik, n_steps, n]
    )


def test_housing_tree_ensembles(tables):
    tracts = load_valid_tracts(tables)
    train = tracts[~tracts.is_test]
    test = tracts[tracts.is_test]
    ols_pred = (
        with_intercept(test[PREDICTORS])
        @ least_squares(with_intercept(train[PREDICTORS]), train.y).beta
    )
    result = tables.run(home_values.housing_tree_ensembles).sort_values("tract_id")
    assert list(result.tract_id) == list(test.tract_id) and result.notna().all(
        axis=None
    )
    assert_allclose(
        result.blend_pred,
        result[["bagged_pred", "forest_pred", "boosted_pred"]].mean(axis=1),
    )
    rmse = np.sqrt(
        result.filter(like="_pred").sub(result.log_medv, axis=0).pow(2).mean()
    )
    assert (rmse < np.sqrt(np.mean((test.y - train.y.mean()) ** 2))).all()
    assert rmse.blend_pred < 1.15 * np.sqrt(np.mean((test.y - ols_pred) ** 2))


def assert_clustering(
    x, labels, distances, distance_fn=np.square, centre_fn=np.mean
) -> None:
    centres = np.array([centre_fn(x[labels == label], axis=0) for label in (1, 2, 3)])
    distance_matrix = np.array(
        [distance_fn(x - centre).sum(axis=1) for centre in centres]
    )
    assigned_distances = distance_matrix[labels - 1, np.arange(len(x))]
    assert (np.diff(centres[:, 0]) >= 0).all()
    assert np.mean(assigned_distances <= distance_matrix.min(axis=0) + 1e-12) >= 0.999
    assert assigned_distances.sum() <= 1.01 * best_clustering_cost(
        x, 3, distance_fn, centre_fn
    )
    if distances is not None:
        assert_allclose(distances, assigned_distances, atol=1e-10)


def test_tract_kmeans(tables):
    result = tables.run(similarity.tract_kmeans).sort_values("tract_id")
    assert_clustering(
        standardized(tables, similarity.FEATURE_COLUMNS),
        result.cluster_no.to_numpy(),
        result.squared_distance,
    )
    assert result.cluster_size.equals(
        result.groupby("cluster_no").tract_id.transform("size")
    )


def test_tract_kmedians(tables):
    result = tables.run(similarity.tract_kmedians).sort_values("tract_id")
    x = standardized(tables, similarity.FEATURE_COLUMNS)
    assert_clustering(
        x, result.cluster_no.to_numpy(), result.distance, np.abs, np.median
    )


def test_tract_kmeans_elbow(tables):
    x = standardized(tables, similarity.FEATURE_COLUMNS)
    result = tables.run(similarity.tract_kmeans_elbow).set_index("k")
    assert (
        list(result.index) == list(range(1, 11))
        and result.within_ss.is_monotonic_decreasing
    )
    assert_allclose([result.within_ss[1], *result.total_ss], np.square(x).sum())
    assert_allclose(result.between_share, 1 - result.within_ss / result.total_ss)
    for k in (2, 6, 10):
        assert 0.9 < result.within_ss[k] / best_clustering_cost(x, k, runs=60) < 1.05


def test_tract_gaussian_mixture(tables):
    x = standardized(tables, similarity.FEATURE_COLUMNS)
    result = tables.run(similarity.tract_gaussian_mixture).sort_values("tract_id")
    posteriors = result[["p1", "p2", "p3"]].to_numpy().T
    next_posteriors, log_density, _ = mixture_em_step(x, posteriors)
    assert_allclose(posteriors.sum(axis=0), 1)
    assert_allclose(posteriors.mean(axis=1), next_posteriors.mean(axis=1), atol=2e-4)
    assert_allclose(result.log_density.mean(), log_density.mean(), atol=1e-4)
    assert list(result.component) == list(posteriors.argmax(axis=0) + 1)
    assert (np.diff(posteriors @ x[:, 0] / posteriors.sum(axis=1)) > 0).all()
    assert result.log_density.mean() > best_mixture_log_lik(x, 3) - 0.005


def test_principal_components_and_reduced_clustering(tables):
    z = standardized(tables, PREDICTORS)
    _, singular_values, axes = np.linalg.svd(z, full_matrices=False)
    axes *= np.sign(axes[np.arange(13), np.abs(axes).argmax(axis=1)])[:, None]
    components = tables.run(similarity.tract_principal_components)
    assert list(components.variable) == PREDICTORS * 13
    assert_allclose(components.loading, axes.ravel(), atol=1e-9)
    assert_allclose(
        components.eigenvalue, np.repeat(singular_values**2 / (len(z) - 1), 13)
    )
    assert_allclose(components.variance_share, components.eigenvalue / 13)

    result = tables.run(similarity.tract_reduced_clustering).sort_values("tract_id")
    scores = z @ axes[:3].T
    assert_allclose(result[["pc1", "pc2", "pc3"]], scores, atol=1e-9)
    assert_clustering(scores, result.kmeans_no.to_numpy(), None)
    assert result.groupby("mixture_no").pc1.mean().sort_values().index.tolist() == [
        1,
        2,
        3,
    ]


def test_tract_neighbours_approx(tables):
    z = standardized(tables, PREDICTORS)
    result = tables.run(similarity.tract_neighbours_approx).sort_values(
        ["tract_id", "place"]
    )
    assert list(result.place) == [1, 2, 3, 4, 5] * len(z)
    assert (result.tract_id != result.neighbour_id).all() and not result.duplicated(
        ["tract_id", "neighbour_id"]
    ).any()
    tract_idx, neighbour_idx = (
        np.searchsorted(result.tract_id.unique(), result[name])
        for name in ("tract_id", "neighbour_id")
    )
    assert_allclose(
        result.distance,
        np.linalg.norm(z[tract_idx] - z[neighbour_idx], axis=1),
        atol=1e-10,
    )
    kth_distances = np.array(
        [np.partition(np.linalg.norm(z - point, axis=1), 5)[5] for point in z]
    )
    assert np.mean(result.distance <= kth_distances[tract_idx] + 1e-10) >= 0.93


def test_housing_tree_rules(tables):
    train = tables.read("tracts").dropna().query("medv > 0 and tract_id % 5 != 0")
    expected = build_regression_nodes(
        train[PREDICTORS], np.log(train.medv.to_numpy()), 20, 10, 0.001
    )
    assert len(expected) > 20
    assert_rows(tables.outcome("housing_tree_rules")[0], expected)
