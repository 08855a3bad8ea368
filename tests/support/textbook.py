"""Textbook reference implementations of the estimators, using in-memory arrays."""

import math
from collections.abc import Callable
from types import SimpleNamespace

import numpy as np

normal_cdf = np.vectorize(lambda z: math.erfc(-z / math.sqrt(2)) / 2, otypes=[float])


def normal_pdf(z):
    return np.exp(-np.square(z) / 2) / math.sqrt(2 * math.pi)


def logistic(z):
    return np.exp(-np.logaddexp(0, -z))


def with_intercept(*columns) -> np.ndarray:
    x = np.column_stack([np.asarray(column, float) for column in columns])
    return np.column_stack([np.ones(len(x)), x])


def z_scores(data) -> np.ndarray:
    x = np.asarray(data, float)
    return (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)


def least_squares(x: np.ndarray, y) -> SimpleNamespace:
    y = np.asarray(y, float)
    beta = np.linalg.lstsq(x, y)[0]
    residuals = y - x @ beta
    gram_inverse = np.linalg.inv(x.T @ x)
    variance = residuals @ residuals / (len(y) - x.shape[1])
    return SimpleNamespace(
        beta=beta,
        residuals=residuals,
        bread=gram_inverse,
        errors=np.sqrt(variance * np.diag(gram_inverse)),
        r2=1 - residuals @ residuals / np.square(y - y.mean()).sum(),
    )


def fit_binary_choice(x: np.ndarray, y, link: str) -> SimpleNamespace:
    """Fit a logit or probit model by Fisher scoring."""
    y = np.asarray(y, float)
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        linear_predictor = x @ beta
        p = np.clip(
            (
                logistic(linear_predictor)
                if link == "logit"
                else normal_cdf(linear_predictor)
            ),
            1e-15,
            1 - 1e-15,
        )
        density = p * (1 - p) if link == "logit" else normal_pdf(linear_predictor)
        covariance = np.linalg.inv((x.T * density**2 / (p * (1 - p))) @ x)
        beta = beta + covariance @ (x.T @ ((y - p) * density / (p * (1 - p))))
    log_lik = np.log(np.where(y == 1, p, 1 - p)).sum()
    return SimpleNamespace(
        beta=beta, errors=np.sqrt(np.diag(covariance)), log_lik=log_lik
    )


def numeric_derivatives(
    func: Callable, x: np.ndarray, step_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the gradient and Hessian at ``x`` by central differences."""
    offsets = np.diag(step_sizes)
    gradient = np.array([func(x + a) - func(x - a) for a in offsets]) / (2 * step_sizes)
    second_differences = [
        [
            func(x + a + b) - func(x + a - b) - func(x - a + b) + func(x - a - b)
            for b in offsets
        ]
        for a in offsets
    ]
    return gradient, np.array(second_differences) / (
        4 * np.outer(step_sizes, step_sizes)
    )


def assert_maximum_likelihood(
    log_lik: Callable, estimates, reported_log_lik: float, std_errors=None
) -> None:
    """Assert that the estimates maximise the likelihood and any given standard errors match the Hessian there."""
    estimates = np.asarray(estimates, float)
    initial_hessian = numeric_derivatives(
        log_lik, estimates, np.full(len(estimates), 1e-4)
    )[1]
    gradient, hessian = numeric_derivatives(
        log_lik, estimates, 0.02 / np.sqrt(-np.diag(initial_hessian))
    )
    covariance = np.linalg.inv(-hessian)
    np.testing.assert_allclose(reported_log_lik, log_lik(estimates), rtol=1e-10)
    assert (
        np.linalg.eigvalsh(covariance).min() > 0
        and gradient @ covariance @ gradient < 1e-8
    )
    if std_errors is not None:
        np.testing.assert_allclose(std_errors, np.sqrt(np.diag(covariance)), rtol=1e-4)


def two_sided_t_p_value(statistic: float, dof: float) -> float:
    """Compute the two-sided p-value by numerically integrating the Student's t density."""
    angles = np.linspace(
        math.atan(abs(statistic) / math.sqrt(dof)), math.pi / 2, 2_000_001
    )
    scale = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    return scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles)


def orthonormal_polynomials(
    train: np.ndarray, values: np.ndarray, degree: int
) -> np.ndarray:
    """Build an orthonormal polynomial basis on ``train`` by Gram-Schmidt and evaluate it at ``values``."""
    x = np.concatenate([train, values]) - train.mean()
    n = len(train)
    basis = [np.full(len(x), n**-0.5)]
    for _ in range(degree):
        vector = x * basis[-1]
        for basis_vector in basis + basis:
            vector = vector - vector[:n] @ basis_vector[:n] * basis_vector
        basis.append(vector / np.linalg.norm(vector[:n]))
    return np.column_stack(basis[1:])[n:]


def coordinate_descent(
    gram: np.ndarray, xty: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    beta = np.zeros(len(xty))
    for _ in range(3000):
        prev_beta = beta.copy()
        for j in range(len(xty)):
            rho = xty[j] - gram[j] @ beta + gram[j, j] * beta[j]
            beta[j] = np.sign(rho) * max(abs(rho) - l1, 0) / (gram[j, j] + l2)
        if np.abs(beta - prev_beta).max() < 1e-13:
            break
    return beta


def best_clustering_cost(
    x: np.ndarray, k: int, distance_fn=np.square, centre_fn=np.mean, runs: int = 20
) -> float:
    """Return the lowest total distance across converged runs, each initialised from random rows."""
    rng, best_cost = np.random.default_rng(0), np.inf
    for _ in range(runs):
        centres, labels = x[rng.choice(len(x), k, replace=False)], None
        while True:
            distances = np.array(
                [distance_fn(x - centre).sum(axis=1) for centre in centres]
            )
            if np.array_equal(labels, labels := distances.argmin(axis=0)):
                break
            centres = np.array(
                [centre_fn(x[labels == label], axis=0) for label in np.unique(labels)]
            )
        best_cost = min(best_cost, distances.min(axis=0).sum())
    return best_cost


def mixture_em_step(
    x: np.ndarray, posteriors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run one EM step on (component, row) posteriors; return new posteriors, log-densities and the minimum variance."""
    log_joint, min_variance = [], np.inf
    for weights in posteriors:
        covariance = np.cov(x.T, aweights=weights, ddof=0) + 1e-12 * np.eye(x.shape[1])
        centred = x - weights @ x / weights.sum()
        mahalanobis_sq = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_joint.append(
            np.log(weights.mean())
            - (mahalanobis_sq + np.linalg.slogdet(2 * math.pi * covariance)[1]) / 2
        )
        min_variance = min(min_variance, np.linalg.eigvalsh(covariance).min())
    log_density = np.logaddexp.reduce(log_joint, axis=0)
    return np.exp(log_joint - log_density), log_density, min_variance


def best_mixture_log_lik(x: np.ndarray, k: int, runs: int = 10) -> float:
    """Return the highest mean log-density across converged, non-degenerate runs, each initialised from random rows."""
    rng = np.random.default_rng(0)
    best_score = -np.inf
    for _ in range(runs):
        labels = np.argmin(
            [
                np.square(x - centre).sum(axis=1)
                for centre in rng.choice(x, k, replace=False)
            ],
            axis=0,
        )
        posteriors = (np.eye(k)[:, labels] + 0.01) / (1 + 0.01 * k)
        score = -np.inf
        while True:
            posteriors, log_density, min_variance = mixture_em_step(x, posteriors)
            if min_variance < 1e-5 or log_density.mean() - score < 1e-7:
                break
            score = log_density.mean()
        best_score = max(best_score, score if min_variance >= 1e-5 else -np.inf)
    return best_score


def dynamic_log_lik(waves, discount: float) -> Callable:
    """Build the log-likelihood function for a household panel by backward induction on both full value functions."""
    waves = waves.sort_values(["household_id", "wave"], ascending=False)
    household_codes = np.unique(waves.household_id, return_inverse=True)[1]
    periods_remaining = waves.groupby("household_id").cumcount().to_numpy()
    rows_by_period = [
        np.flatnonzero(periods_remaining == i)
        for i in range(periods_remaining.max() + 1)
    ]
    age = waves.unit_age.to_numpy()
    choice = waves.choice.to_numpy(int) - 1
    prev_choice = waves.prev_choice.to_numpy(int) - 1

    def log_lik(parameters: np.ndarray) -> float:
        continuation_values = np.zeros((household_codes.max() + 1, 2))
        total = 0.0
        for rows in rows_by_period:
            utility = np.outer(parameters[0] + parameters[1] * age[rows], [0, 1])
            values = (utility + continuation_values[household_codes[rows]])[
                :, None, :
            ] + parameters[2] * (1 - np.eye(2))
            log_sums = np.logaddexp(values[..., 0], values[..., 1])
            indices = np.arange(len(rows))
            total += (
                values[indices, prev_choice[rows], choice[rows]]
                - log_sums[indices, prev_choice[rows]]
            ).sum()
            continuation_values[household_codes[rows]] = discount * (
                log_sums + np.euler_gamma
            )
        return total

    return log_lik


def clustered_covariance(
    x: np.ndarray, residuals: np.ndarray, clusters, n_terms: int
) -> np.ndarray:
    """Compute the cluster-robust sandwich covariance with the standard small-sample correction.

    Collinear columns of ``x`` do not affect the estimates for the other columns.
    """
    _, codes = np.unique(clusters, return_inverse=True)
    influences = np.column_stack(
        [
            np.bincount(codes, weights * residuals)
            for weights in np.linalg.pinv(x, 1e-10)
        ]
    )
    (n_clusters, _), n = influences.shape, len(x)
    return (
        influences.T
        @ influences
        * n_clusters
        / (n_clusters - 1)
        * (n - 1)
        / (n - n_terms)
    )


def fit_dummy_regression(
    df, outcome: str, terms: list[str], effects: list[str], clusters: list[str]
) -> SimpleNamespace:
    """Fit OLS with a dummy for every level of the fixed ``effects``.

    Standard errors are clustered one-way (by the first column in ``clusters``) and two-way (by both).
    """
    dummies = np.hstack(
        [df[[name]].to_numpy() == df[name].unique() for name in effects]
    ).astype(float)
    x = np.hstack([df[terms].to_numpy(float), dummies])
    y = df[outcome].to_numpy(float)
    k = len(terms)
    beta = np.linalg.lstsq(x, y, 1e-10)[0]
    residuals = y - x @ beta
    y_demeaned = y - dummies @ np.linalg.lstsq(dummies, y, 1e-10)[0]
    cluster_ids = [
        df.groupby(keys).ngroup() for keys in (clusters[:1], clusters[1:], clusters)
    ]
    var_first, var_second, var_both = (
        np.diag(clustered_covariance(x, residuals, ids, k + 1))[:k]
        for ids in cluster_ids
    )
    two_way = np.sqrt(
        np.where(
            var_first + var_second < var_both, np.nan, var_first + var_second - var_both
        )
    )
    within_r2 = 1 - residuals @ residuals / (y_demeaned @ y_demeaned)
    return SimpleNamespace(
        beta=beta[:k], one_way=np.sqrt(var_first), two_way=two_way, within_r2=within_r2
    )
