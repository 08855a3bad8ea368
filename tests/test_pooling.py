"""Tests for pooled inference after multiple imputation and for chain convergence diagnostics."""

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from ceteris.models.convergence import compute_r_hat
from ceteris.models.distributions import critical_value
from ceteris.models.estimates import Estimates, NoFit
from ceteris.models.pooling import PooledFit


def fit(estimates, covariance, n=101) -> Estimates:
    coefs = {f"x{i}": value for i, value in enumerate(estimates)}
    return Estimates(
        coefficients=coefs,
        n_obs=n,
        covariance=np.atleast_2d(covariance),
        residual_df=n - len(coefs),
    )


@pytest.mark.parametrize(
    "level, df, value", [(0.95, 1, 12.7062), (0.95, 10, 2.22814), (0.99, None, 2.57583)]
)
def test_critical_values_match_published_tables(level, df, value):
    assert critical_value(level, df) == pytest.approx(value, rel=1e-5)


def test_single_term_pooling_matches_manual_calculation():
    (record,) = PooledFit.of([fit([value], 4.0) for value in (1, 2, 3)]).records()
    dof = 1 / (1 / 32 + 103 / (101 * 75))
    fields = [
        "estimate",
        "std_error",
        "variance_increase",
        "df",
        "missing_info",
        "simulation_error",
    ]
    expected = [
        2,
        math.sqrt(16 / 3),
        1 / 3,
        dof,
        (1 / 3 + 2 / (dof + 3)) / (4 / 3),
        math.sqrt(1 / 3),
    ]
    assert_allclose([record[field] for field in fields], expected)


def test_interval_coverage_and_joint_test_size_match_nominal_levels():
    rng = np.random.default_rng(3)
    covered = []
    rejected = []
    for _ in range(1500):
        # Half of the information is missing: the between-imputation variance equals the complete-data variance.
        draws = rng.normal(0, math.sqrt(2), 2) + rng.normal(size=(5, 2))
        pooled = PooledFit.of([fit(draw, np.eye(2), n=5000) for draw in draws])
        record = pooled.records()[0]
        covered.append(record["conf_low"] < 0 < record["conf_high"])
        rejected.append(pooled.joint_test(["x0", "x1"])["p_value"] < 0.05)
        assert covered[-1] == (record["p_value"] > 0.05)
    assert 0.93 < np.mean(covered) < 0.97 and 0.03 < np.mean(rejected) < 0.075


def test_joint_test_reduces_to_standard_f_test_without_missing_data():
    result = PooledFit.of([fit([3.0, 4.0], np.eye(2))] * 4).joint_test(["x0", "x1"])
    assert (result["f_value"], result["df1"], result["df2"]) == pytest.approx(
        (12.5, 2, 99)
    )


@pytest.mark.parametrize(
    "others", [[], [None], [fit([1.0, 2.0], np.eye(2))], [fit([2.0], 0.0)]]
)
def test_pooling_rejects_too_few_failed_mismatched_or_zero_variance_fits(others):
    with pytest.raises(NoFit):
        PooledFit.of([fit([1.0], 0.0), *others])


def test_r_hat_distinguishes_converged_from_unconverged_chains(table):
    noise = np.random.default_rng(4).normal(size=(21, 6))
    chains = {
        "mixed": noise,
        "stuck": noise + 3 * np.arange(6),
        "still": np.ones((21, 6)),
    }
    rows = [
        (t + 1, name, i, "mean", value)
        for name in chains
        for (t, i), value in np.ndenumerate(chains[name])
    ]
    trace_df = table(
        "cycle int, variable string, imputation_no int, statistic string, value double",
        rows,
    )
    result = (
        compute_r_hat(trace_df).toPandas().set_index(["variable", "cycle"]).sort_index()
    )
    assert (
        len(result) == 63
        and result.r_hat["still"].isna().all()
        and result.r_hat["mixed"].loc[:2].isna().all()
    )
    for name in ("mixed", "stuck"):
        second_halves = [chains[name][t // 2 : t] for t in range(3, 22)]
        ratios = [
            1
            - 1 / len(draws)
            + draws.mean(axis=0).var(ddof=1) / draws.var(axis=0, ddof=1).mean()
            for draws in second_halves
        ]
        assert_allclose(result.r_hat[name].loc[3:], np.sqrt(ratios))
        assert_allclose(result.highest[name], chains[name].max(axis=1))
    assert result.r_hat["mixed", 21] < 1.1 < 3 < result.r_hat["stuck", 21]
