"""Compare the fixed-effects within estimator with least squares dummy variable (LSDV) regression."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from ceteris.models import fixed_effects
from ceteris.models.estimates import NoFit
from ceteris.models.fixed_effects import within_ols
from tests.support.textbook import fit_dummy_regression


@pytest.fixture(scope="module")
def panel() -> pd.DataFrame:
    """Return an unbalanced panel with duplicate firm-year keys and singletons.

    One firm has a third of the rows, and the two year ranges have no firms in common.
    """
    rng, n = np.random.default_rng(31), 900
    firm = np.where(np.arange(n) % 3, rng.integers(200, size=n), 0)
    year = rng.integers(8, size=n) + 20 * (firm % 2)
    a = rng.normal(size=n) + firm / 50
    b = rng.normal(size=n) + year / 5
    y = 2 * a - b + np.sin(firm) + year + rng.normal(size=n)
    return pd.DataFrame(
        {"firm": firm.astype(str), "year": year, "a": a, "b": b, "y": y}
    )


@pytest.mark.parametrize("effects", [["firm"], ["firm", "year"]])
def test_coefficients_and_clustered_standard_errors_match_dummy_regression(
    spark, panel, effects
):
    incomplete_df = spark.createDataFrame(panel[:9]).selectExpr(
        "firm", "year", "double('nan') AS a", "b", "y"
    )
    fit = within_ols(
        spark.createDataFrame(panel).union(incomplete_df),
        "y",
        ["a", "b"],
        effects,
        ["firm", "year"],
    )
    expected = fit_dummy_regression(panel, "y", ["a", "b"], effects, ["firm", "year"])
    assert_allclose(list(fit.coefficients.values()), expected.beta)
    assert_allclose(list(fit.std_errors("firm").values()), expected.one_way)
    assert_allclose(
        np.array(list(fit.std_errors("firm", "year").values()), float), expected.two_way
    )
    assert fit.within_r2 == pytest.approx(expected.within_r2) and fit.n_obs == len(
        panel
    )


@pytest.mark.parametrize(
    "outcome, term, rows",
    [
        ("y", "int(firm) / 7 + year", "true"),
        ("3 * a + year", "b", "true"),
        ("y", "b", "year = 1"),
        ("y", "b", "false"),
    ],
    ids=["absorbed term", "perfect fit", "one cluster", "no rows"],
)
def test_degenerate_panels_raise_model_fit_error(spark, panel, outcome, term, rows):
    filtered_df = spark.createDataFrame(panel).where(rows)
    with pytest.raises(NoFit):
        within_ols(
            filtered_df,
            outcome,
            {"a": "a", "other": term},
            ["firm", "year"],
            ["firm", "year"],
        )


def test_high_cardinality_second_factor_raises_value_error(spark, panel, monkeypatch):
    monkeypatch.setattr(fixed_effects, "MAX_SECOND_LEVELS", 50)
    with pytest.raises(ValueError, match="name the larger factor first"):
        within_ols(spark.createDataFrame(panel), "y", ["a"], ["year", "firm"], ["firm"])
