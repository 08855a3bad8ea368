"""Test the timeliness regressions against reference implementations, using a panel built in SQL from the raw tables."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from ceteris.plans.market import study
from ceteris.plans.market.timeliness import FIXED_EFFECTS, REGRESSION_TERMS
from tests.support.textbook import (
    clustered_covariance,
    fit_dummy_regression,
    least_squares,
    with_intercept,
)


@pytest.fixture(scope="module")
def panel(tables):
    return tables.stated("earnings_return_panel").to_pandas()


@pytest.mark.parametrize(
    "sample, years",
    [("full", (2015, 2025)), ("early", (2015, 2019)), ("late", (2020, 2025))],
)
def test_asymmetric_timeliness(tables, panel, sample, years):
    rows = panel[panel.fyear.between(*years)]
    x = with_intercept(rows[REGRESSION_TERMS])
    fit = least_squares(x, rows.ep)
    result = (
        tables.run(study.asymmetric_timeliness)
        .set_index(["sample_name", "term"])
        .loc[sample]
    )
    result = result.loc[["intercept", *REGRESSION_TERMS]]
    assert_allclose(result.estimate, fit.beta)
    assert_allclose(
        result.std_error**2,
        np.diag(clustered_covariance(x, fit.residuals, rows.gvkey, 4)),
    )
    assert set(zip(result.n_obs, result.n_firms)) == {(len(rows), rows.gvkey.nunique())}


@pytest.mark.parametrize("effects", FIXED_EFFECTS)
def test_timeliness_fixed_effects(tables, panel, effects):
    expected = fit_dummy_regression(
        panel, "ep", REGRESSION_TERMS, FIXED_EFFECTS[effects], ["gvkey", "fyear"]
    )
    result = (
        tables.run(study.timeliness_fixed_effects)
        .set_index(["effects", "term"])
        .loc[effects]
        .loc[REGRESSION_TERMS]
    )
    assert_allclose(result.estimate, expected.beta)
    assert_allclose(
        [result.se_firm, result.se_two_way], [expected.one_way, expected.two_way]
    )
    assert_allclose(result.within_r2, expected.within_r2)
    assert set(zip(result.n_obs, result.n_firms)) == {
        (len(panel), panel.gvkey.nunique())
    }
