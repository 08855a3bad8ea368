"""Test that approximate summaries are within tolerance of the exact results."""

import math

import numpy as np
from numpy.testing import assert_allclose

from ceteris.plans.insurance.reports import county_profile_approx
from ceteris.plans.market.securities import return_density
from tests.support.textbook import normal_pdf


def test_return_density(tables):
    returns = tables.read("stock_months").drop_duplicates().ret.dropna().to_numpy()
    quartiles = np.quantile(returns, [0.25, 0.75])
    bandwidth = (
        0.9 * len(returns) ** -0.2 * min(returns.std(ddof=1), np.ptp(quartiles) / 1.34)
    )
    grid = np.linspace(returns.min(), returns.max(), 512)
    density = np.array(
        [normal_pdf((x - returns) / bandwidth).mean() / bandwidth for x in grid]
    )
    result = tables.run(return_density).sort_values("point_no")
    assert list(result.point_no) == list(range(512))
    assert_allclose(result.x, grid, atol=1e-12)
    assert_allclose(result.bandwidth, bandwidth)
    assert_allclose(result.density, density, atol=1e-4 * density.max())


def test_county_profile_approx(tables):
    counties = tables.read("policies").fillna({"county": "(none)"}).groupby("county")
    result = (
        tables.run(county_profile_approx)
        .fillna({"county": "(none)"})
        .set_index("county")
    )
    assert len(result) == counties.ngroups
    for county, group in counties:
        profile = result.loc[county]
        values = np.sort(group.tiv_2012.dropna())
        n_policies = group.policy_id.nunique()
        n = len(values)
        assert profile.n_values == n
        assert abs(profile.approx_policies - n_policies) <= max(0.05 * n_policies, 2)
        for name, p in {"p01": 0.01, "p50": 0.5, "p99": 0.99}.items():
            ranks = np.clip(
                [math.floor((p - 0.001) * n), math.ceil((p + 0.001) * n) + 1], 1, n
            )
            assert (
                values[ranks[0] - 1] <= profile[name] <= values[ranks[1] - 1]
                if n
                else np.isnan(profile[name])
            )
