"""Compare grouped map functions with their pandas equivalents."""

import numpy as np
import pandas as pd
import pytest

from ceteris.operators.user_functions import (
    GroupTooLargeError,
    TableFunction,
    apply_groups,
)
from ceteris.plans.income.inequality import LORENZ_CURVE, lorenz_curve
from tests.support.tables import assert_rows


def test_apply_groups_supports_null_keys_and_variable_length_results(table):
    def filter_above_mean(group: pd.DataFrame) -> pd.DataFrame | None:
        return (
            None
            if len(group) == 1
            else group[group.x > group.x.mean()].assign(n=len(group))
        )

    large_id = 2**60 + 1
    rows = [
        (large_id, "a", 1.0),
        (large_id, "a", 3.0),
        (None, "a", 1.0),
        (None, "a", 8.0),
        (None, "a", 9.0),
    ]
    rows += [
        (None, None, 0.0),
        (None, None, 4.0),
        (None, None, None),
        (2, "", 5.0),
        (3, "", 1.0),
        (3, "", 1.0),
    ]
    df = table("id bigint, kind string, x double", rows)
    function = TableFunction(filter_above_mean, "n int, x double")
    expected = [
        (large_id, "a", 2, 3.0),
        (None, "a", 3, 8.0),
        (None, "a", 3, 9.0),
        (None, None, 3, 4.0),
    ]
    assert_rows(apply_groups(df, ["id", "kind"], function), expected)
    assert apply_groups(df.limit(0), ["id", "kind"], function).toArrow().shape == (0, 4)


def test_skewed_group_is_partially_aggregated_and_matches_pandas(spark):
    rng, n = np.random.default_rng(41), 6000
    people_pdf = pd.DataFrame(
        {
            "place": np.where(np.arange(n) % 3, rng.integers(50, size=n), 99),
            "n_persons": 1,
        }
    )
    people_pdf = people_pdf.assign(
        fnlwgt=rng.integers(-1, 10**6, n), capital_gain=rng.integers(-1, 40, n) ** 3
    )

    def with_size_limit(func):
        return lambda group: func(group) if len(group) < 400 else 1 / 0

    function = TableFunction(
        with_size_limit(LORENZ_CURVE.call),
        LORENZ_CURVE.returns,
        with_size_limit(LORENZ_CURVE.condense),
    )
    curves = [
        (place, lorenz_curve(group)) for place, group in people_pdf.groupby("place")
    ]
    expected = [
        (place, *row)
        for place, curve in curves
        for row in curve.itertuples(index=False)
    ]
    assert_rows(
        apply_groups(
            spark.createDataFrame(people_pdf), ["place"], function, max_rows=200
        ),
        expected,
    )


@pytest.mark.parametrize("condense", [None, pd.DataFrame.copy])
def test_irreducible_oversized_group_raises_instead_of_truncating(spark, condense):
    function = TableFunction(pd.DataFrame.head, "id bigint", condense)
    with pytest.raises(GroupTooLargeError, match="100 rows"):
        apply_groups(
            spark.range(100).selectExpr("'all' AS key", "id"),
            ["key"],
            function,
            max_rows=10,
        )
