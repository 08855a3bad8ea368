"""Tests that panel operators return the same results regardless of time bucket (era) boundaries."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from ceteris.operators import periods
from ceteris.operators.panel import Panel
from tests.support.tables import assert_rows, to_sorted_rows

ERA_EXPRESSIONS = ["t", "floor(t / 7)", "floor(t / 60)", "floor(t / 10000)"]


@pytest.fixture(scope="module")
def series() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    parts = []
    for entity, length in enumerate([400, 1, 2, 9, 30]):
        values = np.where(rng.random(length) < 0.08, np.nan, rng.integers(0, 9, length))
        values[100:170] = values[395:] = np.nan
        parts.append(
            pd.DataFrame(
                {
                    "e": entity,
                    "t": np.cumsum(rng.choice([1, 1, 1, 4], length)) - 20,
                    "x": values,
                }
            )
        )
    return pd.concat(parts, ignore_index=True)


@pytest.mark.parametrize("era", ERA_EXPRESSIONS)
def test_lags_and_rolling_means_span_era_boundaries(spark, series, era):
    result = Panel("e", "t", era).derive(
        spark.createDataFrame(series),
        3,
        lambda window: {
            "change": window.difference("x"),
            "last_period": window.lag("x", consecutive=True),
        },
        lambda window: {"smooth": window.centred_mean("change", 5)},
    )
    result = result.orderBy("e", "t").toPandas()
    by_entity = series.groupby("e")
    expected_change = by_entity.x.diff()
    assert_allclose(result.change, expected_change)
    assert_allclose(
        result.last_period, by_entity.x.shift().where(by_entity.t.diff() == 1)
    )
    assert_allclose(
        result.smooth,
        expected_change.groupby(series.e).rolling(5, center=True).mean(),
        atol=1e-12,
    )


@pytest.mark.parametrize("era", ERA_EXPRESSIONS)
def test_interpolation_spans_era_boundaries(spark, series, era):
    result = (
        Panel("e", "t", era)
        .interpolate(spark.createDataFrame(series), "x", "filled")
        .orderBy("e", "t")
        .toPandas()
    )
    expected = (
        series.set_index("t")
        .groupby("e")
        .x.transform(lambda values: values.interpolate("index", limit_area="inside"))
    )
    assert_allclose(result.filled, expected)


def test_compound_returns_requires_every_month_and_handles_total_loss(table):
    months = [
        date(2019, 12, 31),
        date(2020, 1, 31),
        date(2020, 2, 28),
        date(2020, 3, 31),
    ]
    histories = {
        1: [9.0, 0.1, 0.2, -0.5],
        2: [0.0, 0.1, -1.0, 0.3],
        3: [0.0, 0.1, None, 0.1],
    }
    returns_df = table(
        "e int, day date, r double",
        [(e, *obs) for e in histories for obs in zip(months, histories[e])],
    )
    end_dates_df = table(
        "e int, last date", [(e, date(2020, 3, 2)) for e in (1, 2, 3, 4)]
    )
    result = periods.compound_returns(
        end_dates_df, returns_df, "e", "last", "day", "r", 3, "total"
    )
    assert_rows(result.drop("last"), [(1, 1.1 * 1.2 * 0.5 - 1), (2, -1.0)])


def test_lookback_window_spans_year_boundary(table):
    end_dates_df = table("e int, last date", [(1, date(2020, 1, 15))])
    assert to_sorted_rows(periods.expand_months(end_dates_df, "last", 2), "month") == [
        (date(2019, 12, 1),),
        (date(2020, 1, 1),),
    ]
    days = [date(2019, 11, 30), date(2019, 12, 1), date(2020, 1, 31), date(2020, 2, 1)]
    returns_df = table("e int, day date, r double", [(1, day, 1.0) for day in days])
    assert to_sorted_rows(
        periods.compound_returns(
            end_dates_df, returns_df, "e", "last", "day", "r", 2, "total"
        ),
        "total",
    ) == [(3.0,)]


def test_resample_can_keep_last_period(table):
    rows = [
        (1, date(2020, 1, 5), 1.0),
        (1, date(2020, 9, 5), 3.0),
        (1, date(2022, 1, 1), 7.0),
    ]
    yearly_df = periods.resample(
        table("e int, day date, x double", rows),
        "e",
        "day",
        "x",
        "year",
        drop_last=False,
    )
    assert to_sorted_rows(yearly_df.selectExpr("year(period_start)", "mean_value")) == [
        (2020, 2.0),
        (2021, None),
        (2022, 7.0),
    ]
