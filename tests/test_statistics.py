"""Tests comparing order statistics, summaries and chart data with pandas, using ties, nulls and skewed groups."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import desc

from ceteris.features.scaling import QuantileBins
from ceteris.operators import association, charts, ordering, summaries
from tests.support.tables import assert_rows, physical_plan, to_sorted_rows


@pytest.fixture(scope="module")
def sample() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    n = 3000
    x = np.where(rng.random(n) < 1 / 3, 2.5, rng.standard_cauchy(n).round(1))
    pdf = pd.DataFrame(
        {
            "g": rng.choice(list("aaaabcd"), n),
            "x": x,
            "y": np.tanh(x) + rng.normal(size=n),
        }
    )
    pdf.loc[rng.random(n) < 0.1, "x"] = None
    pdf.loc[0] = ["single", 1.0, 1.0]
    return pdf.assign(constant=0.1, nothing=np.nan)


@pytest.fixture(scope="module")
def df(spark, sample):
    return spark.createDataFrame(sample).repartition(5)


def test_grouped_quantiles_are_exact_without_percentile_aggregate(df, sample):
    probabilities = {"least": 0, "low": 0.01, "middle": 0.5, "odd": 0.777, "most": 1}
    result = ordering.quantiles(df, "x", probabilities, ["g"])
    expected = sample.groupby("g").x.quantile(list(probabilities.values())).unstack()
    assert_rows(result, list(expected.itertuples(name=None)), 1e-12)
    assert "percentile" not in physical_plan(result)


@pytest.mark.parametrize("one_block", [10**6, 10])
def test_coarsening_preserves_quantiles_and_bins(spark, monkeypatch, one_block):
    monkeypatch.setattr(ordering, "ONE_BLOCK", one_block)
    columns = {
        "smooth": "tan(id)",
        "lumpy": "if(id % 3 = 0, 0.5, round(sin(id), 3))",
        "rare": "if(id < 9, id, NULL)",
    }
    ids_df = spark.range(90_001, numPartitions=7)
    input_df = ids_df.selectExpr(
        *[f"double({sql}) AS {name}" for name, sql in columns.items()]
    )
    input_pdf = input_df.toPandas()
    probabilities = [0, 0.01, 0.5, 0.5001, 0.77777, 1]
    cumulative_df = ordering.cumulative_counts_near(
        input_df, list(columns), probabilities
    )
    assert cumulative_df.count() < 500
    result = cumulative_df.groupBy("variable").agg(
        *map(ordering.quantile, probabilities)
    )
    assert_rows(
        result, list(input_pdf.quantile(probabilities).T.itertuples(name=None)), 1e-12
    )
    binned_pdf = (
        QuantileBins(list(columns), 40).fit(input_df).transform(input_df).toPandas()
    )
    assert_allclose(
        binned_pdf, 1 + 40 * (input_pdf.rank(method="min") - 1) // input_pdf.count()
    )


def test_describe_handles_constant_and_all_null_columns(df, sample):
    columns = ["x", "constant", "nothing"]
    result = (
        summaries.describe(df, columns).toPandas().set_index("variable").loc[columns]
    )
    stat_columns = [
        "n_obs",
        "mean",
        "sd",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    ]
    assert_allclose(result[stat_columns], sample[columns].describe().T, atol=1e-12)
    assert list(result.n_unique) == list(sample[columns].nunique())
    assert list(result.n_missing) == list(sample[columns].isna().sum())
    assert to_sorted_rows(
        summaries.describe(df.limit(0), ["x"]), "n_obs", "n_unique", "p50"
    ) == [(0, 0, None)]


def test_describe_by_group_keeps_a_null_group(table):
    result = summaries.describe(
        table("g string, x int", [(None, 1), (None, 4), ("a", None)]), ["x"], ["g"]
    )
    assert to_sorted_rows(result, "g", "n_obs", "p50") == [
        ("a", 0, None),
        (None, 2, 2.5),
    ]


def test_correlations_use_pairwise_complete_rows(df, sample):
    columns = ["constant", "nothing", "x", "y"]
    for method in (association.pearson, association.spearman):
        result = (
            method(df, columns)
            .toPandas()
            .pivot(index="var_a", columns="var_b", values=method.__name__)
        )
        assert_allclose(result, sample[columns].corr(method.__name__))


def test_assign_ids_gives_duplicate_rows_consecutive_ids(spark):
    input_df = spark.range(6000, numPartitions=12).selectExpr(
        "if(id % 4 = 0, id, 3001) AS k"
    )
    numbered_df = ordering.assign_ids(input_df, [desc("k")], "no", start=10)
    assert to_sorted_rows(numbered_df) == list(
        enumerate((k for (k,) in to_sorted_rows(input_df)[::-1]), 10)
    )
    assert ordering.assign_ids(input_df.limit(0), ["k"], "no").count() == 0


def test_histogram_matches_numpy_and_handles_constant_column(df, sample):
    counts, edges = np.histogram(sample.y, 7)
    assert_rows(
        charts.histogram(df, "y", 7), list(zip(range(7), edges[:-1], edges[1:], counts))
    )
    assert to_sorted_rows(charts.histogram(df, "constant", 2), "bin_no", "n_rows") == [
        (0, len(sample)),
        (1, 0),
    ]
    assert (
        charts.kernel_density(df, "constant").count()
        == charts.kernel_density(df, "nothing").count()
        == 0
    )


def test_box_stats_without_grouping(table):
    stats_df = charts.box_stats(
        table("x int", [-50, 1, 2, 3, 4, 5, 6, 12, 13, None]), "x"
    )
    assert to_sorted_rows(stats_df) == [(9, 2.0, 4.0, 6.0, 1.0, 12.0, 2)]


def test_bin_2d_rounds_down_and_assigns_ties_to_lower_bin(table):
    points_df = table(
        "x double, y double", [(-0.1, -0.1), (0.5, 0.0), (0.0, -0.9), (None, 1.0)]
    )
    bins_df = charts.bin_2d(points_df, "x", "y", 1.0)
    assert to_sorted_rows(bins_df.drop("n_rows")) == [
        ("hex", -1, -1),
        ("hex", 0, 0),
        ("square", -1, -1),
        ("square", 0, -1),
        ("square", 0, 0),
    ]


def test_trend_lines_require_three_rows_and_nonconstant_x(table):
    rows = [("line", x, 2 * x + 1) for x in (1.0, 2.0, 4.0)] + [
        ("flat", x, 0.1) for x in (1.0, 2.0, 4.0)
    ]
    rows += [("upright", 0.1, y) for y in (1.0, 2.0, 4.0)] + [
        ("two", 1.0, 1.0),
        ("two", 2.0, 2.0),
        ("two", 3.0, None),
    ]
    expected = [("line", 3, 2.0, 1.0, 1.0), ("flat", 3, 0.0, 0.1, None)]
    expected += [("upright", 3, None, None, None), ("two", 2, None, None, None)]
    assert_rows(
        association.fit_trend_lines(
            table("g string, x double, y double", rows), "x", "y", ["g"]
        ),
        expected,
    )
