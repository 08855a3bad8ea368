"""Test that feature stages fitted on one DataFrame transform another without refitting."""

import numpy as np
from numpy.testing import assert_allclose
from pyspark.ml import Pipeline, PipelineModel

from ceteris.features.dummies import DummyEncoder
from ceteris.features.fills import FillMean, FillMode
from ceteris.features.polynomials import OrthogonalPolynomials
from ceteris.features.scaling import (
    MinMaxScale,
    QuantileBins,
    Standardize,
    EqualWidthBins,
    Winsorize,
)
from tests.support.tables import assert_rows, to_sorted_rows
from tests.support.textbook import orthonormal_polynomials


def build_numeric_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            Standardize({"x": "z"}),
            MinMaxScale({"x": "unit"}),
            EqualWidthBins({"x": "width"}, 4),
            QuantileBins({"x": "quantile"}, 5),
            Winsorize({"x": "clipped"}, 0.125),
            FillMean({"x": "filled"}),
        ]
    )


def test_saved_pipeline_applies_training_statistics(table, tmp_path):
    build_numeric_pipeline().fit(
        table("x double", [0.0, 2.0, 2.0, 3.0, 8.0, None])
    ).save(f"{tmp_path}/recipe")
    transformed_df = PipelineModel.load(f"{tmp_path}/recipe").transform(
        table("x double", [-6.0, 2.0, 3.0, 12.0, None])
    )
    expected = [
        (-6.0, -3.0, -0.75, 1, 1, 1.0, -6.0),
        (2.0, -1 / 3, 0.25, 2, 2, 2.0, 2.0),
        (3.0, 0.0, 0.375, 2, 4, 3.0, 3.0),
        (12.0, 3.0, 1.5, 4, 5, 5.5, 12.0),
        (None, None, None, None, None, None, 3.0),
    ]
    assert_rows(transformed_df, expected)


def test_constant_and_all_null_columns_return_nulls_without_raising(table):
    constant_df = table("x double", [0.1] * 3)
    all_null_df = table("x double", [None])
    assert_rows(
        build_numeric_pipeline().fit(constant_df).transform(constant_df),
        [(0.1, None, None, None, 1, 0.1, 0.1)] * 3,
    )
    assert to_sorted_rows(
        build_numeric_pipeline().fit(all_null_df).transform(all_null_df)
    ) == [(None,) * 7]


def test_mode_imputation_breaks_ties_by_code_point_order(table):
    df = table("s string", ["a", "a", "Z's", "Z's", "b", None, None, None])
    assert (
        to_sorted_rows(FillMode(["s"]).fit(df).transform(df.where("s IS NULL")))
        == [("Z's",)] * 3
    )


def test_dummy_encoder_drops_first_level_and_ignores_unseen_levels(table):
    train_df = table(
        "s string, n int", [("A", 10), ("A", 9), ("B.1", None), ("b.1", 10), (None, 9)]
    )
    model = DummyEncoder(["s", "n"]).fit(train_df)
    encoded_df = model.transform(
        table("s string, n int", [("b.1", 10), ("new", 9), (None, 9)])
    )
    assert encoded_df.columns == ["s", "n", "s=B.1", "s=b.1#2", "n=10"]
    assert to_sorted_rows(encoded_df) == [
        ("b.1", 10, 0, 1, 1),
        ("new", 9, 0, 0, 0),
        (None, 9, None, None, 0),
    ]


def test_polynomials_stay_orthonormal_on_skewed_data_with_large_offset(table):
    x = 1e6 + np.random.default_rng(3).lognormal(0, 1.5, 2000)
    df = table(
        "no int, x double, few double",
        [(i, value, float(i % 6)) for i, value in enumerate(x)],
    )
    model = OrthogonalPolynomials(["x", "few"], 6).fit(
        df.where("no < 1500").repartition(3)
    )
    result_pdf = model.transform(df).toPandas()
    assert_allclose(
        result_pdf.filter(like="x_p"),
        orthonormal_polynomials(x[:1500], x, 6),
        rtol=1e-7,
        atol=1e-9,
    )
    assert result_pdf.filter(like="few_p").isna().all(axis=None)
