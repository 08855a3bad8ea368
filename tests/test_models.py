"""Tests for the estimators on synthetic data with known parameters and on data that cannot be fitted."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import col, expr

from ceteris.models import distributions
from ceteris.models.choice import multinomial_logit, ordered_choice
from ceteris.models.dynamic import dynamic_logit
from ceteris.models.estimates import NoFit, attempt
from ceteris.models.glm import glm
from ceteris.models.grouped import ols_by_group
from ceteris.models.linear import LinearProblem, ols
from ceteris.models.mean_tests import MeanTestResult, anova, t_test
from ceteris.models.penalized import elastic_net, regularization_path
from ceteris.models.rows import MAX_DIRECT_MERGE_PARTIALS
from ceteris.models.selection import heckman
from ceteris.models.tables import P_STARS, labelled_records, side_by_side
from ceteris.operators.panel import Panel
from ceteris.workspace import checkpoint
from tests.support import textbook


@pytest.fixture(scope="module")
def sample() -> pd.DataFrame:
    rng = np.random.default_rng(4)
    n = 4000
    a, b, shock, noise = rng.normal(size=(4, n))
    y = 1 + 2 * a + 0.6 * shock + 0.8 * noise
    columns = {
        "id": range(n),
        "a": a,
        "b": b,
        "y": y,
        "chosen": (0.3 + a + b + shock > 0).astype(int),
    }
    return pd.DataFrame(columns).assign(
        firm=lambda pdf: np.where(pdf.id % 3 == 0, 0, pdf.id % 97), fixed=0.1
    )


@pytest.fixture(scope="module")
def df(spark, sample):
    return spark.createDataFrame(sample)


def test_ols_is_numerically_stable_with_large_offsets_and_many_partitions(df, sample):
    model = ols(
        df.repartition(MAX_DIRECT_MERGE_PARTIALS + 6),
        "y",
        {"far": col("a") + 1e7, "tiny": "b / 1e9"},
    )
    expected = textbook.least_squares(
        textbook.with_intercept(sample.a, sample.b), sample.y
    )
    assert_allclose(
        list(model.coefficients.values())[1:], expected.beta[1:] * [1, 1e9], rtol=1e-6
    )
    assert_allclose(model.statistics["r2"], expected.r2)
    assert_allclose(
        model.predict(df).toPandas().prediction,
        sample.y - expected.residuals,
        atol=1e-6,
    )


def test_linear_solvers_agree_without_intercept(df, sample):
    problem = LinearProblem.of(df, "y", ["a", "b"], intercept=False)
    expected = textbook.least_squares(sample[["a", "b"]].to_numpy(), sample.y)
    for model in (
        problem.least_squares(),
        problem.maximum_likelihood(),
        problem.gradient_descent(0.1),
    ):
        assert_allclose(list(model.coefficients.values()), expected.beta, atol=1e-10)
    assert_allclose(
        [record["std_error"] for record in problem.least_squares().records()],
        expected.errors,
    )
    with pytest.raises(NoFit, match="diverges"):
        problem.gradient_descent(5.0)


def test_predict_with_overrides_preserves_input_columns(df):
    model = ols(df, "y", {"a": "a", "a_sq": "a * a"})
    row = model.predict(df, at={"a": 2}).first()
    assert row.a == df.first().a
    assert_allclose(
        row.prediction, np.dot(list(model.coefficients.values()), [1, 2, 4])
    )
    with pytest.raises(KeyError):
        model.edited(fixed={"typo": 0})


def test_grouped_ols_clusters_standard_errors_and_skips_unfittable_groups(df, sample):
    group_expr = "CASE WHEN id < 49 THEN 'small' WHEN id < 99 THEN 'fifty' WHEN id >= 1000 THEN NULL "
    group_expr += "WHEN firm = 0 THEN 'one firm' ELSE 'collinear' END"
    grouped_df = df.withColumn("g", expr(group_expr))
    result = ols_by_group(
        grouped_df,
        "y",
        {"a": "a", "b": "if(g = 'collinear', 3 * a, b)"},
        ["g"],
        "firm",
        min_rows=50,
    )
    result = result.toPandas()
    assert set(result.g) == {"fifty", None}

    rows = sample[sample.id >= 1000]
    x = textbook.with_intercept(rows.a, rows.b)
    fit = textbook.least_squares(x, rows.y)
    scores = (
        pd.DataFrame(x * fit.residuals[:, None])
        .groupby(rows.firm.to_numpy())
        .sum()
        .to_numpy()
    )
    covariance = fit.bread @ scores.T @ scores @ fit.bread * 97 / 96 * 2999 / 2997
    assert_allclose(
        result[result.g.isna()][["estimate", "std_error"]].T,
        [fit.beta, np.sqrt(np.diag(covariance))],
    )
    ungrouped_result = ols_by_group(
        df.where("id >= 1000"), "y", ["a", "b"], cluster="firm"
    ).toPandas()
    assert_allclose(ungrouped_result.std_error, np.sqrt(np.diag(covariance)))


def test_probit_matches_mllib(df):
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        df
    )
    mllib_model = GeneralizedLinearRegression(
        labelCol="chosen", family="binomial", link="probit", tol=1e-10
    ).fit(features_df)
    result = pd.DataFrame(glm(df, "chosen", ["a", "b"], "probit").records())
    assert_allclose(
        result.estimate, [mllib_model.intercept, *mllib_model.coefficients], rtol=1e-7
    )
    assert_allclose(
        result.std_error,
        np.roll(mllib_model.summary.coefficientStandardErrors, 1),
        rtol=1e-7,
    )


def test_heckman_corrects_selection_bias(df):
    observed = "if(chosen = 1, y, NULL)"
    corrected = heckman(df, observed, ["a"], ["a", "b"]).outcome
    assert (
        abs(corrected.coefficients["a"] - 2)
        < 0.05
        < 0.12
        < abs(ols(df, observed, ["a"]).coefficients["a"] - 2)
    )
    assert_allclose(
        [corrected.statistics["sigma"], corrected.statistics["rho"]], [1, 0.6], atol=0.1
    )


@pytest.mark.parametrize(
    "fit",
    [
        lambda df: ols(df.limit(0), "y", ["a"]),
        lambda df: ols(df.limit(2), "y", ["a"]),
        lambda df: ols(df, "y", ["a", "fixed"]),
        lambda df: ols(df, "y", {"a": "a", "b": "b", "both": "0.1 * a + b + 7"}),
        lambda df: glm(df, "a > 0", ["a", "b"], "logit"),
        lambda df: glm(df, "a > 0", ["a", "b"], "probit"),
        lambda df: glm(
            df, "chosen", {"a": "a", "always": "chosen = 1 AND id < 9"}, "probit"
        ),
        lambda df: glm(df, "if(id < 9, 0, firm)", {"never": "id < 9"}, "poisson"),
        lambda df: glm(df, "1", ["a"], "logit"),
        lambda df: heckman(df, "y", ["a"], ["a", "b"]),
        lambda df: multinomial_logit(
            df.withColumn("k", expr("if(a > 1, 2, id % 2)")), "k", ["a"]
        ),
        lambda df: ordered_choice(
            df.withColumn("k", expr("sign(int(a))")), "k", {"a": "int(a)"}, "logit"
        ),
        lambda df: ordered_choice(df, "fixed", ["a"], "probit"),
    ],
)
def test_logs_fit_failure_when_no_unique_finite_solution_exists(df, fit, caplog):
    assert attempt(fit, df) is None
    assert "found no fit" in caplog.text


def test_dynamic_logit_fit_is_unchanged_by_splitting_long_history(spark):
    rng = np.random.default_rng(5)
    waves = pd.DataFrame(
        {
            "household_id": np.maximum(np.arange(900) // 4, 100),
            "wave": np.arange(900) * 3,
        }
    )
    waves = waves.assign(
        unit_age=rng.integers(0, 9, 900), prev_choice=rng.integers(1, 3, 900)
    )
    waves["choice"] = 1 + (
        0.3 * waves.unit_age + 2 * waves.prev_choice + rng.logistic(size=900) > 4.2
    )
    panel = Panel("household_id", "wave", "floor(wave / 100)")
    model = dynamic_logit(
        spark.createDataFrame(waves),
        panel,
        "choice = 2",
        "prev_choice = 2",
        ["unit_age"],
        0.5,
    )
    result = pd.DataFrame(model.records())
    assert (result.n_obs[0], result.n_entities[0]) == (900, 125)
    textbook.assert_maximum_likelihood(
        textbook.dynamic_log_lik(waves, 0.5),
        result.estimate,
        result.log_lik[0],
        result.std_error,
    )


@settings(deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(3, 40), st.sampled_from([0.0, 0.5, 1.0]))
def test_regularization_path_satisfies_optimality_conditions(seed, n_rows, l1_ratio):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, 12)) + rng.normal(size=(n_rows, 1)) * 3
    y = rng.normal(size=n_rows)
    gram = x.T @ x / n_rows
    xty = x.T @ y / n_rows
    penalties = np.array([1e-3, 1.0, 0.05])
    for penalty, coefs in zip(
        penalties, regularization_path(gram, xty, penalties, l1_ratio)
    ):
        gradient = xty - gram @ coefs - penalty * (1 - l1_ratio) * coefs
        assert_allclose(
            gradient[coefs != 0],
            penalty * l1_ratio * np.sign(coefs[coefs != 0]),
            atol=1e-9,
        )
        assert (np.abs(gradient) <= penalty * l1_ratio + 1e-9).all()


def test_lasso_zeroes_coefficients_of_noise_and_constant_features(df):
    model = elastic_net(df, "y", ["a", "b", "fixed"], penalty=0.1, mixture=1)
    assert model.coefficients["b"] == model.coefficients["fixed"] == 0
    assert abs(model.coefficients["a"] - 1.9) < 0.05


@pytest.mark.parametrize(
    "statistic, df", [(0.0, 5), (0.3, 1), (2.0, 7.5), (-4.0, 300), (1.0, 10**6)]
)
def test_t_tail_probabilities(statistic, df):
    assert_allclose(
        distributions.two_sided_p_value(statistic, df),
        textbook.two_sided_t_p_value(statistic, df),
        rtol=1e-6,
    )


def test_f_and_normal_tail_probabilities():
    assert_allclose(distributions.f_p_value(3.0, 2, 40), (1 + 2 * 3.0 / 40) ** -20)
    assert_allclose(
        distributions.two_sided_p_value(2.0, 1e13), math.erfc(2**0.5), rtol=1e-5
    )
    assert distributions.two_sided_p_value(9.0) == 0
    assert_allclose(
        distributions.inverse_mills(np.array([-1000.0, 0.0, 50.0])),
        [1000.001, (2 / math.pi) ** 0.5, 0],
    )


def test_pooled_t_test_matches_anova_and_undefined_tests_have_no_statistics(df):
    t_result = t_test(df, "b", "chosen", 1, 0, pooled=True)
    anova_result = anova(df, "b", "chosen")
    assert_allclose(
        [t_result.statistic**2, t_result.df1],
        [anova_result.statistic, anova_result.df2],
    )
    assert (
        t_test(df, "fixed", "chosen", 1, 0)
        == anova(df, "fixed", "chosen")
        == anova(df, "y", "id")
        == MeanTestResult(4000)
    )
    assert t_test(df, "y", "id", 1, 2) == MeanTestResult(2) and anova(
        df.limit(0), "y", "firm"
    ) == MeanTestResult(0)


def test_side_by_side_formats_model_comparison_table(spark, df):
    models = {
        "short": ols(df, "y", ["a"]),
        "failed": None,
        "long": ols(df, "y", ["a", "b"]),
    }
    rows = side_by_side(
        spark, labelled_records(models, "model"), "model", ["n_obs", "r2"], P_STARS
    ).collect()
    assert [row.term for row in rows] == ["intercept", "a", "b", "n_obs", "r2"]
    assert (
        "*** (0.01" in rows[1].short
        and rows[2].short is None
        and rows[3].long == "4,000"
    )
