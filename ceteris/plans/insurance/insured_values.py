"""The distribution of insured values and their year-over-year change."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from ceteris.features.base import DeriveColumns
from ceteris.features.scaling import (
    MinMaxScale,
    QuantileBins,
    Standardize,
    EqualWidthBins,
)
from ceteris.functions.probability import scaled_tanh, sigmoid, zero_below
from ceteris.models.estimates import attempt
from ceteris.models.grouped import ols_by_group
from ceteris.models.minibatch import fit_minibatch
from ceteris.models.tables import coefficient_table
from ceteris.operators.association import fit_trend_lines
from ceteris.operators.charts import binscatter, box_stats
from ceteris.operators.ordering import quantiles
from ceteris.plans.catalog import job
from ceteris.sources.tables import read_table


def build_value_scaling_pipeline(bins: int = 10) -> Pipeline:
    """Build a pipeline that scales and bins the skewed ``tiv_2012``. Once fitted, it can transform any portfolio."""
    return Pipeline(
        stages=[
            DeriveColumns({"log_value": "ln(tiv_2012)"}),
            Standardize({"log_value": "z_score"}),
            MinMaxScale({"log_value": "min_max"}),
            EqualWidthBins({"log_value": "width_bin"}, bins),
            QuantileBins({"tiv_2012": "quantile_bin"}, bins),
        ]
    )


@job
def policy_value_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive seven normalised or discretised features from each positive insured value."""
    values = (
        read_table(spark, data_dir, "policies")
        .select("policy_id", "tiv_2012")
        .filter("tiv_2012 > 0")
    )
    scaled = build_value_scaling_pipeline().fit(values).transform(values)
    bounded = [
        sigmoid("z_score").alias("sigmoid_z"),
        scaled_tanh("z_score", 3).alias("tanh_z"),
    ]
    return scaled.select(
        *values.columns,
        "log_value",
        "z_score",
        "min_max",
        *bounded,
        "width_bin",
        "quantile_bin"
    )


@job
def county_value_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of insured value by county."""
    return box_stats(read_table(spark, data_dir, "policies"), "tiv_2012", ["county"])


@job
def county_value_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and winsorizing cut-offs of insured value by county."""
    cutoffs = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    return quantiles(
        read_table(spark, data_dir, "policies"), "tiv_2012", cutoffs, ["county"]
    )


@job
def value_binscatter(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Average the 2011 and 2012 insured values within quantile bins of the 2011 value."""
    return binscatter(
        read_table(spark, data_dir, "policies"), "tiv_2011", "tiv_2012", bins
    )


@job
def county_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of 2012 insured value on 2011 insured value for each county."""
    trend_lines = fit_trend_lines(
        read_table(spark, data_dir, "policies"), "tiv_2011", "tiv_2012", ["county"]
    )
    return trend_lines.withColumn("intercept", zero_below("intercept", 0.001))


@job
def county_value_elasticities(
    spark: SparkSession, data_dir: str, *, min_rows: int = 50
) -> DataFrame:
    """Fit a log-log regression of 2012 on 2011 insured value for each county with at least ``min_rows`` valid rows."""
    policies = read_table(spark, data_dir, "policies").filter(
        "tiv_2011 > 0 AND tiv_2012 > 0"
    )
    return ols_by_group(
        policies,
        "ln(tiv_2012)",
        {"log_value": "ln(tiv_2011)"},
        ["county"],
        min_rows=min_rows,
    )


@job
def minibatch_gradient_fit(
    spark: SparkSession, data_dir: str, *, seed: int = 100
) -> DataFrame:
    """Regress the log growth of insured value on county and construction using mini-batch gradient descent."""
    policies = read_table(spark, data_dir, "policies").filter(
        "tiv_2011 > 0 AND tiv_2012 > 0"
    )
    model = attempt(
        fit_minibatch,
        policies,
        "ln(tiv_2012) - ln(tiv_2011)",
        ["county", "construction"],
        seed=seed,
    )
    return coefficient_table(
        spark, model, "term string, estimate double, mse double, n_obs bigint"
    )
