"""Summary statistics, missing values and intergenerational income mobility in the worker survey."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from ceteris.features.fills import FillMean, FillMode, flag_and_fill
from ceteris.functions.categorical import indicator
from ceteris.operators.association import transition_matrix
from ceteris.operators.relational import tag_samples
from ceteris.operators.summaries import describe, missingness
from ceteris.plans.catalog import job
from ceteris.sources.formats import read_csv
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.tables import read_table

WAGE_SCHEMA = "logwage double, hgc double, college string, tenure double, age double, married string"
WAGE_VARIABLES = ["logwage", "hgc", "college_grad", "tenure", "age", "is_married"]
IS_GRADUATE = "college <=> 'college grad'"


def add_indicator_columns(workers: DataFrame) -> DataFrame:
    """Add the ``college_grad`` and ``is_married`` indicators, which are 0 where the source column is null."""
    return workers.withColumns(
        {
            "college_grad": indicator(IS_GRADUATE),
            "is_married": indicator("married = 'married'"),
        }
    )


def filter_wage_sample(workers: DataFrame) -> DataFrame:
    """Filter to workers with non-null schooling and tenure, and add the indicator columns."""
    return add_indicator_columns(
        workers.filter("hgc IS NOT NULL AND tenure IS NOT NULL")
    )


def build_imputation_pipeline() -> Pipeline:
    """Build a mean, mode and constant imputation pipeline. Once fitted, it can transform any table of workers."""
    constant_imputer = flag_and_fill(
        "active_days", 50, "active_days_missing", "active_days_filled"
    )
    return Pipeline(
        stages=[
            FillMean({"bmi": "bmi_filled"}),
            FillMode({"race": "race_filled"}),
            constant_imputer,
        ]
    )


@job
def wage_summary_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Summarise the variables of the wage equation. With ``from_files``, ``data_dir`` is read as CSV with a header."""
    workers = (
        read_csv(spark, data_dir, WAGE_SCHEMA)
        if from_files
        else read_table(spark, data_dir, "workers")
    )
    summary = describe(filter_wage_sample(workers), WAGE_VARIABLES).selectExpr(
        "variable",
        "n_obs",
        "n_missing",
        "n_unique",
        "mean",
        "sd",
        "min_value",
        "p50 AS median_value",
        "max_value",
    )
    return OutputFolder(spark, out_dir).save("wage_summary", summary)


@job
def survey_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each survey column, overall and by college status."""
    workers = read_table(spark, data_dir, "workers").drop("worker_id")
    group_filters = {
        "all": "true",
        "college grad": IS_GRADUATE,
        "other": f"NOT {IS_GRADUATE}",
    }
    profile = missingness(
        tag_samples(workers, group_filters, "group_name"),
        workers.columns,
        ["group_name"],
    )
    return profile.select(
        "variable", "group_name", "n_rows", "n_missing", "missing_rate"
    )


@job
def survey_simple_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing survey values with the mean, the mode, or a constant plus a missing-value indicator."""
    workers = read_table(spark, data_dir, "workers")
    imputed_df = build_imputation_pipeline().fit(workers).transform(workers)
    return imputed_df.select(
        "worker_id",
        "bmi_filled",
        "race_filled",
        "active_days_missing",
        "active_days_filled",
    )


@job
def income_mobility_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities from parent income centiles to child income centiles."""
    matrix = transition_matrix(
        read_table(spark, data_dir, "workers"), "parent_faminc", "faminc", 100
    )
    return matrix.withColumnsRenamed(
        {"from_bin": "parent_centile", "to_bin": "child_centile", "n_rows": "n_workers"}
    )
