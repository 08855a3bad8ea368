"""Models of union employment, number of children and latent worker classes."""

from pyspark.sql import DataFrame, SparkSession

from ceteris.expressions import literal
from ceteris.frames import create_local_df
from ceteris.learning.latent_classes import latent_classes
from ceteris.models.estimates import IndexModel, attempt, counterfactual
from ceteris.models.glm import glm
from ceteris.models.linear import ols
from ceteris.models.tables import (
    P_STARS,
    coefficient_table,
    labelled_records,
    side_by_side,
)
from ceteris.plans.catalog import job
from ceteris.plans.wages.overview import add_indicator_columns
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.tables import read_table

UNION_TERMS = ["hgc", "college_grad", "exper", "is_married", "kids"]

_Z_TEST_SCHEMA = "term string, estimate double, std_error double, z_value double"


@job
def union_probit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate a probit model of union employment."""
    _, model = _fit_union_model(spark, data_dir)
    table = side_by_side(
        spark,
        labelled_records({"probit": model}, "model"),
        "model",
        ["n_obs", "log_lik"],
        P_STARS,
    )
    OutputFolder(spark, out_dir).save_csv("union_model", table)
    return coefficient_table(
        spark, model, f"{_Z_TEST_SCHEMA}, p_value double, log_lik double, n_obs bigint"
    )


@job
def union_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regression table comparing linear probability, logit and probit models of union employment."""
    workers, probit = _fit_union_model(spark, data_dir)
    linear = attempt(ols, workers, "union_job", UNION_TERMS)
    models = {
        "linear": linear,
        "logit": attempt(glm, workers, "union_job", UNION_TERMS, "logit"),
        "probit": probit,
    }
    records = labelled_records(models, "model")
    return side_by_side(
        spark, records, "model", ["n_obs", "r2", "log_lik"], P_STARS, list(models)
    )


@job
def union_counterfactual(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the share of union jobs with the marriage and children coefficients set to zero."""
    workers, model = _fit_union_model(spark, data_dir)
    if model:
        shares = counterfactual(
            workers, model, model.edited(fixed={"is_married": 0.0, "kids": 0.0})
        )
    else:
        shares = create_local_df(
            spark,
            [],
            "baseline double, counterfactual double, difference double, n_obs bigint",
        )
    return OutputFolder(spark, out_dir).save("union_counterfactual", shares)


@job
def kids_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Poisson regression for the number of children."""
    workers = add_indicator_columns(
        read_table(spark, data_dir, "workers").filter("married IS NOT NULL")
    )
    model = attempt(glm, workers, "kids", ["age", "hgc", "is_married"], "poisson")
    return coefficient_table(
        spark, model, f"{_Z_TEST_SCHEMA}, log_lik double, n_obs bigint"
    )


@job
def worker_latent_classes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit two latent classes, initialised by splitting at the mean age, and save each worker's class probabilities."""
    schema = (
        "class_no int, class_share double, married_share double, union_share double, "
        "age_mean double, age_sd double, exper_mean double, exper_sd double, n_obs bigint"
    )
    respondents = add_indicator_columns(read_table(spark, data_dir, "workers")).dropna(
        subset="married"
    )
    workers = respondents.selectExpr(
        "worker_id", "is_married", "int(union_job = 1) AS in_union", "age", "exper"
    ).dropna()
    initial_prob = (
        f"if(age <= {literal(workers.selectExpr('avg(age)').first()[0])}, 0.9D, 0.1D)"
    )
    model = attempt(
        latent_classes,
        workers,
        ["is_married", "in_union"],
        ["age", "exper"],
        [initial_prob, f"1 - {initial_prob}"],
    )
    if not model:
        return create_local_df(spark, [], schema)
    memberships = model.assign(workers).select("worker_id", "class_probabilities")
    OutputFolder(spark, out_dir).save("worker_classes", memberships)
    class_records = [
        record
        | {
            "married_share": record.get("is_married=1", 0.0),
            "union_share": record.get("in_union=1", 0.0),
        }
        for record in model.records()
    ]
    return create_local_df(spark, class_records, schema)


def _fit_union_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, IndexModel | None]:
    sample_filter = (
        "union_job IN (0, 1) AND college IS NOT NULL AND married IS NOT NULL"
    )
    workers = add_indicator_columns(
        read_table(spark, data_dir, "workers").filter(sample_filter)
    )
    return workers, attempt(glm, workers, "union_job", UNION_TERMS, "probit")
