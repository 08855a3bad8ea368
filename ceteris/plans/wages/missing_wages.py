"""Estimate the return to schooling with missing wages, using deletion, imputation or a selection model."""

from pyspark.sql import DataFrame, SparkSession

from ceteris.features.fills import FillMean
from ceteris.frames import create_local_df
from ceteris.models.convergence import build_chain_trace, compute_r_hat
from ceteris.models.estimates import attempt
from ceteris.models.imputation import imputation_cycles, impute_chained
from ceteris.models.linear import ols
from ceteris.models.pooling import PooledFit
from ceteris.models.selection import MILLS, SelectionModel, heckman
from ceteris.models.tables import P_STARS, labelled_records, side_by_side
from ceteris.neighbours.donors import impute_from_donors
from ceteris.plans.catalog import job
from ceteris.plans.wages.overview import (
    WAGE_VARIABLES,
    filter_wage_sample,
    add_indicator_columns,
)
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.tables import read_table

TENURE_TERMS = {
    "hgc": "hgc",
    "college_grad": "college_grad",
    "tenure": "tenure",
    "tenure_sq": "tenure * tenure",
    "age": "age",
    "is_married": "is_married",
}
EXPERIENCE_TERMS = {
    "hgc": "hgc",
    "union_job": "union_job",
    "college_grad": "college_grad",
    "exper": "exper",
    "exper_sq": "exper * exper",
}
# Exclusion restriction: marriage and children are assumed to affect whether a wage is reported, but not its value.
SELECTION_TERMS = ["hgc", "union_job", "college_grad", "exper", "is_married", "kids"]

_COMPARISON_SCHEMA = (
    "treatment string, term string, estimate double, std_error double, n_obs bigint"
)


@job
def wage_imputation_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    with_multiple: bool = False,
) -> DataFrame:
    """Fit the wage equation on complete cases, after mean imputation and after regression imputation.

    ``with_multiple`` adds the pooled multiple-imputation fit to the saved comparison table.
    """
    workers = filter_wage_sample(read_table(spark, data_dir, "workers"))
    complete_case_fit = attempt(ols, workers, "logwage", TENURE_TERMS)
    models = {
        "complete": complete_case_fit,
        "mean": attempt(
            ols,
            FillMean(["logwage"]).fit(workers).transform(workers),
            "logwage",
            TENURE_TERMS,
        ),
        "predicted": complete_case_fit
        and attempt(
            ols, complete_case_fit.fill(workers, "logwage"), "logwage", TENURE_TERMS
        ),
    }
    records = labelled_records(models, "treatment")
    pooled_rows = (
        wage_multiple_imputation(spark, data_dir).collect() if with_multiple else []
    )
    report_records = records + [
        row.asDict() | {"treatment": "multiple"} for row in pooled_rows
    ]
    OutputFolder(spark, out_dir).save_csv(
        "imputation_models",
        side_by_side(spark, report_records, "treatment", ["n_obs", "r2"]),
    )
    return create_local_df(spark, records, f"{_COMPARISON_SCHEMA}, r2 double")


@job
def wage_multiple_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    imputations: int = 20,
    burn_in: int = 20,
    seed: int = 100,
) -> DataFrame:
    """Fit the wage equation on multiple imputed datasets and pool the estimates."""
    workers = filter_wage_sample(read_table(spark, data_dir, "workers"))
    imputed_datasets = impute_chained(
        workers, "worker_id", WAGE_VARIABLES, imputations, burn_in, seed=seed
    )
    return imputed_datasets.pooled_ols("logwage", TENURE_TERMS)


@job
def wage_imputation_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    imputations: int = 20,
    burn_in: int = 20,
    seed: int = 100,
    level: float = 0.95,
) -> DataFrame:
    """Test each term of the pooled wage equation, with confidence intervals and the fraction of missing information.

    The joint test of both tenure terms is saved as ``tenure_test``.
    """
    workers = filter_wage_sample(read_table(spark, data_dir, "workers"))
    imputed_datasets = impute_chained(
        workers, "worker_id", WAGE_VARIABLES, imputations, burn_in, seed=seed
    )
    pooled_fit = attempt(
        PooledFit.of, list(imputed_datasets.ols_fits("logwage", TENURE_TERMS).values())
    )
    if pooled_fit:
        OutputFolder(spark, out_dir).save_summary(
            "tenure_test", [pooled_fit.joint_test(["tenure", "tenure_sq"])]
        )
    schema = (
        "term string, estimate double, std_error double, t_value double, df double, p_value double, conf_low double, "
        "conf_high double, variance_increase double, missing_info double, simulation_error double, n_obs bigint, "
        "n_imputations int"
    )
    return create_local_df(
        spark, pooled_fit.records(level) if pooled_fit else [], schema
    )


@job
def wage_imputation_convergence(
    spark: SparkSession,
    data_dir: str,
    *,
    imputations: int = 20,
    burn_in: int = 20,
    seed: int = 100,
) -> DataFrame:
    """Trace the mean and spread of imputed values across iterations to check that the burn-in is long enough."""
    workers = filter_wage_sample(read_table(spark, data_dir, "workers"))
    cycles = imputation_cycles(
        workers, "worker_id", WAGE_VARIABLES, imputations, seed=seed, keep_earlier=False
    )
    return compute_r_hat(build_chain_trace(cycles, burn_in + 1))


@job
def wage_donor_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing wage from the nearest-neighbour donor by schooling, tenure and age."""
    return impute_from_donors(
        read_table(spark, data_dir, "workers"),
        "worker_id",
        "logwage",
        ["hgc", "tenure", "age"],
    )


@job
def wage_heckman_two_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wage and selection equations with the Heckman two-step method."""
    model = _fit_selection_model(
        add_indicator_columns(read_table(spark, data_dir, "workers"))
    )
    schema = "equation string, term string, estimate double, std_error double, sigma double, rho double, n_obs bigint"
    return create_local_df(
        spark, labelled_records(model._asdict() if model else {}, "equation"), schema
    )


@job
def wage_selection_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the wage equation under listwise deletion, mean imputation and the selection correction."""
    workers = add_indicator_columns(read_table(spark, data_dir, "workers"))
    respondents = workers.filter("college IS NOT NULL")
    selection_model = _fit_selection_model(workers)
    models = {
        "listwise": attempt(ols, respondents, "logwage", EXPERIENCE_TERMS),
        "mean": attempt(
            ols,
            FillMean(["logwage"]).fit(workers).transform(respondents),
            "logwage",
            EXPERIENCE_TERMS,
        ),
        "heckman": selection_model and selection_model.outcome,
    }
    records = [
        record
        for record in labelled_records(models, "treatment")
        if record["term"] != MILLS
    ]

    output = OutputFolder(spark, out_dir)
    output.save_csv(
        "selection_models", side_by_side(spark, records, "treatment", stars=P_STARS)
    )
    missing_rate = (
        workers.selectExpr("avg(int(logwage IS NULL)) AS missing_wage_rate")
        .first()
        .asDict()
    )
    schooling_returns = {
        f"schooling_{name}": fit.coefficients["hgc"]
        for name, fit in models.items()
        if fit
    }
    output.save_summary("selection_summary", [missing_rate, schooling_returns])
    return create_local_df(spark, records, _COMPARISON_SCHEMA)


def _fit_selection_model(workers: DataFrame) -> SelectionModel | None:
    respondents = workers.filter("college IS NOT NULL AND married IS NOT NULL")
    return attempt(heckman, respondents, "logwage", EXPERIENCE_TERMS, SELECTION_TERMS)
