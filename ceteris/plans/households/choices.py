"""Discrete choice models of household heating systems, income classes and service plans."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ceteris.expressions import Terms, as_terms
from ceteris.features.dummies import build_dummy_expressions, collect_factor_levels
from ceteris.frames import run_concurrently, create_local_df
from ceteris.models.choice import multinomial_logit, ordered_choice
from ceteris.models.dynamic import dynamic_logit
from ceteris.models.estimates import Estimates, IndexModel, attempt
from ceteris.models.glm import glm
from ceteris.models.tables import coefficient_table, labelled_records
from ceteris.plans.catalog import job
from ceteris.plans.households.waves import HOUSEHOLD_WAVE_PANEL, read_waves
from ceteris.workspace import checkpoint

LINKS = ("logit", "probit")
# 0 for gas heating (central or room), 1 for electric heating (central, room or heat pump).
IS_ELECTRIC = "CASE WHEN depvar IN ('gc', 'gr') THEN 0 WHEN depvar IN ('ec', 'er', 'hp') THEN 1 END"
HIGH_INCOME_TERMS = ("income=5", "income=6", "income=7")


@job
def heating_choice_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logit and probit models of the choice of electric over gas heating."""
    models = _fit_heating_models(_read_heating_choices(spark, data_dir))
    schema = "link string, term string, estimate double, std_error double, z_value double, log_lik double, n_obs bigint"
    return create_local_df(spark, labelled_records(models, "link"), schema)


@job
def heating_counterfactual(
    spark: SparkSession, data_dir: str, *, income_factor: float = 4.0
) -> DataFrame:
    """Predict the probability of electric heating at baseline and under two counterfactuals.

    One scales the high-income coefficients by ``income_factor``; the other fixes the number of rooms at five.
    """
    households = _read_heating_choices(spark, data_dir)
    logit, probit = _fit_heating_models(households).values()
    probability_columns = ["p_logit", "p_probit", "p_policy", "p_five_rooms"]
    if not (logit and probit):
        return create_local_df(
            spark,
            [],
            ", ".join(
                [
                    "household_id bigint, wave int",
                    *(f"{name} double" for name in probability_columns),
                ]
            ),
        )
    policy_model = logit.edited(
        scaled={
            term: income_factor for term in HIGH_INCOME_TERMS if term in logit.terms
        }
    )
    scored = probit.predict(logit.predict(households, "p_logit"), "p_probit")
    scored = logit.predict(
        policy_model.predict(scored, "p_policy"), "p_five_rooms", at={"rooms": 5}
    )
    return scored.select("household_id", "wave", *probability_columns)


@job
def heating_multinomial_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multinomial logit model of the choice among all heating systems."""
    terms = ["income", "agehed", "rooms"]
    households = checkpoint(read_waves(spark, data_dir, "depvar", *terms).dropna())
    equations = attempt(multinomial_logit, households, "depvar", terms)
    schema = "alternative string, term string, estimate double, std_error double, log_lik double, n_obs bigint"
    return create_local_df(
        spark, labelled_records(equations or {}, "alternative"), schema
    )


@job
def income_class_ordered_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordered logit and ordered probit models of household income class."""
    terms = ["agehed", "rooms"]
    households = checkpoint(read_waves(spark, data_dir, "income", *terms).dropna())
    models = _fit_logit_and_probit(ordered_choice, households, "income", terms)
    schema = "link string, term string, estimate double, std_error double, log_lik double, n_obs bigint"
    return create_local_df(spark, labelled_records(models, "link"), schema)


@job
def plan_dynamic_logit(
    spark: SparkSession, data_dir: str, *, discount: float = 0.95
) -> DataFrame:
    """Fit a dynamic logit model of service plan choice, estimating the appliance age effect and switching cost."""
    waves = read_waves(spark, data_dir, "choice", "prev_choice", "unit_age")
    valid_choices = waves.filter("choice IN (1, 2) AND prev_choice IN (1, 2)")
    model = attempt(
        dynamic_logit,
        valid_choices,
        HOUSEHOLD_WAVE_PANEL,
        "choice = 2",
        "prev_choice = 2",
        ["unit_age"],
        discount,
    )
    schema = (
        "term string, estimate double, log_lik double, n_obs bigint, n_entities bigint"
    )
    return coefficient_table(spark, model, schema).withColumnRenamed(
        "n_entities", "n_households"
    )


def _read_heating_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    waves = read_waves(
        spark, data_dir, "depvar", "income", "agehed", "rooms", "district"
    )
    return checkpoint(waves.withColumn("electric", expr(IS_ELECTRIC)).dropna())


def _fit_heating_models(households: DataFrame) -> dict[str, IndexModel | None]:
    terms = as_terms(["agehed", "rooms"]) | build_dummy_expressions(
        collect_factor_levels(households, ["income", "district"])
    )
    return _fit_logit_and_probit(glm, households, "electric", terms)


def _fit_logit_and_probit(
    estimator: Callable[..., Estimates], df: DataFrame, outcome: str, terms: Terms
) -> dict:
    fit_tasks = [
        functools.partial(attempt, estimator, df, outcome, terms, link)
        for link in LINKS
    ]
    return dict(zip(LINKS, run_concurrently(df.sparkSession, fit_tasks)))
