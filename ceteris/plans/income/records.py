"""Feature preparation and weighted summary statistics for census records."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, trim

from ceteris.expressions import as_terms, literal
from ceteris.features.dummies import build_dummy_expressions, collect_factor_levels
from ceteris.frames import create_local_df
from ceteris.functions.categorical import collapse_levels, indicator
from ceteris.models.moments import Moments
from ceteris.models.rows import NumericRows
from ceteris.operators.relational import trim_text
from ceteris.operators.summaries import weighted_mean
from ceteris.plans.catalog import job
from ceteris.plans.downloads.files import CENSUS_FILE_LAYOUT
from ceteris.sources.lines import Layout, split_on_commas
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.tables import read_table
from ceteris.workspace import checkpoint

FACTORS = [
    "education",
    "marital_status",
    "race",
    "workclass",
    "occupation",
    "relationship",
    "sex",
]
NUMBERS = ["age", "capital_gain", "capital_loss", "work_hours"]

# Census categories to collapse for modelling, as {column: {new level: original levels}}.
LEVEL_GROUPS = {
    "education": {
        "Advanced": ["Masters", "Doctorate", "Prof-school"],
        "SomeCollege": ["Some-college", "Assoc-acdm", "Assoc-voc"],
        "HSgrad": ["HS-grad", "12th"],
        "HSdrop": ["Preschool", "1st-4th", "5th-6th", "7th-8th", "9th", "10th", "11th"],
    },
    "marital_status": {
        "Married": ["Married-civ-spouse", "Married-spouse-absent", "Married-AF-spouse"],
        "Divorced": ["Separated"],
        "NeverMarried": ["Never-married"],
    },
    "race": {"Asian": ["Asian-Pac-Islander"], "Other": ["Amer-Indian-Eskimo"]},
    "workclass": {
        "SelfEmp": ["Self-emp-not-inc", "Self-emp-inc"],
        "Gov": ["Federal-gov", "Local-gov", "State-gov"],
        "Other": ["Without-pay", "Never-worked", "?"],
    },
    "occupation": {
        "BlueCollar": [
            "?",
            "Craft-repair",
            "Farming-fishing",
            "Handlers-cleaners",
            "Machine-op-inspct",
            "Transport-moving",
        ],
        "WhiteCollar": [
            "Adm-clerical",
            "Exec-managerial",
            "Prof-specialty",
            "Sales",
            "Tech-support",
        ],
        "Services": [
            "Armed-Forces",
            "Other-service",
            "Priv-house-serv",
            "Protective-serv",
        ],
    },
}


def read_census(
    spark: SparkSession, data_dir: str, from_files: bool = False
) -> DataFrame:
    """Read the census table or, if ``from_files`` is set, headerless CSV files with '?' values preserved."""
    if from_files:
        return Layout(CENSUS_FILE_LAYOUT.schema).read_numbered(
            spark, data_dir, split_on_commas(), "person_id"
        )
    return read_table(spark, data_dir, "census")


def recoded(census: DataFrame) -> DataFrame:
    """Drop records with a null predictor or label and collapse rare levels, treating '?' as a level."""
    people = trim_text(
        census.select("person_id", *FACTORS, *NUMBERS, "high_earner").dropna()
    )
    collapsed = {
        name: collapse_levels(name, groups) for name, groups in LEVEL_GROUPS.items()
    }
    return _add_label_and_splits(people.withColumns(collapsed))


def complete_cases(census: DataFrame) -> DataFrame:
    """Drop records with any null or '?' value, and collapse marital status and race to three levels each."""
    people = trim_text(census).replace("?", None).dropna()
    marital_sql = (
        "CASE WHEN startswith(marital_status, 'Married-') THEN 'Married' "
        "WHEN marital_status = 'Never-married' THEN 'Never-Married' ELSE 'Other' END"
    )
    race_sql = "if(race IN ('White', 'Black'), race, 'Other')"
    return _add_label_and_splits(
        people.withColumns(
            {"marital_status": expr(marital_sql), "race": expr(race_sql)}
        )
    )


@job
def census_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode income records for modelling, and assign the test split and cross-validation folds."""
    return recoded(read_census(spark, data_dir))


@job
def census_design_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the complete-case design matrix, standardised by training statistics, and summarise its terms.

    Each person's ``features`` array is ordered by ``term_no`` in the saved summary.
    """
    people = checkpoint(complete_cases(read_census(spark, data_dir)))
    terms = as_terms(NUMBERS) | build_dummy_expressions(
        collect_factor_levels(people.filter("NOT is_test"), FACTORS)
    )
    moments = Moments.by_label(NumericRows.of(people, ["is_test", *terms.values()]))
    all_nan = np.full(len(terms), np.nan)
    mean, test_mean = (
        moments[is_test].mean if is_test in moments else all_nan for is_test in (0, 1)
    )
    sd = moments[0].deviation() if 0 in moments and moments[0].n > 1 else all_nan

    out = OutputFolder(spark, out_dir)
    z_scores = ", ".join(
        f"({term} - {literal(centre)}) / {literal(scale)}" if scale > 0 else "0D"
        for term, centre, scale in zip(terms.values(), mean, sd)
    )
    out.save(
        "design_matrix",
        people.selectExpr(
            "person_id", "label", "is_test", f"array({z_scores}) AS features"
        ),
    )
    stats = {
        "train_mean": mean,
        "train_sd": sd,
        "test_mean": (test_mean - mean) / np.where(sd > 0, sd, np.nan),
    }
    records = [
        {"term_no": i, "term": term}
        | {name: values[i] for name, values in stats.items() if np.isfinite(values[i])}
        for i, term in enumerate(terms)
    ]
    schema = (
        "term_no int, term string, train_mean double, train_sd double, test_mean double"
    )
    return out.save("design_terms", create_local_df(spark, records, schema)).drop(
        "term_no"
    )


@job
def weighted_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survey-weighted mean weekly hours by country of birth, with null hours skipped or zero-filled."""
    weighted = read_census(spark, data_dir).filter("fnlwgt > 0")
    return weighted.groupBy(trim("native_country").alias("native_country")).agg(
        expr("count(*) AS n_persons"),
        expr("sum(fnlwgt) AS total_weight"),
        weighted_mean("work_hours", "fnlwgt").alias("mean_hours"),
        weighted_mean("work_hours", "fnlwgt", zero_fill=True).alias(
            "mean_hours_zero_filled"
        ),
    )


def _add_label_and_splits(people: DataFrame) -> DataFrame:
    """Add the label, hold out every fifth person ID for testing, and assign the rest to three folds."""
    return people.select(
        "person_id",
        *FACTORS,
        *NUMBERS,
        indicator("high_earner = '>50K'").alias("label"),
        expr("person_id % 5 = 0 AS is_test"),
        expr("if(person_id % 5 = 0, NULL, int(pmod(person_id, 3))) AS fold"),
    )
