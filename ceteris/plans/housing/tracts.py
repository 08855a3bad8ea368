"""Census tract input data for the housing models."""

from pyspark.sql import DataFrame, SparkSession

from ceteris.plans.downloads.files import HOUSING_FILE_LAYOUT
from ceteris.sources.lines import split_on_whitespace
from ceteris.sources.tables import read_table

# The thirteen predictors of a tract's median home value, in schema order.
PREDICTORS = [
    "crim",
    "zn",
    "indus",
    "chas",
    "nox",
    "rm",
    "age",
    "dis",
    "rad",
    "tax",
    "ptratio",
    "b",
    "lstat",
]


def read_tracts(
    spark: SparkSession, data_dir: str, from_files: bool = False
) -> DataFrame:
    """Read tracts with no nulls and a positive ``medv``, adding ``log_medv`` and ``is_test`` (every fifth tract ID).

    With ``from_files``, ``data_dir`` contains headerless text files, and tract IDs are assigned in file order.
    """
    if from_files:
        tracts = HOUSING_FILE_LAYOUT.read_numbered(
            spark, data_dir, split_on_whitespace(), "tract_id"
        )
    else:
        tracts = read_table(spark, data_dir, "tracts")
    valid_tracts = (
        tracts.select("tract_id", *PREDICTORS, "medv").dropna().filter("medv > 0")
    )
    return valid_tracts.selectExpr(
        "*", "ln(medv) AS log_medv", "tract_id % 5 = 0 AS is_test"
    )
