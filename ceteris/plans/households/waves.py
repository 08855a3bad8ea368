"""Earnings interpolation, present values and random splits for the household panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, when

from ceteris.operators.panel import Panel
from ceteris.operators.periods import present_value
from ceteris.operators.splits import assign_split, fold_number
from ceteris.plans.catalog import job
from ceteris.sources.tables import read_table

HOUSEHOLD_WAVE_PANEL = Panel("household_id", "wave", era="floor(wave / 1000)")


def read_waves(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the household and wave keys with the given columns, dropping exact duplicates."""
    return (
        read_table(spark, data_dir, "household_waves")
        .select("household_id", "wave", *columns)
        .distinct()
    )


@job
def earnings_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill interior gaps in each household's earnings by linear interpolation."""
    filled = HOUSEHOLD_WAVE_PANEL.interpolate(
        read_waves(spark, data_dir, "earnings"), "earnings", "earnings_filled"
    )
    return filled.selectExpr(
        "* EXCEPT (earnings)",
        "earnings IS NULL AND earnings_filled IS NOT NULL AS interpolated",
    )


@job
def earnings_present_value(
    spark: SparkSession, data_dir: str, *, discount: float = 0.95
) -> DataFrame:
    """Compute the present value of each household's non-null earnings as of the year before its first wave."""
    by_household = read_waves(spark, data_dir, "earnings").groupBy("household_id")
    return by_household.agg(
        count("earnings").alias("n_waves"),
        present_value("earnings", "wave", discount).alias("present_value"),
    )


@job
def household_split_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    fractions: tuple[float, ...] = (0.6, 0.2, 0.2),
    folds: int = 10,
    seed: int = 100,
) -> DataFrame:
    """Randomly split by household into training, validation and test sets, and assign training households to folds.

    Two fractions give a train/test split, and one gives a random sample.
    """
    split_names = {1: ["train"], 2: ["train", "test"]}.get(
        len(fractions), ["train", "validation", "test"]
    )
    split_fractions = dict(zip(split_names, fractions, strict=True))
    assignments = assign_split(
        read_waves(spark, data_dir), ["household_id"], split_fractions, seed
    )
    return assignments.withColumn(
        "fold",
        when(expr("split_name = 'train'"), fold_number(["household_id"], folds, seed)),
    )
