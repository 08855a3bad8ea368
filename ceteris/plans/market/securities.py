"""Securities, their market values and the distribution of their returns."""

import datetime
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, year

from ceteris.frames import spread
from ceteris.functions.dates import truncate_to_month
from ceteris.operators.charts import histogram, kernel_density
from ceteris.operators.joins import join_valid_at
from ceteris.operators.relational import union_by_name, deduplicate_by_key
from ceteris.operators.user_functions import (
    UserFunction,
    expand_rows,
    map_values,
    reduce_group,
)
from ceteris.plans.catalog import job
from ceteris.plans.market.timeliness import STANDARD_STATEMENT_FILTER
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.tables import read_table
from ceteris.workspace import checkpoint


@job
def statements_with_securities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each annual statement to its year-end market value, keeping unmatched statements."""
    statements = read_table(spark, data_dir, "fundamentals").where(
        STANDARD_STATEMENT_FILTER
    )
    statements = statements.select("gvkey", "datadate", "ceq").distinct()
    links = (
        read_table(spark, data_dir, "firm_links")
        .select("gvkey", "permno", "linkdt", "linkenddt")
        .distinct()
    )
    matches = join_valid_at(
        statements, links, "gvkey", "datadate", "linkdt", "linkenddt", "left"
    )
    linked = matches.groupBy(*statements.columns).agg(F.min("permno").alias("permno"))

    values = read_table(spark, data_dir, "stock_months").select(
        "permno",
        truncate_to_month("ret_date").alias("month"),
        "ret_date",
        expr("abs(prc) * shrout / 1000 AS market_value"),
    )
    joined = linked.withColumn("month", truncate_to_month("datadate")).join(
        values.distinct(), ["permno", "month"], "left"
    )
    latest = deduplicate_by_key(
        joined.select(*linked.columns, "ret_date", "market_value"),
        ["gvkey", "datadate"],
        ["ret_date"],
    )
    return OutputFolder(spark, out_dir).export("statements_with_securities", latest)


def months_of_spell(spell: dict) -> Iterator[datetime.date]:
    """Yield the first day of each month that overlaps a name spell (a company name's validity period)."""
    start_month, end_month = (
        12 * date.year + date.month - 1
        for date in (spell["namedt"], spell["nameenddt"])
    )
    return (
        datetime.date(month // 12, month % 12 + 1, 1)
        for month in range(start_month, end_month + 1)
    )


def compounded(returns: pd.Series) -> float:
    return (1 + returns.to_numpy()).prod() - 1


def verdict_on(spell_return: float) -> str:
    return "loss" if spell_return < 0 else "no loss"


@job
def custom_function_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    expand: UserFunction = UserFunction(months_of_spell, "date"),
    combine: UserFunction = UserFunction(compounded, "double"),
    label: UserFunction = UserFunction(verdict_on, "string"),
) -> DataFrame:
    """Compute the return over each company name's validity period, using three pluggable UDFs.

    ``expand`` explodes a period into months, ``combine`` aggregates its returns in date order (at most one
    return per calendar day), and ``label`` classifies the result.
    """
    spells = spread(
        checkpoint(read_table(spark, data_dir, "security_names").distinct())
    )
    months = expand_rows(spells, expand, "month").select(
        "permno", "namedt", truncate_to_month("month").alias("month")
    )
    returns = _read_monthly_returns(spark, data_dir).withColumn(
        "month", truncate_to_month("ret_date")
    )
    # Force a sort-merge join: Spark estimates the exploded size from the input and would broadcast far too much data.
    result = (
        months.hint("merge")
        .join(returns, ["permno", "month"])
        .groupBy("permno", "namedt")
    )
    result = result.agg(
        count("*").alias("n_returns"),
        reduce_group(combine, "ret", "ret_date").alias("spell_ret"),
    )
    return result.withColumn("verdict", map_values(label, "spell_ret"))


@job
def security_id_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """List which of the three market tables contain each security, along with its total row count."""
    tables = ["stock_months", "security_names", "firm_links"]
    security_ids = union_by_name(
        {name: read_table(spark, data_dir, name).select("permno") for name in tables}
    )
    source_counts = security_ids.groupBy("permno", "source").count()
    return source_counts.groupBy("permno").agg(
        expr("sum(count) AS n_rows"),
        expr("int(count(*)) AS n_sources"),
        expr("array_join(sort_array(collect_list(source)), ',') AS sources"),
    )


@job
def return_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Compute a histogram of monthly returns for each calendar year, using shared bin edges."""
    returns = _read_monthly_returns(spark, data_dir).withColumn(
        "ret_year", year("ret_date")
    )
    return histogram(returns, "ret", bins, ["ret_year"])


@job
def return_density(
    spark: SparkSession, data_dir: str, *, points: int = 512
) -> DataFrame:
    """Compute a kernel density estimate of monthly returns on an evenly spaced grid."""
    return kernel_density(_read_monthly_returns(spark, data_dir), "ret", points)


def _read_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    months = read_table(spark, data_dir, "stock_months")
    return (
        months.select("permno", "ret_date", "ret").where("ret IS NOT NULL").distinct()
    )
