"""Aggregate reports and ad hoc queries over the portfolio."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ceteris.operators.association import jaccard
from ceteris.operators.charts import bin_2d
from ceteris.operators.edits import delete_where
from ceteris.operators.relational import union_by_name, query_views
from ceteris.operators.reshape import crosstab, frequencies
from ceteris.operators.summaries import total
from ceteris.plans.catalog import job
from ceteris.plans.insurance.maintenance import HEADER_PREFIX
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.tables import read_table

# Earthquake, flood, fire and hurricane.
PERILS = ("eq", "fl", "fr", "hu")

VALUABLE_MASONRY_OR_PORT_HOMES = """
    SELECT policy_id, county, construction, tiv_2012 AS insured_value, tiv_2012 - tiv_2011 AS appreciation
    FROM portfolio
    WHERE tiv_2012 > (SELECT avg(tiv_2012) FROM portfolio)
      AND point_granularity BETWEEN 1 AND 4
      AND line <> 'Commercial'
      AND (construction IN ('Masonry', 'Reinforced Masonry') OR county ILIKE 'port %county')
"""


@job
def insurance_portfolio_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report county counts sorted by name, construction types by descending count, and the mean appreciation."""
    out = OutputFolder(spark, out_dir)
    raw_policies = read_table(spark, data_dir, "policies")
    policies = out.save(
        "portfolio", delete_where(raw_policies, col("policy_id") == HEADER_PREFIX)
    )
    out.save_csv("portfolio_preview", policies.limit(10))
    change_sql = "tiv_2012 - tiv_2011"
    sections = {
        "county": policies.groupBy(col("county").alias("label")).agg(
            expr("count(*) AS n_rows")
        ),
        "construction": frequencies(policies, "construction").toDF(
            "label", "n_rows", "figure"
        ),
        "appreciation": policies.selectExpr(
            f"count({change_sql}) AS n_rows", f"avg({change_sql}) AS figure"
        ),
    }
    report = union_by_name(sections, "section")
    return report.orderBy(
        "section", expr("if(section = 'construction', -n_rows, 0)"), "label"
    )


@job
def policy_search(
    spark: SparkSession, data_dir: str, *, sql: str = VALUABLE_MASONRY_OR_PORT_HOMES
) -> DataFrame:
    """Run an SQL query against the ``portfolio`` view; by default, find high-value masonry or port-county homes."""
    return query_views(
        spark, sql, {"portfolio": read_table(spark, data_dir, "policies")}
    )


@job
def county_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise insured value by county and line of business."""
    policies = read_table(spark, data_dir, "policies")
    return policies.groupBy("county", "line").agg(
        expr("count(*) AS n_rows"),
        expr("count(tiv_2012) AS n_valued"),
        expr("count(DISTINCT policy_id) AS n_policies"),
        expr("avg(tiv_2012) AS mean_value"),
        expr("min(tiv_2012) AS min_value"),
        expr("max(tiv_2012) AS max_value"),
        total("tiv_2012").alias("total_value"),
        expr("avg(tiv_2012 - tiv_2011) AS mean_change"),
    )


@job
def county_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each county's distinct policy count, median and winsorizing cut-offs in a single scan.

    Quantiles have a rank error of at most 0.05%; the distinct count error is typically under 1%.
    """
    policies = read_table(spark, data_dir, "policies")
    approx_stats = policies.groupBy("county").agg(
        expr("count(tiv_2012) AS n_values"),
        expr("hll_sketch_estimate(hll_sketch_agg(policy_id, 14)) AS approx_policies"),
        expr("percentile_approx(tiv_2012, array(0.01, 0.5, 0.99), 2000) AS cuts"),
    )
    return approx_stats.selectExpr(
        "* EXCEPT (cuts)", "cuts[0] AS p01", "cuts[1] AS p50", "cuts[2] AS p99"
    )


@job
def county_construction_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate county and construction type, including empty cells."""
    table = crosstab(read_table(spark, data_dir, "policies"), "county", "construction")
    return table.withColumnRenamed("row_share", "county_share")


@job
def coverage_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of coverage for each pair of perils."""
    coverage_conditions = {peril: f"{peril}_site_limit > 0" for peril in PERILS}
    similarity = jaccard(read_table(spark, data_dir, "policies"), coverage_conditions)
    return similarity.withColumnsRenamed({"var_a": "peril_a", "var_b": "peril_b"})


@job
def policy_location_bins(
    spark: SparkSession, data_dir: str, *, width: float = 0.25
) -> DataFrame:
    """Count insured properties in square and hexagonal spatial bins, each ``width`` degrees wide."""
    return bin_2d(
        read_table(spark, data_dir, "policies"),
        "point_longitude",
        "point_latitude",
        width,
    )
