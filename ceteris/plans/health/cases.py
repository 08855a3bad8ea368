"""Daily rates from cumulative disease reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ceteris.operators.panel import Panel
from ceteris.operators.relational import deduplicate_by_key
from ceteris.plans.catalog import job
from ceteris.sources.tables import read_table

AREA_DAY_PANEL = Panel("area_id", "report_date", era="floor(year(report_date) / 10)")
REPORT_KEY = ["area_id", "report_date"]
# Deduplication keeps the report that sorts highest on these columns for each area and day.
REPORT_ORDER_COLUMNS = ["received_at", "confirmed", "deaths"]
DAYS_PER_WEEK = 7


@job
def case_rolling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each area's cumulative counts to daily cases and fatality rates, with centred 7-day moving averages."""
    reports = deduplicate_by_key(
        read_table(spark, data_dir, "case_counts"), REPORT_KEY, REPORT_ORDER_COLUMNS
    )
    rates = AREA_DAY_PANEL.derive(
        reports,
        1 + DAYS_PER_WEEK // 2,
        lambda window: {
            "new_cases": window.difference("confirmed"),
            "new_deaths": window.difference("deaths"),
        },
        lambda window: {"fatality_rate": expr("try_divide(new_deaths, new_cases)")},
        lambda window: {
            "cases_avg7": window.centred_mean("new_cases", DAYS_PER_WEEK),
            "fatality_avg7": window.centred_mean("fatality_rate", DAYS_PER_WEEK),
        },
    )
    return rates.drop(*REPORT_ORDER_COLUMNS)
