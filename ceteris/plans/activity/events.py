"""Event counts by calendar period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ceteris.functions.dates import truncate_to_month, to_epoch, utc_to_local, weekday
from ceteris.plans.catalog import job
from ceteris.sources.tables import read_table


@job
def event_calendar_profile(
    spark: SparkSession, data_dir: str, *, zone: str = "America/Chicago"
) -> DataFrame:
    """Count events by month and day of the week in the given time zone."""
    events_df = read_table(spark, data_dir, "events").filter("ts IS NOT NULL")
    local_date = utc_to_local("ts", zone).cast("date")
    counts_df = events_df.groupBy(
        truncate_to_month(local_date).alias("month_start"),
        weekday(local_date).alias("weekday_no"),
    ).agg(expr("count(*) AS n_events"), to_epoch("min(ts)").alias("first_epoch"))
    return counts_df.selectExpr("*", "add_months(month_start, 1) AS next_month")
