"""Incremental loading of monthly returns into a year-partitioned table for downstream stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit, year

from ceteris.functions.probability import zero_below
from ceteris.operators.relational import union_by_name
from ceteris.plans.catalog import job
from ceteris.plans.market.study import FIRST_LATE_YEAR, FIRST_YEAR, LAST_YEAR
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.partitioned import PeriodPartitionedTable
from ceteris.sources.tables import read_table


@job
def returns_store_by_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load_until: str = "2024-06-30",
    refresh_from: int = 2024,
    early_years: tuple[int, int] = (FIRST_YEAR, FIRST_LATE_YEAR - 1),
    late_years: tuple[int, int] = (FIRST_LATE_YEAR, LAST_YEAR),
) -> DataFrame:
    """Write deduplicated monthly returns partitioned by year, refresh recent partitions, and summarise three samples.

    The table is ``returns_by_year.parquet`` in the output folder. The initial load runs only if it does not exist.
    """
    months = read_table(spark, data_dir, "stock_months").select(
        "permno", "ret_date", "ret", "prc", "shrout"
    )
    returns = months.distinct().withColumn("ret_year", year("ret_date"))
    table = PeriodPartitionedTable(
        spark,
        OutputFolder(spark, out_dir).path("returns_by_year.parquet"),
        returns.schema,
        "ret_year",
    )
    if not table.exists():
        table.refresh(
            returns.filter(col("ret_date") <= lit(first_load_until).cast("date"))
        )
    # Filter on the date to allow predicate pushdown; a filter on the derived year would not be pushed down.
    table.refresh(
        returns.filter(f"ret_date >= make_date({refresh_from}, 1, 1)"),
        first=refresh_from,
    )

    samples = {
        "all": table.read(),
        "early": table.read(*early_years),
        "late": table.read(*late_years),
    }
    return (
        union_by_name(samples, "sample_name")
        .groupBy("sample_name", "ret_year")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT permno) AS n_securities"),
            expr("count(ret) AS n_returns"),
            zero_below(avg("ret")).alias("mean_ret"),
            expr("max(ret_date) AS last_date"),
        )
    )
