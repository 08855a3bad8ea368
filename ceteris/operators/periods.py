"""Time series resampling, compounding and discounting."""

from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    explode,
    expr,
    last_day,
    lead,
    lit,
    months_between,
    product,
    sequence,
    trunc,
    year,
)

from ceteris.expressions import Expression, as_column
from ceteris.functions.dates import truncate_to_month
from ceteris.operators.panel import EntityHistory

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def expand_months(
    df: DataFrame, end: Expression, months: int, output_col: str = "month"
) -> DataFrame:
    """Explode each row to one per month start, for ``months`` calendar months through the month of ``end``."""
    last_month = truncate_to_month(end)
    return df.withColumn(
        output_col,
        explode(
            array(*[add_months(last_month, offset) for offset in range(1 - months, 1)])
        ),
    )


def compound_returns(
    periods_df: DataFrame,
    returns_df: DataFrame,
    entity_col: str,
    end_col: str,
    date_col: str,
    return_col: str,
    months: int,
    output_col: str,
) -> DataFrame:
    """Add each period's compound return over the ``months`` calendar months through ``end_col``.

    ``periods_df`` must have distinct rows, and ``returns_df`` one row per entity and date. Periods with fewer than
    ``months`` returns are dropped. Joining on calendar year shuffles a period once or twice instead of once per month.
    """
    start_date = add_months(truncate_to_month(end_col), 1 - months)
    end_date = last_day(end_col)
    period_years_df = periods_df.withColumn(
        "_year", explode(sequence(year(start_date), year(end_date)))
    )
    factors_df = returns_df.selectExpr(
        entity_col,
        f"year({date_col}) AS _year",
        f"{date_col} AS _day",
        f"1 + {return_col} AS _factor",
    ).dropna()
    matched_df = period_years_df.join(factors_df, [entity_col, "_year"]).filter(
        col("_day").between(start_date, end_date)
    )
    compounded_df = matched_df.groupBy(*periods_df.columns).agg(
        (product("_factor") - 1).alias(output_col), expr("count(*) AS _n")
    )
    return compounded_df.filter(f"_n >= {months}").drop("_n")


def present_value(
    amount: Expression, period: Expression, discount_factor: float
) -> Column:
    """Return an aggregate expression for the sum of ``discount_factor ** period * amount``."""
    return F.sum(F.pow(lit(discount_factor), as_column(period)) * as_column(amount))


def resample(
    df: DataFrame,
    entity_col: str,
    date_col: str,
    value_col: str,
    period: Literal["month", "quarter", "year"] = "quarter",
    drop_last: bool = True,
) -> DataFrame:
    """Compute ``mean_value`` per entity and calendar period, identified by ``period_start``.

    Empty periods within an entity's date range get a row with a null mean. ``drop_last`` excludes the
    entity's last period, which may be incomplete. Only the aggregated rows are sorted, so the sort size is
    bounded by the number of calendar periods.
    """
    step = MONTHS_PER_PERIOD[period]
    means_df = df.groupBy(entity_col, trunc(date_col, period).alias("_start")).agg(
        avg(value_col).alias("_mean")
    )
    next_start = lead("_start").over(Window.partitionBy(entity_col).orderBy("_start"))
    intervals_df = means_df.withColumn(
        "_months", months_between(next_start, "_start").cast("int")
    )
    intervals_df = (
        intervals_df.dropna(subset="_months")
        if drop_last
        else intervals_df.fillna({"_months": step})
    )
    return intervals_df.selectExpr(
        "*", f"explode(sequence(0, _months - {step}, {step})) AS _offset"
    ).selectExpr(
        entity_col,
        "add_months(_start, _offset) AS period_start",
        "if(_offset = 0, _mean, NULL) AS mean_value",
    )


def growth_rates(resampled_df: DataFrame, entity_col: str) -> DataFrame:
    """Add per-period ``growth`` and ``demeaned_growth`` (minus the entity mean) to :func:`resample` output."""
    entity_window = Window.partitionBy(entity_col)
    growth = EntityHistory(
        entity_window.orderBy("period_start"), "period_start"
    ).growth("mean_value")
    growth_df = resampled_df.withColumn("growth", growth)
    return growth_df.withColumn(
        "demeaned_growth", col("growth") - avg("growth").over(entity_window)
    )


def last_complete_period(
    df: DataFrame, time_col: str, required_cols: list[str], min_rows: int
) -> Any:
    """Return the latest period where at least ``min_rows`` rows have all ``required_cols`` populated, or None."""
    counts_df = df.dropna(subset=required_cols).groupBy(time_col).count()
    return counts_df.filter(col("count") >= min_rows).agg(F.max(time_col)).first()[0]
