"""Descriptive statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from ceteris.expressions import Expression, as_column, literal, quoted
from ceteris.operators.ordering import cumulative_counts, quantile, value_counts
from ceteris.operators.reshape import unpivot_numeric

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles per group and ``variable``."""
    keys = [*by, "variable"]
    moments_df = _aggregate_per_variable(
        df,
        columns,
        by,
        n_obs="count({})",
        n_missing="count_if({} IS NULL)",
        mean="avg(double({}))",
        sd="stddev_samp({})",
        min_value="double(min({}))",
        max_value="double(max({}))",
    )
    ranked_df = cumulative_counts(
        value_counts(unpivot_numeric(df, columns, by), "value", keys), keys
    )
    order_stats_df = ranked_df.groupBy(struct(*keys).alias("_key")).agg(
        count("*").alias("n_unique"),
        *[quantile(p).alias(name) for name, p in QUARTILES.items()],
    )
    joined_df = moments_df.withColumn("_key", struct(*keys)).join(
        order_stats_df, "_key", "left"
    )
    return joined_df.drop("_key").fillna({"n_unique": 0})


def missingness(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_missing`` and ``missing_rate`` per group and ``variable``."""
    counts_df = _aggregate_per_variable(
        df, columns, by, n_rows="count(*)", n_missing="count(*) - count({})"
    )
    return counts_df.withColumn("missing_rate", expr("try_divide(n_missing, n_rows)"))


def weighted_mean(
    value: Expression, weight: Expression, zero_fill: bool = False
) -> Column:
    """Return a weighted mean aggregate. Null values are skipped, or treated as 0 with ``zero_fill``."""
    value = as_column(value)
    weight = as_column(weight).cast("double")
    if zero_fill:
        value = coalesce(value, lit(0))
    return try_divide(F.sum(weight * value), F.sum(when(value.isNotNull(), weight)))


def total(value: Expression) -> Column:
    """Return a sum aggregate as a double, with 0 instead of null when there are no values."""
    return coalesce(F.sum(as_column(value).cast("double")), lit(0.0))


def share_pct(numerator: Expression, denominator: Expression) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return when(denominator > 0, 100 * as_column(numerator) / denominator)


def _aggregate_per_variable(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], **agg_templates: str
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot the small result to one row per group and variable."""

    def build_summary_sql(column: str) -> str:
        agg_exprs = [
            f"{template.format(quoted(column))} AS {name}"
            for name, template in agg_templates.items()
        ]
        return f"struct({literal(column)} AS variable, {', '.join(agg_exprs)})"

    summaries_df = df.groupBy(*by).agg(
        expr(f"array({', '.join(map(build_summary_sql, columns))}) AS _summaries")
    )
    return summaries_df.select(*by, inline("_summaries"))
