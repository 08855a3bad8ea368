"""Tests for equality of means, computed from per-group moments."""

import math
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ceteris.models.distributions import f_p_value, two_sided_p_value


@dataclass(frozen=True)
class MeanTestResult:
    """A test result. Only ``n_obs`` is set if the test is undefined due to too few rows or zero variance."""

    n_obs: int
    statistic: float | None = None
    df1: float | None = None
    df2: float | None = None
    p_value: float | None = None


def t_test(
    df: DataFrame,
    value_col: str,
    group_col: str,
    level_a: Any,
    level_b: Any,
    pooled: bool = False,
) -> MeanTestResult:
    """Run a two-sided t-test of ``level_a`` minus ``level_b``: Welch's by default, or Student's if ``pooled``."""
    filtered_df = df.filter(col(group_col).isin(level_a, level_b))
    groups = {
        row.level: row
        for row in _group_moments(filtered_df, value_col, group_col).collect()
    }
    n_obs = sum(row.n for row in groups.values())
    if len(groups) < 2 or min(row.n for row in groups.values()) < 2:
        return MeanTestResult(n_obs)
    a, b = groups[level_a], groups[level_b]
    if a.squares + b.squares == 0:
        return MeanTestResult(n_obs)
    if pooled:
        dof = n_obs - 2.0
        variance = (a.squares + b.squares) / dof * (1 / a.n + 1 / b.n)
    else:
        var_mean_a, var_mean_b = (row.squares / (row.n - 1) / row.n for row in (a, b))
        variance = var_mean_a + var_mean_b
        dof = variance**2 / (var_mean_a**2 / (a.n - 1) + var_mean_b**2 / (b.n - 1))
    statistic = (a.mean - b.mean) / math.sqrt(variance)
    return MeanTestResult(
        n_obs, statistic, dof, None, two_sided_p_value(statistic, dof)
    )


def anova(df: DataFrame, value_col: str, group_col: str) -> MeanTestResult:
    """Run a one-way ANOVA over all non-null groups. Supports any number of groups."""
    moments_df = _group_moments(df, value_col, group_col)
    grand_mean = moments_df.selectExpr("sum(n * mean) / sum(n)").scalar()
    agg_exprs = [
        "count(*)",
        "ifnull(sum(n), 0)",
        "sum(squares)",
        "sum(n * pow(mean - overall, 2))",
    ]
    n_groups, n_obs, within_ss, between_ss = (
        moments_df.withColumn("overall", grand_mean).selectExpr(*agg_exprs).first()
    )
    if n_groups < 2 or within_ss == 0:
        return MeanTestResult(n_obs)
    df1, df2 = n_groups - 1.0, float(n_obs - n_groups)
    statistic = (between_ss / df1) / (within_ss / df2)
    return MeanTestResult(n_obs, statistic, df1, df2, f_p_value(statistic, df1, df2))


def _group_moments(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    complete_df = df.selectExpr(
        f"{group_col} AS level", f"double({value_col}) AS y"
    ).dropna()
    return complete_df.groupBy("level").agg(
        expr("count(*) AS n"),
        expr("avg(y) AS mean"),
        expr("if(min(y) < max(y), var_pop(y) * count(*), 0D) AS squares"),
    )
