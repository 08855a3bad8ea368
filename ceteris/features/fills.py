"""Missing value imputation using a fitted statistic or a constant per column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from ceteris.expressions import literal, quoted
from ceteris.features.base import DeriveColumns, FeatureStep, compute_column_stats


class FillMean(FeatureStep):
    """Fill nulls with the column mean. Columns that are entirely null during fitting are not imputed."""

    def learn(self, df: DataFrame) -> dict[str, str]:
        means = compute_column_stats(df, list(self.columns), "avg")
        return {
            self.columns[name]: _filled(name, mean) for name, (mean,) in means.items()
        }


class FillMode(FeatureStep):
    """Fill nulls with the most frequent value, breaking ties by the smallest value."""

    def learn(self, df: DataFrame) -> dict[str, str]:
        return {
            output_col: _filled(name, _compute_mode(df, name))
            for name, output_col in self.columns.items()
        }


def flag_and_fill(
    column: str, value: str | float, flag_col: str, output_col: str
) -> DeriveColumns:
    """Build a step that adds a 0/1 missing indicator in ``flag_col`` and fills nulls with a constant."""
    return DeriveColumns(
        {flag_col: f"int({quoted(column)} IS NULL)", output_col: _filled(column, value)}
    )


def _filled(column: str, value: str | float | None) -> str:
    return f"coalesce({quoted(column)}, {literal(value)})"


def _compute_mode(df: DataFrame, column: str) -> str | float | None:
    # Avoid Spark's ``mode``, which would buffer every distinct value in a single task.
    counts_df = (
        df.selectExpr(f"{quoted(column)} AS level").dropna().groupBy("level").count()
    )
    mode_row = counts_df.orderBy(desc("count"), "level").first()
    return mode_row and mode_row.level
