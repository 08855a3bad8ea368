"""Pivoting, unpivoting, frequency tables and cross-tabulation."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ceteris.expressions import literal, quoted
from ceteris.operators.joins import tiled_cross_join
from ceteris.workspace import checkpoint


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric ``columns`` into ``variable`` and ``value``, casting values to double."""
    stack_args = ", ".join(
        f"{literal(name)}, double({quoted(name)})" for name in columns
    )
    return df.selectExpr(
        *map(quoted, id_cols),
        f"stack({len(columns)}, {stack_args}) AS (variable, value)",
    )


def pivot_wide(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    value_col: str,
    levels: Mapping[Any, str],
) -> DataFrame:
    """Pivot ``value_col`` into one column per level, named by ``levels``. Other levels are ignored.

    Values are never combined: the job fails if a cell has more than one non-null value.
    """
    index_json = f"to_json(struct({', '.join(map(quoted, index))}))"

    def build_cell_sql(level: Any, name: str) -> str:
        value_sql = (
            f"if({quoted(pivot_col)} = {literal(level)}, {quoted(value_col)}, NULL)"
        )
        error_sql = f"raise_error(concat('two values for one cell: ', {literal(name)}, ' of ', {index_json}))"
        return f"if(count({value_sql}) > 1, {error_sql}, max({value_sql})) AS {quoted(name)}"

    filtered_df = df.filter(col(pivot_col).isin(list(levels)))
    return filtered_df.groupBy(*index).agg(
        *[expr(build_cell_sql(level, name)) for level, name in levels.items()]
    )


def frequencies(df: DataFrame, column: str, decimals: int = 4) -> DataFrame:
    """Return each value's count (``n_rows``) and ``fraction`` of all rows, using exact half-up rounding."""
    counts_df = df.groupBy(column).agg(count("*").alias("n_rows"))
    total = counts_df.agg(F.sum("n_rows")).scalar()
    fraction = F.round(col("n_rows").cast("decimal(19, 0)") / total, decimals)
    return counts_df.withColumn("fraction", fraction.cast("double"))


def crosstab(df: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Compute ``n_rows`` and ``row_share`` for every combination of non-null levels, including zero counts."""
    keys = [row_key, column_key]
    counts_df = checkpoint(
        df.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("n_rows"))
    )
    totals_df = counts_df.groupBy(row_key).agg(F.sum("n_rows").alias("row_total"))
    grid_df = tiled_cross_join(totals_df, counts_df.select(column_key).distinct())
    cells_df = grid_df.join(counts_df, keys, "left").fillna({"n_rows": 0})
    return cells_df.select(*keys, "n_rows", expr("n_rows / row_total AS row_share"))
