"""Delete, update, insert and upsert operations and constraint checks, with SQL null semantics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    when,
)

from ceteris.expressions import Expression, as_column, literal
from ceteris.operators.joins import lookup
from ceteris.workspace import checkpoint


def delete_where(df: DataFrame, condition: Expression = "true") -> DataFrame:
    """Remove the rows that match ``condition``. Rows where it evaluates to null are kept."""
    return df.filter(~coalesce(as_column(condition), lit(False)))


def update_where(
    df: DataFrame, condition: Expression, values: Mapping[str, Expression]
) -> DataFrame:
    """Update columns where ``condition`` is true. All expressions are evaluated against the original row."""
    condition = as_column(condition)
    return df.withColumns(
        {
            name: when(condition, as_column(value)).otherwise(df[name])
            for name, value in values.items()
        }
    )


def insert_rows(
    df: DataFrame, rows: DataFrame, defaults: Mapping[str, Expression] | None = None
) -> DataFrame:
    """Append ``rows``, filling missing columns with their default, or null if there is none."""
    if unknown_columns := set(rows.columns) - set(df.columns):
        raise ValueError(
            f"the table has no column {', '.join(sorted(unknown_columns))}"
        )
    fill_values = {
        name: as_column(value)
        for name, value in (defaults or {}).items()
        if name not in rows.columns
    }
    return df.unionByName(rows.withColumns(fill_values), allowMissingColumns=True)


def upsert_rows(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes``, which must have at most one row per non-null key.

    Each change replaces all target rows with the same key. ``outcome`` is 'updated', 'inserted' or 'kept'.
    """
    changes = checkpoint(changes)
    unchanged = lookup(target, changes.select(key), [key], "left_anti").withColumn(
        "outcome", lit("kept")
    )
    matched_keys = lookup(target.select(key), changes.select(key), [key], "left_semi")
    updated_keys = matched_keys.distinct().withColumn("outcome", lit("updated"))
    return unchanged.unionByName(
        changes.join(updated_keys, key, "left").fillna({"outcome": "inserted"})
    )


def flag_violations(
    df: DataFrame,
    checks: Mapping[str, Expression],
    unique: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Add ``broken_rules``, the names of the constraints that each row violates.

    A check fails when it is false, but not when it is null; write NOT NULL as ``x IS NOT NULL``. A
    ``unique`` constraint is violated by every row whose key is duplicated and has no missing values.
    """
    columns = df.columns
    violations = [when(~as_column(check), name) for name, check in checks.items()]
    for i, (name, key) in enumerate((unique or {}).items()):
        count_col = f"_copies_{i}"
        counts = df.select(*key).dropna().groupBy(*key).agg(count("*").alias(count_col))
        df = lookup(df, checkpoint(counts.filter(col(count_col) > 1)), key, "left")
        violations.append(when(isnotnull(count_col), name))
    return df.select(*columns, array_compact(array(*violations)).alias("broken_rules"))


def count_violations(flagged: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Count violating rows and checked rows, returning one row per rule plus an overall 'any' row."""
    conditions = {
        rule: f"array_contains(broken_rules, {literal(rule)})" for rule in rules
    }
    conditions["any"] = "size(broken_rules) > 0"
    counts = ", ".join(
        f"{literal(rule)}, count_if({condition})"
        for rule, condition in conditions.items()
    )
    totals = flagged.selectExpr(f"map({counts}) AS counts", "count(*) AS n_checked")
    return totals.selectExpr(
        "explode(counts) AS (rule_name, n_violations)", "n_checked"
    )
