"""Helpers for building Spark SQL expressions from data-derived names and values."""

import math
import numbers
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr

Expression = Column | str
Terms = Mapping[str, Expression] | Sequence[str]


def as_column(expression: Expression) -> Column:
    """Convert a SQL string to a Column, or return an existing Column unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def as_terms(terms: Terms) -> dict[str, Expression]:
    """Normalize ``terms`` to a dict of named expressions. A list is treated as existing column names."""
    return (
        dict(terms)
        if isinstance(terms, Mapping)
        else {name: quoted(name) for name in terms}
    )


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so downstream filters do not re-evaluate it."""
    return explode(array(value))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Format a value as a SQL literal. Doubles keep full precision; NaN becomes null."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, numbers.Integral):
        return f"({value})"
    if math.isfinite(value):
        return f"({float(value)!r}D)"
    return "double(NULL)" if math.isnan(value) else f"double('{value}')"
