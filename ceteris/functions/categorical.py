"""Indicator variables and recoding of categorical levels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, try_element_at, when

from ceteris.expressions import Expression, as_column, literal


def indicator(condition: Expression) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(as_column(condition), 1).otherwise(0)


def collapse_levels(level: Expression, groups: Mapping[str, Iterable[str]]) -> Column:
    """Map each listed level to its group name, leaving unlisted levels unchanged."""
    level = as_column(level)
    pairs = [
        f"{literal(old)}, {literal(new)}"
        for new, members in groups.items()
        for old in members
    ]
    if not pairs:
        return level
    return coalesce(try_element_at(expr(f"map({', '.join(pairs)})"), level), level)
