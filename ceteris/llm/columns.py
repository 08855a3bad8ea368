"""Column helpers shared by the operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftright,
    shiftrightunsigned,
    transform,
)

from ceteris.expressions import Expression, quoted
from ceteris.frames import get_shuffle_partitions
from ceteris.operators.joins import lookup
from ceteris.operators.ordering import running_total

# Tables derived from a corpus grow with it, so only very small ones are worth broadcasting.
SMALL_TABLE_BYTES = 1 << 20
_HASH_BITS = 63


def column(name: str) -> Column:
    """Return the named column, quoting the name to allow special characters."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def get_columns_except(df: DataFrame, excluded_cols: Sequence[str]) -> list[str]:
    """Return the column names of ``df`` that are not in ``excluded_cols``, ignoring case."""
    excluded_lower = {name.lower() for name in excluded_cols}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to a checkpointed ``lookup_df`` with one row per key, salting hot keys."""
    return lookup(df, lookup_df, [on], how, SMALL_TABLE_BYTES)


def add_running_total_by_hash(
    df: DataFrame,
    amount: Expression,
    group_col: str,
    hash_col: Column,
    ranges_per_task: int = 2,
) -> DataFrame:
    """Add ``total_before`` and ``group_total`` of ``amount``, ordering each group by the 64-bit ``hash_col``.

    The leading hash bits split each group into equal ranges, so even the largest group is spread across all tasks.
    Raising ``ranges_per_task`` improves load balancing, at the cost of one summary row per range per group.
    """
    range_bits = (ranges_per_task * get_shuffle_partitions(df)).bit_length()
    hashed_df = df.withColumn("_draw", shiftrightunsigned(hash_col, 1))
    range_id = shiftright("_draw", _HASH_BITS - range_bits)
    return running_total(hashed_df, amount, [group_col], "_draw", range_id).drop(
        "_draw"
    )
