"""Parse strings into numbers and dates. Unparseable values become null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, regexp_replace, translate, try_to_date, when
from pyspark.sql.types import DataType, DoubleType, IntegralType

from ceteris.expressions import Expression, as_column

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Minus sign, en dash, em dash and non-breaking hyphen: web tables use all of these in place of '-'.
DASHES = "−–—‑"

ISO_DATE = ("yyyy-MM-dd",)
ENGLISH_DATES = ("MMMM d, yyyy", "MMM. d, yyyy")


def finite_or_null(number: Expression) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return when(F.abs(number) < float("inf"), number)


def decimal_number(text: Expression) -> Column:
    """Parse a decimal string with optional sign and exponent as a double. Values like 'NaN' or '1d' become null."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Expression, dtype: DataType | str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it overflows ``dtype``."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def parse_as(text: Expression, dtype: DataType) -> Column:
    """Parse a raw text field as its declared data type."""
    if isinstance(dtype, DoubleType):
        return decimal_number(text)
    if isinstance(dtype, IntegralType):
        return parse_integer(text, dtype)
    return as_column(text).try_cast(dtype)


def clean_number(text: Expression, dashes: str = DASHES) -> Column:
    """Parse a formatted number such as '−1,234' or '5.2 %'."""
    normalized = translate(as_column(text), dashes, "-" * len(dashes))
    return regexp_replace(normalized, "[^0-9.-]", "").try_cast("double")


def parse_date(
    text: Expression, formats: Sequence[str] = ISO_DATE + ENGLISH_DATES
) -> Column:
    """Parse a date using the first matching format. Both 'Sept.' and 'Sep.' are accepted."""
    text = regexp_replace(as_column(text), r"\bSept\.", "Sep.")
    return coalesce(*[try_to_date(text, pattern) for pattern in formats])
