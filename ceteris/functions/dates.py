"""Date and time functions for UTC values stored as TIMESTAMP_NTZ, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    convert_timezone,
    dayofweek,
    expr,
    floor,
    last_day,
    lit,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_micros,
)

from ceteris.expressions import Expression, as_column

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_to_local(utc_time: Expression, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``, accounting for daylight saving time."""
    return convert_timezone(lit("UTC"), lit(time_zone), as_column(utc_time))


def to_epoch(utc_time: Expression) -> Column:
    """Convert a UTC timestamp to Unix epoch seconds, rounded down."""
    elapsed = as_column(utc_time) - expr(EPOCH)
    return floor(elapsed.cast("decimal(20, 6)")).cast("bigint")


def from_epoch(seconds: Expression) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp."""
    return expr(EPOCH) + as_column(seconds) * expr("INTERVAL 1 SECOND")


def to_instant(utc_time: Expression) -> Column:
    """Convert a UTC timestamp to the equivalent TIMESTAMP_LTZ, as required for watermarks."""
    return timestamp_seconds((as_column(utc_time) - expr(EPOCH)).cast("decimal(20, 6)"))


def parse_utc_time(text: Expression) -> Column:
    """Parse an ISO 8601 string like '2026-03-01T08:30:00Z' to a UTC timestamp, or null if invalid.

    Fractional seconds and UTC offsets are supported.
    """
    instant = try_to_timestamp(
        as_column(text), lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")
    )
    return from_epoch(unix_micros(instant).cast("decimal(19, 0)") / 1_000_000)


def weekday(day: Expression) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(as_column(day)) - 1


def truncate_to_month(day: Expression) -> Column:
    """Return the first day of the month."""
    return trunc(as_column(day), "month")


def quarter_end(day: Expression) -> Column:
    """Return the last day of the calendar quarter."""
    return last_day(add_months(trunc(as_column(day), "quarter"), 2))
