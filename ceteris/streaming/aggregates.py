"""Stateful streaming aggregations that also run unchanged on batch DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    expr,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    window,
)

from ceteris.expressions import Expression, as_column
from ceteris.functions.text import Keyword


def daily_keyword_counts(
    messages: DataFrame,
    key_cols: Sequence[str],
    text_col: str,
    day: Expression,
    keywords: Sequence[Keyword],
) -> DataFrame:
    """Count the distinct messages that mention each ``term`` per ``day``, as ``n_matching``.

    The deduplication state stores a hash of each matching message's ``key_cols`` rather than its text.
    """
    terms = array_compact(
        array(*[when(keyword.found_in(text_col), keyword.term) for keyword in keywords])
    )
    digest = unhex(sha2(to_json(struct(*key_cols)), 256))
    terms_df = messages.select(
        digest.alias("digest"), as_column(day).alias("day"), terms.alias("terms")
    )
    deduplicated_df = terms_df.filter(
        "day IS NOT NULL AND size(terms) > 0"
    ).dropDuplicates(["digest"])
    mentions_df = deduplicated_df.selectExpr("day", "explode(terms) AS term")
    return mentions_df.groupBy("day", "term").agg(expr("count(*) AS n_matching"))


def rolling_daily_mean(
    events: DataFrame, utc_time_col: str, group_cols: Sequence[str], days: int
) -> DataFrame:
    """Compute ``n_events`` and ``daily_mean`` per group over sliding calendar-day windows, keyed by ``last_day``."""
    counts_df = events.groupBy(
        *group_cols, window(utc_time_col, f"{days} days", "1 day")
    ).agg(expr("count(*) AS n_events"))
    return counts_df.selectExpr(
        *group_cols,
        "date(window.end) - 1 AS last_day",
        "n_events",
        f"n_events / {days} AS daily_mean",
    )
