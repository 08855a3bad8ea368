"""Finalized daily counts over an unbounded stream, with state bounded by allowed lateness rather than stream age."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    unix_seconds,
    window,
)

from ceteris.expressions import Expression
from ceteris.functions.dates import from_epoch, to_instant
from ceteris.functions.text import Keyword
from ceteris.streaming.reports import filter_with_drop_metrics


def finalized_keyword_counts(
    messages: DataFrame,
    key_cols: Sequence[str],
    text_col: str,
    created_at: Expression,
    received_at: Expression,
    keywords: Sequence[Keyword],
    allowed_lateness: timedelta,
) -> DataFrame:
    """Count distinct messages per UTC ``day`` and ``term``: ``n_matching`` out of ``n_messages``.

    Write the result in append mode. A message is counted once if ``received_at`` is no earlier than ``created_at``
    and less than ``allowed_lateness`` after it; both are UTC times. Filtering on these timestamps instead of the
    watermark makes the counts independent of batch boundaries, provided batches arrive in order of receipt. It also
    prevents clock skew from advancing the watermark.

    A day is emitted once a counted message's event time is ``allowed_lateness`` past the end of that day. Its
    aggregation state is then evicted, as is the deduplication hash of every message too old to count if redelivered.
    """
    if allowed_lateness <= timedelta(0):
        raise ValueError("the lateness must be positive")
    events = messages.select(
        to_instant(created_at).alias("created"),
        to_instant(received_at).alias("received"),
        unhex(sha2(to_json(struct(*key_cols)), 256)).alias("digest"),
        *[
            keyword.found_in(text_col).alias(f"found{i}")
            for i, keyword in enumerate(keywords)
        ],
    )
    lateness_micros = allowed_lateness // timedelta(microseconds=1)
    is_on_time = (unix_micros("received") - unix_micros("created")).between(
        0, lateness_micros - 1
    )
    on_time_events = filter_with_drop_metrics(events, is_on_time).withWatermark(
        "created", f"{lateness_micros} microseconds"
    )
    term_counts = [
        struct(
            lit(keyword.term).alias("term"), count_if(f"found{i}").alias("n_matching")
        )
        for i, keyword in enumerate(keywords)
    ]
    daily_groups = on_time_events.dropDuplicates(["digest", "created"]).groupBy(
        window("created", "1 day")
    )
    daily_totals = daily_groups.agg(
        array(*term_counts).alias("terms"), count("*").alias("n_messages")
    )
    day = from_epoch(unix_seconds("window.start")).cast("date")
    return daily_totals.select(day.alias("day"), inline("terms"), "n_messages")
