"""Test exactly-once daily output, late-post dropping and state eviction across restarts. All posts are synthetic."""

import json
from datetime import date, datetime

import pytest

from ceteris.plans.streams.final_tables import stream_closed_topic_days
from ceteris.streaming.reports import BatchLog
from tests.support.tables import to_sorted_rows

DOWNLOADS_SCHEMA = "fetch_id bigint, kind string, fetched_at timestamp_ntz, http_status int, body string"


@pytest.fixture
def fetch(table, tmp_path):
    """Return a function that appends one fetch to the downloads table at a given day and hour in March.

    Each post is a (text, event time) pair, with times formatted like '01T08:00:00'.
    """

    def append_fetch(
        fetch_id: int, day: int, hour: int, *posts: tuple[str, str]
    ) -> None:
        statuses = [
            {"id": 1, "created_at": f"2026-03-{event_time}Z", "text": text}
            for text, event_time in posts
        ]
        row = (
            fetch_id,
            "posts_json",
            datetime(2026, 3, day, hour),
            200,
            json.dumps({"statuses": statuses}),
        )
        table(DOWNLOADS_SCHEMA, [row]).write.parquet(
            f"{tmp_path}/downloads.parquet", "append"
        )

    return append_fetch


def test_daily_windows_are_emitted_once_and_evicted_from_state(spark, fetch, tmp_path):
    def run_stream(output_dir: str, **options) -> list[tuple]:
        daily_df = stream_closed_topic_days(
            spark, str(tmp_path), f"{tmp_path}/{output_dir}", **options
        )
        return to_sorted_rows(daily_df.where("term = 'Tax'").drop("term"))

    first_day_posts = [(f"tax {i}", "01T08:00:00") for i in range(20)]
    fetch(
        9, 1, 9, *first_day_posts, ("from the future", "20T00:00:00"), ("no time", "xx")
    )
    fetch(
        8,
        2,
        7,
        *first_day_posts,
        ("just in time", "01T07:00:01"),
        ("tax, a second too late", "01T07:00:00"),
    )
    fetch(7, 3, 1, ("a second before the first day closes", "02T23:59:59"))
    assert run_stream("out", batches=2) == []

    fetch(6, 3, 2, ("closes the first day", "03T00:00:00"))
    assert run_stream("out") == [(date(2026, 3, 1), 20, 21)]
    assert run_stream("in_one_batch", batches=1) == [(date(2026, 3, 1), 20, 21)]

    # Replay a fetch with one extra post that would have been counted had the fetch been logged on time.
    fetch(5, 1, 9, *first_day_posts, ("tax, behind the watermark", "01T08:30:00"))
    assert run_stream("out") == run_stream("out") == [(date(2026, 3, 1), 20, 21)]

    report = (
        BatchLog(spark, f"{tmp_path}/out/closed_topic_days/batches")
        .read()
        .toPandas()
        .sort_values("batch_id")
    )
    assert list(report.batch_id) == list(range(len(report)))
    assert (
        report.n_arrived.sum(),
        report.n_dropped.sum(),
        report.n_behind_watermark.sum(),
    ) == (67, 3, 21)
    assert report.state_rows.max() > 20 and report.state_rows.iloc[-1] == 4


def test_allowed_lateness_controls_dropped_posts_and_window_closing(
    spark, fetch, tmp_path
):
    fetch(1, 1, 9, ("tax", "01T08:30:00"), ("tax, too late", "01T07:00:00"))
    fetch(2, 2, 2, ("closes the first day", "02T01:30:00"))
    daily_df = stream_closed_topic_days(
        spark, str(tmp_path), lateness_hours=1.5, batches=1
    )
    assert (
        to_sorted_rows(daily_df.where("n_matching > 0"))
        == [(date(2026, 3, 1), "Tax", 1, 1)]
        and daily_df.count() == 5
    )
