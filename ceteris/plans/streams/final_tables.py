"""Append-only streaming jobs that emit each result once it is final."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ceteris.functions.dates import parse_utc_time
from ceteris.plans.catalog import job
from ceteris.plans.downloads.answers import POST_FIELDS, TOPICS, extract_posts
from ceteris.plans.downloads.fetches import FETCH_ORDER_COLUMNS, read_successful_fetches
from ceteris.plans.streams.current_tables import NUM_BATCHES
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.paths import get_total_bytes
from ceteris.streaming.closed_days import finalized_keyword_counts
from ceteris.streaming.reports import BatchLog
from ceteris.streaming.sinks import append_into
from ceteris.streaming.sources import MAX_BATCH_BYTES, OrderedReplay


@job
def stream_closed_topic_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lateness_hours: float = 24.0,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Emit final daily post counts per topic once, dropping late posts and evicting state for closed days.

    The ``closed_topic_days`` output directory contains the append-only ``table`` and a ``batches`` log of the state
    size and dropped posts per micro-batch. When rerun with the same ``out_dir``, the job processes only new fetches.
    """
    job_dir = OutputFolder(spark, out_dir).path("closed_topic_days")
    fetches = read_successful_fetches(
        spark, data_dir, "posts_json", FETCH_ORDER_COLUMNS
    )
    replay = OrderedReplay(fetches, "fetch_id", "fetched_at", job_dir)
    allowed_lateness = timedelta(hours=lateness_hours)
    posts = extract_posts(replay.stream, "fetched_at")
    event_time = parse_utc_time("created_at")
    daily_counts = finalized_keyword_counts(
        posts, POST_FIELDS, "text", event_time, "fetched_at", TOPICS, allowed_lateness
    )
    daily_counts = daily_counts.withColumnsRenamed(
        {"day": "post_date", "n_messages": "n_posts"}
    )

    writer = append_into(daily_counts, f"{job_dir}/table", f"{job_dir}/progress")
    batch_log = BatchLog(spark, f"{job_dir}/batches")
    for _ in replay.deliveries(
        max(
            batches,
            1
            + get_total_bytes(spark, f"{data_dir}/downloads.parquet")
            // MAX_BATCH_BYTES,
        )
    ):
        batch_log.drain(writer)
    return spark.read.schema(daily_counts.schema).parquet(f"{job_dir}/table")
