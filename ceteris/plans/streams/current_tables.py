"""Each job streams its input table, incrementally updates a table in ``out_dir``, and returns that table.

When rerun with the same ``out_dir``, a job resumes from its checkpoint and processes only new rows.
Small tables are read in roughly ``batches`` micro-batches; large tables use micro-batches of bounded size.
"""

from pyspark.sql import DataFrame, SparkSession

from ceteris.functions.dates import parse_utc_time
from ceteris.plans.catalog import job
from ceteris.plans.downloads.answers import POST_FIELDS, TOPICS, extract_posts
from ceteris.plans.health.cases import REPORT_KEY, REPORT_ORDER_COLUMNS
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.snapshots import SnapshotTable, UpsertTable
from ceteris.streaming.aggregates import daily_keyword_counts, rolling_daily_mean
from ceteris.streaming.sinks import drain, write_regression_fits, upsert_into
from ceteris.streaming.sources import replay_as_stream

NUM_BATCHES = 3
SCHEMAS = {
    "downloads": "kind string, http_status int, body string",
    "case_counts": "area_id string, report_date date, confirmed bigint, deaths bigint, received_at timestamp_ntz",
    "events": "ts timestamp_ntz, event_type string",
    "workers": "gender string, logwage double, hgc int, exper double",
}


@job
def stream_keyword_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Maintain daily post counts per topic from a stream of fetched pages."""
    job_dir = OutputFolder(spark, out_dir).path("daily_topics")
    fetches = _replay_table(spark, data_dir, "downloads", job_dir, batches)
    posts = extract_posts(fetches.filter("kind = 'posts_json' AND http_status = 200"))
    counts = daily_keyword_counts(
        posts, POST_FIELDS, "text", parse_utc_time("created_at").cast("date"), TOPICS
    )
    return _run_streaming_upsert(
        counts.withColumnRenamed("day", "post_date"),
        job_dir,
        ["term", "post_date"],
        ["n_matching"],
    )


@job
def stream_case_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Upsert cumulative counts per area and day from a stream that includes late and revised reports."""
    job_dir = OutputFolder(spark, out_dir).path("current_cases")
    return _run_streaming_upsert(
        _replay_table(spark, data_dir, "case_counts", job_dir, batches),
        job_dir,
        REPORT_KEY,
        REPORT_ORDER_COLUMNS,
    )


@job
def stream_rolling_mean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Maintain the seven-day rolling mean of daily counts from a stream of events."""
    job_dir = OutputFolder(spark, out_dir).path("weekly_events")
    rolling_means = rolling_daily_mean(
        _replay_table(spark, data_dir, "events", job_dir, batches),
        "ts",
        ["event_type"],
        7,
    )
    return _run_streaming_upsert(
        rolling_means, job_dir, ["event_type", "last_day"], ["n_events"]
    )


@job
def stream_wage_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Incrementally fit a wage regression per gender from a stream of worker records."""
    job_dir = OutputFolder(spark, out_dir).path("wage_regressions")
    workers = _replay_table(spark, data_dir, "workers", job_dir, batches).filter(
        "gender IS NOT NULL"
    )
    table = SnapshotTable(spark, f"{job_dir}/table")
    drain(
        write_regression_fits(
            workers,
            "logwage",
            ["hgc", "exper"],
            ["gender"],
            table,
            f"{job_dir}/progress",
        )
    )
    return table.read().select("gender", "term", "estimate", "std_error", "n_obs")


def _replay_table(
    spark: SparkSession, data_dir: str, table_name: str, job_dir: str, batches: int
) -> DataFrame:
    return replay_as_stream(
        spark,
        f"{data_dir}/{table_name}.parquet",
        SCHEMAS[table_name],
        batches,
        f"{job_dir}/staging",
    )


def _run_streaming_upsert(
    stream: DataFrame, job_dir: str, key_columns: list[str], order_columns: list[str]
) -> DataFrame:
    table = UpsertTable(
        stream.sparkSession,
        f"{job_dir}/table",
        stream.schema,
        key_columns,
        order_columns,
    )
    drain(upsert_into(stream, table, f"{job_dir}/progress"))
    return table.read()
