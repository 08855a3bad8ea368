"""Tests that streaming matches batch results under late data, duplicates, failures and restarts. Posts are synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ceteris.functions.text import Keyword
from ceteris.models.grouped import ols_by_group
from ceteris.plans.catalog import all_jobs, load_sql_statements
from ceteris.sources.snapshots import SnapshotTable, UpsertTable
from ceteris.streaming.aggregates import daily_keyword_counts, rolling_daily_mean
from ceteris.streaming.sinks import drain, write_regression_fits, upsert_into
from ceteris.streaming.sources import (
    SourceChangedError,
    read_landing_stream,
    replay_as_stream,
)
from tests.support.tables import assert_rows, to_sorted_rows, run_sql


class FailsAfterWriting(UpsertTable):
    """Sink that fails between the write and the checkpoint commit, so the batch is replayed on restart."""

    def upsert(self, changes):
        super().upsert(changes)
        raise RuntimeError("stopped")


def test_keyword_counts_handle_replayed_batch_and_late_duplicates(
    spark, table, tmp_path
):
    schema = "id int, day date, text string"
    landing_dir = f"{tmp_path}/landing"
    old_day = date(2020, 1, 1)
    new_day = date(2026, 1, 1)

    def run_stream(sink_cls=UpsertTable):
        posts_df = read_landing_stream(spark, landing_dir, schema)
        counts_df = daily_keyword_counts(
            posts_df,
            ["id", "text"],
            "text",
            "day",
            [Keyword("tax", True), Keyword("Q")],
        )
        sink = sink_cls(
            spark,
            f"{tmp_path}/table",
            counts_df.schema,
            ["day", "term"],
            ["n_matching"],
        )
        drain(upsert_into(counts_df, sink, f"{tmp_path}/progress"))
        return sink.read()

    table(
        schema,
        [
            (1, new_day, "Tax Q"),
            (1, new_day, "Tax Q"),
            (None, new_day, "taxes"),
            (3, None, "tax"),
        ],
    ).write.parquet(landing_dir)
    with pytest.raises(StreamingQueryException):
        run_stream(FailsAfterWriting)
    assert to_sorted_rows(run_stream()) == [(new_day, "Q", 1), (new_day, "tax", 2)]
    late_rows = [
        (None, new_day, "taxes"),
        (1, new_day, "tax, edited"),
        (4, old_day, "TAX q"),
        (5, new_day, None),
    ]
    table(schema, late_rows).write.parquet(landing_dir, "append")
    assert to_sorted_rows(run_stream()) == [
        (old_day, "tax", 1),
        (new_day, "Q", 1),
        (new_day, "tax", 3),
    ]


def test_every_event_is_in_exactly_seven_windows(table):
    times = [datetime(2024, 3, 9, 23, 59, 59, 999999), datetime(2024, 3, 10), None]
    means_df = rolling_daily_mean(
        table("ts timestamp_ntz, kind string", [(ts, None) for ts in times]),
        "ts",
        ["kind"],
        7,
    )
    counts_by_day = to_sorted_rows(means_df.selectExpr("day(last_day)", "n_events"))
    assert counts_by_day == [(9, 1), *[(day, 2) for day in range(10, 16)], (16, 1)]


def test_regression_updates_from_state_without_rereading_input(spark, tmp_path):
    df = spark.range(200).selectExpr(
        "string(id % 2) AS g", "1e6 + id AS x", "id * (id % 2) + sin(id) AS y"
    )
    df = df.selectExpr("g", "double(x) AS x", "y")
    sink = SnapshotTable(spark, f"{tmp_path}/table")
    landing_dir = tmp_path / "landing"
    for predicate in ("x < 1000003", "x >= 1000003"):
        df.filter(predicate).coalesce(2).write.parquet(str(landing_dir), "append")
        stream_df = read_landing_stream(
            spark, str(landing_dir), "g string, x double, y double", batch_bytes=1
        )
        drain(
            write_regression_fits(
                stream_df, "y", ["x"], ["g"], sink, f"{tmp_path}/progress"
            )
        )
        for processed_file in landing_dir.glob("*.parquet"):
            processed_file.write_bytes(b"")
    assert_rows(sink.read(), ols_by_group(df, "y", ["x"], ["g"]), 1e-7)


def collect_replayed_batches(
    spark, tmp_path, source: str, **options
) -> list[list[tuple]]:
    batches = []
    stream_df = replay_as_stream(
        spark, f"{tmp_path}/{source}", "id bigint", 3, f"{tmp_path}/staging", **options
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(to_sorted_rows(batch_df))
    )
    drain(writer.option("checkpointLocation", f"{tmp_path}/progress"))
    return batches


def test_single_file_is_replayed_once_in_multiple_batches(spark, tmp_path):
    pq.write_table(spark.range(60).toArrow(), tmp_path / "ids.parquet")
    batches = collect_replayed_batches(spark, tmp_path, "ids.parquet")
    assert len(batches) == 3 and sorted(sum(batches, [])) == to_sorted_rows(
        spark.range(60)
    )
    assert collect_replayed_batches(spark, tmp_path, "ids.parquet") == []


def test_directory_is_read_incrementally_without_staging(spark, tmp_path):
    for df in (spark.range(5, numPartitions=1), spark.range(5, 60, numPartitions=5)):
        df.write.parquet(f"{tmp_path}/ids", "append")
        assert sorted(
            sum(collect_replayed_batches(spark, tmp_path, "ids"), [])
        ) == to_sorted_rows(df)
    assert not (tmp_path / "staging").exists()


def test_batch_size_does_not_grow_with_table_size(spark, tmp_path):
    spark.range(70, numPartitions=7).write.parquet(f"{tmp_path}/ids")
    assert [
        len(batch)
        for batch in collect_replayed_batches(spark, tmp_path, "ids", batch_bytes=100)
    ] == [10] * 7


def test_replay_rejects_source_file_with_deleted_rows(spark, tmp_path):
    pq.write_table(spark.range(6).toArrow(), tmp_path / "ids.parquet")
    collect_replayed_batches(spark, tmp_path, "ids.parquet")
    pq.write_table(spark.range(2, 20).toArrow(), tmp_path / "ids.parquet")
    with pytest.raises(SourceChangedError, match="2 rows"):
        collect_replayed_batches(spark, tmp_path, "ids.parquet")


@pytest.mark.parametrize(
    "job, source",
    [
        ("stream_keyword_counts", "downloads"),
        ("stream_case_upsert", "case_counts"),
        ("stream_rolling_mean", "events"),
        ("stream_wage_regression", "workers"),
    ],
)
def test_restart_after_source_grows_matches_batch_result(
    spark, small_tables, tmp_path, job, source
):
    source_table = pq.read_table(f"{small_tables}/{source}.parquet")
    # The second version of the file adds both new rows and duplicates of existing rows.
    for row_indices in (
        range(0, len(source_table), 2),
        [*range(len(source_table)), *range(0, len(source_table), 4)],
    ):
        pq.write_table(
            source_table.take(list(row_indices)), tmp_path / f"{source}.parquet"
        )
        result = all_jobs()[job](spark, str(tmp_path), f"{tmp_path}/out", batches=2)
    assert_rows(result, run_sql(str(tmp_path), load_sql_statements()[job]), 1e-7)
