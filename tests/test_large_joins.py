"""Tests that join partition sizes stay bounded as the input tables grow."""

from pyspark.sql.functions import spark_partition_id

from ceteris import frames
from ceteris.operators.edits import upsert_rows
from ceteris.operators.joins import lookup
from tests.support.tables import physical_plan, to_sorted_rows


def test_large_lookup_scales_partition_count_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 500)
    for n_rows in (10_000, 30_000):
        unmatched_df = lookup(
            spark.range(n_rows),
            spark.range(0, n_rows, 10),
            ["id"],
            "left_anti",
            broadcast_bytes=0,
        )
        partition_sizes = [
            size
            for _, size in unmatched_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 0.9 * n_rows and max(partition_sizes) < 1_200


def test_upsert_groups_only_changed_keys(table):
    target_df = table("id int, v string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    merged_df = upsert_rows(
        target_df, table("id int, v string", [(1, "e"), (3, "f")]), "id"
    )
    assert "LeftSemi" in physical_plan(merged_df)
    assert to_sorted_rows(merged_df, "v", "outcome") == [
        ("c", "kept"),
        ("d", "kept"),
        ("e", "updated"),
        ("f", "inserted"),
    ]
