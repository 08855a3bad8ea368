from types import SimpleNamespace

import pytest

from ceteris.workspace import checkpoint, new_run_folder, get_shared_folder, materialize
from tests.support.tables import to_sorted_rows


class FakeSparkContext:
    """SparkContext test double with a configurable master URL."""

    def __init__(self, master: str):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(conf=conf, sparkContext=FakeSparkContext(master))


def test_runs_get_unique_folders_in_shared_storage():
    cluster_session = session("yarn", {"spark.checkpoint.dir": "hdfs:///work/"})
    first = new_run_folder(cluster_session)
    second = new_run_folder(cluster_session)
    assert first.startswith("hdfs:///work/ceteris-") and first != second


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session(master, {}))


def test_local_mode_creates_and_reuses_temp_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = session("local[2]", {})
    assert (
        get_shared_folder(local_session)
        == get_shared_folder(local_session)
        == str(next(tmp_path.iterdir()))
    )


def test_checkpoint_keeps_size_estimate_bounded_across_repeated_self_joins(spark):
    state_df = spark.range(3, numPartitions=1).selectExpr("id", "0 AS steps")
    for _ in range(100):
        joined_df = state_df.join(state_df.select("id").hint("broadcast"), "id")
        state_df = checkpoint(joined_df.selectExpr("id", "steps + 1 AS steps"))
        assert (
            state_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**64
        )
    assert to_sorted_rows(state_df) == [(0, 100), (1, 100), (2, 100)]


def test_materialized_dataframe_is_read_from_shared_folder(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )
