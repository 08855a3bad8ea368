"""Chained imputation retains only one step's intermediate files, regardless of the number of steps."""

from pathlib import Path

import pytest
from ceteris.workspace import checkpoint, drop_checkpoint


@pytest.fixture
def holes(spark):
    columns = [
        "id",
        "if(id % 5 = 0, NULL, sin(id)) AS x",
        "if(id % 3 = 0, NULL, sin(id) + cos(7 * id)) AS y",
    ]
    return checkpoint(spark.range(600).selectExpr(*columns))


def list_checkpoints(spark) -> set[Path]:
    return set(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).iterdir()
    )


def list_shuffle_ids(spark) -> set[str]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        file.name.split("_")[1]
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def test_drop_checkpoint_ignores_derived_and_source_dataframes(spark, holes, tmp_path):
    holes.write.parquet(f"{tmp_path}/input")
    for df in (holes.filter("id >= 0"), spark.read.parquet(f"{tmp_path}/input")):
        drop_checkpoint(df)
        assert df.count() == 600


@pytest.fixture
def scattering(spark):
    """Return data where the imputed y determines a row's range when imputing z.

    The same row is therefore assigned to different ranges across imputations.
    """
    noise = "xxhash64(id) % 20"
    columns = [
        "id % 11 AS x",
        f"if(id % 2 = 0, NULL, {noise}) AS y",
        f"if(id % 99 = 1, NULL, {noise} + id % 7) AS z",
    ]
    return spark.range(40_000).selectExpr("id", *columns)
