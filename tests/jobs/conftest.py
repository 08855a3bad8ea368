import inspect
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ceteris.plans.catalog import all_jobs, load_sql_statements
from ceteris.sources.outputs import OutputFolder
from tests.support.dirty import write_dirty_copy
from tests.support.tables import physical_plan, read_pandas, run_sql


class Tables:
    """Run all jobs on a directory of input tables. They mostly block on Spark, so a thread pool runs them eagerly."""

    def __init__(self, spark: SparkSession, input_dir: Path):
        self.spark = spark
        self.folder = str(input_dir)
        self.jobs = all_jobs()
        self.out = f"{input_dir}/out"
        self.saved_plans = defaultdict(list)
        self.patches = pytest.MonkeyPatch()
        self._record_saved_plans()
        self.pool = ThreadPoolExecutor(4)
        self.started = {
            name: self.pool.submit(self._compute, name) for name in self.jobs
        }

    def close(self) -> None:
        self.pool.shutdown(cancel_futures=True)
        self.patches.undo()

    def read(self, name: str) -> pd.DataFrame:
        return read_pandas(self.folder, name)

    def stated(self, name: str) -> pa.Table:
        return run_sql(self.folder, load_sql_statements()[name])

    def outcome(self, name: str) -> tuple[pa.Table, str]:
        """Return a job's result and the physical plans of that result and every saved output."""
        if self.started[name].cancel():
            with ThreadPoolExecutor(1) as priority_pool:
                self.started[name] = priority_pool.submit(self._compute, name)
        return self.started[name].result()

    def run(self, job: Callable) -> pd.DataFrame:
        return self.outcome(job.__name__)[0].to_pandas()

    def saved(self, name: str) -> OutputFolder:
        """Wait for a job to finish and return its output folder."""
        self.outcome(name)
        return OutputFolder(self.spark, f"{self.out}/{name}")

    def _compute(self, name: str) -> tuple[pa.Table, str]:
        accepts_out_dir = "out_dir" in inspect.signature(self.jobs[name]).parameters
        result = self.jobs[name](
            self.spark,
            self.folder,
            **({"out_dir": f"{self.out}/{name}"} if accepts_out_dir else {}),
        )
        return result.toArrow(), "".join(
            [*self.saved_plans[name], physical_plan(result)]
        )

    def _record_saved_plans(self) -> None:
        original_save = OutputFolder.save

        def record_plan_and_save(
            folder: OutputFolder, name: str, df: DataFrame, *args
        ) -> DataFrame:
            if folder.root.startswith(self.out):
                self.saved_plans[
                    Path(folder.root).relative_to(self.out).parts[0]
                ].append(physical_plan(df))
            return original_save(folder, name, df, *args)

        self.patches.setattr(OutputFolder, "save", record_plan_and_save)


@pytest.fixture(scope="package")
def tables(spark, data_root, tmp_path_factory) -> Iterator[Tables]:
    input_dir = tmp_path_factory.mktemp("dirty")
    write_dirty_copy(f"{data_root}/sf0.01", input_dir)
    with closing(Tables(spark, input_dir)) as runner:
        yield runner


@pytest.fixture(scope="module")
def empty_tables(spark, small_tables, tmp_path_factory) -> Iterator[Tables]:
    input_dir = tmp_path_factory.mktemp("empty")
    for path in Path(small_tables).glob("*.parquet"):
        pq.write_table(pq.read_table(path).slice(0, 0), input_dir / path.name)
    with closing(Tables(spark, input_dir)) as runner:
        yield runner
