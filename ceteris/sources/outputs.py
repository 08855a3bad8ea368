"""Write a job's named datasets to an output folder."""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ceteris.frames import cached, create_local_df
from ceteris.sources.documents import ParseResult
from ceteris.sources.formats import write_csv
from ceteris.sources.paths import move, path_exists
from ceteris.sources.tables import read_table
from ceteris.workspace import new_run_folder

log = logging.getLogger(__name__)

REPLACED_FOLDER = "_replaced"


class OutputFolder:
    """Stores named datasets under one folder. Saving to an existing name replaces only that dataset.

    The previous dataset stays in place until the new one is fully written, then is archived under ``_replaced``.
    Nothing is deleted, so the folder's owner is responsible for cleaning up the archive.

    If no path is given, results go to a new folder in the cluster's shared working storage. The layout
    matches :class:`~ceteris.sources.tables.ParquetSource`, so one job's output can be another's input.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = path or new_run_folder(spark)
        self._saved: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def vacated(self, name: str) -> str:
        """Return the path for ``name`` after archiving any existing data there under ``_replaced``."""
        path = self.path(name)
        if path_exists(self.spark, path):
            archive_path = self.path(
                f"{REPLACED_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}/{name}"
            )
            move(self.spark, path, archive_path)
            log.info("kept the earlier %s as %s", name, archive_path)
        return path

    def subfolder(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        """Return a dataset saved by this run or an earlier one."""
        return (
            self._saved[name]
            if name in self._saved
            else read_table(self.spark, self.root, name)
        )

    def save(
        self, name: str, df: DataFrame, summary_exprs: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files.

        If ``summary_exprs`` lists SQL aggregates, their results are saved with the row count as ``<name>_summary``.
        """
        path = self._write(f"{name}.parquet", _prepare_for_write(df).write.parquet)
        saved_df = self._saved[name] = self.spark.read.schema(df.schema).parquet(path)
        log.info("saved %s", path)
        if summary_exprs:
            self.save_summary(
                f"{name}_summary",
                [
                    saved_df.selectExpr("count(*) AS rows", *summary_exprs)
                    .first()
                    .asDict()
                ],
            )
        return saved_df

    def save_csv(self, name: str, df: DataFrame) -> None:
        self._write(f"{name}.csv", lambda path: write_csv(_prepare_for_write(df), path))

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` both as Parquet and as CSV with a header, computing it once."""
        saved_df = self.save(name, df)
        self.save_csv(name, saved_df)
        return saved_df

    def save_summary(self, name: str, records: Iterable[Mapping[str, object]]) -> None:
        """Write and log a human-readable summary with one line of metrics per record."""
        lines = "\n".join(
            ", ".join(f"{key} = {value}" for key, value in record.items())
            for record in records
        )
        log.info("%s:\n%s", name, lines)
        summary_df = create_local_df(self.spark, [{"value": lines}], "value string")
        self._write(f"{name}.txt", summary_df.write.text)

    def set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Quarantine rejected records under ``<name>_rejected`` and log a warning if there are any."""
        if count := self.save(f"{name}_rejected", rejected_df).count():
            log.warning(
                "%d inputs set aside in %s",
                count,
                self.path(f"{name}_rejected.parquet"),
            )

    def save_parsed(
        self,
        name: str,
        parsed: ParseResult,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Transform and save accepted records and quarantine the rest, parsing the input only once."""
        with cached(parsed.rows):
            self.set_aside(name, parsed.rejected)
            return self.save(name, transform(parsed.accepted))

    def _write(self, name: str, write: Callable[[str], None]) -> str:
        path = self.path(name)
        if path_exists(self.spark, path):
            staging_path = self.path(f"_incoming-{uuid.uuid4().hex}")
            write(staging_path)
            move(self.spark, staging_path, self.vacated(name))
        else:
            write(path)
        return path


def _prepare_for_write(df: DataFrame) -> DataFrame:
    """Coalesce a local DataFrame, such as model coefficients, so it is written to one file in row order."""
    return df.coalesce(1) if df.isLocal() else df
