"""Streaming sinks that keep tables up to date. Start a writer with any trigger, or pass it to :func:`drain`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ceteris.expressions import Expression, Terms
from ceteris.models.grouped import group_moments, ols_from_moments
from ceteris.sources.snapshots import SnapshotTable, UpsertTable


def upsert_into(
    stream: DataFrame, table: UpsertTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Return a writer that upserts each batch's new or changed rows into ``table``."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))


def append_into(stream: DataFrame, path: str, checkpoint_dir: str) -> DataStreamWriter:
    """Return a writer that appends finalized rows to Parquet exactly once. Spark readers see only committed batches."""
    return (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .options(path=path, checkpointLocation=checkpoint_dir)
    )


def write_regression_fits(
    stream: DataFrame,
    outcome: Expression,
    terms: Terms,
    group_cols: Sequence[str],
    table: SnapshotTable,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Return a writer that saves each group's cumulative least-squares fit after every batch.

    The state is one row of moments per group, so earlier rows are never reread and the fit is exact.
    """

    def write_snapshot(moments: DataFrame, _: int) -> None:
        table.replace(ols_from_moments(moments, terms, group_cols))

    writer = group_moments(stream, outcome, terms, group_cols).writeStream.outputMode(
        "complete"
    )
    return writer.option("checkpointLocation", checkpoint_dir).foreachBatch(
        write_snapshot
    )


def drain(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
