"""Per-batch streaming metrics: dropped rows and state store size."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from ceteris.frames import create_local_df
from ceteris.sources.snapshots import UpsertTable

log = logging.getLogger(__name__)

BATCH_REPORT_SCHEMA = (
    "batch_id bigint, watermark string, n_arrived bigint, n_dropped bigint, n_behind_watermark bigint, "
    "state_rows bigint, state_rows_released bigint, state_bytes bigint"
)
_ARRIVALS_OBSERVATION = "arrivals"
# Spark retains progress for the last 100 batches, which take far longer to run than this interval.
_POLL_SECONDS = 10


def filter_with_drop_metrics(stream: DataFrame, condition: Column) -> DataFrame:
    """Return the rows matching ``condition`` and report the rest as ``n_dropped`` in a :class:`BatchLog`."""
    metrics = count("*").alias("n_arrived"), (count("*") - count_if(condition)).alias(
        "n_dropped"
    )
    return stream.observe(_ARRIVALS_OBSERVATION, *metrics).filter(condition)


class BatchLog:
    """A table with one :data:`BATCH_REPORT_SCHEMA` row per micro-batch, persisted across stream restarts."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, BATCH_REPORT_SCHEMA, ["batch_id"], [])

    def read(self) -> DataFrame:
        return self.table.read()

    def drain(self, writer: DataStreamWriter) -> None:
        """Process all available data and stop, recording metrics for each batch as the query runs."""
        query, last_batch_id, terminated = (
            writer.trigger(availableNow=True).start(),
            -1,
            False,
        )
        while not terminated:
            try:
                terminated = query.awaitTermination(_POLL_SECONDS)
            finally:
                completed = [
                    p
                    for p in query.recentProgress
                    if p.batchId > last_batch_id and "addBatch" in p.durationMs
                ]
                if completed:
                    self.table.upsert(
                        create_local_df(
                            self.table.spark,
                            map(_build_batch_report, completed),
                            BATCH_REPORT_SCHEMA,
                        ).coalesce(1)
                    )
                    last_batch_id = completed[-1].batchId


def _build_batch_report(progress: StreamingQueryProgress) -> dict:
    arrivals = progress.observedMetrics.get(_ARRIVALS_OBSERVATION)
    operators = progress.stateOperators
    report = {
        "batch_id": progress.batchId,
        "watermark": progress.eventTime.get("watermark"),
        "n_arrived": arrivals["n_arrived"] if arrivals else 0,
        "n_dropped": arrivals["n_dropped"] if arrivals else 0,
        "n_behind_watermark": sum(
            operator.numRowsDroppedByWatermark for operator in operators
        ),
        "state_rows": sum(operator.numRowsTotal for operator in operators),
        "state_rows_released": sum(operator.numRowsRemoved for operator in operators),
        "state_bytes": sum(operator.memoryUsedBytes for operator in operators),
    }
    log.info("%s", ", ".join(f"{name} = {value}" for name, value in report.items()))
    return report
