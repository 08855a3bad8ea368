"""SparkSession builders with defaults tuned for the library's jobs."""

import os

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimise skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Models make many passes over cached data, so let AQE coalesce small partitions first.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams accept arbitrarily late data, so their state must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share many operators, and a single study generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording a Python call site for every column operator makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ceteris", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession whose master and resources are configured by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (settings or {}))
        .getOrCreate()
    )


def create_local_session(
    cores: int, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(settings=local_conf | (settings or {}))
