"""Readers for the document fetch log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ceteris.sources.tables import read_table

# Sort key for ordering fetches by time. fetch_id alone is not chronological.
FETCH_ORDER_COLUMNS = ("fetched_at", "fetch_id")


def read_all_fetches(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "downloads").filter(col("kind") == kind)


def read_successful_fetches(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    metadata_cols: Sequence[str] = ("fetch_id",),
    content_col: str = "body",
) -> DataFrame:
    """Read ``metadata_cols`` and ``content_col`` for fetches of the given ``kind`` that returned HTTP 200."""
    return (
        read_all_fetches(spark, data_dir, kind)
        .filter("http_status = 200")
        .select(*metadata_cols, content_col)
    )
