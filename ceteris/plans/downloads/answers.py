"""Parse API responses for economic indicators, time series, stores and posts, handling duplicates and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    regexp_extract,
    try_url_decode,
)

from ceteris.functions.dates import quarter_end
from ceteris.functions.parsing import ISO_DATE, decimal_number, parse_date
from ceteris.functions.probability import zero_below
from ceteris.functions.text import Keyword
from ceteris.operators.periods import growth_rates, resample
from ceteris.operators.relational import deduplicate_by_key
from ceteris.operators.reshape import pivot_wide
from ceteris.operators.words import keyword_counts
from ceteris.plans.catalog import job
from ceteris.plans.downloads.fetches import FETCH_ORDER_COLUMNS, read_successful_fetches
from ceteris.sources.documents import ParseResult
from ceteris.sources.json_documents import (
    parse_json_array,
    parse_json_array_at,
    explode_json_records,
)
from ceteris.sources.outputs import OutputFolder

ITEM_ORDER_COLUMNS = [*FETCH_ORDER_COLUMNS, "item_no"]
FIRST_INDICATOR_YEAR = 2015

# Keywords tracked in posts. Common words are case-insensitive; proper names are case-sensitive.
TOPICS = (
    Keyword("Great", ignore_case=True),
    Keyword("Tax", ignore_case=True),
    Keyword("Zolmavik"),
    Keyword("Quenoria"),
    Keyword("QZL"),
)
POST_FIELDS = ["id", "created_at", "text"]

_STORE_SCHEMA = (
    "store struct<storeNumber: string, address: struct<street: string, city: string>, "
    "serviceIndicators: array<struct<code: string>>>"
)
_INDICATOR_ENTRY_SCHEMA = "indicator struct<id: string>, country struct<value: string>, countryiso3code string, date string, value variant"


@job
def indicator_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the latest non-null value per indicator, country and year, and report invalid responses."""
    output = OutputFolder(spark, out_dir)
    responses = _parse_indicator_responses(spark, data_dir)
    return output.save_parsed(
        "indicator_records",
        responses,
        lambda valid_df: _extract_indicator_values(valid_df).drop("written"),
    )


@job
def indicator_pivot(
    spark: SparkSession, data_dir: str, *, first_year: int = 2019, last_year: int = 2024
) -> DataFrame:
    """Pivot indicator values into one column per year, rounded half-even to two decimals."""
    values_df = _extract_indicator_values(
        _parse_indicator_responses(spark, data_dir).accepted
    )
    rounded = expr(
        "ifnull(double(bround(try_cast(written AS decimal(38, 21)), 2)), obs_value)"
    )
    year_cols = {year: f"y{year}" for year in range(first_year, last_year + 1)}
    return pivot_wide(
        values_df.withColumn("rounded", rounded),
        ["indicator_id", "country"],
        "obs_year",
        "rounded",
        year_cols,
    )


@job
def series_observations_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the latest revision of each observation per series, and report malformed responses."""
    output = OutputFolder(spark, out_dir)
    return output.save_parsed(
        "series_observations",
        _parse_series_responses(spark, data_dir),
        _extract_observations,
    )


@job
def series_quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample series of any frequency to quarterly means and compute raw and demeaned growth rates."""
    observations_df = _extract_observations(
        _parse_series_responses(spark, data_dir).accepted
    )
    quarterly_df = resample(
        observations_df, "series_id", "obs_date", "obs_value", "quarter"
    )
    return growth_rates(quarterly_df, "series_id").select(
        "series_id",
        quarter_end("period_start").alias("quarter_end"),
        "mean_value",
        zero_below("growth").alias("growth"),
        zero_below("demeaned_growth").alias("demeaned_growth"),
    )


@job
def stores_with_service(
    spark: SparkSession, data_dir: str, *, code: str = "fs"
) -> DataFrame:
    """Find stores whose latest record lists the service ``code`` (flu shots by default)."""
    responses_df = parse_json_array(
        read_successful_fetches(spark, data_dir, "stores_json", FETCH_ORDER_COLUMNS),
        "results",
    ).accepted
    stores_df = explode_json_records(responses_df, _STORE_SCHEMA).select(
        *ITEM_ORDER_COLUMNS,
        expr("store.storeNumber AS store_number"),
        "store.address.*",
        expr("size(store.serviceIndicators) AS n_services"),
        array_contains("store.serviceIndicators.code", code).alias("offered"),
    )
    latest_df = deduplicate_by_key(
        stores_df.filter("store_number IS NOT NULL"),
        ["store_number"],
        ITEM_ORDER_COLUMNS,
    )
    return latest_df.filter("offered").select(
        "store_number", "street", "city", "n_services"
    )


@job
def post_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct posts that mention each topic."""
    posts_df = extract_posts(
        read_successful_fetches(spark, data_dir, "posts_json")
    ).distinct()
    return keyword_counts(posts_df, "text", TOPICS).withColumnRenamed(
        "n_rows", "n_posts"
    )


def extract_posts(fetches_df: DataFrame, *metadata_cols: str) -> DataFrame:
    """Extract posts from batch or streaming search responses, keeping duplicates and each fetch's ``metadata_cols``."""
    responses_df = parse_json_array(
        fetches_df.select(*metadata_cols, "body"), "statuses"
    ).accepted
    return explode_json_records(
        responses_df, "id string, created_at string, text string"
    ).select(*metadata_cols, *POST_FIELDS)


def _parse_indicator_responses(spark: SparkSession, data_dir: str) -> ParseResult:
    return parse_json_array_at(
        read_successful_fetches(spark, data_dir, "indicator_json", FETCH_ORDER_COLUMNS),
        1,
    )


def _extract_indicator_values(answers: DataFrame) -> DataFrame:
    entries_df = explode_json_records(answers, _INDICATOR_ENTRY_SCHEMA).select(
        expr("indicator.id AS indicator_id"),
        expr("country.value AS country"),
        expr("countryiso3code AS country_code"),
        regexp_extract("date", r"\A[0-9]{4}\z", 0).try_cast("int").alias("obs_year"),
        decimal_number("string(value)").alias("obs_value"),
        expr("string(value) AS written"),
        *ITEM_ORDER_COLUMNS,
    )
    recent_df = entries_df.filter(col("obs_year") >= FIRST_INDICATOR_YEAR)
    valid_df = recent_df.dropna(subset=["indicator_id", "country", "obs_value"])
    return deduplicate_by_key(
        valid_df, ["indicator_id", "country", "obs_year"], ITEM_ORDER_COLUMNS
    ).drop(*ITEM_ORDER_COLUMNS)


def _parse_series_responses(spark: SparkSession, data_dir: str) -> ParseResult:
    return parse_json_array(
        read_successful_fetches(
            spark, data_dir, "series_json", ["url", *FETCH_ORDER_COLUMNS]
        ),
        "observations",
    )


def _extract_observations(answers: DataFrame) -> DataFrame:
    raw_series_id = regexp_extract(
        "url", r"\A[^?#]*\?(?:[^#]*?&)??series_id=([^&#]*)", 1
    )
    series_df = answers.withColumn(
        "series_id", coalesce(try_url_decode(raw_series_id), raw_series_id)
    )
    records_df = explode_json_records(
        series_df.filter("series_id != ''"),
        "date string, realtime_start string, value string",
    )
    typed_df = records_df.select(
        "series_id",
        parse_date("date", ISO_DATE).alias("obs_date"),
        parse_date("realtime_start", ISO_DATE).alias("vintage"),
        decimal_number("value").alias("obs_value"),
        *ITEM_ORDER_COLUMNS,
    )
    return deduplicate_by_key(
        typed_df.filter("obs_date IS NOT NULL"),
        ["series_id", "obs_date"],
        ITEM_ORDER_COLUMNS,
    ).drop(*ITEM_ORDER_COLUMNS)
