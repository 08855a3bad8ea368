"""Load downloaded data files: headerless delimited text, JSON and XML.

With ``from_files``, ``data_dir`` is a directory of raw files instead of input tables, and rows have a
``path`` column instead of ``fetch_id``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, nullif

from ceteris.functions.parsing import parse_integer
from ceteris.functions.text import strip_space
from ceteris.plans.catalog import job
from ceteris.plans.downloads.fetches import read_successful_fetches
from ceteris.sources.documents import read_documents
from ceteris.sources.json_documents import (
    explode_json_records,
    parse_json_repeated_member,
)
from ceteris.sources.lines import (
    Layout,
    explode_lines,
    read_lines,
    split_on_whitespace,
    split_on_commas,
)
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.streams import list_files
from ceteris.sources.xml_documents import parse_xml_elements

# Schemas for the two headerless formats, with columns in file order.
HOUSING_FILE_LAYOUT = Layout(
    "crim double, zn double, indus double, chas double, nox double, rm double, age double, "
    "dis double, rad double, tax double, ptratio double, b double, lstat double, medv double"
)
CENSUS_FILE_LAYOUT = Layout(
    "age int, workclass string, fnlwgt int, education string, education_num int, marital_status string, "
    "occupation string, relationship string, race string, sex string, capital_gain int, capital_loss int, "
    "work_hours int, native_country string, high_earner string",
    missing=("", "?"),
)
EVENT_SCHEMA = "date string, description string, lang string, category1 string, category2 string, granularity string"
PERSON_SCHEMA = (
    "firstName: string, lastName: string, age: string, "
    "address: struct<streetAddress: string, city: string, postalCode: string>, "
    "phoneNumber: array<struct<type: string, number: string>>"
)


@job
def housing_file_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Load whitespace-delimited housing files into a typed table."""
    lines_df = _load_lines(spark, data_dir, "housing_txt", from_files)
    return OutputFolder(spark, out_dir).save_parsed(
        "housing_records", HOUSING_FILE_LAYOUT.parse(lines_df, split_on_whitespace())
    )


@job
def census_file_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    from_files: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Load census income CSV files with a declared or inferred schema, treating '?' as null."""
    lines_df = _load_lines(spark, data_dir, "census_csv", from_files)
    layout = (
        CENSUS_FILE_LAYOUT.inferred(lines_df, split_on_commas())
        if infer_types
        else CENSUS_FILE_LAYOUT
    )
    return OutputFolder(spark, out_dir).save_parsed(
        "census_records", layout.parse(lines_df, split_on_commas())
    )


@job
def chronicle_json_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Load historical events from JSON documents with duplicate 'event' keys."""
    parse_result = parse_json_repeated_member(
        _load_documents(spark, data_dir, "chronicle_json", from_files),
        "result",
        "event",
    )
    renames = {"item_no": "event_no", "date": "event_date"}
    return OutputFolder(spark, out_dir).save_parsed(
        "chronicle_events",
        parse_result,
        lambda valid_df: explode_json_records(
            valid_df, EVENT_SCHEMA
        ).withColumnsRenamed(renames),
    )


@job
def people_xml_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Flatten XML person records to one row per phone number; a person with none gets one row with ``phone_no`` 0."""
    if from_files:
        documents_df = list_files(spark, data_dir).withColumnRenamed("content", "body")
    else:
        documents_df = read_successful_fetches(spark, data_dir, "people_xml")
    parse_result = parse_xml_elements(documents_df, "people", "person", PERSON_SCHEMA)
    return OutputFolder(spark, out_dir).save_parsed(
        "people_phones", parse_result, _explode_phone_numbers
    )


def _explode_phone_numbers(items: DataFrame) -> DataFrame:
    def trim_to_null(field_path: str) -> Column:
        return nullif(strip_space(field_path), lit(""))

    people_df = items.withColumnsRenamed({"item_no": "person_no", "item": "person"})
    return people_df.selectExpr(
        "*", "posexplode_outer(person.phoneNumber) AS (phone_at, phone)"
    ).select(
        *people_df.drop("person").columns,
        expr("ifnull(phone_at + 1, 0) AS phone_no"),
        trim_to_null("person.firstName").alias("first_name"),
        trim_to_null("person.lastName").alias("last_name"),
        parse_integer(strip_space("person.age"), "int").alias("age"),
        trim_to_null("person.address.streetAddress").alias("street"),
        trim_to_null("person.address.city").alias("city"),
        trim_to_null("person.address.postalCode").alias("postal_code"),
        trim_to_null("phone.type").alias("phone_type"),
        trim_to_null("phone.number").alias("phone_number"),
    )


def _load_lines(
    spark: SparkSession, data_dir: str, kind: str, from_files: bool
) -> DataFrame:
    return (
        read_lines(spark, data_dir)
        if from_files
        else explode_lines(read_successful_fetches(spark, data_dir, kind))
    )


def _load_documents(
    spark: SparkSession, data_dir: str, kind: str, from_files: bool
) -> DataFrame:
    return (
        read_documents(spark, data_dir)
        if from_files
        else read_successful_fetches(spark, data_dir, kind)
    )
