"""Ingestion, updates, validation and format conversion for the stored portfolio."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr, lit

from ceteris.frames import run_concurrently, create_local_df
from ceteris.operators.edits import (
    count_violations,
    delete_where,
    flag_violations,
    insert_rows,
    upsert_rows,
    update_where,
)
from ceteris.operators.joins import join_with_suffixes
from ceteris.operators.ordering import assign_ids
from ceteris.operators.relational import (
    union_by_name,
    drop_columns_by_prefix,
    deduplicate_by_key,
)
from ceteris.plans.catalog import job
from ceteris.plans.downloads.fetches import FETCH_ORDER_COLUMNS, read_successful_fetches
from ceteris.sources.archives import parse_csv_archives, read_csv_folder
from ceteris.sources.documents import ParseResult
from ceteris.sources.formats import convert
from ceteris.sources.lines import Layout
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.snapshots import SnapshotTable
from ceteris.sources.tables import read_table

# The schema of an incoming policy file, and the first field of its header.
POLICY_FILE_LAYOUT = Layout(
    "policy_id string, statecode string, county string, "
    "eq_site_limit double, hu_site_limit double, fl_site_limit double, fr_site_limit double, "
    "tiv_2011 double, tiv_2012 double, "
    "eq_site_deductible double, hu_site_deductible double, fl_site_deductible double, fr_site_deductible double, "
    "point_latitude double, point_longitude double, line string, construction string, point_granularity bigint"
)
HEADER_PREFIX = "policyID"
# Columns excluded from the delivery review: per-peril limits and deductibles, and the geocode.
DETAIL_PREFIXES = ("eq_", "hu_", "fl_", "fr_", "point_")

CHECKS = {
    "id_not_null": "policy_id IS NOT NULL",
    "value_not_null": "tiv_2012 IS NOT NULL",
    "value_positive": "tiv_2012 > 0",
    "deductible_within_limit": "hu_site_deductible <= hu_site_limit",
}
UNIQUE_KEYS = {"id_unique": ["policy_id"]}


@job
def insurance_archive_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Parse incoming policy archives into a typed table, quarantining malformed input.

    With ``from_files``, ``data_dir`` is a folder of zip, gzip or plain CSV files.
    """
    if from_files:
        records = read_csv_folder(spark, data_dir, POLICY_FILE_LAYOUT, HEADER_PREFIX)
    else:
        records = _parse_policy_archives(spark, data_dir, "fetch_id")
    return OutputFolder(spark, out_dir).save_parsed("policy_records", records)


@job
def policy_delivery_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join incoming records to stored records on policy ID and list the columns that differ."""
    incoming = drop_columns_by_prefix(
        _parse_policy_archives(spark, data_dir, "fetch_id").accepted, *DETAIL_PREFIXES
    )
    stored = drop_columns_by_prefix(
        read_table(spark, data_dir, "policies"), *DETAIL_PREFIXES
    )
    compare_columns = [
        name
        for name in incoming.columns
        if name in stored.columns and name != "policy_id"
    ]
    suffixes = ("_new", "_old")
    joined = join_with_suffixes(
        incoming,
        stored.withColumn("matched", lit(True)),
        ["policy_id"],
        "left",
        suffixes,
    )
    diff_sql = ", ".join(
        f"if({name}_new <=> {name}_old, NULL, '{name}')" for name in compare_columns
    )
    return joined.selectExpr(
        "fetch_id",
        "record_no",
        "policy_id",
        *[name + suffix for name in compare_columns for suffix in suffixes],
        "matched IS NOT NULL AS matched",
        f"if(matched, concat_ws(',', {diff_sql}), NULL) AS changed",
    )


@job
def policy_delivery_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest incoming record for each policy into the stored portfolio.

    The stored table is initialised from ``policies``. An interrupted merge leaves it unchanged and is safe to retry.
    """
    out = OutputFolder(spark, out_dir)
    portfolio = SnapshotTable(spark, out.path("portfolio"))
    target = (
        portfolio.read().drop("outcome")
        if portfolio.exists()
        else read_table(spark, data_dir, "policies")
    )
    incoming = out.save_parsed(
        "delivered_records",
        _parse_policy_archives(spark, data_dir, *FETCH_ORDER_COLUMNS),
    )
    out.set_aside("policy_changes", incoming.filter("policy_id IS NULL"))
    latest = deduplicate_by_key(
        incoming.filter("policy_id IS NOT NULL"),
        ["policy_id"],
        [*FETCH_ORDER_COLUMNS, "record_no"],
    )
    merged = portfolio.replace(
        upsert_rows(target, latest.select(*target.columns), "policy_id")
    )
    return merged.select("policy_id", "county", "tiv_2011", "tiv_2012", "outcome")


@job
def policy_table_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a review copy of the portfolio: delete rows with ``tiv_2011 <= 0``, cap limits and insert renewals."""
    table = SnapshotTable(spark, OutputFolder(spark, out_dir).path("portfolio_review"))
    defaults = {"review": lit("none")}
    df = table.replace(read_table(spark, data_dir, "policies"))
    df = delete_where(df, "tiv_2011 <= 0").withColumns(defaults)
    df = update_where(
        df,
        "tiv_2012 < hu_site_limit",
        {"hu_site_limit": "tiv_2012", "review": "'capped'"},
    )
    renewals = df.filter("line = 'Commercial'").selectExpr(
        "policy_id", "tiv_2012", "'renewal' AS review"
    )
    template = create_local_df(spark, [{"policy_id": "TEMPLATE"}], "policy_id string")
    df = insert_rows(insert_rows(df, renewals, defaults), template, defaults)
    return table.replace(df).select(
        "policy_id", "tiv_2011", "tiv_2012", "hu_site_limit", "review"
    )


@job
def policy_constraint_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the portfolio into clean and quarantine tables, and count the rows that violate each constraint."""
    out = OutputFolder(spark, out_dir)
    flagged = flag_violations(
        read_table(spark, data_dir, "policies"), CHECKS, UNIQUE_KEYS
    )
    clean, quarantine = run_concurrently(
        spark,
        [
            lambda: out.save(
                "policies_clean",
                flagged.filter("size(broken_rules) = 0").drop("broken_rules"),
            ),
            lambda: out.save(
                "policies_quarantine", flagged.filter("size(broken_rules) > 0")
            ),
        ],
    )
    return count_violations(union_by_name([quarantine, clean]), [*CHECKS, *UNIQUE_KEYS])


@job
def policy_serial_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive serial numbers to all policies, ordered by county, descending insured value and policy ID."""
    policies = read_table(spark, data_dir, "policies").select(
        "county", "tiv_2012", "policy_id"
    )
    order = [
        asc_nulls_last("county"),
        desc_nulls_last("tiv_2012"),
        asc_nulls_last("policy_id"),
    ]
    return assign_ids(policies, order, "serial_no")


@job
def policy_format_conversion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    plain_text: bool = False,
) -> DataFrame:
    """Convert the portfolio through five file formats in sequence, and return control totals for each copy.

    The CSV, TSV and JSON files are gzipped unless ``plain_text`` is set.
    """
    out, df, dfs_by_format = (
        OutputFolder(spark, out_dir),
        read_table(spark, data_dir, "policies"),
        {},
    )
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in df.columns)
    for file_format in ("csv", "tsv", "json", "orc", "parquet"):
        path = out.vacated(f"policies_copy.{file_format}")
        df = dfs_by_format[file_format] = convert(
            df, path, file_format, gzip=not plain_text
        )
    return (
        union_by_name(dfs_by_format, "file_format")
        .groupBy("file_format", "county")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"sum({null_count_sql}) AS n_null_cells"),
            expr("sum(tiv_2012) AS total_tiv_2012"),
        )
    )


def _parse_policy_archives(
    spark: SparkSession, data_dir: str, *lineage_columns: str
) -> ParseResult:
    archives = read_successful_fetches(
        spark, data_dir, "policy_zip", lineage_columns, "zip_bytes"
    )
    return parse_csv_archives(archives, "zip_bytes", POLICY_FILE_LAYOUT, HEADER_PREFIX)
