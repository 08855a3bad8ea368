"""Jobs that extract tables and records from fetched HTML pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    collect_list,
    concat,
    desc_nulls_last,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    transform,
)

from ceteris.expressions import evaluate_once
from ceteris.frames import spread
from ceteris.functions.parsing import (
    ENGLISH_DATES,
    clean_number,
    parse_date,
    parse_integer,
)
from ceteris.functions.text import WHITESPACE_PATTERN, like, squish, strip_space, unwrap
from ceteris.operators.relational import deduplicate_by_key, top_k
from ceteris.plans.catalog import job
from ceteris.plans.downloads.fetches import (
    FETCH_ORDER_COLUMNS,
    read_all_fetches,
    read_successful_fetches,
)
from ceteris.sources.documents import ParseResult, get_passthrough_columns
from ceteris.sources.html import (
    Field,
    Selector,
    extract_html_nodes,
    extract_html_records,
    extract_html_tables,
)
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.tables import read_table
from ceteris.sources.web_tables import (
    cell_by_header_sql,
    find_table_by_headers,
    extract_tables_with_headers,
)
from ceteris.workspace import checkpoint

# CSS class of the tables that contain race records.
RECORD_TABLE_CLASS = "wikitable"
# 1-based cell index of each numeric column in a population table.
POPULATION_CELL_INDEXES = {
    "population": 3,
    "yearly_change_pct": 4,
    "net_change": 5,
    "median_age": 10,
    "urban_pop_pct": 11,
    "world_share_pct": 12,
}


@job
def population_table_scrape(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the rows of each page's population table, and report failed fetches and pages with no matching rows."""
    fetches = read_all_fetches(spark, data_dir, "population_html")
    pages = fetches.selectExpr(
        "fetch_id", "url", "http_status", "if(http_status = 200, body, NULL) AS body"
    )
    error_sql = (
        "CASE WHEN NOT http_status <=> 200 THEN concat('fetch failed: ', ifnull(string(http_status), 'timeout')) "
        "WHEN row_no IS NULL THEN 'no matching rows' END AS problem"
    )
    rows = _parse_population_rows(pages).selectExpr(
        "* EXCEPT (http_status)", error_sql, "string(NULL) AS raw"
    )
    parsed = ParseResult(rows, ["fetch_id", "url"])
    return OutputFolder(spark, out_dir).save_parsed(
        "population_rows", parsed, lambda df: df.drop("url")
    )


@job
def population_top_ten(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the top ``places`` countries by population for each URL, using its latest non-empty fetch."""
    rows = _parse_population_rows(
        read_successful_fetches(
            spark, data_dir, "population_html", ["url", *FETCH_ORDER_COLUMNS]
        )
    )
    order_by = [desc_nulls_last("population"), asc_nulls_last("pop_rank"), "row_no"]
    top_rows = top_k(rows.filter("row_no IS NOT NULL"), order_by, places, ["fetch_id"])
    entry = struct(
        "place", "country", "population", "yearly_change_pct", "world_share_pct"
    )
    per_fetch = top_rows.groupBy("url", *FETCH_ORDER_COLUMNS).agg(
        collect_list(entry).alias("entries")
    )
    latest_fetches = deduplicate_by_key(per_fetch, ["url"], FETCH_ORDER_COLUMNS)
    return latest_fetches.selectExpr("url", "inline(entries)").filter(
        "population IS NOT NULL"
    )


@job
def statement_records_scrape(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, year: int = 2017
) -> DataFrame:
    """Extract dated quotations with their explanations and links. Page dates omit the year, so ``year`` supplies it."""
    day_selector = Selector("strong", children_only=True)
    fields = {
        "day": Field(day_selector),
        "quotation": Field(day_selector, following=True),
        "explanation": Field(Selector(css_class="short-truth")),
        "link": Field(Selector("a"), "href"),
    }
    pages = _read_pages(spark, data_dir, "statements_html")
    exploded = pages.select(
        "fetch_id",
        posexplode(
            extract_html_records("body", Selector(css_class="short-desc"), fields)
        ),
    )
    records = exploded.select(
        "fetch_id",
        expr("pos + 1 AS record_no"),
        parse_date(
            concat(strip_space("col.day"), lit(f", {year}")), ENGLISH_DATES
        ).alias("said_on"),
        unwrap(strip_space("col.quotation")).alias("quotation"),
        unwrap(strip_space("col.explanation")).alias("explanation"),
        "col.link",
    )
    return OutputFolder(spark, out_dir).export("statement_records", records)


@job
def directory_listing_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract business names and links from directory pages, with the total result count each page reports."""
    name_selector = Selector("a", "business-name")
    listings = extract_html_records(
        "body",
        Selector("div", "info"),
        {"name": Field(name_selector), "link": Field(name_selector, "href")},
        page_fields={"paging": Field(Selector("div", "pagination"))},
    )
    named_listings = F.filter(listings, lambda listing: listing["name"].isNotNull())
    exploded = _read_pages(spark, data_dir, "directory_html").select(
        "fetch_id", posexplode(named_listings)
    )
    total_results = regexp_extract(
        regexp_replace("col.paging", f"[,{WHITESPACE_PATTERN}]", ""),
        "found([0-9]+)results",
        1,
    )
    return exploded.select(
        "fetch_id",
        expr("pos + 1 AS listing_no"),
        strip_space("col.name").alias("business_name"),
        "col.link",
        parse_integer(total_results).alias("total_results"),
    )


@job
def record_tables_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine race record tables with different schemas, aligning their columns by header."""
    tables = _read_pages(spark, data_dir, "records_html").select(
        "fetch_id", inline(extract_tables_with_headers("body", RECORD_TABLE_CLASS))
    )
    complete_rows_sql = "filter(rows, cells -> size(cells) = size(headers))"
    rows = tables.selectExpr(
        "fetch_id",
        "table_no",
        "headers",
        f"posexplode({complete_rows_sql}) AS (at, cells)",
    )
    return rows.select(
        "fetch_id",
        "table_no",
        expr("at + 1 AS row_no"),
        expr(f"{cell_by_header_sql('Athlete')} AS athlete"),
        expr(f"{cell_by_header_sql('Venue')} AS venue"),
        clean_number(cell_by_header_sql("Time"), dashes="−").alias("time_s"),
        clean_number(cell_by_header_sql("Wind"), dashes="−").alias("wind"),
        parse_date(cell_by_header_sql("Date")).alias("race_date"),
    )


@job
def web_table_by_headers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    headers: tuple[str, ...] = ("Date", "Venue"),
    min_cells: int = 2,
) -> DataFrame:
    """Extract the first table with the required headers from each page, returning one row per cell.

    Saves the dimensions and headers of every candidate table, and quarantines pages with no matching table.
    """
    output = OutputFolder(spark, out_dir)
    tables = extract_tables_with_headers("body", RECORD_TABLE_CLASS).alias("tables")
    pages = _read_pages(spark, data_dir, "records_html").select("fetch_id", tables)
    pages = checkpoint(pages).withColumn(
        "chosen", evaluate_once(find_table_by_headers("tables", headers, min_cells))
    )
    table_metadata = pages.selectExpr(
        "fetch_id", "chosen.table_no AS chosen_no", "inline(tables)"
    ).selectExpr(
        "fetch_id",
        "table_no",
        "size(rows) AS n_rows",
        "size(headers) AS n_columns",
        "headers",
        "table_no <=> chosen_no AS chosen",
    )
    output.save("examined_tables", table_metadata)
    unmatched = pages.filter("chosen IS NULL").selectExpr(
        "fetch_id", "'no table has the required headers' AS problem"
    )
    output.set_aside("table_pages", unmatched)
    rows = pages.select("fetch_id", "chosen.*").selectExpr(
        "*", "posexplode(rows) AS (row_at, cells)"
    )
    return rows.selectExpr(
        "*", "posexplode(headers) AS (column_at, header)"
    ).selectExpr(
        "fetch_id",
        "table_no",
        "row_at + 1 AS row_no",
        "column_at + 1 AS column_no",
        "header",
        "nullif(get(cells, column_at), '') AS cell_text",
    )


@job
def page_paragraphs(
    spark: SparkSession, data_dir: str, *, pattern: str = "%"
) -> DataFrame:
    """Extract each stored page's paragraphs in document order, filtered by a case-insensitive LIKE ``pattern``."""
    pages = spread(read_table(spark, data_dir, "pages").select("page_id", "html"))
    exploded = pages.select(
        "page_id", posexplode(extract_html_nodes("html", Selector("p")))
    )
    paragraphs = exploded.select(
        "page_id", expr("pos + 1 AS paragraph_no"), squish("col").alias("paragraph")
    )
    return paragraphs.filter(like("paragraph", pattern))


@job
def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored page's links in document order, with their text and ``href``."""
    pages = spread(read_table(spark, data_dir, "pages").select("page_id", "html"))
    anchors = extract_html_records(
        "html", Selector("a"), {"text": Field(), "link": Field(attribute="href")}
    )
    exploded = pages.select("page_id", posexplode(anchors))
    return exploded.select(
        "page_id",
        expr("pos + 1 AS link_no"),
        squish("col.text").alias("link_text"),
        "col.link",
    )


def _read_pages(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return spread(read_successful_fetches(spark, data_dir, kind))


def _parse_population_rows(pages: DataFrame) -> DataFrame:
    """Parse each page's data table into typed rows. A page with no rows yields one row with null parsed columns."""
    body_rows = F.filter(
        flatten(extract_html_tables("body", "datatable")),
        lambda row: row["section"] == "tbody",
    )
    data_cells = transform(
        body_rows, lambda row: F.filter(row["cells"], lambda cell: cell["tag"] == "td")
    )
    complete_rows = F.filter(
        data_cells, lambda cells: size(cells) >= max(POPULATION_CELL_INDEXES.values())
    )

    def parse_numeric_cell(cell_index: int) -> Column:
        return clean_number(f"array_join(cells[{cell_index - 1}].pieces, '')")

    passthrough_columns = get_passthrough_columns(pages, "body")
    rows = spread(pages).select(
        *passthrough_columns, posexplode_outer(complete_rows).alias("at", "cells")
    )
    name_parts = array_remove(transform(expr("cells[1].pieces"), strip_space), "")
    return rows.select(
        *passthrough_columns,
        expr("at + 1 AS row_no"),
        parse_numeric_cell(1).alias("pop_rank"),
        array_join(name_parts, " ").alias("country"),
        *[
            parse_numeric_cell(cell_index).alias(name)
            for name, cell_index in POPULATION_CELL_INDEXES.items()
        ],
    )
