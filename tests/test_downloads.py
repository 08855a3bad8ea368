"""Tests for loading downloaded documents. All documents, including the malformed ones, are synthetic."""

import datetime
import gzip
import io
import json
import zipfile
from datetime import date

import pytest

from ceteris.plans.downloads import answers, files, pages
from ceteris.plans.insurance.maintenance import (
    POLICY_FILE_LAYOUT,
    insurance_archive_load,
    policy_delivery_merge,
    policy_delivery_review,
)
from ceteris.plans.streams.current_tables import stream_keyword_counts
from ceteris.sources.json_documents import parse_json_array, parse_json_array_at
from ceteris.sources.outputs import OutputFolder
from tests.support.tables import assert_rows, to_sorted_rows

DOWNLOADS_SCHEMA = "fetch_id bigint, kind string, url string, fetched_at timestamp_ntz, http_status int, body string, zip_bytes binary"


@pytest.fixture
def fetched(table, tmp_path):
    """Return a function that writes a download log, with fetch IDs starting at 1 in chronological order.

    Each response is either a payload or a (payload, url, status) tuple.
    """

    def write_download_log(kind: str, *responses) -> str:
        rows = []
        for fetch_id, content in enumerate(responses, 1):
            content, url, status = (
                content
                if isinstance(content, tuple)
                else (content, "https://a.example/", 200)
            )
            text, binary = (
                (None, content) if isinstance(content, bytes) else (content, None)
            )
            rows.append(
                (
                    fetch_id,
                    kind,
                    url,
                    datetime.datetime(2026, 3, fetch_id),
                    status,
                    text,
                    binary,
                )
            )
        table(DOWNLOADS_SCHEMA, rows).write.parquet(
            f"{tmp_path}/tables/downloads.parquet"
        )
        return f"{tmp_path}/tables"

    return write_download_log


@pytest.fixture
def out(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, f"{tmp_path}/out")


def make_archive(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def policy(
    policy_id: str, county: str = "A", value: str = "1", granularity: str = "1"
) -> str:
    return f"{policy_id},XA,{county},0,0,0,0,5,{value},0,0,0,0,1,-1,Residential,Wood,{granularity}"


def test_archive_load_returns_numbered_typed_records_and_rejection_reasons(
    spark, fetched, out
):
    csv_lines = [
        "policyID,statecode",
        policy("1", '"B, ""C"""', "-1.5e2"),
        "",
        "2,short",
        policy("3", " ", "n/a"),
    ]
    valid_zip = make_archive(
        {
            "z.csv": policy("", "", "NaN", "2.0") + "\r\n" + policy("5") + ",extra\n",
            "a.csv": "\r".join(csv_lines),
            "__MACOSX/._a.csv": policy("9"),
            "notes.txt": policy("9"),
        }
    )
    corrupt_zip = make_archive(
        {"a.csv": policy("6"), "b.csv": policy("7", "KENT")}
    ).replace(b"KENT", b"BENT")
    input_dir = fetched(
        "policy_zip",
        valid_zip,
        valid_zip[:-30],
        corrupt_zip,
        None,
        (valid_zip, "https://a.example/", 404),
    )
    result_df = insurance_archive_load(spark, input_dir, out.root)
    assert to_sorted_rows(
        result_df,
        "fetch_id",
        "record_no",
        "policy_id",
        "county",
        "tiv_2012",
        "point_granularity",
    ) == [
        (1, 1, "1", 'B, "C"', -150.0, 1),
        (1, 2, "3", " ", None, 1),
        (1, 3, None, None, None, None),
    ]
    assert to_sorted_rows(
        out.table("policy_records_rejected").selectExpr(
            "fetch_id", "substring_index(problem, ':', 1)"
        )
    ) == [
        (1, "expected 18 fields, found 19"),
        (1, "expected 18 fields, found 2"),
        (2, "unreadable archive"),
        (3, "unreadable archive"),
        (4, "unreadable archive"),
    ]


def test_zip_gzip_and_plain_csv_files_load_identically(spark, tmp_path, out):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    text = "\r".join(
        [
            "policyID,statecode",
            policy("1", '"B, ""C"""'),
            "",
            "short",
            policy("2", '""'),
        ]
    )
    (input_dir / "a.zip").write_bytes(make_archive({"a.csv": text}))
    (input_dir / "b.csv.gz").write_bytes(gzip.compress(text.encode()))
    (input_dir / "c.csv").write_bytes(text.encode())
    result_df = insurance_archive_load(spark, str(input_dir), out.root, from_files=True)
    assert (
        to_sorted_rows(result_df, "policy_id", "county")
        == [("1", 'B, "C"')] * 3 + [("2", None)] * 3
    )
    assert (
        to_sorted_rows(out.table("policy_records_rejected"), "raw") == [("short",)] * 3
    )


def test_every_input_file_is_loaded_or_rejected(spark, tmp_path, out):
    input_dir = tmp_path / "new files"
    csv_bytes = "\n".join(map(policy, map(str, range(3000)))).encode()
    input_dir.mkdir()
    contents = {
        "A.CSV": csv_bytes,
        "B.Csv.GZ": gzip.compress(csv_bytes),
        "C.ZIP": make_archive({"a.csv": csv_bytes}),
    }
    contents |= {
        "cut.gz": gzip.compress(csv_bytes)[:-9],
        "empty.zip": b"",
        "notes.txt": csv_bytes,
    }
    for name, content in contents.items():
        (input_dir / name).write_bytes(content)
    assert (
        insurance_archive_load(spark, str(input_dir), out.root, from_files=True).count()
        == 9000
    )
    rejected_df = out.table("policy_records_rejected")
    assert to_sorted_rows(
        rejected_df.selectExpr(
            "substring_index(path, '/', -1)", "substring_index(problem, ':', 1)"
        )
    ) == [
        ("cut.gz", "unreadable archive"),
        ("empty.zip", "empty file"),
        ("notes.txt", "not a zip, gzip or CSV file"),
    ]


def test_delivery_review_reports_changed_columns(spark, table, fetched):
    records = [policy("1"), policy("2", "", ""), policy(""), policy("3")]
    input_dir = fetched("policy_zip", make_archive({"a.csv": "\n".join(records)}))

    def make_policy_row(
        key: str | None, county: str | None, value: float | None
    ) -> tuple:
        return (
            key,
            "XA",
            county,
            *[9.0] * 4,
            5.0,
            value,
            *[9.0] * 6,
            "Residential",
            "Wood",
            1,
        )

    rows = [
        make_policy_row("1", "A", 1.0),
        make_policy_row("1", "a", None),
        *[make_policy_row("2", None, None)] * 2,
        make_policy_row(None, "A", 1.0),
    ]
    table(
        POLICY_FILE_LAYOUT.schema, rows + [make_policy_row("4", "A", 1.0)]
    ).write.parquet(f"{input_dir}/policies.parquet")
    review_df = policy_delivery_review(spark, input_dir)
    assert to_sorted_rows(
        review_df, "record_no", "county_new", "county_old", "matched", "changed"
    ) == [
        (1, "A", "A", True, ""),
        (1, "A", "a", True, "county,tiv_2012"),
        *[(2, None, None, True, "")] * 2,
        (3, "A", None, False, None),
        (4, "A", None, False, None),
    ]


def test_delivery_merge_upserts_idempotently(spark, table, fetched, out):
    older_zip = make_archive(
        {"a.csv": "\n".join([policy("1", "OLD"), policy("3", "NEW")])}
    )
    newer_zip = make_archive(
        {
            "a.csv": "\n".join(
                [policy("1", "FIRST"), policy("1", "LAST", ""), policy("", "NO ID")]
            )
        }
    )
    input_dir = fetched("policy_zip", older_zip, newer_zip)
    existing_rows = [
        (key, "XA", "STORED", *[7.0] * 12, "Residential", "Wood", 1)
        for key in ["1", "1", "2", "2", None]
    ]
    table(POLICY_FILE_LAYOUT.schema, existing_rows).write.parquet(
        f"{input_dir}/policies.parquet"
    )
    merged_df = policy_delivery_merge(spark, input_dir, out.root)
    assert to_sorted_rows(merged_df.drop("tiv_2011")) == [
        ("1", "LAST", None, "updated"),
        ("2", "STORED", 7.0, "kept"),
        ("2", "STORED", 7.0, "kept"),
        ("3", "NEW", 1.0, "inserted"),
        (None, "STORED", 7.0, "kept"),
    ]
    assert to_sorted_rows(out.table("policy_changes_rejected"), "county") == [
        ("NO ID",)
    ]
    assert_rows(
        policy_delivery_merge(spark, input_dir, out.root).drop("outcome"),
        merged_df.drop("outcome"),
    )


def test_whitespace_delimited_load_preserves_line_numbers_and_nulls_invalid_values(
    spark, fetched, out
):
    zero_fields = " 0" * 12
    input_dir = fetched(
        "housing_txt",
        f"\t1e1{zero_fields}\t.5 \r\n \n1 2\nNA{zero_fields} 1d\nInfinity{zero_fields} +2.",
        None,
    )
    result_df = files.housing_file_load(spark, input_dir, out.root)
    assert to_sorted_rows(result_df, "line_no", "crim", "medv") == [
        (1, 10.0, 0.5),
        (4, None, None),
        (5, None, 2.0),
    ]
    assert to_sorted_rows(out.table("housing_records_rejected"), "line_no", "raw") == [
        (3, "1 2")
    ]


def test_census_files_load_with_explicit_or_inferred_schema(spark, tmp_path):
    (tmp_path / "a.data").write_text(
        "39.5, ?, 3000000000, Bachelors , 4o, a, b, c, d, e, 0, 0, 40, f, >50K\n\n"
    )
    columns = ["age", "workclass", "fnlwgt", "education", "education_num", "work_hours"]
    explicit_df = files.census_file_load(spark, str(tmp_path), from_files=True)
    assert to_sorted_rows(explicit_df, *columns) == [
        (None, None, None, "Bachelors", None, 40)
    ]
    inferred_df = files.census_file_load(
        spark, str(tmp_path), from_files=True, infer_types=True
    )
    assert to_sorted_rows(inferred_df, *columns) == [
        (39.5, None, 3_000_000_000, "Bachelors", "4o", 40)
    ]


def test_json_load_preserves_duplicate_keys_and_rejects_invalid_documents(
    spark, fetched, out
):
    valid_json = r'{"result":{"event":{"date":"-300","description":"a\nø"},"count":"3","event":{"lang":null},"event":{}}}'
    input_dir = fetched(
        "chronicle_json",
        valid_json,
        valid_json[:-1],
        valid_json + " x",
        '{"result":[]}',
        '{"result":{}}',
        "<html>",
        None,
    )
    result_df = files.chronicle_json_load(spark, input_dir, out.root)
    assert to_sorted_rows(
        result_df, "fetch_id", "event_no", "event_date", "description"
    ) == [
        (1, 1, "-300", "a\nø"),
        (1, 2, None, None),
        (1, 3, None, None),
    ]
    assert to_sorted_rows(out.table("chronicle_events_rejected"), "fetch_id") == [
        (2,),
        (3,),
        (4,),
        (6,),
        (7,),
    ]


def test_json_with_trailing_non_whitespace_is_rejected(table):
    suffixes = [
        ',"x":1',
        ',"complete":true} junk',
        ",1",
        ",",
        ",null",
        "]",
        '],"x":[1',
        "}",
        " {}",
        ',"',
        "\0",
    ]
    for valid_json, parser in [
        ('{"a":[1]}', lambda df: parse_json_array(df, "a")),
        ("[0,[1]]", lambda df: parse_json_array_at(df, 1)),
    ]:
        parsed = parser(
            table(
                "no int, body string",
                enumerate(
                    [
                        f" {valid_json}\r\n",
                        *(valid_json + suffix for suffix in suffixes),
                        "",
                    ]
                ),
            )
        )
        assert to_sorted_rows(parsed.accepted) == [(0, ["1"])]
        assert to_sorted_rows(parsed.rejected, "problem") == [
            ("not complete JSON",)
        ] * (len(suffixes) + 1)


def test_post_timestamps_support_fractional_seconds(spark, fetched):
    timestamps = [
        "2026-03-01T08:30:00.250Z",
        "2026-03-01T23:59:59.999999999Z",
        "2026-03-02T01:00:00+02:00",
    ]
    posts = [
        {"id": 1, "created_at": timestamp, "text": "tax"}
        for timestamp in [*timestamps, "2026-02-30T08:30:00Z"]
    ]
    input_dir = fetched("posts_json", json.dumps({"statuses": posts}))
    assert to_sorted_rows(stream_keyword_counts(spark, input_dir, batches=1)) == [
        (date(2026, 3, 1), "Tax", 3)
    ]


PEOPLE_XML = """<?xml version="1.0" encoding="UTF-8"?>
<!-- made up --><people><!-- <person></person> -->
<person id="1"><firstName> Ann &amp; <![CDATA[<Bo>]]></firstName><age> 41 </age>
  <address><city/><postalCode>00146</postalCode></address>
  <phoneNumber><type>home</type><number>000 555-0100</number></phoneNumber><phoneNumber/></person>
<person><age>4.5</age></person><person/>
</people>
<!-- end -->
"""


def test_xml_load_flattens_people_and_rejects_malformed_documents(spark, fetched, out):
    malformed_docs = [
        PEOPLE_XML[:-30],
        PEOPLE_XML + "junk",
        PEOPLE_XML + "<people/>",
        PEOPLE_XML.replace("&amp;", "&"),
        "",
        None,
    ]
    result_df = files.people_xml_load(
        spark, fetched("people_xml", PEOPLE_XML, "<people/>", *malformed_docs), out.root
    )
    columns = [
        "fetch_id",
        "person_no",
        "phone_no",
        "first_name",
        "age",
        "city",
        "postal_code",
        "phone_type",
    ]
    assert to_sorted_rows(result_df, *columns) == [
        (1, 1, 1, "Ann & <Bo>", 41, None, "00146", "home"),
        (1, 1, 2, "Ann & <Bo>", 41, None, "00146", None),
        (1, 2, 0, None, None, None, None, None),
        (1, 3, 0, None, None, None, None, None),
    ]
    assert to_sorted_rows(out.table("people_phones_rejected"), "fetch_id") == [
        (fetch_id,) for fetch_id in range(3, 9)
    ]


def test_xml_load_finds_people_at_any_depth_and_supports_doctype(spark, fetched, out):
    make_person = "<person><firstName>{}</firstName></person>".format
    input_dir = fetched(
        "people_xml",
        "\ufeff" + make_person("Root"),
        f"<people><group>{make_person('Deep')}</group>{make_person('Flat')}</people>",
        f'<!DOCTYPE people [<!ENTITY who "Declared">]><people>{make_person("&who;")}</people>',
        f"<people>{make_person('Trailed')}</people><junk/>",
        "<html><p>Not found</p></html>",
    )
    rows = to_sorted_rows(
        files.people_xml_load(spark, input_dir, out.root),
        "fetch_id",
        "person_no",
        "first_name",
    )
    assert rows == [(1, 1, "Root"), (2, 1, "Deep"), (2, 2, "Flat"), (3, 1, "Declared")]
    rejected_df = out.table("people_phones_rejected").selectExpr(
        "fetch_id", "substring_index(problem, ':', 1)"
    )
    assert to_sorted_rows(rejected_df) == [
        (4, "not well-formed XML"),
        (5, "unexpected structure"),
    ]


def test_json_and_xml_files_load_from_directories(spark, tmp_path):
    for file_format, text in {
        "xml": PEOPLE_XML,
        "json": '{"result":\n{"event":{"date":"1"},\n"event":{"date":"2"}}}\n',
    }.items():
        (tmp_path / file_format).mkdir()
        (tmp_path / file_format / f"a.{file_format}").write_text(text)
    assert files.people_xml_load(spark, f"{tmp_path}/xml", from_files=True).count() == 4
    events_df = files.chronicle_json_load(spark, f"{tmp_path}/json", from_files=True)
    assert to_sorted_rows(events_df, "event_date") == [("1",), ("2",)]


def page(content: str) -> str:
    """Wrap content in an HTML page, adding copies in a script and a comment that parsers should ignore."""
    return f"<html><head><script>var x='{content}';</script></head><body><!-- {content} --><p>Hi<div>{content}</div>"


def make_population_row(rank, name: str, population, cells: int = 12) -> str:
    return (
        f"<tr><td>{rank}<td>{name}<td>{population}<td>&minus;1.5 %<td>1-2"
        + "<td>" * (cells - 6)
        + "<td>–3&nbsp;%"
    )


def make_population_page(*rows: str) -> str:
    decoy_row = make_population_row(0, "Decoy", 0)
    return page(
        f'<table class="datatable-key"><tbody>{decoy_row}</table>'
        f'<table class="wide datatable"><thead>{decoy_row}<tbody>{"".join(rows)}<tfoot>{decoy_row}</table>'
    )


def test_population_scrape_reads_only_data_table_body(spark, fetched, out):
    valid_html = make_population_page(
        make_population_row(
            1, "<a>North</a> <small> Isles &amp; Cays&nbsp;</small>", "1,234"
        ),
        make_population_row(2, "Short", 5, cells=11),
        make_population_row("n/a", "<table><tbody><tr><td>Inner</table>", ""),
    )
    input_dir = fetched(
        "population_html",
        valid_html,
        page("<p>nothing"),
        (valid_html, "https://a.example/", 503),
        (None, "u", None),
    )
    assert to_sorted_rows(
        pages.population_table_scrape(spark, input_dir, out.root)
    ) == [
        (1, 1, 1.0, "North Isles & Cays", 1234.0, -1.5, None, None, None, -3.0),
        (1, 2, None, "Inner", None, -1.5, None, None, None, -3.0),
    ]
    assert to_sorted_rows(
        out.table("population_rows_rejected"), "fetch_id", "problem"
    ) == [
        (2, "no matching rows"),
        (3, "fetch failed: 503"),
        (4, "fetch failed: timeout"),
    ]


def test_population_ranking_uses_latest_non_empty_fetch(spark, fetched):
    ranked_rows = [
        ("", "Unranked", 9),
        (7, "Seventh", 9),
        (2, "Second", 9),
        (1, "Unknown", ""),
        (3, "Small", 1),
    ]
    input_dir = fetched(
        "population_html",
        (make_population_page(make_population_row(1, "Stale", 99)), "a", 200),
        (
            make_population_page(*[make_population_row(*row) for row in ranked_rows]),
            "a",
            200,
        ),
        (make_population_page(), "a", 200),
        (make_population_page(make_population_row(1, "Stale", 99)), "b", 200),
        (make_population_page(make_population_row(1, "Unknown", "")), "b", 200),
    )
    result_df = pages.population_top_ten(spark, input_dir, places=3)
    assert to_sorted_rows(result_df, "url", "place", "country") == [
        ("a", 1, "Second"),
        ("a", 2, "Seventh"),
        ("a", 3, "Unranked"),
    ]


def test_statement_scrape_strips_delimiters_and_nulls_invalid_dates(
    spark, fetched, out
):
    html = page(
        '<span class="new short-desc"><strong>Sept. 3&nbsp;</strong> “It rains.” '
        '<span class="short-truth"><a href="/a?b=1&amp;c=2">(It does <b>not</b>.)</a></span></span>'
        '<span class="short-desc"><strong>February 30</strong>“😀”</span>'
        '<span class="short-desc"><i><strong>May 1</strong></i></span><span class="short-descr">no</span>'
    )
    assert to_sorted_rows(
        pages.statement_records_scrape(
            spark, fetched("statements_html", html), out.root
        )
    ) == [
        (1, 1, date(2017, 9, 3), "It rains.", "It does not.", "/a?b=1&c=2"),
        (1, 2, None, "😀", None, None),
        (1, 3, None, None, None, None),
    ]
    assert spark.read.csv(out.path("statement_records.csv"), header=True).count() == 3


def test_listings_require_business_name_anchor(spark, fetched):
    html = page(
        '<div class="info"><a class="promo" href="/ad">Ad</a></div>'
        '<DIV CLASS="paid info"><A CLASS=business-name> Joe&#39;s  <b>Deli</b> </A><a class="business-name">2</a></DIV>'
        '<div class="info-box"><a class="business-name">No</a></div>'
        '<div class="info"><h2><a class="business-name" href="/b"></a></h2><p>Open</div>'
        '<div class="pagination"><p><span>We found</span> 1,204 <span>results</span></div>'
    )
    result_df = pages.directory_listing_scrape(
        spark, fetched("directory_html", html, html.replace("1,204", "no"))
    )
    assert to_sorted_rows(result_df) == [
        (1, 1, "Joe's  Deli", None, 1204),
        (1, 2, "", "/b", 1204),
        (2, 1, "Joe's  Deli", None, None),
        (2, 2, "", "/b", None),
    ]


def test_tables_are_aligned_by_header(spark, fetched):
    html = page(
        '<table class="wikitable"></table>'
        '<table class="wikitable sortable"><tr><th>Date\n<th>Wind<th>Athlete'
        "<tr><td>Sept. 3, 1987<td>−0.1<td><b>Al</b>&nbsp; Bo\n<tr><td colspan=3>note"
        "<tr><td>1987-02-30<td>+1.2<td></table>"
        '<table class="wikitable"><thead><tr><th>Time<th>Date<tbody><tr><td>9.9 s<td>March 1, 2001</table>'
    )
    assert to_sorted_rows(
        pages.record_tables_stacked(spark, fetched("records_html", html))
    ) == [
        (1, 2, 1, "Al Bo", None, None, -0.1, date(1987, 9, 3)),
        (1, 2, 2, None, None, None, 1.2, None),
        (1, 3, 1, None, None, 9.9, None, date(2001, 3, 1)),
    ]


def test_selects_first_table_with_required_headers(spark, fetched, out):
    unmatched_table = (
        '<table class="wikitable"><tr><th>Date<th>venue<tr><td>1<td>2</table>'
    )
    header_only_table = '<table class="wikitable"><tr><th>Venue<th>Date</table>'
    matching_table = '<table class="wikitable"><tr><th>Date<th> Venue<th>Date'
    matching_table += "<tr><td>note<tr><td>a<td><tr><td>b<td>c<td>d<td>e</table>"
    input_dir = fetched(
        "records_html",
        page(unmatched_table + matching_table + header_only_table),
        header_only_table + matching_table,
        unmatched_table,
        None,
    )
    cells = [(1, 1, "Date", "a"), (1, 2, "Venue", None), (1, 3, "Date", None)]
    cells += [(2, 1, "Date", "b"), (2, 2, "Venue", "c"), (2, 3, "Date", "d")]
    assert to_sorted_rows(pages.web_table_by_headers(spark, input_dir, out.root)) == [
        (1, 2, *cell) for cell in cells
    ]
    assert to_sorted_rows(out.table("table_pages_rejected"), "fetch_id") == [(3,), (4,)]
    assert to_sorted_rows(out.table("examined_tables").filter("fetch_id = 2")) == [
        (2, 1, 0, 2, ["Venue", "Date"], True),
        (2, 2, 3, 3, ["Date", "Venue", "Date"], False),
    ]
    assert (
        pages.web_table_by_headers(
            spark, input_dir, headers=("venue",), min_cells=1
        ).count()
        == 4
    )


def test_extracts_paragraphs_from_stored_pages(spark, table, tmp_path):
    page_rows = [(1, page("<p> Two\n<b>WORDS</b>")), (2, None)]
    table("page_id bigint, html string", page_rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert to_sorted_rows(pages.page_paragraphs(spark, str(tmp_path))) == [
        (1, 1, "Hi"),
        (1, 2, "Two WORDS"),
    ]
    assert to_sorted_rows(
        pages.page_paragraphs(spark, str(tmp_path), pattern="%word_")
    ) == [(1, 2, "Two WORDS")]


def test_extracts_links_from_stored_pages(spark, table, tmp_path):
    page_rows = [
        (1, page('<a href="/a?b&amp;c"> One\n<b>two</b><a name=x>three</a>')),
        (2, None),
    ]
    table("page_id bigint, html string", page_rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert to_sorted_rows(pages.page_links(spark, str(tmp_path))) == [
        (1, 1, "One two", "/a?b&c"),
        (1, 2, "three", None),
    ]


def make_indicator_response(*entries: tuple[str, str]) -> str:
    template = '{{"indicator":{{"id":"I"}},"country":{{"value":"C"}},"countryiso3code":"","date":"{}","value":{}}}'
    return (
        '[{"page":1},[' + ",".join(template.format(*entry) for entry in entries) + "]]"
    )


def test_indicator_pivot_ignores_later_nulls_and_rounds_exact_decimals(spark, fetched):
    first_response = make_indicator_response(
        ("2019", "2.665"),
        ("2020", "2.675"),
        ("2021", "2.665000000000000001"),
        ("2022", "1"),
        ("2022", "1e1"),
        ("2023Q1", "5"),
        ("2014", "5"),
    )
    later_responses = [
        make_indicator_response(("2019", "null")),
        make_indicator_response(("2019", "7"))[:-1],
        '[{"message":[]}]',
        "[{},null]",
    ]
    input_dir = fetched("indicator_json", first_response, *later_responses)
    assert to_sorted_rows(answers.indicator_pivot(spark, input_dir)) == [
        ("I", "C", 2.66, 2.68, 2.67, 10.0, None, None)
    ]


def test_series_growth_uses_latest_revision_and_includes_missing_quarters(
    spark, fetched
):
    def make_response(*observations: tuple[str, str]) -> str:
        return json.dumps(
            {
                "observations": [
                    {"date": day, "value": value} for day, value in observations
                ]
            }
        )

    url = "https://a.example/?other_series_id=X&series_id=S%201#top"
    values = [
        ("2020-01-01", "1"),
        ("2020-03-31", "3"),
        ("2020-04-01", "4"),
        ("2020-06-31", "9"),
        ("2020-10-01", "5"),
    ]
    input_dir = fetched(
        "series_json",
        (make_response(*values, ("2021-01-01", "8"), ("2021-05-01", ".")), url, 200),
        (make_response(("2021-01-01", "6"), ("2021-01-01", "5")), url, 200),
        (make_response(*values), "https://a.example/", 200),
    )
    assert to_sorted_rows(answers.series_quarterly_growth(spark, input_dir)) == [
        ("S 1", date(2020, 3, 31), 2.0, None, None),
        ("S 1", date(2020, 6, 30), 4.0, 1.0, 0.5),
        ("S 1", date(2020, 9, 30), None, None, None),
        ("S 1", date(2020, 12, 31), 5.0, None, None),
        ("S 1", date(2021, 3, 31), 5.0, 0.0, -0.5),
    ]
