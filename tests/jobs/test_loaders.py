"""Test the archive, XML and HTML loaders against simple reference parsers for the download log's regular markup."""

import csv
import html
import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from datetime import date, datetime
from xml.etree import ElementTree

import pyarrow.parquet as pq

from tests.support.tables import assert_rows, to_sorted_rows


def iter_download_contents(tables, kind: str, column: str = "body") -> Iterator[tuple]:
    fetches = (
        tables.read("downloads")
        .query("kind == @kind and http_status == 200")
        .dropna(subset=column)
    )
    return fetches.sort_values(["fetched_at", "fetch_id"])[
        ["fetch_id", column]
    ].itertuples(index=False)


def pages(tables, kind: str) -> Iterator[tuple]:
    return (
        (fetch_id, re.sub(r"(?s)<script>.*?</script>|<!--.*?-->", "", body))
        for fetch_id, body in iter_download_contents(tables, kind)
    )


def start_tag_pattern(tag: str, css_class: str) -> str:
    return rf'(?is)<{tag} class=(?:{css_class}\b|"(?:[^"]* )?{css_class}(?: [^"]*)?")[^>]*>'


def pieces(markup: str) -> list[str]:
    return [html.unescape(fragment) for fragment in re.split(r"<[^>]*>", markup)]


def href(markup: str) -> str | None:
    match = re.search(r'(?i)href="([^"]*)"', markup)
    return match and html.unescape(match[1])


def number(text: str, convert=float):
    with suppress(ValueError):
        return convert(text)


def parse_display_number(text: str, dashes: str) -> float | None:
    return number(re.sub(r"[^0-9.-]", "", re.sub(f"[{dashes}]", "-", text)))


def day(text: str) -> date | None:
    for date_format in ("%Y-%m-%d", "%B %d, %Y", "%b. %d, %Y"):
        with suppress(ValueError):
            return datetime.strptime(text.replace("Sept.", "Sep."), date_format).date()
    return None


def test_archive_load_and_policy_upsert(tables):
    expected = []
    for fetch_id, content in iter_download_contents(tables, "policy_zip", "zip_bytes"):
        with suppress(zipfile.BadZipFile):
            lines = (
                zipfile.ZipFile(io.BytesIO(content))
                .read("policies.csv")
                .decode()
                .splitlines()
            )
            records = [
                fields
                for fields in csv.reader(lines)
                if len(fields) == 18 and fields[0] != "policyID"
            ]
            for record_no, fields in enumerate(records, 1):
                texts, numbers = [field or None for field in fields], map(
                    number, fields[3:15]
                )
                expected.append(
                    (
                        fetch_id,
                        record_no,
                        *texts[:3],
                        *numbers,
                        *texts[15:17],
                        number(fields[17], int),
                    )
                )
    assert_rows(tables.outcome("insurance_archive_load")[0], expected)

    stored = pq.read_table(
        f"{tables.folder}/policies.parquet",
        columns=["policy_id", "county", "tiv_2011", "tiv_2012"],
    )
    latest_by_id = {
        row[2]: (row[2], row[4], row[9], row[10]) for row in expected if row[2]
    }
    stored_ids = set(stored["policy_id"].to_pylist())
    merged = [
        (*row, "kept") for row in to_sorted_rows(stored) if row[0] not in latest_by_id
    ]
    merged += [
        (*row, "updated" if key in stored_ids else "inserted")
        for key, row in latest_by_id.items()
    ]
    assert_rows(tables.outcome("policy_delivery_merge")[0], merged)


def test_policy_delivery_review(tables):
    compared_cols = [
        "statecode",
        "county",
        "tiv_2011",
        "tiv_2012",
        "line",
        "construction",
    ]
    stored = defaultdict(list)
    for row in pq.read_table(f"{tables.folder}/policies.parquet").to_pylist():
        stored[row["policy_id"]].append(row)
    expected = []
    for new in tables.outcome("insurance_archive_load")[0].to_pylist():
        for old in new["policy_id"] and stored[new["policy_id"]] or [{}]:
            values = [
                record.get(name) for name in compared_cols for record in (new, old)
            ]
            changed_cols = (
                ",".join(name for name in compared_cols if new[name] != old[name])
                if old
                else None
            )
            expected.append(
                (
                    new["fetch_id"],
                    new["record_no"],
                    new["policy_id"],
                    *values,
                    bool(old),
                    changed_cols,
                )
            )
    assert_rows(tables.outcome("policy_delivery_review")[0], expected)


def test_people_xml_load(tables):
    def find_texts(element, *paths: str) -> list:
        return [element.findtext(path, "").strip() or None for path in paths]

    expected = []
    for fetch_id, body in iter_download_contents(tables, "people_xml"):
        with suppress(ElementTree.ParseError):
            for person_no, person in enumerate(ElementTree.fromstring(body), 1):
                address = find_texts(
                    person,
                    "address/streetAddress",
                    "address/city",
                    "address/postalCode",
                )
                details = [
                    *find_texts(person, "firstName", "lastName"),
                    number(person.findtext("age", ""), int),
                    *address,
                ]
                for phone_no, phone in list(
                    enumerate(person.iter("phoneNumber"), 1)
                ) or [(0, person)]:
                    expected.append(
                        (
                            fetch_id,
                            person_no,
                            phone_no,
                            *details,
                            *find_texts(phone, "type", "number"),
                        )
                    )
    assert_rows(tables.outcome("people_xml_load")[0], expected)


def test_population_table_scrape_and_top_ten(tables):
    expected = []
    latest_by_url = {}
    urls = tables.read("downloads").set_index("fetch_id").url
    for fetch_id, page in pages(tables, "population_html"):
        bodies = re.findall(
            start_tag_pattern("table", "datatable")
            + r".*?<tbody>(.*?)(?:</tbody>|<tfoot>|</table>)",
            page,
        )
        rows, page_records = [
            row.split("<td>")[1:] for row in "".join(bodies).split("<tr>")
        ], []
        for row_no, cells in enumerate(
            (cells for cells in rows if len(cells) >= 12), 1
        ):
            numbers = [
                parse_display_number("".join(pieces(cell)), "−–—‑") for cell in cells
            ]
            name = " ".join(filter(None, map(str.strip, pieces(cells[1]))))
            page_records.append(
                (fetch_id, row_no, numbers[0], name, *numbers[2:5], *numbers[9:12])
            )
            latest_by_url[urls[fetch_id]] = page_records
        expected += page_records
    assert_rows(tables.outcome("population_table_scrape")[0], expected)

    top_ten = []
    for url, rows in latest_by_url.items():
        ranked = sorted(
            (row for row in rows if row[4] is not None),
            key=lambda row: (-row[4], row[2] or 1e99),
        )
        top_ten += [
            (url, rank, *row[3:6], row[9]) for rank, row in enumerate(ranked[:10], 1)
        ]
    assert_rows(tables.outcome("population_top_ten")[0], top_ten)


def test_statement_records_scrape(tables):
    expected = []
    for fetch_id, page in pages(tables, "statements_html"):
        for record_no, record in enumerate(
            re.split(start_tag_pattern("span", "short-desc"), page)[1:], 1
        ):
            _, date_text, quotation, *_ = map(str.strip, pieces(record))
            truth_match = re.search(
                start_tag_pattern("span", "short-truth") + "(.*?)</span>", record
            )
            explanation = truth_match and "".join(pieces(truth_match[1])).strip()[1:-1]
            expected.append(
                (
                    fetch_id,
                    record_no,
                    day(f"{date_text}, 2017"),
                    quotation[1:-1],
                    explanation,
                    href(record),
                )
            )
    assert_rows(tables.outcome("statement_records_scrape")[0], expected)


def test_directory_listing_scrape(tables):
    expected = []
    for fetch_id, page in pages(tables, "directory_html"):
        total_match = re.search(r"found([0-9, ]+)results", "".join(pieces(page)))
        total = total_match and number(total_match[1].replace(",", ""), int)
        divs = re.findall(start_tag_pattern("div", "info") + "(.*?)</div>", page)
        anchors = filter(
            None,
            (
                re.search(start_tag_pattern("a", "business-name") + "(.*?)</a>", div)
                for div in divs
            ),
        )
        for listing_no, anchor in enumerate(anchors, 1):
            expected.append(
                (
                    fetch_id,
                    listing_no,
                    "".join(pieces(anchor[1])).strip(),
                    href(anchor[0]),
                    total,
                )
            )
    assert_rows(tables.outcome("directory_listing_scrape")[0], expected)


def parse_record_tables(page: str) -> Iterator[tuple[int, list[list[str]]]]:
    def parse_cells(row: str) -> list[str]:
        return [
            " ".join("".join(pieces(cell)).split())
            for cell in re.split("<t[dh]>", row)[1:]
        ]

    html_tables = re.findall(
        start_tag_pattern("table", "wikitable") + "(.*?)</table>", page
    )
    return enumerate(
        (list(map(parse_cells, markup.split("<tr>")[1:])) for markup in html_tables), 1
    )


def test_record_tables_stacked(tables):
    expected = []
    for fetch_id, page in pages(tables, "records_html"):
        for table_no, (headers, *rows) in parse_record_tables(page):
            for row_no, row in enumerate(
                (dict(zip(headers, row)) for row in rows if len(row) == len(headers)), 1
            ):
                texts = [row.get(name) or None for name in ("Athlete", "Venue")]
                numbers = [
                    parse_display_number(row.get(name, ""), "−")
                    for name in ("Time", "Wind")
                ]
                expected.append(
                    (
                        fetch_id,
                        table_no,
                        row_no,
                        *texts,
                        *numbers,
                        day(row.get("Date", "")),
                    )
                )
    assert_rows(tables.outcome("record_tables_stacked")[0], expected)


def test_selects_first_table_with_matching_headers(tables):
    expected = []
    for fetch_id, page in pages(tables, "records_html"):
        matching = [
            (table_no, rows)
            for table_no, rows in parse_record_tables(page)
            if {"Date", "Venue"} <= set(rows[0])
        ]
        for table_no, (headers, *rows) in matching[:1]:
            for row_no, row in enumerate(
                (row + [""] * len(headers) for row in rows if len(row) >= 2), 1
            ):
                cells = enumerate(zip(headers, row), 1)
                expected += [
                    (fetch_id, table_no, row_no, col_no, header, text or None)
                    for col_no, (header, text) in cells
                ]
    assert expected
    assert_rows(tables.outcome("web_table_by_headers")[0], expected)
