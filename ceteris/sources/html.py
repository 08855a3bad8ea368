"""Extract raw text from HTML pages.

The UDFs only locate elements and return their text as arrays. Row filtering, header alignment,
trimming and casting are left to Spark expressions.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ceteris.expressions import quoted

_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_CELL_TAGS = {"td", "th"}
_BLOCK_TAGS = set(
    "blockquote div dl form h1 h2 h3 h4 h5 h6 hr nav ol p pre section table ul".split()
)
# Start tag -> (open tags it implicitly closes, boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, ({"p"}, {"table"})),
    **dict.fromkeys(
        _SECTION_TAGS,
        (_SECTION_TAGS | _CELL_TAGS | {"tr", "caption", "colgroup"}, {"table"}),
    ),
    **dict.fromkeys(_CELL_TAGS, (_CELL_TAGS, {"table"})),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl", "table"})),
    "tr": (_CELL_TAGS | {"tr", "caption", "colgroup"}, {"table"}),
    "li": ({"li"}, {"ul", "ol", "table"}),
    "a": ({"a"}, {"table"}),
}


@dataclass(frozen=True)
class Selector:
    """Matches descendants, or only direct children, by tag, CSS class or both."""

    tag: str | None = None
    css_class: str | None = None
    children_only: bool = False

    def find(self, parent: Element) -> Iterator[Element]:
        for element in parent if self.children_only else parent.iter(self.tag):
            if element is not parent and self.tag in (None, element.tag):
                if (
                    self.css_class is None
                    or self.css_class in element.get("class", "").split()
                ):
                    yield element


@dataclass(frozen=True)
class Field:
    """Extracts a value from the first match of ``selector``, or from the record's element if there is no selector.

    The value is the element's full text by default, its ``attribute`` if given, or the text directly after it
    if ``following`` is set.
    """

    selector: Selector | None = None
    attribute: str | None = None
    following: bool = False

    def read(self, parent: Element) -> str | None:
        element = (
            parent if self.selector is None else next(self.selector.find(parent), None)
        )
        if element is None:
            return None
        if self.attribute:
            return element.get(self.attribute)
        return element.tail if self.following else "".join(element.itertext())


def extract_html_records(
    html_col: str,
    container: Selector,
    fields: Mapping[str, Field],
    page_fields: Mapping[str, Field] | None = None,
) -> Column:
    """Return an array with one struct of ``fields`` per container. ``page_fields`` are read once per page."""
    page_fields = page_fields or {}

    def extract_records(page: Element) -> list[dict]:
        page_values = {name: field.read(page) for name, field in page_fields.items()}
        return [
            page_values | {name: field.read(element) for name, field in fields.items()}
            for element in container.find(page)
        ]

    fields_ddl = ", ".join(
        f"{quoted(name)}: string" for name in [*fields, *page_fields]
    )
    return _apply_page_extractor(
        html_col, extract_records, f"array<struct<{fields_ddl}>>"
    )


def extract_html_nodes(
    html_col: str, selector: Selector, attribute: str | None = None
) -> Column:
    """Return an array with the text, or the given attribute, of each matching element."""
    return extract_html_records(
        html_col, selector, {"value": Field(attribute=attribute)}
    )["value"]


def extract_html_tables(html_col: str, css_class: str | None = None) -> Column:
    """Return an array of tables, each an array of rows.

    Each row has its parent ``section`` and its ``cells``. Each cell has a ``tag`` and text fragments in ``pieces``.
    """

    def extract_cells(row: Element) -> list[dict]:
        return [
            {"tag": cell.tag, "pieces": list(cell.itertext())}
            for cell in row
            if cell.tag in _CELL_TAGS
        ]

    def iter_rows(parent: Element) -> Iterator[dict]:
        for child in parent:
            if child.tag == "tr":
                yield {"section": parent.tag, "cells": extract_cells(child)}
            elif child.tag in _SECTION_TAGS:
                yield from iter_rows(child)

    def extract_tables(page: Element) -> list[list[dict]]:
        return [
            list(iter_rows(table)) for table in Selector("table", css_class).find(page)
        ]

    row_ddl = "struct<section: string, cells: array<struct<tag: string, pieces: array<string>>>>"
    return _apply_page_extractor(html_col, extract_tables, f"array<array<{row_ddl}>>")


def _apply_page_extractor(
    html_col: str, extract: Callable[[Element], list], schema: str
) -> Column:
    dtype = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(dtype)

    @arrow_udf(dtype)
    def read_pages(pages: pa.Array) -> pa.Array:
        # Convert one page at a time because Python objects use far more memory than Arrow arrays.
        page_arrays = [
            pa.array([extract(_PageParser(page.as_py() or "").root)], arrow_type)
            for page in pages
        ]
        return pa.chunked_array(page_arrays, arrow_type).combine_chunks()

    return read_pages(html_col)


class _PageParser(HTMLParser):
    """Parses a page into an element tree, inferring omitted end tags."""

    def __init__(self, html: str):
        super().__init__()
        self.root = Element("#page")
        self.open = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in _IMPLIED_END_TAGS:
            while self.end_nearest(*_IMPLIED_END_TAGS[tag]):
                pass
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in reversed(attrs)}
        )
        if tag not in _VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        self.end_nearest({tag}, {"table"})

    def handle_data(self, data):
        parent = self.open[-1]
        if len(parent):
            parent[-1].tail = (parent[-1].tail or "") + data
        elif parent.tag not in ("script", "style"):
            parent.text = (parent.text or "") + data

    def end_nearest(self, tags: set[str], boundary_tags: set[str]) -> bool:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return True
            if self.open[depth].tag in boundary_tags:
                break
        return False
