"""Parse records from XML documents of any size.

Spark's built-in reader tolerates many kinds of malformed XML and only finds records at one depth. Here, a task
streams each document through Expat twice: first to check that it is well-formed, then to emit records as their end
tags are parsed. Element trees are built per record, never for the surrounding document.
"""

from collections.abc import Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from ceteris.sources.documents import ParseResult, get_passthrough_columns
from ceteris.sources.streams import open_content, parse_contents

_FEED_BYTES = 1 << 16
# Python raises ValueError or LookupError for encodings that Expat does not support.
_PARSE_ERRORS = (expat.ExpatError, ValueError, LookupError)


def parse_xml_elements(
    documents: DataFrame,
    root_tag: str,
    tag: str,
    schema: str,
    content_col: str = "body",
) -> ParseResult:
    """Return one row per ``tag`` element at any depth, with its 1-based ``item_no`` in the document and the ``item``.

    ``content_col`` holds text, bytes or file content from :func:`~ceteris.sources.streams.list_files`. Bytes and files
    may declare their encoding. ``schema`` describes an element's children as strings, structs or, if repeated, arrays.
    A document is rejected entirely if it is malformed, or has neither ``tag`` elements nor the expected ``root_tag``.
    """
    item_type = DataType.fromDDL(f"struct<{schema}>")
    output_schema = f"item_no int, item struct<{schema}>, problem string, raw string"
    result_df = parse_contents(
        documents,
        content_col,
        lambda doc: iter_xml_records(doc, root_tag, tag, item_type),
        output_schema,
    )
    return ParseResult(result_df, get_passthrough_columns(documents, content_col))


def iter_xml_records(
    document: pa.Scalar, root_tag: str, tag: str, item_type: StructType
) -> Iterator[tuple]:
    """Yield the :func:`parse_xml_elements` rows for one document. Rejected rows include ``raw`` only for text input."""

    def build_rejected_row(reason: str) -> tuple:
        return (
            None,
            None,
            reason,
            (
                bytes(document.as_buffer()).decode(errors="replace")
                if _is_text(document)
                else None
            ),
        )

    try:
        for _ in _feed_chunks(_create_parser(document), document):
            pass
    except _PARSE_ERRORS as error:
        yield build_rejected_row(f"not well-formed XML: {error}")
        return
    collector, item_no = _ElementCollector(tag), 0
    for item_no, element in enumerate(collector.elements(document), 1):
        yield item_no, _value(element, item_type), None, None
    if not item_no and collector.root != root_tag:
        yield build_rejected_row("unexpected structure")


class _ElementCollector:
    """Builds a tree for each outermost ``tag`` element from parser events, ignoring content outside those elements."""

    def __init__(self, tag: str):
        self.tag = tag
        self.root = None
        self.builder = TreeBuilder()
        self.depth = 0
        self.closed = []

    def elements(self, document: pa.Scalar) -> Iterator[Element]:
        parser = _create_parser(document)
        parser.StartElementHandler, parser.EndElementHandler = self._start, self._end
        parser.CharacterDataHandler, parser.buffer_text = self._text, True
        for _ in _feed_chunks(parser, document):
            yield from (
                element
                for outermost in self.closed
                for element in outermost.iter(self.tag)
            )
            self.closed.clear()

    def _start(self, name: str, attributes: dict) -> None:
        self.root = self.root or name
        if self.depth or name == self.tag:
            self.depth += 1
            self.builder.start(name, attributes)

    def _text(self, text: str) -> None:
        if self.depth:
            self.builder.data(text)

    def _end(self, name: str) -> None:
        if self.depth:
            self.depth -= 1
            element = self.builder.end(name)
            if not self.depth:
                self.closed.append(element)
                self.builder = TreeBuilder()


def _is_text(document: pa.Scalar) -> bool:
    return document.is_valid and document.type in (pa.string(), pa.large_string())


def _create_parser(document: pa.Scalar):
    """Create a parser that does not process namespaces or fetch external entities.

    Text input is already decoded, so UTF-8 overrides any declared encoding.
    """
    return expat.ParserCreate("utf-8" if _is_text(document) else None)


def _feed_chunks(parser, document: pa.Scalar) -> Iterator[None]:
    """Feed the document to the parser in chunks, yielding after each one."""
    with open_content(document) as stream:
        while chunk := stream.read(_FEED_BYTES):
            parser.Parse(chunk)
            yield
    parser.Parse(b"", True)
    yield


def _value(element: Element | None, dtype: DataType) -> dict | str | None:
    if element is None:
        return None
    if not isinstance(dtype, StructType):
        return "".join(element.itertext())
    return {
        field.name: _parse_children(element, field.name, field.dataType)
        for field in dtype
    }


def _parse_children(
    element: Element, tag: str, dtype: DataType
) -> list | dict | str | None:
    if isinstance(dtype, ArrayType):
        return [_value(child, dtype.elementType) for child in element.findall(tag)]
    return _value(element.find(tag), dtype)
