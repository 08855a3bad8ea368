"""Tests for memory usage when parsing batches of HTML pages. All pages are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from ceteris.sources import html

PAGE = "<table><tbody>" + ("<tr>" + "<td>1,234" * 12) * 10 + "</table>"


@pytest.fixture
def parse(spark, monkeypatch):
    """Return a helper that runs the Arrow UDF in-process and returns its result and peak Python memory usage."""
    monkeypatch.setattr(html.F, "arrow_udf", lambda dtype: lambda function: function)
    html.extract_html_tables(pa.array([PAGE]))

    def parse_with_memory_tracing(pages: list) -> tuple[pa.Array, int]:
        batch = pa.array(pages, pa.string())
        tracemalloc.start()
        try:
            return html.extract_html_tables(batch), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    return parse_with_memory_tracing


def test_peak_python_memory_is_below_input_size(parse):
    tables, peak_bytes = parse([PAGE] * 200)
    assert len(tables.flatten().flatten()) == 200 * 10
    assert peak_bytes < 200 * len(PAGE)


def test_large_batch_preserves_positions_of_null_and_empty_pages(parse):
    tables, peak_bytes = parse([None, PAGE, "", PAGE * 2] * 70)
    assert tables.value_lengths().to_pylist() == [0, 1, 0, 2] * 70
    assert peak_bytes < 1_000_000
