"""Extract HTML tables whose first row is a header, and look up tables and cells by header name."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    get,
    lit,
    size,
    struct,
    transform,
)

from ceteris.expressions import literal
from ceteris.functions.text import squish
from ceteris.sources.html import extract_html_tables


def extract_tables_with_headers(html_col: str, css_class: str | None = None) -> Column:
    """Return an array of tables with a 1-based ``table_no`` and whitespace-normalized ``headers`` and data ``rows``."""

    def extract_cell_texts(row: Column) -> Column:
        return transform(
            row["cells"], lambda cell: squish(array_join(cell["pieces"], ""))
        )

    def build_table_struct(rows: Column, index: Column) -> Column:
        data_rows = transform(
            F.slice(rows, 2, size(rows)), lambda row: extract_cell_texts(row)
        )
        headers = coalesce(extract_cell_texts(get(rows, 0)), array())
        return struct(
            (index + 1).alias("table_no"),
            headers.alias("headers"),
            data_rows.alias("rows"),
        )

    return transform(extract_html_tables(html_col, css_class), build_table_struct)


def find_table_by_headers(
    tables: Column | str, headers: Sequence[str], min_cells: int = 1
) -> Column:
    """Return the first table from :func:`extract_tables_with_headers` with all ``headers``, or null if none match.

    Rows with fewer than ``min_cells`` cells are dropped.
    """

    def has_required_headers(table: Column) -> Column:
        return (
            size(
                array_except(lit(list(headers)).cast("array<string>"), table["headers"])
            )
            == 0
        )

    def drop_short_rows(table: Column) -> Column:
        return table.withField(
            "rows", F.filter(table["rows"], lambda cells: size(cells) >= min_cells)
        )

    return get(
        transform(
            F.slice(F.filter(tables, has_required_headers), 1, 1), drop_short_rows
        ),
        0,
    )


def cell_by_header_sql(
    header: str, headers_col: str = "headers", cells_col: str = "cells"
) -> str:
    """Build SQL for a row's text in the first column named ``header``. Empty or missing cells evaluate to null."""
    return f"nullif(get({cells_col}, int(array_position({headers_col}, {literal(header)})) - 1), '')"
