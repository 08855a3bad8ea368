"""Parse records from JSON documents in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    md5,
    posexplode,
    when,
)

from ceteris.expressions import Expression, as_column, evaluate_once, quoted
from ceteris.sources.documents import ParseResult, get_passthrough_columns

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_array(
    documents: DataFrame, member: str, body_col: str = "body"
) -> ParseResult:
    """Extract the array under ``member`` of each document into ``items``, with elements as JSON strings."""
    schema = f"struct<{quoted(member)}: array<string>>"
    return _parse(documents, body_col, schema, f"document.{quoted(member)}")


def parse_json_array_at(
    documents: DataFrame, index: int, body_col: str = "body"
) -> ParseResult:
    """Extract the array at ``index`` from documents that are mixed-type arrays, such as [paging, data].

    Numbers retain their original decimal digits.
    """
    elements_sql = f"try_cast(get(document, {index}) AS array<variant>)"
    return _parse(
        documents,
        body_col,
        "array<variant>",
        f"transform({elements_sql}, item -> to_json(item))",
    )


def parse_json_repeated_member(
    documents: DataFrame, parent: str, member: str, body_col: str = "body"
) -> ParseResult:
    """Extract every value of the duplicate key ``member`` in the ``parent`` object, in document order."""
    entries_sql = f"map_entries(document.{quoted(parent)})"
    values = F.filter(expr(entries_sql), lambda entry: entry["key"] == member)["value"]
    return _parse(
        documents, body_col, f"struct<{quoted(parent)}: map<string, string>>", values
    )


def explode_json_records(parsed_df: DataFrame, schema: str) -> DataFrame:
    """Explode ``items`` into rows with a 1-based ``item_no`` and the fields of ``schema``.

    Elements are parsed independently, so a malformed one yields null fields without affecting the others.
    """
    passthrough_cols = get_passthrough_columns(parsed_df, "items")
    items_df = parsed_df.select(
        *passthrough_cols, posexplode("items").alias("position", "item")
    )
    return items_df.select(
        *passthrough_cols, expr("position + 1 AS item_no"), _fields("item", schema)
    )


def _parse(
    documents: DataFrame, body_col: str, schema: str, items: Expression
) -> ParseResult:
    passthrough_cols = get_passthrough_columns(documents, body_col)
    checked_df = documents.withColumn(
        "complete", evaluate_once(_is_single_json_value(body_col))
    )
    wrapped_json = when(
        col("complete"), concat(lit('{"document":'), body_col, lit("}"))
    )
    parsed_df = checked_df.select(
        "*", _fields(wrapped_json, f"document {schema}")
    ).withColumn("items", evaluate_once(as_column(items)))
    result_df = parsed_df.selectExpr(
        *map(quoted, passthrough_cols),
        "items",
        "CASE WHEN NOT complete THEN 'not complete JSON' "
        "WHEN items IS NULL THEN 'unexpected structure' END AS problem",
        f"if(items IS NULL, {quoted(body_col)}, NULL) AS raw",
    )
    return ParseResult(result_df, passthrough_cols)


def _is_single_json_value(body_col: str) -> Column:
    """Check that the body is exactly one complete JSON value.

    Spark's parser ignores content after the first value, so the body is wrapped in an array with a trailing
    sentinel. It is valid if and only if the sentinel alone follows the first element. The sentinel is the body's
    hash, so the body cannot contain it.
    """
    sentinel = md5(body_col)
    values = from_json(
        concat(lit("["), body_col, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(values, 2, 2).eqNullSafe(array(sentinel))


def _fields(json_text: Expression, schema: str) -> Column:
    """Expand a JSON object into columns. Using a generator stops downstream filters from parsing it again."""
    return inline(array(from_json(as_column(json_text), schema, _STRICT_JSON_OPTIONS)))
