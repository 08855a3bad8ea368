"""Parse headerless text with one record per line, mapping fields to columns by position."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from ceteris.expressions import literal, evaluate_once, quoted
from ceteris.functions.parsing import decimal_number, parse_as, parse_integer
from ceteris.operators.ordering import assign_ids
from ceteris.sources.documents import ParseResult, get_passthrough_columns
from ceteris.workspace import checkpoint

log = logging.getLogger(__name__)

# Matches a comma and the next field: an optional quoted part, where "" escapes a quote, then unquoted text.
_QUOTED_FIELD = r',((?:"[^"]*+"?)*+[^,]*+)'
_QUOTED_PART = r'(?s)\A"((?:[^"]++|"")*+)"?'


def split_on_whitespace(line_col: str = "text") -> Column:
    """Split on runs of spaces or tabs. A blank line yields an empty array."""
    return regexp_extract_all(line_col, lit(r"[^ \t]+"), 0)


def split_on_commas(line_col: str = "text") -> Column:
    """Split on commas and trim spaces around each field. A blank line yields an empty array."""
    return when(
        col(line_col).rlike(r"[^ \t]"), split(trim(line_col), " *, *")
    ).otherwise(array())


def split_csv(line_col: str = "text") -> Column:
    """Split on commas outside double quotes. An empty line yields an empty array."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, _QUOTED_PART, "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line_col), lit(_QUOTED_FIELD), 1)
    return (
        when(col(line_col) == "", array())
        .when(col(line_col).contains('"'), transform(fields, unquote))
        .otherwise(split(line_col, ","))
    )


def explode_lines(documents: DataFrame, body_col: str = "body") -> DataFrame:
    """Explode each document into one row per line, with a 1-based ``line_no`` and its ``text``."""
    passthrough_cols = get_passthrough_columns(documents, body_col)
    lines = documents.select(
        *passthrough_cols,
        posexplode(split(body_col, r"\r?\n")).alias("line_no", "text"),
    )
    return lines.withColumn("line_no", expr("line_no + 1"))


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read plain or gzip files into one row per line, with ``path``, ``position`` and ``text``.

    Large uncompressed files are split across tasks, so ``position`` is a sort key within a file, not a line number.
    """
    return spark.read.text(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS line) AS position",
        "value AS text",
    )


@dataclass(frozen=True)
class Layout:
    """A record's positional schema and the tokens that represent missing values."""

    schema: str
    missing: Sequence[str] = ("",)

    def parse(self, lines: DataFrame, fields: Column) -> ParseResult:
        """Cast the ``fields`` of each line's ``text`` to the schema's types.

        Lines with no fields are skipped. Lines with the wrong field count or an existing ``problem``
        are rejected.
        """
        columns = StructType.fromDDL(self.schema)
        passthrough_cols = [
            name for name in lines.columns if name not in ("text", "fields", "problem")
        ]
        prior_error_sql = "problem" if "problem" in lines.columns else "NULL"
        count_error_sql = (
            f"concat('expected {len(columns)} fields, found ', size(fields))"
        )
        error_sql = f"coalesce({prior_error_sql}, if(size(fields) != {len(columns)}, {count_error_sql}, NULL))"
        null_tokens_sql = ", ".join(map(literal, self.missing)) or "NULL"

        def field_sql(index: int) -> str:
            return f"if(get(fields, {index}) IN ({null_tokens_sql}), NULL, get(fields, {index}))"

        split_df = lines.withColumn("fields", evaluate_once(fields))
        result_df = split_df.filter(
            f"size(fields) > 0 OR {prior_error_sql} IS NOT NULL"
        ).select(
            *passthrough_cols,
            *[
                parse_as(field_sql(index), column.dataType).alias(column.name)
                for index, column in enumerate(columns)
            ],
            expr(f"{error_sql} AS problem"),
            expr(f"if({error_sql} IS NULL, NULL, text) AS raw"),
        )
        return ParseResult(result_df, passthrough_cols)

    def read_numbered(
        self, spark: SparkSession, folder: str, fields: Column, id_col: str
    ) -> DataFrame:
        """Read the valid records in ``folder``, assign ``id_col`` in file order and log the count of any rejects."""
        parsed = self.parse(read_lines(spark, folder), fields)
        parsed = ParseResult(checkpoint(parsed.rows), parsed.origin)
        if rejected_count := parsed.rejected.count():
            log.warning(
                "%d lines in %s have the wrong number of fields and are left out",
                rejected_count,
                folder,
            )
        return assign_ids(parsed.accepted, parsed.origin, id_col).drop(*parsed.origin)

    def inferred(self, lines: DataFrame, fields: Column) -> "Layout":
        """Return a layout with the same column names and the narrowest types that fit every value in ``lines``."""
        names = [quoted(name) for name in StructType.fromDDL(self.schema).names]
        string_layout = Layout(
            ", ".join(f"{name} string" for name in names), self.missing
        )
        types = ["int", "bigint", "double", "string"]

        def infer_type_rank(name: str) -> Column:
            return (
                when(isnull(name) | isnotnull(parse_integer(name, "int")), 0)
                .when(isnotnull(parse_integer(name)), 1)
                .when(isnotnull(decimal_number(name)), 2)
                .otherwise(3)
            )

        ranks = (
            string_layout.parse(lines, fields)
            .accepted.agg(*[F.max(infer_type_rank(name)) for name in names])
            .first()
        )
        return Layout(
            ", ".join(f"{name} {types[rank or 0]}" for name, rank in zip(names, ranks)),
            self.missing,
        )
