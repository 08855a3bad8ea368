"""Word and keyword counts for a text column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, lit, struct

from ceteris.expressions import evaluate_once
from ceteris.functions.text import Keyword, words


def word_counts(df: DataFrame, text_col: str) -> DataFrame:
    """Compute the total count (``n_occurrences``) and document frequency (``n_documents``) of each ``word``.

    Each document emits all its tokens followed by its distinct tokens, so one aggregation yields both counts.
    """
    tokens_df = df.select(evaluate_once(words(text_col)).alias("words"))
    exploded_df = tokens_df.selectExpr(
        "size(words) AS length", "posexplode(concat(words, array_distinct(words)))"
    )
    return exploded_df.groupBy(col("col").alias("word")).agg(
        expr("count_if(pos < length) AS n_occurrences"),
        expr("count_if(pos >= length) AS n_documents"),
    )


def keyword_counts(
    df: DataFrame, text_col: str, keywords: Sequence[Keyword]
) -> DataFrame:
    """Count the rows matching each ``term`` (``n_matching``), along with the total row count (``n_rows``)."""
    count_exprs = [
        struct(
            lit(keyword.term).alias("term"),
            count_if(keyword.found_in(text_col)).alias("n_matching"),
        )
        for keyword in keywords
    ]
    totals_df = df.agg(array(*count_exprs).alias("counts"), expr("count(*) AS n_rows"))
    return totals_df.selectExpr("inline(counts)", "n_rows")
