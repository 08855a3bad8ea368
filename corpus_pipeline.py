"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All but the last preserve
their input columns: extra columns pass through unchanged regardless of name, and the last stage ignores them.
Texts of any length are processed without truncation, and an empty input produces an empty result.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ceteris.llm.columns import column, get_columns_except
from ceteris.llm.jobs import build_packing_report
from ceteris.llm.language_id import fit_languages
from ceteris.llm.line_dedup import drop_repeated_runs
from ceteris.llm.mixing import (
    build_capped_mixture,
    kept_by_source,
    build_mixed_stream,
    build_mixture_from_shares,
)
from ceteris.llm.simhash import drop_near_duplicates
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the labelled languages and drop documents that match none of them or contain no letters.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training but still classified, and
    their ``lang`` stays null. Duplicate rows are retained, as are texts that tie between two languages.
    """
    return fit_languages(docs).keep_identified(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, update ``n_chars``, and drop documents that become blank as a result.

    Texts that were already null or blank are unchanged. A run is retained in the document with the smallest id, nulls
    first. Rows with the same id and text get the same result.
    """
    other_cols = struct(*map(column, get_columns_except(docs, ["text"])))
    deduped_df = drop_repeated_runs(
        docs.select("doc_id", "text", other_cols.alias("rest"))
    )
    is_changed = col("n_lines_removed") > 0
    updated_cols = {
        "text": col("text"),
        "n_chars": when(is_changed, F.length("text")).otherwise(col("rest.n_chars")),
    }
    filtered_df = deduped_df.filter(~is_changed | col("text").rlike(r"\S"))
    return filtered_df.select(
        *[
            updated_cols.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate group (4-word shingles, 4-bit distance).

    Null and empty texts are duplicates of each other. Null ids sort last, and identical rows are kept only once.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    shares: Mapping[str, float] | None = None,
    length: int | None = None,
) -> DataFrame:
    """Interleave sources in stream order to match ``shares``; unlisted sources split the remainder by size.

    The stream ends after ``length`` documents or before a source is exhausted. If neither argument is given, sources
    keep their natural weights, capped at twice the average weight of the major sources.

    Every source is weighted separately, including very small ones and the null source. Ties between scheduling
    deadlines are broken by source name, with null and very small sources last. Every row counts, regardless of its
    text or a null id. Duplicate rows are kept or dropped together.
    """
    if shares is None and length is None:
        return build_mixed_stream(docs, build_capped_mixture(docs))
    return build_mixed_stream(
        docs,
        build_mixture_from_shares(docs, shares or {}, length, until_exhausted=True),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks into sequences of 1,024 tokens.

    A null or empty text yields only the end token. Duplicate rows and rows with a null id are packed like any other.
    """
    return build_packing_report(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, **mixing_options
) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is saved under its stage's name and read back.

    ``mixing_options`` are ``shares`` and ``length``. A report of what mixing keeps and drops is saved as ``kept_by_source``.
    """
    output = OutputFolder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        is_mixing = stage is mix_to_target_weights
        input_docs = docs
        docs = output.save(
            name, stage(spark, docs, sf_dir, **(mixing_options if is_mixing else {}))
        )
        if is_mixing:
            output.save("kept_by_source", kept_by_source(input_docs, docs))
    return docs
