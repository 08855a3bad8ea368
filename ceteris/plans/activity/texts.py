"""Word counts and text cleaning for a document corpus."""

from pyspark.sql import DataFrame, SparkSession

from ceteris.frames import spread
from ceteris.functions.text import clean_text
from ceteris.operators.words import word_counts
from ceteris.plans.catalog import job
from ceteris.sources.tables import read_table


@job
def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total count and document frequency of each word."""
    return word_counts(
        spread(read_table(spark, data_dir, "documents").select("text")), "text"
    )


@job
def document_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation and stop words from each document and stem the remaining words."""
    documents_df = spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    cleaned_df = documents_df.select("doc_id", clean_text("text").alias("clean_text"))
    space_count_sql = (
        "octet_length(clean_text) - octet_length(replace(clean_text, ' '))"
    )
    return cleaned_df.selectExpr(
        "*", f"if(clean_text != '', 1 + {space_count_sql}, 0) AS n_words"
    )
