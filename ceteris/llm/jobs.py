"""Jobs that run each operator on its full input table in a data directory, with production settings.

Where a ``.sql`` file with the job's name exists, it holds the equivalent DuckDB query.
"""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    struct,
    transform,
)

from ceteris.frames import spread
from ceteris.llm.ball_tree import top_inner_products
from ceteris.llm.collision_counting import approximate_neighbours
from ceteris.llm.embedding_dedup import (
    drop_near_duplicate_vectors,
    find_near_duplicate_vectors,
)
from ceteris.llm.language_id import fit_languages
from ceteris.llm.line_dedup import drop_repeated_runs
from ceteris.llm.mixing import (
    build_capped_mixture,
    kept_by_source,
    mix_sources,
    build_mixture_from_shares,
)
from ceteris.llm.packing import tokenize_and_split, pack_pieces
from ceteris.llm.prefix_trie import (
    PrefixTrie,
    compute_ending_digests,
    build_prefix_trie,
)
from ceteris.llm.secret_scan import RANDOM, RULES, find_secrets
from ceteris.llm.sharded_search import select_valid_vectors
from ceteris.llm.simhash import find_near_duplicate_groups
from ceteris.llm.token_alignment import align_tokens, vocabulary_map
from ceteris.llm.token_counts import count_tokens
from ceteris.llm.token_models import fit_token_models, build_labelled_samples
from ceteris.llm.tokenization import TokenizerFile
from ceteris.llm.warc.captures import (
    assemble_captures,
    metadata_field,
    resolve_revisits,
)
from ceteris.llm.warc.reader import read_warc
from ceteris.llm.warc.writer import PAGE_ID_FIELD, write_warc
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.paths import get_total_bytes
from ceteris.sources.tables import read_table
from ceteris.workspace import checkpoint

# Spark's minimum input split size. Smaller tables need a shuffle to use all cores.
_MIN_SPLIT_BYTES = 4 << 20


def inner_product_search(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top-k inner products for every 50th embedding, with components quantized to 1/256."""
    vectors = select_valid_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    corpus = vectors.selectExpr(
        "id AS vec_id", "transform(vector, x -> floor(256 * double(x))) AS embedding"
    )
    return top_inner_products(
        corpus, corpus.filter(col("vec_id") % query_every == 0), k
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find approximate Euclidean nearest neighbours for every 100th embedding, excluding zero vectors."""
    corpus = read_table(spark, data_dir, "embeddings").filter(
        "exists(embedding, x -> x != 0)"
    )
    return approximate_neighbours(
        corpus, corpus.filter(col("vec_id") % query_every == 0), k
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = fit_languages(docs.filter(~held_out)).predict(
        spread(docs.drop("lang"))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shares: tuple[str, ...] = ("src0=0.2", "src1=0.1"),
    length: int = 0,
    when_exhausted: str = "repeat",
) -> DataFrame:
    """Assign documents to slots in a training stream with the target source ``shares``, each given as name=share.

    The remainder is split among the other sources in proportion to their sizes. The stream has ``length`` slots, by
    default one per document. When a source is exhausted, 'repeat' restarts it, 'skip' leaves its slots empty, and
    'stop' ends the whole stream.
    """
    if when_exhausted not in ("repeat", "skip", "stop"):
        raise ValueError("when_exhausted must be 'repeat', 'skip' or 'stop'")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    target_shares = {
        name: float(share)
        for name, _, share in (spec.rpartition("=") for spec in shares)
    }
    mixture = build_mixture_from_shares(
        docs, target_shares, length or None, until_exhausted=when_exhausted == "stop"
    )
    return _report_source_counts(
        docs, mix_sources(docs, mixture, repeat=when_exhausted == "repeat"), out_dir
    )


def capped_source_mixture(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_ratio: float = 2.0,
) -> DataFrame:
    """Assign documents to training stream slots, capping sources at ``max_ratio`` times the mean major source size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return _report_source_counts(
        docs,
        mix_sources(docs, build_capped_mixture(docs, max_ratio), repeat=True),
        out_dir,
    )


def _report_source_counts(
    docs: DataFrame, mixed: DataFrame, out_dir: str | None
) -> DataFrame:
    """Write per-source counts of kept and dropped documents if ``out_dir`` is set, and return ``mixed``."""
    if out_dir:
        mixed = checkpoint(mixed)
        report = kept_by_source(docs, mixed.filter("selected AND epoch = 0"))
        OutputFolder(docs.sparkSession, out_dir).save("kept_by_source", report)
    return mixed


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC files, read them back, and report how each page was stored.

    The files are written to the ``archives`` output subdirectory, overwriting those from any previous run.
    """
    archive_dir = OutputFolder(spark, out_dir).vacated("archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir).selectExpr(
        "if(error IS NULL, record_id, raise_error(concat(file, ': ', error))) AS record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "if(record_type = 'metadata', payload, NULL) AS payload",
        "payload_bytes",
        "if(record_type = 'response', payload_digest, NULL) AS payload_digest",
    )
    page_id = metadata_field(PAGE_ID_FIELD).cast("long").alias("page_id")
    captures = checkpoint(
        assemble_captures(records).select("capture_id", "response", page_id)
    )
    resolved = resolve_revisits(
        captures, struct("page_id", "response.payload_bytes", "response.payload_digest")
    )
    return resolved.selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, response.payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, response.payload_digest) AS payload_digest",
        "response.record_type",
        "original.page_id AS refers_to",
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or ``min_words`` words, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_runs(docs, min_lines=min_lines, min_words=min_words)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return build_packing_report(
        spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    )


def build_packing_report(
    docs: DataFrame,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = 1024,
    eos_id: int = 2,
) -> DataFrame:
    """Return the packed position of every chunk of ``docs``, with its token ids replaced by a checksum."""
    chunks = tokenize_and_split(docs, TokenizerFile.read(tokenizer), capacity, eos_id)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Count the bytes and tokens in each document. Runs with the same ``out_dir`` share a token count cache."""
    cache_dir = OutputFolder(spark, out_dir).path("token_count_cache")
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        TokenizerFile.read(tokenizer),
        cache_dir,
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "cache_hit",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and positions of credentials in each document, with a digest of the rule-based matches.

    ``value_spans`` are the ranges to redact: the ``spans`` excluding the variable name of any assignment.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    models = fit_token_models(build_labelled_samples(docs))
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        get_total_bytes(spark, f"{data_dir}/documents.parquet")
        < n_cores * _MIN_SPLIT_BYTES
    )
    scanned = find_secrets(docs.repartition(n_cores) if is_small else docs, models)
    counts = [
        f"bigint(size(filter(secrets, span -> span.kind = '{rule.kind}'))) AS n_{rule.kind}"
        for rule in RULES
    ]
    rule_matches = F.filter("secrets", lambda span: span["kind"] != RANDOM)
    return scanned.select(
        "doc_id",
        *map(expr, counts),
        sha2(_format_spans(rule_matches), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
        _format_spans(col("secrets"), "value_start").alias("value_spans"),
    )


def _format_spans(spans: Column, start_field: str = "start") -> Column:
    return concat_ws(
        ",",
        transform(
            spans,
            lambda span: concat_ws(":", span["kind"], span[start_field], span["end"]),
        ),
    )


def near_duplicate_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = 0.98,
) -> DataFrame:
    """Return each embedding's links to near-duplicates with the same label, and the smallest id in its group.

    If ``out_dir`` is set, also write the deduplicated table as ``distinct_embeddings``.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    groups = find_near_duplicate_vectors(vectors, threshold, group_col="label")
    if out_dir:
        OutputFolder(spark, out_dir).save(
            "distinct_embeddings", drop_near_duplicate_vectors(vectors, groups)
        )
    return groups


def conversation_prefixes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each distinct conversation prefix, with the number of conversations sharing it and the bytes saved.

    If ``out_dir`` is set, also write the conversations with shared turns deduplicated, as ``trie_turns`` and
    ``trie_endings``.
    """
    trie = build_prefix_trie(read_table(spark, data_dir, "conversations"))
    if out_dir:
        output = OutputFolder(spark, out_dir)
        output.save("trie_turns", trie.turns)
        output.save("trie_endings", trie.endings)
    return build_trie_report(trie)


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return nodes keyed by smallest conversation id and depth, with a digest of the conversations ending at each."""
    report_cols = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    nodes = trie.nodes.join(compute_ending_digests(trie.endings), "node", "left")
    return nodes.selectExpr(
        *report_cols, "ifnull(ends_sha256, sha2('', 256)) AS ends_sha256"
    )


def aligned_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer_a: str = "byte_bpe_50k.json",
    tokenizer_b: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align the output of two tokenizers on every document.

    If ``out_dir`` is set, also write the pair counts as ``token_pairs`` and each token's best match as
    ``vocabulary_map``.
    """
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    a = TokenizerFile.read(tokenizer_a)
    b = TokenizerFile.read(tokenizer_b)
    alignment = align_tokens(docs, a, b)
    if out_dir:
        output = OutputFolder(spark, out_dir)
        output.save(
            "vocabulary_map",
            vocabulary_map(output.save("token_pairs", alignment.pairs), a, b),
        )
    digest = expr("if(groups = '', '', sha2(groups, 256))")
    return alignment.documents.withColumn("groups_sha256", digest).drop("groups")


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = [
        aligned_tokens,
        archived_pages,
        capped_source_mixture,
        conversation_prefixes,
        deduplicated_lines,
        document_languages,
        document_secrets,
        document_token_counts,
        inner_product_search,
        near_duplicate_embeddings,
        near_duplicates,
        nearest_embeddings,
        packed_documents,
        source_mixture,
    ]
    return {job.__name__: job for job in jobs}


def get_sql_statement(job: Callable[..., DataFrame]) -> str:
    """Return the DuckDB query that computes the same result as ``job`` from the input tables."""
    return Path(__file__).with_name(f"{job.__name__}.sql").read_text(encoding="utf-8")
