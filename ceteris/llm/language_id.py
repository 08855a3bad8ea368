"""Language identification: classify a text as the language whose PPM model encodes it in the fewest bits."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    create_map,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from ceteris.frames import collect_bounded
from ceteris.llm.columns import column, get_columns_except
from ceteris.llm.ppm import MAX_ORDER, ContextTree, iter_ngram_chunks
from ceteris.workspace import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
_PREDICTION_TYPES = {
    "lang_pred": "string",
    "score": "double",
    "bits_per_byte": "double",
}
_NOISE_BITS = 8
# One in this many training texts is also used as a holdout, to estimate bits per byte on unseen text.
_HOLDOUT_INTERVAL = 8
# A text is treated as an unknown language when its code length exceeds this multiple of the holdout rate by the margin.
_REJECTION_RATIO = 1.5
_REJECTION_MARGIN_BITS = 128


@dataclass(frozen=True)
class LanguageModels:
    """A frozen context tree and a rejection threshold, in bits per byte, for each language."""

    trees: dict[str, ContextTree]
    foreign_rates: dict[str, float]
    order: int

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed from the full text without a shuffle.

        ``score`` is the predicted language's probability, normalized over all trained languages and two baselines:
        random bytes, and an unknown language that encodes at the predicted language's rejection threshold. It is
        therefore near 0 for noise and for unseen languages. Ties are broken by language name. Texts that are null or
        have no letters get ``und`` with score 0, as do all texts if no language was trained. All rows are kept,
        including duplicates; existing columns with the output names are replaced.
        """
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _PREDICTION_TYPES.items()
        )

        @arrow_udf(schema)
        def classify(texts: pa.Array) -> pa.Array:
            return self._classify(texts)

        prediction = classify(
            when(_has_letter(text_col), column(text_col)).otherwise("").cast("binary")
        )
        return docs.select(
            *map(column, get_columns_except(docs, list(_PREDICTION_TYPES))),
            inline(array(prediction)),
        )

    def keep_identified(
        self, docs: DataFrame, text_col: str = "text", min_score: float = 0.3
    ) -> DataFrame:
        """Return the rows of ``docs``, unchanged, that match a trained language with at least ``min_score``.

        The default keeps texts tied between two or three languages; unknown languages score far lower.
        If no language was trained, scoring is impossible and only texts without letters are dropped.
        """
        if not self.trees:
            return docs.filter(_has_letter(text_col))
        scored = self.predict(
            docs.select(struct("*").alias("row"), column(text_col).alias("text"))
        )
        return scored.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        ).select("row.*")

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each binary text (rows) under each language model (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for chunk in iter_ngram_chunks((text.as_py() for text in texts), self.order):
            encoded = pa.array(chunk.grams).dictionary_encode()
            unique_ngrams, inverse = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            inverse = inverse[encoded.indices.to_numpy()]
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[chunk.rows, lang_idx] += np.add.reduceat(
                    tree.code_lengths(unique_ngrams)[inverse], chunk.starts
                )
        return bits

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        n_bytes = pc.binary_length(texts).to_numpy().astype(float)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        is_undetermined = (n_bytes == 0) | (not self.trees)
        min_bits = bits.min(axis=1)
        best_idx = bits.argmin(axis=1)
        rejection_thresholds = np.take(
            [self.foreign_rates[lang] for lang in self.trees] or [_NOISE_BITS], best_idx
        )
        baseline_bits = [
            rejection_thresholds * n_bytes + _REJECTION_MARGIN_BITS,
            _NOISE_BITS * n_bytes,
        ]
        log_odds = min_bits[:, None] - np.column_stack([bits, *baseline_bits])
        labels = pa.array([UNDETERMINED, *self.trees]).take(
            np.where(is_undetermined, 0, 1 + best_idx)
        )
        scores = pa.array(
            np.where(
                is_undetermined, 0.0, np.exp2(-np.logaddexp2.reduce(log_odds, axis=1))
            )
        )
        bits_per_byte = pa.array(
            min_bits / np.maximum(n_bytes, 1), mask=is_undetermined
        )
        return pa.StructArray.from_arrays(
            [labels, scores, bits_per_byte], list(_PREDICTION_TYPES)
        )


def fit_languages(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 3,
    sample_docs: int = 4000,
    max_grams: int = 5_000_000,
) -> LanguageModels:
    """Fit PPM models with contexts of up to ``order`` bytes on the labelled rows whose text contains a letter.

    Each language is fitted on the full texts of up to roughly ``sample_docs`` rows, sampled by a hash of the id and
    deduplicated by text. N-grams are not pruned. The models are sent to all executors, so exceeding ``max_grams``
    n-grams or ``MAX_LANGUAGES`` labels raises an error. Empty input returns a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    labelled = docs.filter(column(lang_col).isNotNull()).select(
        column(lang_col).cast("string").alias("lang"),
        column(text_col).alias("text"),
        xxhash64(column(id_col)).alias("draw"),
    )
    lang_counts = collect_bounded(
        labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    if not lang_counts:
        return LanguageModels({}, {}, order)
    n_docs = create_map(*[lit(value) for row in lang_counts for value in row])[
        col("lang")
    ]
    sampled = labelled.filter(
        (pmod("draw", n_docs) < sample_docs) & _has_letter("text")
    )
    training_docs = sampled.selectExpr("lang", "binary(text) AS text").distinct()
    ngram_counts = _count_ngrams(training_docs, order)
    if (n_ngrams := ngram_counts.count()) > max_grams:
        raise ValueError(
            f"the models would hold {n_ngrams:,} grams; lower sample_docs or order, or raise max_grams"
        )
    trees, thresholds = {}, {}
    for lang, group in _iter_groups(ngram_counts.toArrow(), "lang"):
        ngrams, n_total, n_holdout = (
            group[name].to_numpy() for name in ("gram", "n", "n_spare")
        )
        trees[lang], thresholds[lang] = ContextTree(
            ngrams, n_total, order
        ), _compute_rejection_threshold(ngrams, n_total, n_holdout, order)
    return LanguageModels(trees, thresholds, order)


def _compute_rejection_threshold(
    ngrams: np.ndarray, n_total: np.ndarray, n_holdout: np.ndarray, order: int
) -> float:
    """Return a threshold in bits per byte, well above the holdout cross-entropy of a model fitted on the other texts.

    Near-duplicates bias the holdout estimate downward, so the threshold is floored at the order-0 byte entropy.
    """
    n_train = n_total - n_holdout
    if not (n_holdout.any() and n_train.any()):
        return _NOISE_BITS
    train_tree = ContextTree(ngrams[n_train > 0], n_train[n_train > 0], order)
    holdout_rate = np.average(train_tree.code_lengths(ngrams), weights=n_holdout)
    unigram_rate = np.average(
        ContextTree(ngrams, n_total, 0).code_lengths(ngrams), weights=n_total
    )
    return max(_REJECTION_RATIO * holdout_rate, unigram_rate)


def _has_letter(text_col: str) -> Column:
    return column(text_col).rlike(r"\p{L}")


def _iter_groups(
    rows: pa.Table | pa.RecordBatch, key_col: str
) -> Iterator[tuple[object, pa.Table | pa.RecordBatch]]:
    for key in sorted(rows[key_col].unique().to_pylist()):
        yield key, rows.filter(pc.equal(rows[key_col], key))


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, over all texts (``n``) and over the holdout texts (``n_spare``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (
            (is_holdout, split)
            for batch in batches
            for is_holdout, split in _iter_groups(batch, "spare")
        )
        for is_holdout, split in splits:
            for lang, group in _iter_groups(split, "lang"):
                for chunk in iter_ngram_chunks(
                    (text.as_py() for text in group["text"]), order
                ):
                    ngrams, n = pc.value_counts(chunk.grams).flatten()
                    counts = {
                        "gram": ngrams,
                        "n": n,
                        "n_spare": pc.multiply(n, int(is_holdout)),
                    }
                    yield pa.record_batch({"lang": pa.repeat(lang, len(n)), **counts})

    flagged = sample.withColumn(
        "spare", pmod(xxhash64("text"), lit(_HOLDOUT_INTERVAL)) == 0
    )
    partial_counts = flagged.mapInArrow(
        count_partition, "lang string, gram long, n long, n_spare long"
    )
    return checkpoint(
        partial_counts.groupBy("lang", "gram").agg(
            F.sum("n").alias("n"), F.sum("n_spare").alias("n_spare")
        )
    )
