"""Test PPM code lengths against a bytewise reference coder and check held-out accuracy. Short texts are synthetic."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ceteris.llm import jobs
from ceteris.llm.language_id import fit_languages
from ceteris.llm.ppm import START_MARKER, ContextTree, iter_ngram_chunks
from tests.support.tables import physical_plan, to_sorted_rows

TEXTS = st.lists(
    st.text("ab cé", min_size=1, max_size=40).map(str.encode), min_size=1, max_size=4
)


def reference_code_length(training: list[bytes], text: bytes, order: int) -> float:
    next_byte_counts = defaultdict(Counter)
    for padded in (START_MARKER * order + sample for sample in training):
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                next_byte_counts[padded[pos - depth : pos]][padded[pos]] += 1
    bits, padded = 0.0, START_MARKER * order + text
    for pos in range(order, len(padded)):
        excluded = set()
        for depth in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in next_byte_counts[padded[pos - depth : pos]].items()
                if byte not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(padded[pos], len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if padded[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def build_context_tree(training: list[bytes], order: int) -> ContextTree:
    ngrams = np.concatenate(
        [chunk.grams for chunk in iter_ngram_chunks(training, order)]
    )
    return ContextTree(*np.unique(ngrams, return_counts=True), order)


@settings(deadline=None)
@given(TEXTS, st.text("abcxé", max_size=60).map(str.encode), st.integers(0, 6))
def test_code_lengths_match_reference_across_chunk_boundaries(training, text, order):
    tree = build_context_tree(training, order)
    bits = sum(
        tree.code_lengths(chunk.grams).sum()
        for chunk in iter_ngram_chunks([text], order, chunk_bytes=7)
    )
    assert bits == pytest.approx(reference_code_length(training, text, order))


@settings(deadline=None)
@given(TEXTS, st.text("ab cx", min_size=3, max_size=3).map(str.encode))
def test_probabilities_after_any_context_sum_to_one(training, context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert np.exp2(
        -build_context_tree(training, 3).code_lengths(ngrams)
    ).sum() == pytest.approx(1)


def test_held_out_documents_are_identified(spark, corpus_tables, corpus):
    predictions = {
        row.doc_id: row
        for row in jobs.document_languages(spark, corpus_tables).collect()
    }
    held_out = [
        doc for doc in corpus if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    ]
    assert len(predictions) == len(corpus) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.97
    )


def test_rejects_language_missing_from_training(spark, corpus_tables):
    docs = spark.read.parquet(f"{corpus_tables}/documents.parquet")
    held_out = docs.filter("doc_id % 2 = 1")
    identified = fit_languages(
        docs.filter("doc_id % 2 = 0 AND lang != 'fr'")
    ).keep_identified(held_out)
    assert (
        identified.filter("lang = 'fr'").count()
        < 0.1 * held_out.filter("lang = 'fr'").count()
    )
    assert (
        identified.filter("lang != 'fr'").count()
        > 0.98 * held_out.filter("lang != 'fr'").count()
    )


def test_near_duplicates_in_training_do_not_cause_false_rejections(table, corpus):
    texts = [doc["text"] for doc in corpus if doc["lang"] == "en"]
    near_duplicates = [f"{' '.join(texts)[:1000]} {i}" for i in range(2 * len(texts))]
    docs = table(
        "doc_id long, text string, lang string",
        [(i, text, "en") for i, text in enumerate(texts + near_duplicates)],
    )
    assert fit_languages(docs).keep_identified(docs).filter(
        f"doc_id < {len(texts)}"
    ).count() > 0.99 * len(texts)


@pytest.fixture(scope="module")
def models(table):
    valid_rows = [
        (1, "the cat " * 50, "en"),
        (None, "the cat " * 50, "xx"),
        (3, "der Bär " * 50, "de"),
    ]
    invalid_rows = [(4, None, "fr"), (5, "1 2 3", "es"), (6, "zzz", None)]
    return fit_languages(
        table("doc_id long, text string, lang string", valid_rows * 2 + invalid_rows)
    )


def test_predict_handles_edge_cases_ties_and_column_collisions(documents, models):
    texts = [
        None,
        "",
        "12 + 3 = 15",
        "the cat",
        "der Bär " * 400_000,
        "qjxzvkwy" * 5,
        (None, "Bär"),
        (None, "Bär"),
    ]
    predictions = models.predict(documents(texts, ["SCORE", "a.b"]))
    assert list(models.trees) == ["de", "en", "xx"]
    assert predictions.columns == [
        "doc_id",
        "text",
        "a.b",
        "lang_pred",
        "score",
        "bits_per_byte",
    ]
    actual = to_sorted_rows(
        predictions.selectExpr("doc_id", "lang_pred", "round(score, 2)")
    )
    assert actual[:5] == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "en", 0.5),
        (4, "de", 1),
    ]
    assert actual[5][2] == 0 and len(actual) == 8
    assert "Exchange" not in physical_plan(predictions)


def test_filter_keeps_rows_unchanged_and_evaluates_udf_once(documents, models):
    docs = documents(
        [None, "1", "der Bär der Bär", "qjxzvkwy" * 5, "the cat"], ["score", "row"]
    )
    identified = models.keep_identified(docs)
    assert physical_plan(identified).count(") ArrowEvalPython") == 1
    assert to_sorted_rows(identified) == [
        (2, "der Bär der Bär", "kept", "kept"),
        (4, "the cat", "kept", "kept"),
    ]


def test_fit_and_predict_handle_empty_input(table, documents, models):
    empty_models = fit_languages(table("doc_id long, text string, lang string", []))
    docs = documents(["the cat", "1"])
    assert (
        to_sorted_rows(empty_models.predict(docs), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert to_sorted_rows(empty_models.keep_identified(docs), "doc_id") == [(0,)]
    assert models.predict(docs.limit(0)).count() == 0


def test_rare_labels_do_not_evict_ngrams_and_oversized_model_raises(
    spark, table, corpus_tables
):
    docs = spark.read.parquet(f"{corpus_tables}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    rare_label_docs = table(
        "doc_id long, text string, lang string",
        [(-1 - i, "x", f"stray{i}") for i in range(196)],
    )
    ngrams_by_lang = {
        lang: tree.levels[-1].grams
        for lang, tree in fit_languages(docs, sample_docs=30).trees.items()
    }
    total_ngrams = sum(map(len, ngrams_by_lang.values())) + 196
    fitted = fit_languages(
        docs.union(rare_label_docs), sample_docs=30, max_grams=total_ngrams
    )
    assert all(
        np.array_equal(fitted.trees[lang].levels[-1].grams, ngrams)
        for lang, ngrams in ngrams_by_lang.items()
    )
    with pytest.raises(ValueError, match=f"{total_ngrams:,} grams"):
        fit_languages(
            docs.union(rare_label_docs), sample_docs=30, max_grams=total_ngrams - 1
        )


def test_predictions_and_scores_match_reference_coder(table, documents):
    training = {
        "de": ["der die das und", "die katze und der hund"],
        "en": ["the cat and the dog", "and then the end"],
    }
    rows = [
        (len(text), text, lang) for lang, texts in training.items() for text in texts
    ]
    fitted = fit_languages(table("doc_id long, text string, lang string", rows))
    texts = ["the hund", "und die", "d"]
    for row, text in zip(
        fitted.predict(documents(texts)).orderBy("doc_id").collect(), texts, strict=True
    ):
        bits = {
            lang: reference_code_length(
                list(map(str.encode, samples)), text.encode(), 3
            )
            for lang, samples in training.items()
        }
        best_lang = min(bits, key=bits.get)
        candidate_lengths = [
            *bits.values(),
            fitted.foreign_rates[best_lang] * len(text) + 128,
            8 * len(text),
        ]
        assert (row.lang_pred, row.bits_per_byte) == (
            best_lang,
            pytest.approx(bits[best_lang] / len(text)),
        )
        assert row.score == pytest.approx(
            1 / sum(2 ** (bits[best_lang] - length) for length in candidate_lengths)
        )
