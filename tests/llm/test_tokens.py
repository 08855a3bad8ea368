"""Test encoding and cached token counts against the underlying tokenizer libraries."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ceteris.llm import jobs, tokenization
from ceteris.llm.token_counts import TokenCountCache, count_tokens
from ceteris.llm.tokenization import TokenizerFile, CachedWordEncoder
from tests.support.tables import to_sorted_rows

SPACES = [" ", "  ", "\n", "\t", "\x1c", "\xa0", "\x85", "\u2028"]
FRAGMENTS = [*SPACES, "'s", "'", "it", "é", "漢", "12", "!", ".", ",", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    max_size=6,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return TokenizerFile.read(request.param).encoder(), reference_tokenizer


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    sliced = pa.array(["skipped", *texts], pa.string()).slice(1)
    assert encoder(sliced).to_pylist() == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_is_bounded(monkeypatch, corpus):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 1000)
    encoder = TokenizerFile.read("byte_bpe_50k.json").encoder()
    assert isinstance(encoder, CachedWordEncoder)
    texts = pa.array([doc["text"] for doc in corpus[:50]])
    assert encoder(texts).equals(encoder.encode(texts))
    encoder(pa.array(["two words"]))
    assert len(encoder.words) == 2


@pytest.fixture(scope="module")
def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, documents, pieces, tmp_path, either_join
):
    tokenizer = TokenizerFile.read("piece_bpe_32k.model")
    cache, cached_texts = TokenCountCache(spark, str(tmp_path), tokenizer), set()
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, " <s> é\n"),
        (3, " <s> é\n"),
        (None, "long " * 50_000),
        (5, "é"),
    ]
    for rows in (
        [],
        edge_case_rows + [(doc_id, "hot") for doc_id in range(10, 300)],
        [(7, "hot"), (8, "é"), (9, None)],
    ):
        counts = count_tokens(
            documents(rows, ["digest", "n_tokens"]), tokenizer, str(tmp_path)
        )
        texts = [(doc_id, text or "") for doc_id, text in rows]
        expected = [
            (doc_id, len(text.encode()), len(pieces.encode(text)), text in cached_texts)
            for doc_id, text in texts
        ]
        assert sorted(to_sorted_rows(counts), key=repr) == sorted(expected, key=repr)
        cached_texts |= {text for _, text in texts}
        assert cache.entries().count() == len(cached_texts)


def test_cached_counts_are_reused_only_for_same_tokenizer(spark, documents, tmp_path):
    tokenizer = TokenizerFile.read("byte_bpe_50k.json")
    docs = documents(["one two three"])
    cache = TokenCountCache(spark, str(tmp_path), tokenizer)
    assert to_sorted_rows(count_tokens(docs, tokenizer, str(tmp_path))) == [
        (0, 13, 3, False)
    ]
    cache.append(cache.entries().selectExpr("digest", "1L AS n_tokens"))
    assert to_sorted_rows(count_tokens(docs, tokenizer, str(tmp_path))) == [
        (0, 13, 1, True)
    ]
    modified_tokenizer = TokenizerFile(tokenizer.library, tokenizer.content + b"\n")
    assert to_sorted_rows(count_tokens(docs, modified_tokenizer, str(tmp_path))) == [
        (0, 13, 3, False)
    ]


def test_job_counts_tokens_in_all_documents_without_truncation(
    spark, corpus_tables, corpus, pieces
):
    counts = {
        doc["doc_id"]: (len(doc["text"].encode()), len(pieces.encode(doc["text"])))
        for doc in corpus
    }
    expected = [
        (doc_id, n_bytes, n_tokens, n_tokens > 4096)
        for doc_id, (n_bytes, n_tokens) in sorted(counts.items())
    ]
    assert (
        to_sorted_rows(
            jobs.document_token_counts(spark, corpus_tables).drop("cache_hit")
        )
        == expected
    )
