"""Test token alignment against a two-pointer reference that scans both token lists of each text."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ceteris.llm import token_alignment
from ceteris.llm.token_alignment import align_tokens
from ceteris.llm.token_groups import AlignedTokenGroups, Vocabularies
from ceteris.llm.tokenization import TokenizerFile
from tests.support.tables import to_sorted_rows

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "  two  blanks ",
        "\n\ttabs\r\n",
        "a \u2581 that turns into a blank",
        "\x00\x7f\xad\xa0",
    ],
    *[
        "<|endoftext|> <s></s> <unk> <0x41>",
        "日本語のテキスト 🙂🙂 𝔘",
        "a" * 301,
        "=" * 200,
        "1234567 89",
        "same",
        "same",
    ],
]


@pytest.fixture(scope="module")
def tokenizers() -> tuple[TokenizerFile, TokenizerFile]:
    return TokenizerFile.read("byte_bpe_50k.json"), TokenizerFile.read(
        "piece_bpe_32k.model"
    )


def reference_alignment_groups(
    texts: list[str | None], tokenizer_files: tuple[TokenizerFile, TokenizerFile]
) -> list[list[tuple]]:
    tokenizer_a = Tokenizer.from_buffer(tokenizer_files[0].content)
    tokenizer_b = SentencePieceProcessor(model_proto=tokenizer_files[1].content)
    tokenizer_a.encode_special_tokens = True

    def get_piece_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple]:
        if (
            not text
            or b"".join(map(get_piece_bytes, tokenizer_b.encode(text)))
            != f" {text}".encode()
        ):
            return []
        b_ids = iter(tokenizer_b.encode(text))
        groups = []
        offset_diff = 0
        for a_id in tokenizer_a.encode(f" {text}", add_special_tokens=False).ids:
            if not offset_diff:
                groups.append(([], []))
            groups[-1][0].append(a_id)
            offset_diff += len(tokenizer_a.id_to_token(a_id))
            while offset_diff > 0:
                groups[-1][1].append(next(b_ids))
                offset_diff -= len(get_piece_bytes(groups[-1][1][-1]))
        return groups

    return list(map(align_text, texts))


def expected_tables(
    texts: list[str | None], tokenizer_files: tuple
) -> tuple[list[tuple], list[tuple]]:
    groups_by_doc = reference_alignment_groups(texts, tokenizer_files)
    links_by_doc = [
        [link for group in groups for link in itertools.product(*group)]
        for groups in groups_by_doc
    ]
    counts = Counter(link for doc_links in links_by_doc for link in set(doc_links))
    max_counts = defaultdict(int)
    rows = []
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, (groups, doc_links) in enumerate(zip(groups_by_doc, links_by_doc)):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        scores = sum(counts[link] == max_counts[link[0]] for link in doc_links), sum(
            counts[link] for link in doc_links
        )
        serialized_groups = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        rows.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(doc_links),
                *scores,
                serialized_groups,
            )
        )
    return rows, sorted((*pair, count) for pair, count in counts.items())


@pytest.mark.parametrize(
    "room", [10**6, 2000], ids=["all pairs shared", "rare pairs joined"]
)
def test_documents_and_pairs_match_reference(
    documents, corpus, tokenizers, monkeypatch, room
):
    for name in ("SHARED_PAIRS", "HELD_PAIRS", "_SLICE_BYTES"):
        monkeypatch.setattr(token_alignment, name, room)
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in corpus[:150]),
        max((row["text"] for row in corpus), key=len),
    ]
    rows, pairs = expected_tables(texts, tokenizers)
    alignment = align_tokens(
        documents(texts, clashing=("row", "a_ids", "n_best", "a.b")), *tokenizers
    )
    assert len(pairs) > 4000 and [row[1] for row in rows[:6]].count(0) == 3
    assert (
        to_sorted_rows(alignment.documents) == rows
        and to_sorted_rows(alignment.pairs) == pairs
    )


def test_counts_rows_with_null_or_duplicate_ids_and_handles_empty_input(
    documents, tokenizers
):
    result = align_tokens(
        documents([(None, "the"), (1, "the"), (1, "the"), (2, None)]), *tokenizers
    ).documents
    assert to_sorted_rows(result, "doc_id", "n_links", "count_sum") == [
        (1, 1, 3),
        (1, 1, 3),
        (2, 0, 0),
        (None, 1, 3),
    ]
    assert [df.count() for df in align_tokens(documents([]), *tokenizers)] == [0, 0]


def test_long_run_without_shared_boundaries_is_paired_by_distinct_ids():
    vocabularies = Vocabularies.of([b"a", b"aa"], [b"aa", b"a"])
    n = 100_000
    groups = AlignedTokenGroups(
        vocabularies,
        np.append(np.ones(n, int), 0),
        np.array([0, n + 1]),
        np.append(1, np.zeros(n, int)),
    )
    identical_links, other_links = (
        sorted(zip(links.a, links.b, links.times)) for links in groups.links()
    )
    assert identical_links == [(0, 1, 1), (1, 0, n * n)] and other_links == [
        (0, 0, n),
        (1, 1, n),
    ]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile.read("word_bpe_49k.json").token_bytes()
