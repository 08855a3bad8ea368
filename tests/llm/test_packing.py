"""Test sequence packing: least-squares optimality, plan correctness and efficiency, and token round trips."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ceteris.llm import jobs
from ceteris.llm.packing import (
    ID_TYPE,
    tokenize_and_split,
    assemble_sequences,
    pack_pieces,
)
from ceteris.llm.packing_plan import (
    fit_repeats,
    enumerate_full_patterns,
    pack_best_fit,
    plan_sequences,
    round_repeats,
)
from ceteris.llm.tokenization import TokenizerFile
from tests.support.tables import to_sorted_rows

HISTOGRAMS = st.lists(st.integers(0, 30), min_size=1, max_size=24).map(
    lambda counts: np.array([0, *counts])
)


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    ]


def count_sequences(placements: list[tuple], capacity: int) -> int:
    """Count the sequences in sorted (sequence, offset, length) rows, asserting each is contiguous and within capacity."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_contains_each_piece_exactly_once(histogram):
    plan = plan_sequences(histogram)
    assert all(sum(pattern) < len(histogram) for pattern in plan)
    lengths = [length for pattern in plan.elements() for length in pattern]
    assert (
        np.bincount(np.array(lengths, int), minlength=len(histogram)).tolist()
        == histogram.tolist()
    )


@given(HISTOGRAMS)
def test_residual_packing_matches_naive_best_fit_decreasing(histogram):
    free_space = []
    for length in np.repeat(np.arange(len(histogram)), histogram)[::-1]:
        if not any(space >= length for space in free_space):
            free_space.append(len(histogram) - 1)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    assert pack_best_fit(histogram).total() == len(free_space)


def test_patterns_outperform_best_fit_when_triples_fit_exactly():
    histogram = np.bincount([44] * 3000 + [29] * 3000 + [27] * 3000, minlength=101)
    assert (
        plan_sequences(histogram).total()
        <= 3001
        < 3400
        < pack_best_fit(histogram).total()
    )


def test_plan_is_no_worse_than_best_fit_with_dominant_length():
    rng = np.random.default_rng(19)
    lengths = np.where(
        rng.random(100_000) < 1 / 3,
        381,
        rng.lognormal(6.3, 1, 100_000).astype(int) % 1024 + 1,
    )
    histogram = np.bincount(lengths, minlength=1025)
    assert plan_sequences(histogram).total() <= pack_best_fit(histogram).total()


def test_fit_leaves_small_residual_on_large_corpus():
    lengths = (
        np.random.default_rng(5).lognormal(6.5, 1, 1_000_000).astype(int) % 1024 + 1
    )
    histogram = np.bincount(lengths)
    patterns = enumerate_full_patterns(1024)
    _, residual = round_repeats(patterns, fit_repeats(patterns, histogram), histogram)
    assert residual.sum() < 0.01 * len(lengths)
    assert plan_sequences(histogram).total() < 1.0001 * lengths.sum() / 1024


def test_edge_case_documents_round_trip(documents, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b c " * 5),
        (4, " a" * 15),
        (5, " a" * 16),
        (None, "é<|endoftext|>" * 9000),
    ]
    docs = documents(rows + [(6, "twice")] * 2, ["length", "ids"])
    packed = pack_pieces(
        tokenize_and_split(docs, TokenizerFile.read("byte_bpe_50k.json"), 16, 2), 16
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for doc_id, piece, start, length, sequence_id, offset in to_sorted_rows(
        packed.drop("ids")
    ):
        assert (piece == 0 or length == 16) and (
            doc_id == 6 or start == len(restored[doc_id])
        )
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    assert restored == {doc_id: ids_of(text) for doc_id, text in rows} | {
        6: ids_of("twice") * 2
    }
    assert pack_pieces(packed.limit(0), 16).count() == 0


def test_handles_long_sequences_skewed_lengths_and_repartitioning(spark):
    pieces = spark.range(6000).selectExpr(
        "id", "if(id % 3 = 0, 700, 1 + id * id % 5000) AS length", "0 AS size"
    )
    packed = pack_pieces(pieces, 5000, ["id"])
    n_sequences = count_sequences(
        to_sorted_rows(packed, "sequence_id", "offset", "length"), 5000
    )
    assert (
        n_sequences
        < 1.003
        * pack_best_fit(np.bincount(pieces.toPandas().length, minlength=5001)).total()
    )
    assert (
        to_sorted_rows(packed)
        == to_sorted_rows(pack_pieces(packed.repartition(7), 5000, ["id"]))
        and packed.count() == 6000
    )
    with pytest.raises(ValueError):
        pack_pieces(pieces, 100, ["id"])


def test_job_packs_all_tokens_with_low_padding(spark, corpus_tables, corpus, ids_of):
    packed = jobs.packed_documents(spark, corpus_tables)
    expected = []
    for doc in corpus:
        ids = np.array(ids_of(doc["text"]), ID_TYPE)
        for piece_index, stop in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            start = max(stop - 1024, 0)
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    stop - start,
                    zlib.crc32(ids[start:stop]),
                )
            )
    assert to_sorted_rows(
        packed, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    lower_bound = sum(piece[3] for piece in expected) / 1024
    assert (
        count_sequences(to_sorted_rows(packed, "sequence_id", "offset", "length"), 1024)
        < 1.005 * lower_bound
    )


def test_fit_satisfies_nnls_optimality_conditions():
    histogram = np.append(
        0, np.random.default_rng(7).integers(1000, size=64) * np.linspace(0.2, 3, 64)
    ).astype(int)
    patterns = enumerate_full_patterns(64)
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=65)[1:] for pattern in patterns]
    )
    repeats = fit_repeats(patterns, histogram)
    residual = histogram[1:] - repeats @ packing_matrix
    gradient = packing_matrix @ residual / np.linalg.norm(residual)
    assert (repeats >= 0).all() and np.linalg.norm(residual) > 1000
    assert gradient.max() < 0.005 and np.abs(gradient[repeats > 0]).max() < 0.005
