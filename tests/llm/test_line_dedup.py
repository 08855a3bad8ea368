"""Test winnowing-based line deduplication against a brute-force comparison of all position pairs.

The sample lines are synthetic.
"""

import itertools

import numpy as np
import pytest

from ceteris.llm import jobs
from ceteris.llm.line_dedup import drop_repeated_runs
from ceteris.llm.winnowing import RunThreshold
from tests.support.tables import to_sorted_rows


def reference_line_dedup(
    texts: list[str], min_lines: int, min_words: int
) -> list[tuple]:
    seen_suffixes, cleaned = {}, []
    for doc_id, text in enumerate(texts):
        raw_lines, removed_indices = text.split("\n"), set()
        lines = [line.strip() for line in raw_lines if line.strip()]
        for pos, line in enumerate(lines):
            for suffix in seen_suffixes.setdefault(line, []):
                run = [
                    matched
                    for matched, _ in itertools.takewhile(
                        lambda pair: pair[0] == pair[1], zip(lines[pos:], suffix)
                    )
                ]
                if len(run) >= min_lines or len(" ".join(run).split()) >= min_words:
                    removed_indices.update(range(pos, pos + len(run)))
            seen_suffixes[line].append(lines[pos:])
        nonblank_indices = np.maximum(
            np.cumsum([bool(line.strip()) for line in raw_lines]) - 1, 0
        )
        retained_lines = [
            line
            for line, index in zip(raw_lines, nonblank_indices)
            if index not in removed_indices
        ]
        cleaned.append(
            (doc_id, "\n".join(retained_lines), len(raw_lines) - len(retained_lines))
        )
    return cleaned


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (3, 50), (5, 9)])
def test_removes_repeated_runs_and_keeps_first_occurrence(
    documents, either_join, min_lines, min_words
):
    rng = np.random.default_rng(10)
    lines = ["a", " a\r", "b", "c c", "d d d", "e " * 7, "f " * 12, "", "g", "h"]
    texts = ["\n".join(rng.choice(lines, rng.integers(1, 25))) for _ in range(120)]
    cleaned = drop_repeated_runs(
        documents(texts, []), min_lines=min_lines, min_words=min_words
    )
    assert to_sorted_rows(cleaned) == reference_line_dedup(texts, min_lines, min_words)


def test_job_matches_brute_force(spark, corpus_tables, corpus):
    expected = reference_line_dedup(
        [doc["text"] for doc in sorted(corpus, key=lambda doc: doc["doc_id"])], 3, 50
    )
    assert to_sorted_rows(jobs.deduplicated_lines(spark, corpus_tables)) == expected
    assert 0.02 < np.mean([n_removed > 0 for *_, n_removed in expected]) < 0.4


def test_winnowing_covers_every_window_with_expected_density():
    rng = np.random.default_rng(11)
    selected = RunThreshold(9, 1000).fingerprints(
        [rng.bytes(8) for _ in range(5000)], [1] * 5000
    )
    assert np.diff(selected).max() <= 9 and len(selected) / 5000 == pytest.approx(
        2 / 10, 0.1
    )


def test_handles_edge_case_documents(documents):
    passage = "one\ntwo\n\nthree"
    colliding_cols = ["doc", "row", "gone", "a.b"]
    rows = [
        (1, None),
        (2, ""),
        (4, f"new\n{passage}\n"),
        (4, f"new\n{passage}\n"),
        (None, passage),
        (None, passage),
    ]
    docs = documents(
        rows + [(5, passage), (6, "again\n" * 100_000 + "end")],
        [*colliding_cols, "N_lines_removed"],
    )
    cleaned = drop_repeated_runs(docs)
    assert cleaned.columns == ["doc_id", "text", *colliding_cols, "n_lines_removed"]
    assert to_sorted_rows(cleaned, "doc_id", "text", "n_lines_removed") == [
        (1, None, 0),
        (2, "", 0),
        *[(4, "new", 5)] * 2,
        (5, "", 4),
        (6, "again\nend", 99_999),
        *[(None, passage, 0)] * 2,
    ]
    assert drop_repeated_runs(docs.limit(0)).count() == 0
