"""Test each pipeline stage on synthetic cases injected into a clean corpus."""

import pytest

import corpus_pipeline
from tests.support.tables import to_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_on_rows(spark, table, rows, data_dir) -> list:
    docs = table(SCHEMA, rows).selectExpr(
        "*", "'kept' AS slot", "'kept' AS score", "'kept' AS n_lines_removed"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    return stage_dfs


@pytest.fixture(scope="module")
def prose(corpus) -> list[str]:
    """Return distinct single-line texts of 1,000 words each."""
    words = " ".join(
        dict.fromkeys(doc["text"] for doc in corpus if doc["lang"] == "en")
    ).split()
    return [" ".join(words[offset::131][:1000]) for offset in range(100)]


def test_each_stage_processes_previous_stage_output(spark, table, prose, tmp_path):
    texts = dict(enumerate(prose)) | {
        100: None,
        101: "1 2 3",
        102: prose[0],
        103: f"{prose[1]}\nthe end of the text",
    }
    texts[104] = prose[2].upper().replace("E", "e") + " the"
    sources = {
        doc_id: "hot" if 32 <= doc_id < 100 else f"s{doc_id % 8}" for doc_id in texts
    }
    rows = [
        (doc_id, text, "en", sources[doc_id], len(text or ""))
        for doc_id, text in texts.items()
    ]
    stage_dfs = run_pipeline_on_rows(spark, table, rows, tmp_path)
    identified, line_deduped, near_deduped, mixed, packed = (
        {doc_id for (doc_id,) in to_sorted_rows(df, "doc_id")} for df in stage_dfs
    )
    assert texts.keys() - identified == {100, 101}
    assert identified - line_deduped == {102}
    assert to_sorted_rows(stage_dfs[1].filter("doc_id = 103"), "text", "n_chars") == [
        ("the end of the text", 19)
    ]
    assert line_deduped - near_deduped == {104}
    assert near_deduped - mixed < set(range(32, 100)) and len(mixed) == 33 + 23
    assert packed == mixed
    assert len({row.source for row in stage_dfs[3].head(16)}) == 9


@pytest.mark.parametrize(
    "stage, expected",
    [
        (corpus_pipeline.keep_known_languages, [3, 3, 4, None]),
        (corpus_pipeline.remove_repeated_lines, [1, 2, 3, 3, 4, None]),
        (corpus_pipeline.remove_near_duplicates, [1, 3, 4, None]),
        (corpus_pipeline.mix_to_target_weights, [1, 2, 3, 3, 4, None]),
        (corpus_pipeline.pack_sequences, [1, 2, 3, 3, 4, None]),
    ],
)
def test_stage_handles_edge_cases_in_isolation(spark, table, prose, stage, expected):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        *[(3, prose[0], None, "a", 1)] * 2,
    ]
    rows += [(4, prose[1] * 300, "en", None, None), (None, prose[2], "en", "b", 1)]
    colliding_cols = [
        "row",
        "rest",
        "document",
        "key",
        "doc",
        "selected",
        "length",
        "_key",
    ]
    docs = table(SCHEMA, rows).selectExpr(
        "*", *[f"map('a', 1) AS {name}" for name in colliding_cols]
    )
    result = stage(spark, docs, "unused")
    output_docs = (
        result.filter("piece = 0")
        if stage is corpus_pipeline.pack_sequences
        else result.filter("row.a = 1")
    )
    assert [doc_id for (doc_id,) in to_sorted_rows(output_docs, "doc_id")] == expected


def test_pipeline_handles_empty_input(spark, table, tmp_path):
    assert [df.count() for df in run_pipeline_on_rows(spark, table, [], tmp_path)] == [
        0
    ] * 5
