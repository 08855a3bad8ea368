"""Test mapping each token to its best matches in another vocabulary."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ceteris.llm import jobs
from ceteris.llm.token_alignment import vocabulary_map
from ceteris.llm.tokenization import TokenizerFile
from tests.support.tables import to_sorted_rows


@pytest.fixture(scope="module")
def tokenizers() -> list[TokenizerFile]:
    return [
        TokenizerFile.read(name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


def test_ranks_matches_by_count_then_byte_equality_then_id(table, tokenizers):
    a_id, b_id = (tokenizer.token_bytes().index(b" the") for tokenizer in tokenizers)
    pairs_df = table(
        "a_id int, b_id int, n_docs long",
        [(a_id, 9, 2), (a_id, 8, 2), (a_id, b_id, 2), (a_id, 900, 4)],
    )
    top_matches_df = vocabulary_map(pairs_df, *tokenizers, k=3).select(
        "place", "b_id", "share"
    )
    assert to_sorted_rows(top_matches_df) == [
        (1, 900, 0.4),
        (2, b_id, 0.2),
        (3, 8, 0.2),
    ]
    assert vocabulary_map(pairs_df.limit(0), *tokenizers).count() == 0


def test_job_writes_vocabulary_map_matching_common_words_to_themselves(spark, tmp_path):
    docs = pa.table(
        {"doc_id": [1, 2, 3], "text": ["the house and the water", None, "the water"]}
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    jobs.aligned_tokens(spark, str(tmp_path), f"{tmp_path}/out")
    mappings = pq.read_table(f"{tmp_path}/out/vocabulary_map.parquet").to_pylist()
    assert {row["a_bytes"]: row["n_docs"] for row in mappings} == {
        b" the": 2,
        b" house": 1,
        b" and": 1,
        b" water": 2,
    }
    assert all(
        row["a_bytes"] == row["b_bytes"] and row["share"] == 1 for row in mappings
    )
