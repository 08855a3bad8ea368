import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_tables(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_tables) -> list[dict]:
    return pq.read_table(f"{corpus_tables}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory for DataFrames with ``doc_id``, ``text`` and extra columns that test name collisions.

    Each input row is either a ``(doc_id, text)`` tuple or a text, whose zero-based index becomes its ID.
    """

    def build(rows, clashing=("row", "_key", "count", "a.b")):
        docs = table(
            "doc_id long, text string",
            [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)],
        )
        return docs.selectExpr("*", *[f"'kept' AS `{name}`" for name in clashing])

    return build


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with both the broadcast joins used for small tables and the salted joins used for large ones."""
    if request.param == "salted":
        monkeypatch.setattr("ceteris.llm.columns.SMALL_TABLE_BYTES", 0)
        monkeypatch.setattr("ceteris.llm.token_counts.SMALL_TABLE_BYTES", 0)
        monkeypatch.setattr("ceteris.llm.mixing.BROADCAST_SLOTS", 0)
