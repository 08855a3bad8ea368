"""Test the prefix trie against a reference that enumerates every prefix. All conversations are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ceteris.llm import jobs, tokenization
from ceteris.llm.jobs import build_trie_report
from ceteris.llm.prefix_trie import ROOT, build_prefix_trie
from tests.llm.plain_trie import expected_trie_rows
from tests.support.tables import assert_same_table, read_pandas, to_sorted_rows, run_sql

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turn_rows(conversations: dict) -> list[tuple]:
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return random.Random(1).sample(rows, len(rows))


@pytest.fixture
def many_ranges(spark, monkeypatch):
    """Keep even a small table in multiple range partitions, each processed in many chunks."""
    monkeypatch.setattr(tokenization, "SLICE_BYTES", 900)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_handles_skewed_deep_and_nested_conversations_across_partitions(
    table, many_ranges
):
    rng = random.Random(12)
    turns = [("user", "hi"), ("user", "héllo"), ("assistant", "hi"), ("user", "")]
    long_conversation = rng.choices(turns, k=300)
    turn_lists = [rng.choices(turns, k=rng.randint(1, 7)) for _ in range(500)] + [
        turns
    ] * 500
    turn_lists += [long_conversation[:depth] for depth in range(1, 300, 9)] + [
        long_conversation[:250] + turns
    ]
    conversations = dict(
        zip(rng.sample(range(-300_000, 300_000), len(turn_lists)), turn_lists)
    )
    assert to_sorted_rows(
        build_trie_report(
            build_prefix_trie(table(TURNS_SCHEMA, make_turn_rows(conversations)))
        )
    ) == expected_trie_rows(conversations)


def test_handles_edge_case_rows(table):
    long_text = "x" * 2_000_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text + "y"),
    ]
    rows += [
        (3, 0, "ab", "c"),
        (3, 0, "ab", "c"),
        (4, 0, "b", "c"),
        (4, 0, "a", "bc"),
        (None, 0, "a", "b"),
    ]
    turns = table(TURNS_SCHEMA, rows).selectExpr(
        "*", "1 AS path", "2 AS node", "3 AS `a.b`"
    )
    expected = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text + "y")],
        9: [],
    }
    expected |= {3: [("ab", "c"), ("ab", "c")], 4: [("a", "bc"), ("b", "c")]}
    assert to_sorted_rows(
        build_trie_report(
            build_prefix_trie(turns, table("conv_id long", [1, 9, 9, None]))
        )
    ) == expected_trie_rows(expected)
    assert build_trie_report(build_prefix_trie(turns.limit(0))).toArrow().shape == (
        0,
        8,
    )


def test_nodes_link_to_parents_and_use_token_count_column(table):
    rows = [(1, 0, "user", "a", 7), (1, 1, "user", "b", 2), (2, 0, "user", "a", 7)]
    trie = build_prefix_trie(table(f"{TURNS_SCHEMA}, n int", rows), size="n")
    root, shared, leaf = trie.nodes.orderBy("depth").collect()
    assert (root.parent, shared.parent, leaf.parent) == (None, root.node, shared.node)
    assert [(node.n_tokens, node.saved_tokens) for node in (root, shared, leaf)] == [
        (0, 7),
        (7, 7),
        (2, 0),
    ]
    assert to_sorted_rows(trie.endings) == [(1, leaf.node), (2, shared.node)]


def test_job_matches_reference_on_sample_table(spark, corpus_tables):
    turns = read_pandas(corpus_tables, "conversations").sort_values("turn")
    conversations = {
        conv_id: list(zip(group.role, group.text))
        for conv_id, group in turns.groupby("conv_id")
    }
    assert to_sorted_rows(
        jobs.conversation_prefixes(spark, corpus_tables)
    ) == expected_trie_rows(conversations)


def test_job_matches_sql_and_saved_turns_reconstruct_all_conversations(spark, tmp_path):
    rng = random.Random(4)
    turns = [("user", "hi"), ("assistant", "hi"), (None, None), ("user", "é" * 50_000)]
    conversations = {
        conv_id: rng.choices(turns, [9, 9, 3, 1], k=rng.randint(1, 6))
        for conv_id in range(-20, 150)
    }
    rows = [
        *make_turn_rows(conversations),
        (500, 0, "b", "x"),
        *[(500, 0, "a", "y")] * 2,
        (500, None, "c", "z"),
    ]
    conversations[500] = [("c", "z"), ("a", "y"), ("a", "y"), ("b", "x")]
    columns = map(list, zip(*rows, (None, 0, "user", "in no conversation")))
    pq.write_table(
        pa.table(list(columns), ["conv_id", "turn", "role", "text"]),
        tmp_path / "conversations.parquet",
    )
    report = jobs.conversation_prefixes(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).toArrow()
    assert_same_table(
        report,
        run_sql(str(tmp_path), jobs.get_sql_statement(jobs.conversation_prefixes)),
    )

    saved_turns, endings = (
        pq.read_table(f"{tmp_path}/out/trie_{name}.parquet").to_pylist()
        for name in ("turns", "endings")
    )
    turns_by_node = {row["node"]: row for row in saved_turns}

    def reconstruct_conversation(node: bytes) -> list[tuple]:
        turn = turns_by_node.get(node)
        return (
            []
            if node == ROOT
            else [
                *reconstruct_conversation(turn["parent"]),
                (turn["role"], turn["text"]),
            ]
        )

    expected = {
        conv_id: [(role or "", text or "") for role, text in conv_turns]
        for conv_id, conv_turns in conversations.items()
    }
    assert {
        row["conv_id"]: reconstruct_conversation(row["node"]) for row in endings
    } == expected
    assert len(saved_turns) == len(turns_by_node) == report.num_rows - 1 < len(rows)
