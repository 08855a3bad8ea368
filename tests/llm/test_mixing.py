"""Test source mixing against a slot-by-slot reference schedule and the deviation bound."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from ceteris.llm import jobs
from ceteris.llm.mixing import (
    Mixture,
    build_capped_mixture,
    mix_sources,
    build_mixed_stream,
    build_mixture_from_shares,
)
from tests.support.tables import physical_plan, to_sorted_rows

DOCS_SCHEMA = "doc_id long, source string"


def make_docs_by_source(table, sizes: dict):
    return table(
        DOCS_SCHEMA,
        enumerate(source for source, size in sizes.items() for _ in range(size)),
    )


def earliest_deadline_first(weights: dict[str, int], n_slots: int) -> list[str]:
    shares = {name: Fraction(w, sum(weights.values())) for name, w in weights.items()}
    block_counts = Counter()
    stream = []
    for slot in range(n_slots):
        released = [
            name
            for name in shares
            if math.floor(block_counts[name] / shares[name]) <= slot
        ]
        stream.append(
            min(
                released,
                key=lambda name: (
                    math.ceil((block_counts[name] + 1) / shares[name]),
                    name,
                ),
            )
        )
        block_counts[stream[-1]] += 1
    return stream


def max_prefix_deviation(stream: list[tuple]) -> float:
    """Return the maximum deviation from a source's target count over all prefixes of (slot, source, weight) rows."""
    weights = {source: weight for _, source, weight in stream}
    block_counts = Counter()
    max_deviation = 0.0
    for slot, source, _ in stream:
        block_counts[source] += 1
        max_deviation = max(
            max_deviation,
            *(
                abs(block_counts[name] - weight * (slot + 1))
                for name, weight in weights.items()
            ),
        )
    return max_deviation


@pytest.mark.parametrize(
    "weights",
    [{"a": 5, "b": 3, "c": 2}, {"hot": 61, **dict.fromkeys("abcdefghij", 3), "z": 1}],
)
def test_stream_follows_edf_order_with_deviation_under_one_block(table, weights):
    mixed = mix_sources(
        make_docs_by_source(table, dict.fromkeys(weights, 40)),
        Mixture(weights, 333),
        repeat=True,
    )
    stream = to_sorted_rows(mixed.where("selected"), "slot", "source", "weight")
    assert [row[:2] for row in stream] == list(
        enumerate(earliest_deadline_first(weights, 333))
    )
    assert max_prefix_deviation(stream) < 1
    assert (
        mixed.where(
            "slot < release OR slot >= deadline OR epoch != block div 40"
        ).count()
        == 0
    )
    assert mixed.where("epoch = 0").count() == 40 * len(weights)


def test_caps_dominant_source_without_dropping_other_rows(table):
    docs = make_docs_by_source(
        table,
        {"hot": 9000, **{f"s{i}": 700 + 37 * i for i in range(9)}, "rare": 2, None: 1},
    )
    mixture = build_capped_mixture(docs)
    selected_counts = dict(
        mix_sources(docs, mixture).where("selected").groupBy("source").count().collect()
    )
    assert set(mixture.weights) == {"hot", None, *(f"s{i}" for i in range(9))}
    assert selected_counts.pop("hot") == math.ceil(2 * (docs.count() - 3) / 10)
    assert selected_counts == dict(
        docs.where("NOT source <=> 'hot'").groupBy("source").count().collect()
    )
    selected = mix_sources(docs, mixture).where("selected").fillna("null")
    stream = to_sorted_rows(selected, "slot", "source", "weight")
    assert max_prefix_deviation(stream) < 1 and [slot for slot, *_ in stream] == list(
        range(mixture.n_blocks)
    )


def test_long_tail_sources_keep_all_rows_and_per_source_deadlines(table, either_join):
    sizes = {
        "hot": 2500,
        "warm": 150,
        "mild": 110,
        None: 40,
        **{f"s{i}": 1 + i % 9 for i in range(1200)},
    }
    cap = math.ceil(2 * (2500 + 150 + 110) / 3)
    expected_counts = {source: min(size, cap) for source, size in sizes.items()}
    docs = make_docs_by_source(table, sizes).selectExpr("*", "'text' AS text")
    n_slots = sum(expected_counts.values())
    mixture = build_capped_mixture(docs)
    rows = mix_sources(docs, mixture, repeat=True).collect()
    stream = sorted((row for row in rows if row.selected), key=lambda row: row.slot)
    assert len(rows) == sum(sizes.values()) and [row.slot for row in stream] == list(
        range(n_slots)
    )
    block_counts = Counter()
    for row in stream:
        share = Fraction(expected_counts[row.source], n_slots)
        block = block_counts[row.source]
        assert (row.block, row.weight) == (block, pytest.approx(float(share)))
        assert (
            math.floor(block / share)
            == row.release
            <= row.slot
            < row.deadline
            == math.ceil((block + 1) / share)
        )
        block_counts[row.source] += 1
    assert block_counts == expected_counts
    assert [row.source for row in build_mixed_stream(docs, mixture).collect()] == [
        row.source for row in stream
    ]


@pytest.mark.parametrize(
    "real",
    [dict.fromkeys("abcd", 5000), {"only": 5000}, {"hot": 9000, "b": 900, "c": 600}],
)
def test_many_single_row_sources_do_not_change_main_source_weights(table, real):
    baseline = build_capped_mixture(make_docs_by_source(table, real))
    with_long_tail = build_capped_mixture(
        make_docs_by_source(table, real | {f"stray{i}": 1 for i in range(2000)})
    )
    assert with_long_tail.weights == baseline.weights | {None: 2000} and min(
        baseline.weights.values()
    ) == min(real.values())


@pytest.mark.parametrize(
    "rule, taken, n_slots",
    [
        ("repeat", [100, 75, 25], 200),
        ("skip", [40, 75, 25], 200),
        ("stop", [40, 30, 10], 80),
    ],
)
def test_explicit_shares_with_each_exhaustion_policy(
    spark, table, tmp_path, rule, taken, n_slots
):
    make_docs_by_source(
        table, {"a=b": 40, "muted": 7, "other": 300, None: 100}
    ).write.parquet(f"{tmp_path}/documents.parquet")
    options = {"shares": ("a=b=0.5", "muted=0"), "length": 200, "when_exhausted": rule}
    mixed = jobs.source_mixture(spark, str(tmp_path), f"{tmp_path}/out", **options)
    stream = to_sorted_rows(mixed.where("selected"), "slot", "source", "weight")
    assert Counter(source for _, source, _ in stream) == dict(
        zip(["a=b", "other", None], taken)
    )
    assert (
        stream[-1][0] == n_slots - 1
        and max_prefix_deviation(stream[:80] if rule == "skip" else stream) < 1
    )
    expected_counts = [
        ("a=b", 40, 40),
        ("muted", 7, 0),
        ("other", 300, taken[1]),
        (None, 100, taken[2]),
    ]
    report = spark.read.parquet(f"{tmp_path}/out/kept_by_source.parquet")
    assert to_sorted_rows(report) == [
        (source, n_rows, n_kept, n_rows - n_kept)
        for source, n_rows, n_kept in expected_counts
    ]


def test_normalizes_shares_above_one_and_excludes_missing_sources(table):
    docs = make_docs_by_source(table, {"a": 30, "b": 30, "unnamed": 9})
    mixture = build_mixture_from_shares(
        docs, {"a": 3, "b": 1, "absent": 4}, until_exhausted=True
    )
    assert (mixture.quotas(), mixture.n_blocks) == ({"a": 3, "b": 1, None: 0}, 40)
    assert (
        mix_sources(
            docs.limit(0),
            build_mixture_from_shares(docs.limit(0), {"a": 0.5}),
            repeat=True,
        ).count()
        == 0
    )


def test_pool_weight_table_matches_explicit_source_weights(table):
    docs = make_docs_by_source(
        table, dict.fromkeys(["a", "b", "c", "d", "muted", "unlisted"], 20)
    )
    pool_weights = table(
        "source string, weight double",
        [("b", 0.1), ("c", 0.1), ("d", 0.4), ("muted", 0.0), ("a", 9.0)],
    )
    pooled_mix = mix_sources(
        docs, Mixture({"a": 5, None: 6}, 100, pool_weights), repeat=True
    )
    explicit_mix = mix_sources(
        docs, Mixture({"a": 5, "b": 1, "c": 1, "d": 4, "muted": 0}, 100), repeat=True
    )
    assert to_sorted_rows(pooled_mix) == to_sorted_rows(explicit_mix)
    assert not any(
        keyword in physical_plan(pooled_mix)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_size_based_blocks_are_independent_of_partitioning(spark):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "string(id % 2) AS source", "nullif(id % 7, 0) AS tokens"
    )

    def collect_mixed_rows(df):
        return to_sorted_rows(
            mix_sources(
                df, Mixture({"0": 0.75, "1": 0.25}), size="tokens", block_size=20
            )
        )

    rows = collect_mixed_rows(docs)
    assert rows == collect_mixed_rows(docs.repartition(7))
    block_sizes = Counter()
    for _, source, tokens, _, _, block, *_ in rows:
        block_sizes[source, block] += tokens or 0
    assert (
        max(block_sizes.values()) < 20 + 6 and sorted(block_sizes.values())[2] > 20 - 6
    )


def test_handles_nulls_duplicates_unweighted_sources_and_column_collisions(table):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "other"), (4, "muted")]
    docs = table(DOCS_SCHEMA, rows).selectExpr(
        "*", "'old' AS Slot", "'kept' AS row", "'kept' AS `_a.b`"
    )
    mixed = mix_sources(docs, Mixture({"a": 1, None: 1, "muted": 0}))
    assert mixed.columns[:4] == ["doc_id", "source", "row", "_a.b"]
    assert to_sorted_rows(mixed.selectExpr("slot", "source <=> 'a'")) == [
        (n, n % 2 == 0) for n in range(5)
    ] + [(None, False)]
    assert (
        to_sorted_rows(mix_sources(docs, Mixture({}, 5), repeat=True), "selected")
        == [(False,)] * 6
    )
    assert mix_sources(docs.limit(0), build_capped_mixture(docs.limit(0))).count() == 0


def test_high_precision_weights_keep_deviation_under_one_block(table, either_join):
    weights = {"a": math.pi, "b": 1, "c": 1e-4 / 3, "d": 1e-14}
    mixed = mix_sources(
        make_docs_by_source(table, dict.fromkeys(weights, 20_000)),
        Mixture(weights, 50_000),
        repeat=True,
    )
    stream = to_sorted_rows(mixed.where("selected"), "slot", "source")
    total_weight = sum(weights.values())
    assert [slot for slot, _ in stream] == list(range(50_000))
    assert (
        max_prefix_deviation(
            [(slot, source, weights[source] / total_weight) for slot, source in stream]
        )
        < 1
    )
    assert mixed.where("epoch = 0").count() == 80_000


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        Mixture({"a": -1}).quotas()


def test_stream_preserves_rows_and_keeps_duplicates_adjacent(table):
    rows = [(None, "a", f"text {i}") for i in range(10)] + [(7, None, None)] * 3
    docs = table(f"{DOCS_SCHEMA}, text string", rows).selectExpr(
        "*", "'kept' AS slot", "'kept' AS key", "'kept' AS origin"
    )
    stream = build_mixed_stream(docs, Mixture({"a": 1, None: 1}, 6))
    assert stream.columns == docs.columns
    assert [(row.source, row.slot) for row in stream.collect()] == [
        (s, "kept") for s in ["a", *[None] * 3, "a", "a"]
    ]
    assert build_mixed_stream(docs.limit(0), Mixture({"a": 1})).isEmpty()


def test_job_runs_no_python_on_executors(spark, corpus_tables, corpus):
    mixed = jobs.capped_source_mixture(spark, corpus_tables)
    assert not any(
        keyword in physical_plan(mixed)
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    assert mixed.where("epoch = 0").count() == len(corpus)
    assert (
        max_prefix_deviation(
            to_sorted_rows(mixed.where("selected"), "slot", "source", "weight")
        )
        < 1
    )
