"""Test secret scanning against Python regular expressions and held-out tokens. All credentials are fake."""

import hashlib
import itertools
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from ceteris.llm import jobs
from ceteris.llm.secret_scan import find_secrets
from ceteris.llm.token_models import ALPHABET, fit_token_models, build_labelled_samples
from tests.support.tables import physical_plan, to_sorted_rows

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
NAMES = """
    calculateMonthlyInterestRate HTTP_TOO_MANY_REQUESTS org/apache/spark/scheduler internationalization
    2024-03-15-quarterly-results test_parses_unicode_escapes 4111111111111111 Donaudampfschifffahrt
    XmlHttpRequestWrapper2 --------------------- electroencephalography ConcurrentHashMapIterator
""".split()


def by_patterns(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span(), match.start(group))
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def models(spark, corpus_tables):
    return fit_token_models(
        build_labelled_samples(spark.read.parquet(f"{corpus_tables}/documents.parquet"))
    )


def collect_secrets(docs, models) -> list[list[tuple]]:
    return [
        list(map(tuple, row.secrets))
        for row in find_secrets(docs, models).orderBy("doc_id").collect()
    ]


def test_patterns_return_leftmost_matches_with_code_point_offsets(documents, models):
    fragments = [
        "Token",
        "API_key",
        "paſſword",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "😀",
        "AKIA",
        "X7" * 3,
        "0f" * 8,
        "short",
    ]
    rng = random.Random(12)
    texts = [
        None,
        "",
        "token=token = abcdefghij",
        *("".join(rng.choices(fragments, k=120)) for _ in range(400)),
    ]
    actual = collect_secrets(documents(texts, ["Secrets", "a.b"]), models)
    assert [
        [span for span in spans if span[0] != "random"] for spans in actual
    ] == list(map(by_patterns, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
        "random",
    }


def test_models_detect_standalone_keys_and_ignore_identifiers(documents, models):
    rng = random.Random(13)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = [
        alphanumeric,
        alphanumeric + "+/",
        string.ascii_uppercase + "234567",
        "0123456789abcdef",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 31)))
        for alphabet in alphabets * 100
    ]
    actual = collect_secrets(
        documents([f"sée {token}." for token in keys + NAMES]), models
    )
    assert sum(
        spans == [("random", 4, 4 + len(key), 4)] for spans, key in zip(actual, keys)
    ) > 0.97 * len(keys)
    assert [name for spans, name in zip(actual[len(keys) :], NAMES) if spans] == []


def test_assignment_span_includes_name_and_is_not_also_reported_as_random(
    documents, models
):
    key = "q7ZxK2vB9mWp4TfJ8sLd"
    actual = collect_secrets(documents([f"é API_KEY = '{key}' or {key}"]), models)
    assert actual == [[("assign", 2, 33, 13), ("random", 38, 58, 38)]]


def test_likelihood_ratio_reflects_labelled_samples(table):
    labelled_rows = [
        ("ab", True),
        ("ab", True),
        ("aa", False),
        (None, True),
        ("b", None),
    ]
    samples = table("token string, is_random boolean", labelled_rows)
    token_df = samples.limit(1).select(lit("aéb").alias("token"))

    def compute_likelihood_ratio(df) -> float:
        return (
            2
            ** token_df.select(
                fit_token_models(df).log_likelihood_ratio(col("token"))
            ).first()[0]
        )

    assert compute_likelihood_ratio(samples) == pytest.approx(
        (2.5 / 35) ** 2 / (1.5 / 34 * 0.5 / 34)
    )
    assert compute_likelihood_ratio(samples.limit(0)) == 1


def test_log_likelihood_ratios_match_reference_markov_chains(table):
    rng = random.Random(10)
    samples = [
        ("".join(rng.choices(ALPHABET if i % 2 else "aeinrst_", k=20)), i % 2 == 1)
        for i in range(400)
    ]
    bigram_counts = Counter(
        (label, *bigram)
        for token, label in samples[:300]
        for bigram in itertools.pairwise("^" + token)
    )

    def log_likelihood(token: str, label: bool) -> float:
        probabilities = (
            (bigram_counts[label, prev, curr] + 0.5)
            / sum(bigram_counts[label, prev, char] + 0.5 for char in ALPHABET)
            for prev, curr in itertools.pairwise("^" + token)
        )
        return sum(map(math.log2, probabilities))

    schema = "token string, is_random boolean"
    log_ratio = fit_token_models(table(schema, samples[:300])).log_likelihood_ratio(
        col("token")
    )
    actual = dict(table(schema, samples[300:]).select("token", log_ratio).collect())
    assert actual == pytest.approx(
        {
            token: log_likelihood(token, True) - log_likelihood(token, False)
            for token, _ in samples[300:]
        }
    )


def test_handles_long_text_duplicate_rows_and_empty_input(documents, models):
    text = "é password=hunter2hunter2 " * 30_000 + "x" * 300_000
    docs = documents([(None, text), (None, text)])
    assert [spans[:30_000] for spans in collect_secrets(docs, models)] == [
        by_patterns(text)
    ] * 2
    assert (
        find_secrets(
            docs.limit(0), fit_token_models(build_labelled_samples(docs.limit(0)))
        ).count()
        == 0
    )


def test_scan_does_not_shuffle(spark, corpus_tables, models):
    plan = physical_plan(
        find_secrets(spark.read.parquet(f"{corpus_tables}/documents.parquet"), models)
    )
    assert "Exchange" not in plan


def test_job_uses_no_python_udfs_and_does_not_flag_clean_documents(
    spark, corpus_tables, corpus
):
    result = jobs.document_secrets(spark, corpus_tables)
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
    actual = {row[0]: row[1:] for row in to_sorted_rows(result)}
    for doc in corpus:
        spans = by_patterns(doc["text"])
        regex_findings = ",".join(":".join(map(str, span[:3])) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS]
        assert actual[doc["doc_id"]][:4] == (
            *counts,
            hashlib.sha256(regex_findings.encode()).hexdigest(),
        )
        all_findings = actual[doc["doc_id"]][4]
        assert set(regex_findings.split(",")) <= set(all_findings.split(",")) and bool(
            all_findings
        ) == bool(spans)
