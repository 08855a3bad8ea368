"""Detect credentials in text using regex rules and token randomness scores.

The scan is a single projection of built-in Spark functions, so it needs no Python on the executors and no shuffle.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    arrays_zip,
    coalesce,
    flatten,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ceteris.expressions import evaluate_once
from ceteris.llm.columns import column, let, get_columns_except, text_or_empty
from ceteris.llm.token_models import TOKEN_CHARACTER, TokenModels

RANDOM = "random"


class Rule(NamedTuple):
    """A regex rule. The value captured by ``group`` must end the match and have at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, access key ids, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)


def find_secrets(
    docs: DataFrame,
    models: TokenModels,
    *,
    text_col: str = "text",
    min_length: int = 16,
    min_bits: float = 20.0,
) -> DataFrame:
    """Scan the full text and add ``secrets``, an array of ``kind``, ``start``, ``end`` and ``value_start`` structs.

    Offsets are in code points, and ``end`` is exclusive. A span covers the full match, so an assignment's span
    includes the name; ``value_start`` is the offset of the part to redact.

    Each rule in :data:`RULES` yields its leftmost non-overlapping matches, which are then filtered by minimum
    length. The models add the kind ``random``: tokens of at least ``min_length`` characters that contain a letter
    and have a log-likelihood ratio of at least ``min_bits``, unless a rule already matched the same value span.
    Spans are sorted by start, then by kind in the order listed.

    Null or empty text has no secrets. All rows are kept, including duplicates, and an existing ``secrets`` column
    is replaced.
    """
    kinds = [rule.kind for rule in RULES] + [RANDOM]
    token_rule = Rule(
        RANDOM, f"(?<!{TOKEN_CHARACTER}){TOKEN_CHARACTER}{{{min_length},}}"
    )

    def looks_random(match: Column) -> Column:
        return match["value"].rlike("[A-Za-z]") & (
            models.log_likelihood_ratio(match["value"]) >= min_bits
        )

    def find_spans(text: Column) -> Column:
        matches_by_rule = array(*[_find_matches(text, rule) for rule in RULES])
        random_matches = F.filter(_find_matches(text, token_rule), looks_random)
        matches_by_kind = let(
            matches_by_rule,
            lambda matches: array_append(
                matches,
                array_except(random_matches, _extract_value_spans(flatten(matches))),
            ),
        )
        return _flatten_and_sort_spans(matches_by_kind, kinds)

    secrets = evaluate_once(let(text_or_empty(text_col), find_spans)).alias("secrets")
    return docs.select(*map(column, get_columns_except(docs, ["secrets"])), secrets)


def _find_matches(text: Column, rule: Rule) -> Column:
    """Return the ``value``, ``start`` and ``end`` of each match.

    Spark does not report match offsets, so they are computed as prefix sums of the gap and match lengths.
    """
    pattern = lit(rule.pattern)

    def add_offsets(full_matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(full_matches))
        end_offsets = _compute_prefix_sums(
            zip_with(
                gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        values = (
            regexp_extract_all(text, pattern, rule.group)
            if rule.group
            else full_matches
        )
        entries = arrays_zip(values, full_matches, end_offsets).cast(
            "array<struct<value: string, whole: string, end: int>>"
        )
        matches = transform(
            entries,
            lambda entry: _build_match_struct(
                entry["value"], F.length(entry["whole"]), entry["end"]
            ),
        )
        valid_matches = F.filter(
            matches, lambda match: F.length(match["value"]) >= rule.min_length
        )
        return when(size(full_matches) > 0, valid_matches).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), add_offsets)


def _compute_prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums in O(n log n) by doubling the stride; appending one sum at a time would be O(n^2)."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return let(
        numbers,
        lambda values: aggregate(
            sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
        ),
    )


def _build_match_struct(value: Column, length: Column, end: Column) -> Column:
    return struct(value.alias("value"), (end - length).alias("start"), end.alias("end"))


def _extract_value_spans(matches: Column) -> Column:
    """Narrow each match's span to cover only its value."""
    return transform(
        matches,
        lambda match: _build_match_struct(
            match["value"], F.length(match["value"]), match["end"]
        ),
    )


def _flatten_and_sort_spans(matches_by_kind: Column, kinds: list[str]) -> Column:
    def to_sort_keys(matches: Column, kind_idx: Column) -> Column:
        return transform(
            matches,
            lambda match: array(
                match["start"], kind_idx, match["end"], F.length(match["value"])
            ),
        )

    def to_span_struct(sort_key: Column) -> Column:
        start, kind_idx, end, value_length = (sort_key[i] for i in range(4))
        fields = {
            "kind": lit(kinds)[kind_idx],
            "start": start,
            "end": end,
            "value_start": end - value_length,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    return transform(
        sort_array(flatten(transform(matches_by_kind, to_sort_keys))), to_span_struct
    )
