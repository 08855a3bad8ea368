"""Deduplicate runs of consecutive lines across a corpus.

1. Hash the lines and select fingerprints by winnowing (:mod:`ceteris.llm.winnowing`).
2. Join positions on fingerprint, keeping only those whose fingerprint occurs more than once.
3. Extend each match in both directions until it meets the length threshold. Identical extensions are grouped by
   digest rather than compared pairwise, so a passage shared by a million documents costs a million rows.
4. Delete all but the first occurrence in each group. Overlapping extensions together cover the whole duplicate run.

Steps 2 to 4 operate on hashes; the texts are joined only once, at the end.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    inline_outer,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from ceteris.llm.columns import salted_join, column, let, get_columns_except
from ceteris.llm.winnowing import RunThreshold
from ceteris.workspace import checkpoint

_INT_LIST_TYPE = pa.list_(pa.int32())
_LINES_TYPE = pa.struct(
    {
        "starts": _INT_LIST_TYPE,
        "hashes": pa.list_(pa.binary()),
        "words": _INT_LIST_TYPE,
        "selected": _INT_LIST_TYPE,
    }
)
_RUNS_TYPE = pa.list_(
    pa.struct({"digest": pa.binary(), "first": pa.int32(), "last": pa.int32()})
)


def drop_repeated_runs(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_lines: int = 3,
    min_words: int = 50,
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or ``min_words`` words, and add ``n_lines_removed``.

    Occurrences are ordered by document id, then by position in the document, and a line's first occurrence is always
    kept. Lines are split on line feeds and compared with leading and trailing ASCII whitespace stripped. Blank lines
    are ignored when comparing, and are kept or removed with the preceding line (leading ones, with the following line).

    Every row is returned: a null text stays null, and a fully duplicated text becomes empty. Rows with the same id and
    text are treated as one document and get the same result; null ids sort first. An existing ``n_lines_removed``
    column is replaced, other columns pass through, and empty input returns no rows.
    """
    threshold = RunThreshold(min_lines, min_words)
    doc_key = struct(
        column(id_col).alias("id"), xxhash64(column(text_col)).alias("content")
    )
    rows = docs.select(doc_key.alias("doc"), struct("*").alias("row"))
    text = col("row")[text_col]

    hashed = checkpoint(
        rows.select("doc", _winnow_lines(text, threshold).alias("lines"))
    )
    runs = checkpoint(
        _extend_matches(hashed, _find_shared_positions(hashed), threshold)
    )
    lines_to_remove = array_distinct(flatten(collect_set(sequence("first", "last"))))
    # Checkpoint so this is a plain input to the final join, letting AQE split partitions skewed by duplicate rows.
    deletions = checkpoint(
        _find_duplicate_runs(runs).groupBy("doc").agg(lines_to_remove.alias("gone"))
    )

    def build_output_column(name: str) -> Column:
        return (
            _remove_lines(text, col("gone"))
            if name.lower() == text_col.lower()
            else col("row")[name]
        )

    output_cols = [
        build_output_column(name).alias(name)
        for name in get_columns_except(docs, ["n_lines_removed"])
    ]
    n_removed = coalesce(array_size("gone"), lit(0)).cast("long")
    return rows.join(deletions.hint("merge"), "doc", "left").select(
        *output_cols, n_removed.alias("n_lines_removed")
    )


def _winnow_lines(text: Column, threshold: RunThreshold) -> Column:
    """Compute the hash and word count of each non-blank line, and the positions selected as fingerprints.

    The line at position i and its attached blank lines span line numbers ``starts[i]`` to ``starts[i + 1] - 1``.
    """

    def fingerprint_lines(text: bytes) -> dict[str, list]:
        lines = {
            line_no: trimmed
            for line_no, line in enumerate(text.split(b"\n"))
            if (trimmed := line.strip())
        }
        hashes = [xxhash.xxh3_128_digest(line) for line in lines.values()]
        word_counts = [
            len(line.split(maxsplit=threshold.min_words)) for line in lines.values()
        ]
        starts = [0, *list(lines)[1:], text.count(b"\n") + 1]
        return {
            "starts": starts,
            "hashes": hashes,
            "words": word_counts,
            "selected": threshold.fingerprints(hashes, word_counts),
        }

    @arrow_udf(from_arrow_type(_LINES_TYPE))
    def winnow(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint_lines(text.as_py() or b"") for text in texts], _LINES_TYPE
        )

    return winnow(text.cast("binary"))


def _find_shared_positions(hashed: DataFrame) -> DataFrame:
    """Return, for each document, the ``positions`` whose fingerprint is selected more than once in the corpus."""
    selected = expr(
        "transform(lines.selected, at -> (at AS position, xxhash64(lines.hashes[at]) AS fingerprint))"
    )
    positions = hashed.select("doc", inline(selected))
    shared_fingerprints = checkpoint(
        positions.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    matches = salted_join(positions, shared_fingerprints, "fingerprint", "left_semi")
    return checkpoint(
        matches.groupBy("doc").agg(collect_set("position").alias("positions"))
    )


def _extend_matches(
    hashed: DataFrame, matches: DataFrame, threshold: RunThreshold
) -> DataFrame:
    """Extend each match into runs, returning each run's ``digest`` and its ``first`` and ``last`` line numbers."""

    def iter_runs(
        lines: dict[str, list], positions: list[int]
    ) -> Iterator[tuple[bytes, int, int]]:
        starts, hashes = lines["starts"], lines["hashes"]
        for position in positions:
            for first, last in threshold.extensions(hashes, lines["words"], position):
                yield xxhash.xxh3_128_digest(
                    b"".join(hashes[first : last + 1])
                ), starts[first], starts[last + 1] - 1

    @arrow_udf(from_arrow_type(_RUNS_TYPE))
    def extend(lines: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(iter_runs(*doc))
                for doc in zip(lines.to_pylist(), positions.to_pylist())
            ],
            _RUNS_TYPE,
        )

    matched = salted_join(hashed, matches, "doc").select(
        "doc", extend("lines", "positions").alias("runs")
    )
    return matched.select("doc", inline_outer("runs"))


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    sort_key = struct("doc", "first")
    groups = runs.groupBy("digest").agg(
        F.min(sort_key).alias("earliest"), count("*").alias("n")
    )
    return salted_join(
        runs, checkpoint(groups.where("n > 1").drop("n")), "digest"
    ).where(sort_key > col("earliest"))


def _remove_lines(text: Column, lines_to_remove: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        lines_to_keep = array_except(sequence(lit(0), size(lines) - 1), lines_to_remove)
        return array_join(
            transform(lines_to_keep, lambda line_no: lines[line_no]), "\n"
        )

    return when(lines_to_remove.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
