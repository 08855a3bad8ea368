"""Interleave sources to match target weights using proportionate-fair scheduling (Baruah et al., 1996).

The mixed stream is a sequence of slots that hold one block each. Block j (zero-based) of a source with weight w
is released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot takes the released
block with the earliest deadline, which keeps every source less than one block from its target in every
prefix of the stream. Sorting by deadline alone is not enough: high-weight sources would get ahead of their targets.

With integer quotas the schedule is periodic, with a cycle length equal to their sum. At most one cycle is computed
(:mod:`ceteris.llm.pfair`) and joined with the blocks. This module uses only built-in Spark functions.

Any number of small sources can be passed as a table. Sources of equal weight become members of one scheduler stream,
each with its own blocks, so only distinct weights are collected: fewer than sqrt(2n) distinct sizes for n rows.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ceteris.expressions import Expression, as_column
from ceteris.frames import create_local_df
from ceteris.llm.columns import (
    salted_join,
    column,
    get_columns_except,
    add_running_total_by_hash,
)
from ceteris.llm.pfair import MAX_CYCLE, build_edf_schedule
from ceteris.operators.ordering import assign_ids
from ceteris.workspace import checkpoint

log = logging.getLogger(__name__)

# Broadcast schedules of up to this many slots (under a megabyte).
BROADCAST_SLOTS = 1 << 15
# Sources targeted below this share of the rows go in the pool table, which bounds the names collected to the driver.
POOLING_THRESHOLD = 1e-3
# Minimum share of the rows for a source to count as major.
MAJOR_SHARE = 0.01
_ADDED_COLUMNS = [
    "weight",
    "epoch",
    "block",
    "place",
    "release",
    "deadline",
    "slot",
    "selected",
]


@dataclass(frozen=True)
class Mixture:
    """Relative target ``weights`` by source, and an optional length of the mixed stream in blocks.

    The key ``None`` represents a pool of the null source and all unnamed sources. The pool is mixed as a single
    source unless the ``pool`` table, with one row per ``source`` and a relative ``weight``, subdivides its weight.
    In that case each pooled source is mixed separately, and unlisted sources have zero weight.
    """

    weights: Mapping[str | None, float]
    n_blocks: int | None = None
    pool: DataFrame | None = None

    def quotas(self) -> dict[str | None, int]:
        """Return each source's slots per cycle, exactly proportional to the weights up to 15 decimal places."""
        names = sorted(self.weights, key=lambda name: (name is None, name))
        return dict(
            zip(
                names,
                _compute_quotas(
                    [_to_fraction(self.weights[name]) for name in names],
                    [1] * len(names),
                ),
            )
        )


def build_mixture_from_shares(
    docs: DataFrame,
    shares: Mapping[str, float],
    n_blocks: int | None = None,
    *,
    until_exhausted: bool = False,
    source_col: str = "source",
) -> Mixture:
    """Build a mixture for single-row blocks in which the named sources have the given ``shares`` of the stream.

    If the shares sum to less than 1, the remainder is split among all other sources, including the null source, in
    proportion to row count. With no remainder or no other sources, the shares act as relative weights. Named sources
    with no rows are skipped with a warning. The stream has ``n_blocks`` slots, by default one per row;
    ``until_exhausted`` truncates it before any source with a non-zero weight runs out.
    """
    source_counts = _count_rows_by_source(docs, source_col)
    targets = {name: _to_fraction(share) for name, share in shares.items()}
    named_source = when(col("source").isin(list(targets)), col("source"))
    n_rows = dict(source_counts.groupBy(named_source).agg(F.sum("count")).collect())
    if missing_sources := sorted(targets.keys() - n_rows.keys()):
        log.warning("no rows of %s to mix", ", ".join(missing_sources))
    weights = {
        name: targets.get(name, max(1 - sum(targets.values()), 0)) for name in n_rows
    }
    max_lengths = [
        math.floor(n_rows[name] * sum(weights.values()) / weight)
        for name, weight in weights.items()
        if weight
    ]
    length = min(
        [
            sum(n_rows.values()) if n_blocks is None else n_blocks,
            *(max_lengths if until_exhausted else []),
        ]
    )
    pool = (
        source_counts.filter(named_source.isNull()).withColumnRenamed("count", "weight")
        if weights.get(None)
        else None
    )
    return Mixture(weights, length, pool)


def build_capped_mixture(
    docs: DataFrame, max_ratio: float = 2.0, source_col: str = "source"
) -> Mixture:
    """Build a mixture for single-row blocks, capping sources at ``max_ratio`` times the mean major source size.

    Uncapped sources are weighted by row count, and the stream is just long enough to hold all their rows. Minor sources
    are excluded from the mean so that a long tail cannot lower the cap; with no major source, nothing is capped.
    Every source gets its own target, however small, including the null source.
    """
    source_counts = _count_rows_by_source(docs, source_col)
    if not (n_rows := source_counts.agg(F.sum("count")).first()[0]):
        return Mixture({}, 0)
    mean_major_size = (
        source_counts.filter(col("count") >= MAJOR_SHARE * n_rows)
        .agg(avg("count"))
        .first()[0]
    )
    cap = math.ceil(max_ratio * mean_major_size) if mean_major_size else n_rows
    targets = source_counts.select("source", least("count", lit(cap)).alias("weight"))
    named_source = when(col("weight") >= POOLING_THRESHOLD * n_rows, col("source"))
    weights = dict(targets.groupBy(named_source).agg(F.sum("weight")).collect())
    return Mixture(
        weights,
        sum(weights.values()),
        targets.filter(named_source.isNull()) if None in weights else None,
    )


def kept_by_source(
    docs: DataFrame, kept_docs: DataFrame, source_col: str = "source"
) -> DataFrame:
    """Count each source's total rows in ``docs`` (``n_rows``), and how many were kept and dropped."""
    before, after = (
        df.select(column(source_col).alias("source")) for df in (docs, kept_docs)
    )
    combined = before.withColumn("kept", lit(False)).union(
        after.withColumn("kept", lit(True))
    )
    counts = [expr("count_if(NOT kept) AS n_rows"), expr("count_if(kept) AS n_kept")]
    return (
        combined.groupBy("source")
        .agg(*counts)
        .selectExpr("*", "n_rows - n_kept AS n_dropped")
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Expression = "1",
    block_size: int = 1,
    repeat: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a position in the mixed stream; order by ``slot`` and ``place`` to read it.

    Each source is shuffled by a hash of the id and split into blocks of ``block_size``, in the unit of ``size``
    (e.g. rows or tokens); a row belongs to the block in which it starts. The added columns are the source's
    ``weight``, the row's ``epoch``, ``block`` and offset in the block (``place``), the block's ``release``,
    ``deadline`` and ``slot``, and whether it has a slot within the stream (``selected``). Deadline ties are broken by
    source name, with pooled sources last, ordered by ascending weight and then name. An exhausted source leaves its
    slots empty, unless ``repeat`` restarts it.

    No rows are dropped: rows past the end of the stream or from a zero-weight source get a null slot. Duplicate rows
    are counted separately; rows with equal or null ids are adjacent. A null or negative size is treated as 0, and the
    text is never inspected. Existing columns with the output names are replaced, and empty input returns no rows.
    """
    if repeat and mixture.n_blocks is None:
        raise ValueError("repeating sources needs a stream of a given length")
    rows = docs.select(
        struct("*").alias("row"),
        column(source_col).cast("string").alias("source"),
        greatest(as_column(size).cast("long"), lit(0)).alias("size"),
    )
    rows, quotas, member_counts = _assign_streams(rows, mixture)
    cycle_length = max(1, math.sumprod(quotas, member_counts))
    sort_hash = xxhash64(lit(seed), col("row")[id_col])
    indexed = rows.withColumn("source", expr(f"member * {len(quotas)} + stream"))
    ranked = add_running_total_by_hash(
        indexed, "size", "source", sort_hash, ranges_per_task=8
    )
    blocks = ranked.withColumns(
        {
            "quota": nullif(_lookup_by_stream(quotas), lit(0)),
            "members": _lookup_by_stream(member_counts),
            "epoch": lit(0),
            "block": expr(f"total_before div {block_size}"),
            "place": expr(f"total_before % {block_size}"),
        }
    )
    # Slots times quotas can overflow a long, so compute these products as decimals.
    if repeat:
        blocks = _repeat_epochs(
            blocks, f"{mixture.n_blocks}BD * quota div {cycle_length}", block_size
        )
    blocks = blocks.withColumns(
        {
            "weight": expr(f"ifnull(quota, 0) / {cycle_length}"),
            "release": _floor_divide(f"block * {cycle_length}BD", "quota"),
            "deadline": _floor_divide(
                f"(block + 1) * {cycle_length}BD + quota - 1", "quota"
            ),
        }
    )
    scheduled = _assign_slots(
        blocks, quotas, member_counts, mixture.n_blocks
    ).withColumn("selected", isnotnull("slot"))
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in get_columns_except(docs, _ADDED_COLUMNS)
    ]
    return scheduled.filter("selected OR epoch = 0").select(
        *passthrough_cols, *_ADDED_COLUMNS
    )


def build_mixed_stream(
    docs: DataFrame,
    mixture: Mixture,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows selected by :func:`mix_sources` with single-row blocks, unchanged and in stream order.

    Only ids and hashes are scheduled. Rows with the same id, source and text (null-safe) each count toward the
    source's weight, but are kept or dropped together. Other columns pass through, and empty input returns no rows.
    """
    doc_key = struct(
        column(id_col).alias("id"), xxhash64(column(text_col)).alias("content")
    )
    join_key = struct(doc_key.alias("doc_id"), column(source_col).alias("source"))
    rows = docs.select(join_key.alias("key"), struct("*").alias("row"))
    key_counts = checkpoint(rows.groupBy("key").count()).select("key", "key.*", "count")
    slots = checkpoint(
        mix_sources(key_counts, mixture, size="count")
        .filter("selected")
        .select("key", "slot")
    )
    # Heavily duplicated rows cause skew. AQE handles it in the join; the partition id salts the sort key.
    scheduled = rows.withColumn("origin", spark_partition_id()).join(
        slots.hint("merge"), "key"
    )
    return scheduled.orderBy("slot", "origin").select("row.*")


def _count_rows_by_source(docs: DataFrame, source_col: str) -> DataFrame:
    return checkpoint(
        docs.groupBy(column(source_col).cast("string").alias("source")).count()
    )


def _to_fraction(weight: float) -> Fraction:
    if weight is None or not 0 <= weight < math.inf:
        raise ValueError("weights must be finite and not negative")
    return Fraction(str(weight))


def _compute_quotas(
    weights: Sequence[Fraction], member_counts: Sequence[int]
) -> list[int]:
    """Return the slots per cycle for a source of each weight, given ``member_counts`` sources per weight."""
    total_weight = math.sumprod(weights, member_counts) or 1
    cycle_length = min(
        math.lcm(*((weight / total_weight).denominator for weight in weights)),
        MAX_CYCLE,
    )
    return [math.floor(cycle_length * weight / total_weight) for weight in weights]


def _assign_streams(
    rows: DataFrame, mixture: Mixture
) -> tuple[DataFrame, list[int], list[int]]:
    """Return the rows with their source's ``stream`` and ``member`` indices, and each stream's quota and member count.

    Streams are ordered as the named sources, then the distinct weights in the pool table, then a final catch-all.
    """
    names = sorted(name for name in mixture.weights if name is not None)
    weights = [_to_fraction(mixture.weights[name]) for name in names]
    member_counts = [1] * len(names)
    remainder = _to_fraction(mixture.weights.get(None, 0))
    if mixture.pool is None:
        rows = rows.withColumns({"stream": lit(None), "member": lit(None)})
    else:
        lookup, shares, pool_counts = _build_pool_streams(mixture.pool, names)
        rows = salted_join(rows, lookup, "source", "left")
        weights, member_counts, remainder = (
            weights + [remainder * share for share in shares],
            member_counts + pool_counts,
            Fraction(0),
        )
    name_pos = nullif(
        array_position(array(*map(lit, names)).cast("array<string>"), col("source")),
        lit(0),
    )
    index_cols = {
        "stream": coalesce(name_pos - 1, "stream", lit(len(weights))).cast("int"),
        "member": coalesce("member", lit(0)).cast("long"),
    }
    return (
        rows.withColumns(index_cols),
        _compute_quotas([*weights, remainder], [*member_counts, 1]),
        [*member_counts, 1],
    )


def _build_pool_streams(
    pool: DataFrame, names: list[str]
) -> tuple[DataFrame, list[Fraction], list[int]]:
    """Group the pooled sources not in ``names`` into one stream per distinct weight.

    Return a lookup table from ``source`` to ``stream`` and ``member``, plus each stream's per-member share and
    member count.
    """
    unnamed = pool.selectExpr("string(source) AS source", "weight").filter(
        ~col("source").isin(names).eqNullSafe(True)
    )
    indexed = assign_ids(unnamed, ["weight", "source"], "number")
    streams = sorted(
        indexed.groupBy("weight").agg(F.min("number"), F.count("*")).collect(),
        key=lambda row: row[1],
    )
    weights = [_to_fraction(weight) for weight, *_ in streams]
    member_counts = [count for *_, count in streams]
    offsets = [
        {"weight": row[0], "first": row[1], "stream": idx}
        for idx, row in enumerate(streams, len(names))
    ]
    schema = f"weight {indexed.schema['weight'].dataType.simpleString()}, first long, stream int"
    lookup = indexed.join(
        broadcast(create_local_df(pool.sparkSession, offsets, schema)), "weight"
    )
    total_weight = math.sumprod(weights, member_counts) or 1
    shares = [weight / total_weight for weight in weights]
    return (
        checkpoint(lookup.selectExpr("source", "stream", "number - first AS member")),
        shares,
        member_counts,
    )


def _lookup_by_stream(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[stream]")


def _floor_divide(dividend: str, divisor: str) -> Column:
    """Floor-divide a decimal expression, returning null if the result would overflow a long."""
    return expr(
        f"if({dividend} < {2**63}BD * {divisor}, ({dividend}) div {divisor}, NULL)"
    )


def _assign_slots(
    blocks: DataFrame, quotas: list[int], member_counts: list[int], n_blocks: int | None
) -> DataFrame:
    """Add each block's ``slot``, or null if it falls outside ``n_blocks``. With no limit, schedule all blocks."""
    cycle_length = max(1, math.sumprod(quotas, member_counts))
    if n_blocks is None:
        n_blocks = blocks.agg(F.max("deadline")).first()[0] or 0
    n_slots = min(cycle_length, n_blocks)
    schedule = build_edf_schedule(
        blocks.sparkSession, quotas, n_slots, members=member_counts
    )
    # Give blocks past the end of the stream distinct, non-matching join keys to avoid skew.
    turn = expr(
        f"if(release < {n_blocks}, block % quota * members + member, -1 - block)"
    )
    keyed = blocks.withColumn("turn", turn)
    joined = keyed.join(
        schedule.hint("broadcast" if n_slots <= BROADCAST_SLOTS else "merge"),
        ["stream", "turn"],
        "left",
    )
    slot = when(isnotnull("slot"), expr(f"block div quota * {cycle_length} + slot"))
    return joined.withColumn("slot", when(slot < n_blocks, slot))


def _repeat_epochs(blocks: DataFrame, last_block: str, block_size: int) -> DataFrame:
    """Repeat each source for additional epochs, continuing its block numbering up to ``last_block``."""
    blocks_per_epoch = f"greatest(1, (group_total + {block_size} - 1) div {block_size})"
    epochs = expr(
        f"sequence(0, int(greatest(0, ({last_block} - block) div {blocks_per_epoch})))"
    )
    return blocks.withColumn("epoch", explode(epochs)).withColumn(
        "block", expr(f"block + epoch * {blocks_per_epoch}")
    )
