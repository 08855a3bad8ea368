"""Parallel earliest-deadline-first (EDF) scheduling of proportionate-fair blocks (Baruah et al., 1996).

A stream's weight w is its quota divided by the sum of all quotas. Its block j (0-based) is released at slot
floor(j / w) and is due before slot ceil((j + 1) / w). Each slot serves the released block with the earliest deadline.

That rule is sequential, but the state at any slot can be computed without replaying the preceding slots:

* All blocks that are due have been served, so each stream has at most one *open* block, released and not yet due.
* The *backlog*, blocks released minus slots filled, has a closed form. A pending block has been in every backlog
  since its release, so it must occupy one of the first *room* backlog positions, where room is the minimum of
  those backlogs.
* The pending blocks are the open blocks with the latest deadlines that together satisfy these capacity limits.

The slots are therefore split into segments, and the states at a segment's two boundaries determine which blocks it
serves. In deadline order, each block is assigned the first free slot at or after its release. The result matches a
full sequential replay, without scanning all streams for each slot.

A stream may have several *members*, each with the stream's quota. They share all release times and deadlines and are
served round-robin, so a count describes them all. This gives the same schedule as separate streams at the cost of one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    desc,
    expr,
    ifnull,
    inline,
    instr,
    lead,
    least,
    lit,
    nullifzero,
    overlay,
    row_number,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from ceteris.frames import get_shuffle_partitions
from ceteris.llm.columns import let

SEGMENT_SLOTS = 1024
# Within a segment, a quota is multiplied by at most the segment length. This limit keeps the product within a long.
MAX_CYCLE = 10**15
_SEGMENTS_PER_TASK = 4


def build_edf_schedule(
    spark: SparkSession,
    quotas: Sequence[int],
    n_slots: int,
    segment_slots: int = SEGMENT_SLOTS,
    members: Sequence[int] | None = None,
) -> DataFrame:
    """Return the ``stream`` served (an index into ``quotas``) and its ``turn`` for each ``slot`` below ``n_slots``.

    All three are 0-based. Deadline ties go to the lowest stream index, and a stream with zero quota is never served.
    In a stream with m ``members`` (default 1), turn t is block t div m of member t % m.
    """
    if not (n_slots and any(quotas)):
        return spark.range(0).selectExpr(
            "id AS slot", "int(id) AS stream", "id AS turn"
        )
    members = members or [1] * len(quotas)
    segments = _Segments(
        quotas, members, math.sumprod(quotas, members), min(segment_slots, n_slots)
    )
    initial_state_df = spark.range(1, numPartitions=1).selectExpr(
        "id AS segment", "cast(array() AS array<long>) AS waiting"
    )
    n_segments = 1 + (n_slots - 1) // segments.length
    n_partitions = min(
        1 + n_segments // _SEGMENTS_PER_TASK, get_shuffle_partitions(initial_state_df)
    )
    next_states_df = segments.following(
        spark.range(n_segments, numPartitions=n_partitions).toDF("segment"),
        n_partitions,
    )
    boundary_expr = "stack(2, segment, waiting, NULL, segment - 1, NULL, waiting) AS (segment, before, after)"
    states_df = initial_state_df.unionByName(next_states_df).selectExpr(boundary_expr)
    states_df = states_df.filter(col("segment").between(0, n_segments - 1)).repartition(
        n_partitions, "segment"
    )
    boundaries_df = states_df.groupBy("segment").agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    return segments.replayed(boundaries_df).filter(col("slot") < n_slots)


@dataclass(frozen=True)
class _Segments:
    """Segments of ``length`` slots. A stream accrues its quota as credit in each slot, and a block costs ``cycle``."""

    quotas: Sequence[int]
    members: Sequence[int]
    cycle: int
    length: int

    def following(self, segments_df: DataFrame, n_partitions: int) -> DataFrame:
        """Return each input's next ``segment``, with per-stream counts of the open blocks ``waiting`` at its start."""
        block_window = Window.partitionBy("stream", "block").orderBy("segment")
        blocks_df = self._open_at_end(segments_df).withColumn(
            "room", ifnull(F.min("room").over(block_window), lit(0))
        )
        # The capacity limits are nested. A tier's capacity is the difference between its ``room`` and the next smaller.
        room_desc_window = Window.partitionBy("segment").orderBy(desc("room"), "stream")
        tier_capacity = col("room") - lead("room", 1, 0).over(room_desc_window)
        tier_cols = {
            "tier": row_number().over(room_desc_window),
            "seats": tier_capacity,
        }
        blocks_df = blocks_df.repartition(n_partitions, "segment").withColumns(
            tier_cols
        )
        grouped_df = blocks_df.groupBy("segment").agg(
            sort_array(
                collect_list(struct("deadline", "stream", "members", "tier")), asc=False
            ).alias("blocks"),
            sort_array(collect_list(struct("tier", "seats")))["seats"].alias("seats"),
        )
        allocated_df = grouped_df.select(
            "segment",
            "blocks.stream",
            _allocate_tier_capacity(col("blocks"), col("seats")).alias("seated"),
        )
        return allocated_df.selectExpr(
            "segment + 1 AS segment",
            "sort_array(arrays_zip(stream, seated)).seated AS waiting",
        )

    def replayed(self, boundaries_df: DataFrame) -> DataFrame:
        """Assign blocks to each segment's slots, given the per-stream pending counts ``before`` and ``after`` it."""

        def build_served_count_sql(n_filled: int, pending_col: str) -> str:
            released = self._released(n_filled)
            is_open = f"(share.credit + share.quota * {n_filled}) % {self.cycle}L > 0"
            return (
                f"share.members * {released} - if({is_open}, {pending_col}[stream], 0L)"
            )

        def assign_slot(state: Column, release: Column) -> Column:
            def update_state(slot: Column) -> Column:
                return struct(
                    _mark_occupied(state["vacant"], slot).alias("vacant"),
                    _append_to_log(state["log"], slot).alias("log"),
                )

            return let(
                _find_first_free_slot(state["vacant"], release + 1), update_state
            )

        first_turn = build_served_count_sql(0, "before")
        last_turn = f"{build_served_count_sql(self.length, 'after')} - 1"
        block_idx = "(turn div share.members)"
        block_expr = f"""({self._deadline(block_idx)} AS deadline, stream AS stream, share.due * share.members + turn AS turn,
            {self._release(block_idx)} AS release)"""
        stream_blocks_expr = f"if({first_turn} > {last_turn}, array(), transform(sequence({first_turn}, {last_turn}), turn -> {block_expr}))"
        sorted_blocks_expr = f"sort_array(flatten(transform(shares, (share, stream) -> {stream_blocks_expr}))) AS blocks"
        blocks_df = self._with_shares(boundaries_df).selectExpr(
            "segment", sorted_blocks_expr
        )
        initial_state = struct(
            lit("1" * self.length).cast("binary").alias("vacant"), lit("").alias("log")
        )
        slots = _parse_log(
            aggregate("blocks.release", initial_state, assign_slot)["log"]
        )
        assigned_df = blocks_df.select(
            "segment", inline(arrays_zip(slots.alias("at"), "blocks"))
        )
        return assigned_df.selectExpr(
            f"segment * {self.length} + at - 1 AS slot", "blocks.stream", "blocks.turn"
        )

    def _with_shares(self, segments_df: DataFrame) -> DataFrame:
        """Add ``shares``: each stream's ``quota`` and ``members``, plus the blocks ``due`` and ``credit`` per member."""
        accrued_credit = f"cast(segment * {self.length} AS decimal(19)) * quota"
        start_fields = f"{accrued_credit} div {self.cycle}L AS due, bigint({accrued_credit} % {self.cycle}L) AS credit"
        share_expr = (
            f"(quota, members) -> (quota AS quota, members AS members, {start_fields})"
        )
        quotas, members = (
            ", ".join(f"{n}L" for n in values) for values in (self.quotas, self.members)
        )
        return segments_df.withColumn(
            "shares", expr(f"zip_with(array({quotas}), array({members}), {share_expr})")
        )

    def _open_at_end(self, segments_df: DataFrame) -> DataFrame:
        """Return each stream's first ``block`` not due by the segment's end, with its ``room`` there if released."""
        base_backlog_expr = f"aggregate(shares, -segment * {self.length}, (n, share) -> n + share.members * share.due)"
        streams_df = self._with_shares(segments_df).withColumn(
            "base", expr(base_backlog_expr)
        )
        streams_df = streams_df.selectExpr(
            "segment", "base", "posexplode(shares) AS (stream, share)"
        )
        n_newly_due = (
            f"((share.credit + share.quota * {self.length}) div {self.cycle}L)"
        )
        blocks_df = streams_df.withColumn(
            "no", expr(f"explode(sequence(0L, {n_newly_due}))")
        ).selectExpr(
            "segment",
            "base",
            "stream",
            "share.members",
            "share.due + no AS block",
            f"no = {n_newly_due} AS is_open",
            f"if(share.quota > 0, {self._release('no')}, {self.length}) AS release",
            f"if(share.quota > 0, {self._deadline('no')}, NULL) AS deadline",
        )
        # The backlog decreases between releases, so its minima are just before each release and at the segment's end.
        release_window = Window.partitionBy("segment").orderBy("release")
        next_release = lead("release", 1, self.length).over(release_window)
        local_min = when(
            next_release > col("release"),
            col("base") + F.sum("members").over(release_window) - next_release,
        )
        min_backlog = F.min("low").over(
            Window.partitionBy("segment").orderBy(desc("release"))
        )
        return (
            blocks_df.withColumn("low", local_min)
            .withColumn("room", min_backlog)
            .filter("is_open")
        )

    def _released(self, n_filled: int) -> str:
        """Return SQL counting a ``share``'s blocks released within ``n_filled`` slots, both relative to the segment."""
        return f"((share.credit + share.quota * {n_filled} + {self.cycle - 1}L) div {self.cycle}L)"

    def _release(self, block: str) -> str:
        return (
            f"int(greatest({block} * {self.cycle}L - share.credit, 0) div share.quota)"
        )

    def _deadline(self, block: str) -> str:
        return f"((({block} + 1) * {self.cycle}L - share.credit + share.quota - 1) div share.quota)"


def _allocate_tier_capacity(blocks: Column, capacities: Column) -> Column:
    """Greedily allocate tier ``capacities`` to blocks in order, returning the number of members allocated per block.

    A block can use its own tier or any later one. Each step either completes a block or exhausts a tier, so two
    steps per block are enough.
    """

    def allocate_from_tier(state: Column, tier: Column) -> Column:
        members = blocks[state["no"]]["members"]
        available = state["free"]

        def update_state(surplus: Column) -> Column:
            n_allocated = when(tier.isNull(), state["taken"]).otherwise(
                members + least(surplus, lit(0))
            )
            remaining = concat(
                F.slice(available, 1, tier - 1),
                array(surplus),
                F.slice(available, tier + 1, size(available)),
            )
            return struct(
                when(surplus <= 0, _mark_occupied(state["vacant"], tier))
                .otherwise(state["vacant"])
                .alias("vacant"),
                when(surplus > 0, remaining).otherwise(available).alias("free"),
                when(surplus < 0, state["no"]).otherwise(state["no"] + 1).alias("no"),
                when(surplus < 0, n_allocated).otherwise(0).alias("taken"),
                when(surplus < 0, state["log"])
                .otherwise(_append_to_log(state["log"], n_allocated))
                .alias("log"),
            )

        return let(available[tier - 1] - (members - state["taken"]), update_state)

    def step(state: Column, _: Column) -> Column:
        tier = _find_first_free_slot(state["vacant"], blocks[state["no"]]["tier"])
        return when(
            state["no"] < size(blocks),
            let(tier, lambda free_tier: allocate_from_tier(state, free_tier)),
        ).otherwise(state)

    free_mask = array_join(
        transform(capacities, lambda n: when(n > 0, "1").otherwise("0")), ""
    )
    initial_state = struct(
        free_mask.cast("binary").alias("vacant"),
        capacities.alias("free"),
        lit(0).alias("no"),
        lit(0).cast("long").alias("taken"),
        lit("").alias("log"),
    )
    return _parse_log(
        aggregate(sequence(lit(1), 2 * size(blocks)), initial_state, step)["log"]
    )


# F.aggregate copies its accumulator at every step: arrays element by element, but bytes in bulk. The accumulators
# therefore track availability in a byte mask ("1" means free) and log their results as a string of numbers.


def _find_first_free_slot(free_mask: Column, start: Column) -> Column:
    """Return the first free position (1-based) at or after ``start``, or null if there is none."""
    return start - 1 + nullifzero(instr(substr(free_mask, start).cast("string"), "1"))


def _mark_occupied(free_mask: Column, position: Column) -> Column:
    return overlay(free_mask, lit("0").cast("binary"), position)


def _append_to_log(log: Column, value: Column) -> Column:
    return concat(log, value.cast("string"), lit(" "))


def _parse_log(log: Column) -> Column:
    return split(rtrim(log), " ").cast("array<long>")
