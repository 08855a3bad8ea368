"""Test the EDF schedule, computed in independent segments, against a sequential simulation."""

import random

import pytest

from ceteris.llm.pfair import MAX_CYCLE, build_edf_schedule
from tests.support.tables import physical_plan, to_sorted_rows


def replayed(quotas: list[int], n_slots: int) -> list[tuple[int, int, int]]:
    cycle = sum(quotas)
    block_counts = [0] * len(quotas)
    schedule = []
    for slot in range(n_slots):
        released = [
            i
            for i, quota in enumerate(quotas)
            if quota and block_counts[i] * cycle // quota <= slot
        ]
        stream = min(
            released, key=lambda i: -(-(block_counts[i] + 1) * cycle // quotas[i])
        )
        schedule.append((slot, stream, block_counts[stream]))
        block_counts[stream] += 1
    return schedule


def make_skewed_quotas(n: int, seed: int) -> list[int]:
    rng = random.Random(seed)
    return [int(10 ** rng.uniform(0, 4)) for _ in range(n)]


@pytest.mark.parametrize(
    "quotas, n_slots, segment_slots",
    [
        ([1], 10, 3),
        ([3, 0, 3, 3, 1, 1], 200, 1),
        (make_skewed_quotas(5, 1), 5000, 7),
        (make_skewed_quotas(40, 2), 5000, 16),
        ([5000] + [1] * 30, 6000, 50),
        (make_skewed_quotas(700, 4), 6000, 256),
        # Here slot * quota overflows a long, and the last block stays pending for the whole schedule.
        (
            [MAX_CYCLE // 3, MAX_CYCLE // 7, MAX_CYCLE // 2, MAX_CYCLE // 5003, 1],
            40_000,
            1024,
        ),
    ],
)
def test_segmented_schedule_matches_sequential_simulation(
    spark, quotas, n_slots, segment_slots
):
    schedule = build_edf_schedule(spark, quotas, n_slots, segment_slots)
    assert to_sorted_rows(schedule) == replayed(quotas, n_slots)
    assert not any(
        keyword in physical_plan(schedule) for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(
    "quotas, members, segment_slots",
    [
        ([3, 0, 2, 1], [2, 4, 1, 5], 1),
        ([900, 7, 2, 1], [1, 30, 400, 1100], 64),
        (make_skewed_quotas(12, 3), [1, 9, 2, 30] * 3, 7),
    ],
)
def test_members_are_scheduled_as_separate_streams(
    spark, quotas, members, segment_slots
):
    member_streams = [
        (stream, member) for stream, n in enumerate(members) for member in range(n)
    ]
    reference = [
        (slot, *member_streams[i], block)
        for slot, i, block in replayed([quotas[s] for s, _ in member_streams], 4000)
    ]
    expected = [
        (slot, stream, block * members[stream] + member)
        for slot, stream, member, block in reference
    ]
    assert (
        to_sorted_rows(build_edf_schedule(spark, quotas, 4000, segment_slots, members))
        == expected
    )


@pytest.mark.parametrize("quotas, n_slots", [([], 5), ([0, 0], 5), ([1, 2], 0)])
def test_schedule_is_empty_without_positive_quotas_or_slots(spark, quotas, n_slots):
    assert build_edf_schedule(spark, quotas, n_slots).isEmpty()
