"""Tests that refreshes and reads of a year-partitioned table access only the requested partitions."""

import pytest

from ceteris.sources.partitioned import PeriodPartitionedTable
from tests.support.tables import physical_plan, to_sorted_rows

SCHEMA = "value string, year int"
FIRST_LOAD = [
    ("a", 2020),
    ("b", 2021),
    (None, 2021),
    ("c", 2022),
    ("d", 2023),
    ("e", None),
]


@pytest.fixture
def store(spark, table, tmp_path) -> PeriodPartitionedTable:
    initial_df = table(SCHEMA, FIRST_LOAD)
    store = PeriodPartitionedTable(
        spark, f"{tmp_path}/store", initial_df.schema, "year"
    )
    assert not store.exists()
    store.refresh(initial_df)
    return store


def test_refresh_overwrites_adds_and_clears_only_partitions_in_range(
    store, table, tmp_path
):
    def get_out_of_range_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("store/year=202[01]/*.parquet")
        }

    mtimes_before = get_out_of_range_mtimes()
    for _ in range(2):
        store.refresh(
            table(SCHEMA, [("ignored", 2020), ("new", 2022), ("added", 2024)]),
            first=2022,
        )
        assert set(to_sorted_rows(store.read())) == {
            *FIRST_LOAD[:3],
            ("e", None),
            ("new", 2022),
            ("added", 2024),
        }
        assert store.read().count() == 6
    assert len(mtimes_before) == 2 and get_out_of_range_mtimes() == mtimes_before
    assert len(list(tmp_path.glob("store/_replaced/*/year=*"))) == 4


def test_read_prunes_partitions_outside_range(store, tmp_path):
    # Corrupt the out-of-range files so that the read fails if it opens any of them.
    for path in tmp_path.glob("store/year=202[03]/*.parquet"):
        path.write_bytes(b"not Parquet")
    result = store.read(2021, 2022)
    assert to_sorted_rows(result) == [("b", 2021), ("c", 2022), (None, 2021)]
    (filters,) = [
        line
        for line in physical_plan(result).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert ">= 2021" in filters and "<= 2022" in filters


def test_failed_refresh_leaves_table_unchanged(store, table):
    failing_df = (
        table(SCHEMA, [("x", 2022)])
        .repartition(2)
        .selectExpr("string(raise_error(value)) AS value", "year")
    )
    with pytest.raises(Exception, match="USER_RAISED"):
        store.refresh(failing_df, 2022, 2022)
    assert set(to_sorted_rows(store.read())) == set(FIRST_LOAD)
