"""Test that every job with a reference SQL query returns the same result as that query."""

import pytest

from ceteris.plans.catalog import load_sql_statements
from tests.support.tables import assert_same_table


@pytest.mark.parametrize("name", load_sql_statements())
def test_job_matches_reference_sql(tables, name):
    expected = tables.stated(name)
    actual, plan = tables.outcome(name)
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )
