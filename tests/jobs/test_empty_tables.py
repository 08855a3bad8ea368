"""Test that every job returns typed columns and at most its fixed set of rows when the input tables are empty."""

import pyarrow as pa
import pytest

from ceteris.plans.catalog import all_jobs


@pytest.mark.parametrize("name", all_jobs())
def test_job_handles_empty_tables(empty_tables, name):
    result, _ = empty_tables.outcome(name)
    assert result.num_rows <= 25
    assert pa.null() not in result.schema.types
