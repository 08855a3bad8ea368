import os

import pytest

from ceteris.frames import create_local_df
from ceteris.session import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
        # Results must not depend on the session time zone, so the tests run in an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = create_local_session(8, "8g", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and tuples, or scalars for a single column."""

    def create_df(schema: str, rows):
        columns = create_local_df(spark, [], schema).columns
        records = [
            dict(zip(columns, row if isinstance(row, tuple) else (row,), strict=True))
            for row in rows
        ]
        return create_local_df(spark, records, schema)

    return create_df
