import math
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from ceteris.expressions import literal, quoted
from ceteris.functions import categorical, dates, parsing, probability, text
from ceteris.functions.random import random_label
from tests.support import textbook


@pytest.fixture
def apply(table):
    """Return a helper that applies a column function to values and collects the results as a list."""

    def evaluate(function, values, dtype: str = "string") -> list:
        return (
            table(f"x {dtype}", values)
            .select(function("x"))
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return evaluate


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            parsing.decimal_number,
            {
                "-1.5e2": -150.0,
                ".5": 0.5,
                "NaN": None,
                "1f": None,
                "1e999": None,
                "1\n": None,
            },
        ),
        (
            lambda x: parsing.parse_integer(x, "int"),
            {"+07": 7, "1.0": None, "2147483648": None, "": None},
        ),
        (
            parsing.clean_number,
            {
                "−1,234": -1234.0,
                "—5.2 %": -5.2,
                "1-2": None,
                "1.2.3": None,
                "N.A.": None,
                "": None,
            },
        ),
        (
            parsing.parse_date,
            dict.fromkeys(
                ["2017-09-03", "Sept. 3, 2017", "Sep. 3, 2017", "September 3, 2017"],
                date(2017, 9, 3),
            )
            | dict.fromkeys(["2017-02-30", "Sep 3, 2017", "2017-09-03 x", ""]),
        ),
        (text.strip_space, {"  a  b\n": "a  b", " \t": ""}),
        (text.squish, {" a \n b ": "a b"}),
        (text.unwrap, {"(😀)": "😀", "a": "", "": ""}),
        (lambda x: text.like(x, "Port _é%"), {"PORT Aéx": True, "port AÉx": False}),
        (text.Keyword("a.B", ignore_case=True).found_in, {"xA.by": True, "aXb": False}),
        (text.Keyword("QZL").found_in, {"aQZLs": True, "qzl": False}),
        (
            text.words,
            {
                "It's snake_case, CAFÉ-2 ΟΔΟΣ": [
                    "it",
                    "s",
                    "snake",
                    "case",
                    "café",
                    "2",
                    "οδος",
                ],
                "?!": [],
            },
        ),
        (
            text.clean_text,
            {
                "The boxes, and a SINGING bus: uses ands!": "box sing bus use and",
                "𝐚𝐛s 𝐚𝐛𝐜s": "𝐚𝐛s 𝐚𝐛𝐜",
                "of the": "",
            },
        ),
        (lambda x: text.clean_text(x, [], []), {"The boxes": "the boxes"}),
        (
            lambda x: categorical.collapse_levels(x, {"it's": ["a", "b"]}),
            {"a": "it's", "A": "A"},
        ),
        (
            dates.parse_utc_time,
            {
                "2026-03-01T23:30:00-02:00": datetime(2026, 3, 2, 1, 30),
                "2026-02-30T00:00:00Z": None,
            },
        ),
    ],
)
def test_text_functions(apply, function, cases):
    assert apply(function, [*cases, None]) == [*cases.values(), None]


def test_date_functions_ignore_session_time_zone(apply):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(2024, 3, 10, 8),
        datetime(2024, 3, 10, 7, 59),
    ]
    assert apply(dates.to_epoch, timestamps, "timestamp_ntz")[:2] == [-1, 1710057600]
    assert apply(dates.from_epoch, [1710057600], "bigint") == [timestamps[1]]
    local_timestamps = apply(
        lambda x: dates.utc_to_local(x, "America/Chicago"),
        timestamps[1:],
        "timestamp_ntz",
    )
    assert local_timestamps == [datetime(2024, 3, 10, 3), datetime(2024, 3, 10, 1, 59)]
    assert apply(dates.weekday, [date(2024, 3, 10), date(2024, 3, 9)], "date") == [0, 6]
    assert apply(dates.quarter_end, [date(2024, 4, 1)], "date") == [date(2024, 6, 30)]


def test_normal_cdf_is_accurate_far_into_the_tail(apply):
    z = np.linspace(-30, 8, 381)
    assert_allclose(
        apply(probability.normal_cdf, z, "double"), textbook.normal_cdf(z), rtol=1e-8
    )
    assert_allclose(
        apply(probability.normal_cdf, z, "double"),
        textbook.normal_cdf(z),
        rtol=0,
        atol=1e-15,
    )
    assert apply(probability.sigmoid, [-1e4, 0.0, 1e4, None], "double") == [
        0.0,
        0.5,
        1.0,
        None,
    ]


def test_random_labels_are_uniform_and_independent_across_seeds_and_salts(spark):
    label_columns = [
        random_label(["id"], 4, *seed_and_salt)
        for seed_and_salt in [(1, "a"), (2, "a"), (1, "b")]
    ]
    counts = spark.range(64_000).groupBy(*label_columns).count().collect()
    assert len(counts) == 64 and all(
        abs(row["count"] - 1000) < 5 * math.sqrt(1000) for row in counts
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.floats(allow_nan=False)
        | st.integers(-(2**63), 2**63 - 1)
        | st.booleans()
    )
)
def test_sql_literals_round_trip(spark, values):
    values = [*values, "it's \\u0041 ${spark.master} \\", None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_any_column_name_can_be_quoted(spark):
    assert spark.range(1).toDF("a.`b` c").selectExpr(quoted("a.`b` c")).columns == [
        "a.`b` c"
    ]
