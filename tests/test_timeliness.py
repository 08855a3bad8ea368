"""Tests for the steps of the earnings timeliness study, using synthetic firms and hand-computed results."""

from datetime import date

from ceteris.plans.market import timeliness
from tests.support.tables import assert_rows, to_sorted_rows

STATEMENTS_SCHEMA = (
    "gvkey string, fyear int, datadate date, fyr int, sich int, "
    "epspx double, prcc_f double, ajex double, assets double, ceq double"
)
LINKS_SCHEMA = "gvkey string, permno bigint, linkdt date, linkenddt date"
NAMES_SCHEMA = "permno bigint, namedt date, nameenddt date, shrcd int, exchcd int"
LONG_AGO = date(2000, 1, 1)
YEAR_END = date(2020, 12, 31)


def test_link_end_date_is_inclusive_and_ties_resolve_to_highest_permno(table):
    def make_statement(
        firm: str, industry: int | None = None, price: float = 5.0, month: int = 12
    ) -> tuple:
        return firm, 2020, YEAR_END, month, industry, 1.0, price, 1.0, None, None

    excluded = [
        make_statement("bank", 6999),
        make_statement("penny", price=1.0),
        make_statement("june", month=6),
    ]
    statements = [
        *map(make_statement, ["two", "two", "last day", "expired", "fund"]),
        *excluded,
    ]
    links = [
        ("two", 1, LONG_AGO, None),
        ("two", 2, YEAR_END, None),
        ("two", 3, LONG_AGO, None),
    ]
    links += [
        ("last day", 1, LONG_AGO, YEAR_END),
        ("expired", 1, LONG_AGO, date(2020, 12, 30)),
    ]
    links += [
        ("fund", 3, LONG_AGO, None),
        *((firm, 1, LONG_AGO, None) for firm, *_ in excluded),
    ]
    names = [
        (1, LONG_AGO, YEAR_END, 10, 1),
        (2, LONG_AGO, YEAR_END, 11, 3),
        (3, LONG_AGO, YEAR_END, 73, 1),
    ]
    linked_df = timeliness.link_firm_years(
        table(STATEMENTS_SCHEMA, statements),
        table(LINKS_SCHEMA, links),
        table(NAMES_SCHEMA, names * 2),
    )
    assert to_sorted_rows(linked_df, "gvkey", "permno") == [("last day", 1), ("two", 2)]


def test_panel_requires_consecutive_years_and_split_adjustment_factor(table):
    firm_years = [
        ("split", 2014, 9.0, 40.0, 2.0, 0.0),
        ("split", 2015, 2.0, 25.0, 1.0, -0.2),
        ("split", 2016, 5.0, 30.0, 1.0, 0.1),
        ("gap", 2015, 1.0, 10.0, 1.0, 0.1),
        ("gap", 2017, 1.0, 10.0, 1.0, 0.1),
        *[
            ("zero", year, 1.0, 10.0, float(year != 2016), 0.1)
            for year in (2015, 2016, 2017)
        ],
    ]
    schema = "gvkey string, fyear int, epspx double, prcc_f double, ajex double, annual_ret double"
    panel_df = timeliness.build_panel(table(schema, firm_years), 2015, 2025, tail=0.0)
    expected = [
        ("split", 2015, 40.0, 2 / 20, 1, -0.2),
        ("split", 2016, 25.0, 5 / 25, 0, 0.0),
    ]
    assert_rows(
        panel_df.select("gvkey", "fyear", "prcc_lag", "ep", "bad_news", "bad_ret"),
        expected,
    )


def test_cumulative_growth_is_null_after_missing_month_even_with_twelve_returns(table):
    returns = [(1, date(2020, month, 28), 0.0) for month in range(5, 13)] + [
        (1, date(2020, 4, 30), None)
    ]
    returns += [
        (1, date(2020, 1, 2), 0.5),
        (1, date(2020, 1, 31), 1.0),
        (1, date(2020, 2, 28), -1.0),
    ] * 2
    returns += [(1, date(2020, 3, 31), 0.1), (2, date(2020, 4, 30), 0.3)]
    firm_years_df = table(
        "gvkey string, fyear int, permno bigint, datadate date",
        [("a", 2020, 1, YEAR_END)],
    )
    months_df = timeliness.expand_to_firm_months(
        firm_years_df, table("permno bigint, ret_date date, ret double", returns)
    )
    expected_jan_to_apr = [
        (1, 2, 3.0, 3.0),
        (2, 1, 0.0, 0.0),
        (3, 1, 1.1, 0.0),
        (4, 0, None, None),
    ]
    actual = to_sorted_rows(
        months_df.filter("full_year"),
        "month_no",
        "n_returns",
        "month_growth",
        "growth_to_date",
    )
    assert actual == expected_jan_to_apr + [
        (month, 1, 1.0, None) for month in range(5, 13)
    ]
