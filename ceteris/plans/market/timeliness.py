"""DataFrame transformations for the earnings-timeliness study (Basu, 1997).

The study tests whether earnings reflect bad news (a negative stock return) faster than good news.
"""

import functools
import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, product, row_number, when

from ceteris.features.scaling import Winsorize
from ceteris.frames import run_concurrently, create_local_df
from ceteris.functions.dates import truncate_to_month
from ceteris.models.estimates import attempt
from ceteris.models.fixed_effects import within_ols
from ceteris.models.grouped import ols_by_group
from ceteris.operators.joins import join_valid_at
from ceteris.operators.panel import Panel
from ceteris.operators.periods import compound_returns, expand_months
from ceteris.operators.relational import deduplicate_by_key, outside_range, tag_samples
from ceteris.operators.summaries import describe
from ceteris.workspace import checkpoint

# The industrial, consolidated, domestic and standardised version of a statement.
STANDARD_STATEMENT_FILTER = (
    "indfmt = 'INDL' AND consol = 'C' AND popsrc = 'D' AND datafmt = 'STD'"
)
# Researched links to a firm's primary security.
RELIABLE_LINK_FILTER = "linktype IN ('LU', 'LC') AND linkprim IN ('P', 'C')"
# Ordinary common shares on the three main exchanges.
COMMON_STOCK = "shrcd IN (10, 11) AND exchcd IN (1, 2, 3)"
FINANCIAL_INDUSTRIES = (6000, 6999)

FIRM_YEAR_PANEL = Panel("gvkey", "fyear", era="floor(fyear / 100)")
REGRESSION_TERMS = ["bad_news", "ret", "bad_ret"]
FIXED_EFFECTS = {"year": ["fyear"], "firm": ["gvkey"], "both": ["gvkey", "fyear"]}
_FUNDAMENTAL_COLUMNS = ["sich", "epspx", "prcc_f", "ajex", "assets", "ceq"]


def build_source_filters(first_year: int, last_year: int) -> dict[str, str]:
    """Return a SQL filter for each source table. The year before ``first_year`` is included for lags."""
    date_range = f"BETWEEN DATE '{first_year - 1}-01-01' AND DATE '{last_year}-12-31'"
    return {
        "fundamentals": f"datadate {date_range} AND {STANDARD_STATEMENT_FILTER}",
        "stock_months": f"ret_date {date_range}",
        "security_names": "true",
        "firm_links": RELIABLE_LINK_FILTER,
    }


def link_firm_years(
    fundamentals: DataFrame, links: DataFrame, names: DataFrame
) -> DataFrame:
    """Return one row per firm-year in the sample, linked to the common stock valid on its statement date."""
    sample = fundamentals.filter(
        expr("fyr = 12 AND prcc_f > 1") & outside_range("sich", *FINANCIAL_INDUSTRIES)
    )
    statements = sample.dropna(subset=["fyear", "epspx", "ajex"]).select(
        "gvkey", "fyear", "datadate", *_FUNDAMENTAL_COLUMNS
    )
    links = links.select("gvkey", "permno", "linkdt", "linkenddt").distinct()
    listings = (
        names.filter(COMMON_STOCK).select("permno", "namedt", "nameenddt").distinct()
    )
    linked_df = join_valid_at(
        statements.distinct(), links, "gvkey", "datadate", "linkdt", "linkenddt"
    )
    listed_df = join_valid_at(
        linked_df, listings, "permno", "datadate", "namedt", "nameenddt", "left_semi"
    )
    latest_df = deduplicate_by_key(
        listed_df, ["gvkey", "fyear"], ["datadate", "permno"]
    )
    return latest_df.select(
        "gvkey", "fyear", "datadate", "permno", *_FUNDAMENTAL_COLUMNS
    )


def add_annual_returns(firm_years: DataFrame, stock_months: DataFrame) -> DataFrame:
    """Add ``annual_ret`` and drop the firm-years without twelve monthly returns."""
    returns = stock_months.select("permno", "ret_date", "ret").distinct()
    return compound_returns(
        firm_years, returns, "permno", "datadate", "ret_date", "ret", 12, "annual_ret"
    )


def expand_to_firm_months(firm_years: DataFrame, stock_months: DataFrame) -> DataFrame:
    """Expand each firm-year to twelve rows with monthly and cumulative growth factors.

    Cumulative growth is null from the first month with a missing return onwards.
    """
    returns = stock_months.select("permno", "ret_date", "ret").dropna().distinct()
    monthly_growth = returns.groupBy(
        "permno", truncate_to_month("ret_date").alias("month_start")
    ).agg(
        expr("int(count(*)) AS n_returns"),
        product(col("ret") + 1).alias("month_growth"),
    )
    firm_months = expand_months(
        firm_years.select("gvkey", "fyear", "permno", "datadate"),
        "datadate",
        12,
        "month_start",
    )
    firm_year_window = Window.partitionBy("gvkey", "fyear")
    ytd_window = firm_year_window.orderBy("month_start")
    return (
        firm_months.join(monthly_growth, ["permno", "month_start"], "left")
        .fillna({"n_returns": 0})
        .select(
            "gvkey",
            "fyear",
            row_number().over(ytd_window).alias("month_no"),
            "permno",
            "month_start",
            "n_returns",
            "month_growth",
            when(
                F.min("n_returns").over(ytd_window) > 0,
                product("month_growth").over(ytd_window),
            ).alias("growth_to_date"),
            (F.sum("n_returns").over(firm_year_window) >= 12).alias("full_year"),
        )
    )


def build_panel(
    firm_years: DataFrame, first_year: int, last_year: int, tail: float = 0.01
) -> DataFrame:
    """Scale earnings by the split-adjusted opening price, winsorize, and add the bad-news terms.

    Order matters: lags need the year before the sample, while quantiles must use only the sample years.
    """
    lagged_df = FIRM_YEAR_PANEL.derive(
        firm_years,
        1,
        lambda firm: {
            "prcc_lag": firm.lag("prcc_f"),
            "ajex_lag": firm.lag("ajex", consecutive=True),
        },
    )
    valid_df = lagged_df.filter(
        f"fyear BETWEEN {first_year} AND {last_year} AND ajex != 0 AND ajex_lag != 0"
    )
    scaled_df = checkpoint(
        valid_df.selectExpr(
            "*", "epspx / (prcc_lag * ajex / ajex_lag) AS ep", "annual_ret AS ret"
        )
    )
    winsorized_df = (
        Winsorize(["ep", "ret"], tail)
        .fit(scaled_df)
        .transform(scaled_df)
        .drop("annual_ret", "ajex", "ajex_lag")
    )
    return winsorized_df.selectExpr(
        "*", "int(ret < 0) AS bad_news", "if(ret < 0, ret, 0) AS bad_ret"
    )


def compute_descriptive_stats(panel: DataFrame) -> DataFrame:
    statistics = describe(panel, ["ep", "ret", "bad_news", "bad_ret"])
    return statistics.select("variable", "n_obs", "mean", "sd", "p25", "p50", "p75")


def compute_bad_news_shares(panel: DataFrame) -> DataFrame:
    return panel.groupBy("fyear").agg(
        expr("count(*) AS n_obs"), expr("100 * avg(bad_news) AS bad_news_pct")
    )


def fit_subsamples(panel: DataFrame, split_year: int) -> DataFrame:
    """Fit the regression on the full, early and late samples, with standard errors clustered by firm."""
    sample_filters = {
        "full": "true",
        "early": f"fyear < {split_year}",
        "late": f"fyear >= {split_year}",
    }
    fits = ols_by_group(
        tag_samples(panel, sample_filters, "sample_name"),
        "ep",
        REGRESSION_TERMS,
        ["sample_name"],
        cluster="gvkey",
    )
    return fits.withColumnRenamed("n_clusters", "n_firms")


def fit_by_year(panel: DataFrame, min_rows: int = 50) -> DataFrame:
    """Estimate the incremental bad-news coefficient for each year, with its 95% confidence interval."""
    fits = ols_by_group(
        panel, "ep", REGRESSION_TERMS, ["fyear"], cluster="gvkey", min_rows=min_rows
    )
    return fits.filter("term = 'bad_ret'").selectExpr(
        "fyear",
        "estimate AS beta3",
        "std_error",
        "t_value",
        "estimate - 1.96D * std_error AS ci_low",
        "estimate + 1.96D * std_error AS ci_high",
        "n_obs",
        "r2",
    )


def fit_fixed_effects(panel: DataFrame) -> DataFrame:
    """Fit each fixed-effects specification, with standard errors clustered by firm and by both firm and year."""

    def fit_specification(name: str) -> list[dict]:
        if not (
            fit := attempt(
                within_ols,
                panel,
                "ep",
                REGRESSION_TERMS,
                FIXED_EFFECTS[name],
                ["gvkey", "fyear"],
            )
        ):
            return []
        se_firm = fit.std_errors("gvkey")
        se_two_way = fit.std_errors("gvkey", "fyear")
        fit_stats = {
            "within_r2": fit.within_r2,
            "n_obs": fit.n_obs,
            "n_firms": fit.n_clusters[frozenset(["gvkey"])],
        }
        return [
            {
                "effects": name,
                "term": term,
                "estimate": slope,
                "se_firm": se_firm[term],
                "se_two_way": se_two_way[term],
            }
            | fit_stats
            for term, slope in fit.coefficients.items()
        ]

    fits = run_concurrently(
        panel.sparkSession,
        [functools.partial(fit_specification, name) for name in FIXED_EFFECTS],
    )
    schema = (
        "effects string, term string, estimate double, se_firm double, se_two_way double, "
        "within_r2 double, n_obs bigint, n_firms bigint"
    )
    return create_local_df(panel.sparkSession, itertools.chain(*fits), schema)
