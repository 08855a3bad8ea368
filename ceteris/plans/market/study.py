"""The earnings-timeliness study as a restartable pipeline, with a job for each of its datasets."""

import functools

from pyspark.sql import DataFrame, SparkSession

from ceteris.frames import run_concurrently, create_local_df
from ceteris.models.tables import T_STARS, side_by_side
from ceteris.operators.relational import union_by_name
from ceteris.plans.catalog import job
from ceteris.plans.market import timeliness
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.tables import DEFAULT_JDBC_CONNECTIONS, TableSource, open_source

FIRST_YEAR = 2015
FIRST_LATE_YEAR = 2020
LAST_YEAR = 2025

# The ID column and date column of each extract.
EXTRACT_KEYS = {
    "fundamentals": ("gvkey", "datadate"),
    "stock_months": ("permno", "ret_date"),
    "security_names": ("permno", "namedt"),
    "firm_links": ("gvkey", "linkdt"),
}


class StageFailed(RuntimeError):
    """Raised when a study stage fails. The outputs of earlier stages remain intact."""


class Study:
    """A pipeline in which each stage reads upstream outputs and overwrites its own datasets.

    Under ``out_dir``, extracts are written to ``raw``, intermediate panels to ``clean`` and tables to ``results``.
    If ``saved_extracts`` is false, the stages read the source directly. JDBC reads are partitioned into
    ``connections`` ranges of each table's date column.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | TableSource,
        out_dir: str | None,
        years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR),
        saved_extracts: bool = True,
        connections: int = DEFAULT_JDBC_CONNECTIONS,
    ):
        out = OutputFolder(spark, out_dir)
        self.spark = spark
        date_columns = {
            name: date_column for name, (_, date_column) in EXTRACT_KEYS.items()
        }
        self.source = open_source(
            spark, source, split_by=date_columns, connections=connections
        )
        self.years = years
        self.saved_extracts = saved_extracts
        self.raw, self.clean, self.results = map(
            out.subfolder, ["raw", "clean", "results"]
        )

    def run(self, from_stage: int = 1) -> DataFrame:
        """Run the pipeline starting at ``from_stage`` and return row counts for all saved datasets."""
        stages = [
            (self.pull, self.raw, list(EXTRACT_KEYS)),
            (self.link, self.clean, ["firm_years_linked"]),
            (self.compound, self.clean, ["fiscal_year_returns"]),
            (self.build_panel, self.clean, ["earnings_return_panel"]),
            (self.describe, self.results, ["panel_descriptives", "bad_news_by_year"]),
            (
                self.estimate,
                self.results,
                ["asymmetric_timeliness", "yearly_timeliness"],
            ),
        ]
        counts = {}
        for stage_no, (stage, folder, datasets) in enumerate(stages, 1):
            try:
                if stage_no >= from_stage:
                    stage()
                for name in datasets:
                    counts[name] = folder.table(name).selectExpr(
                        f"{stage_no} AS stage", "count(*) AS n_rows"
                    )
            except Exception as error:
                raise StageFailed(
                    f"stage {stage_no} ({stage.__name__}) failed: {error}"
                ) from error
        return union_by_name(counts, "dataset").select("stage", "dataset", "n_rows")

    def pull(self) -> None:
        save_tasks = [
            functools.partial(self.raw.save, name, self._from_source(name))
            for name in EXTRACT_KEYS
        ]
        run_concurrently(self.spark, save_tasks)

    def link(self) -> DataFrame:
        tables = map(self._extract, ["fundamentals", "firm_links", "security_names"])
        linked = timeliness.link_firm_years(*tables)
        return self.clean.save(
            "firm_years_linked", linked, ["count(DISTINCT gvkey) AS firms"]
        )

    def compound(self) -> DataFrame:
        returns = timeliness.add_annual_returns(
            self.clean.table("firm_years_linked"), self._extract("stock_months")
        )
        return self.clean.save("fiscal_year_returns", returns)

    def months(self) -> DataFrame:
        return timeliness.expand_to_firm_months(
            self.clean.table("firm_years_linked"), self._extract("stock_months")
        )

    def build_panel(self) -> DataFrame:
        panel = timeliness.build_panel(
            self.clean.table("fiscal_year_returns"), *self.years
        )
        return self.clean.save(
            "earnings_return_panel",
            panel,
            ["min(fyear) AS first_year", "max(fyear) AS last_year"],
        )

    def describe(self) -> None:
        run_concurrently(
            self.spark, [self.save_descriptives, self.save_bad_news_shares]
        )

    def estimate(self) -> None:
        run_concurrently(self.spark, [self.save_sample_fits, self.save_yearly_fits])

    @property
    def panel(self) -> DataFrame:
        return self.clean.table("earnings_return_panel")

    def save_descriptives(self) -> DataFrame:
        return self.results.save(
            "panel_descriptives", timeliness.compute_descriptive_stats(self.panel)
        )

    def save_bad_news_shares(self) -> DataFrame:
        return self.results.save(
            "bad_news_by_year", timeliness.compute_bad_news_shares(self.panel)
        )

    def save_sample_fits(self) -> DataFrame:
        fits = [
            row.asDict()
            for row in timeliness.fit_subsamples(self.panel, FIRST_LATE_YEAR).collect()
        ]
        table = side_by_side(
            self.spark,
            fits,
            "sample_name",
            ["n_obs", "adj_r2"],
            models=["full", "early", "late"],
        )
        self.results.save_csv("timeliness_table", table)
        schema = (
            "sample_name string, term string, estimate double, std_error double, t_value double, "
            "stars string, n_obs bigint, n_firms bigint, adj_r2 double"
        )
        fits_with_stars = [fit | {"stars": T_STARS.of(fit)} for fit in fits]
        return self.results.save(
            "asymmetric_timeliness",
            create_local_df(self.spark, fits_with_stars, schema),
        )

    def save_yearly_fits(self) -> DataFrame:
        return self.results.export(
            "yearly_timeliness", timeliness.fit_by_year(self.panel)
        )

    def _extract(self, name: str) -> DataFrame:
        return self.raw.table(name) if self.saved_extracts else self._from_source(name)

    def _from_source(self, name: str) -> DataFrame:
        return self.source.table(name).filter(
            timeliness.build_source_filters(*self.years)[name]
        )


@job
def timeliness_study_run(
    spark: SparkSession,
    data_dir: str | TableSource,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    skip_pull: bool = False,
    from_stage: int = 1,
    connections: int = DEFAULT_JDBC_CONNECTIONS,
) -> DataFrame:
    """Run the full earnings-timeliness study and list the saved datasets with their row counts.

    With ``skip_pull`` or ``from_stage > 1``, it resumes from ``out_dir`` without reading the source.
    """
    study = Study(
        spark, data_dir, out_dir, (first_year, last_year), connections=connections
    )
    return study.run(max(from_stage, 2 if skip_pull else 1))


@job
def market_data_pull(
    spark: SparkSession,
    data_dir: str | TableSource,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    connections: int = DEFAULT_JDBC_CONNECTIONS,
) -> DataFrame:
    """Save the study's four extracts from a folder or a database, and summarise each."""
    study = Study(
        spark, data_dir, out_dir, (first_year, last_year), connections=connections
    )
    study.pull()
    summaries = {
        name: study.raw.table(name).selectExpr(
            "count(*) AS n_rows",
            f"count(DISTINCT {id_column}) AS n_ids",
            f"min({date_column}) AS first_date",
            f"max({date_column}) AS last_date",
        )
        for name, (id_column, date_column) in EXTRACT_KEYS.items()
    }
    return union_by_name(summaries, "dataset")


@job
def firm_years_linked(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link annual statements to their common stock and keep one row per firm and fiscal year."""
    return Study(spark, data_dir, out_dir, saved_extracts=False).link()


@job
def fiscal_year_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compound monthly returns into an annual return for each linked fiscal year."""
    study = Study(spark, data_dir, out_dir, saved_extracts=False)
    study.link()
    return study.compound().select("gvkey", "fyear", "permno", "datadate", "annual_ret")


@job
def fiscal_year_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each linked fiscal year's cumulative return by month, and any gaps that exclude it from the study."""
    study = Study(spark, data_dir, out_dir, saved_extracts=False)
    study.link()
    return study.months()


@job
def earnings_return_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the firm-year panel of scaled earnings, returns and bad-news terms."""
    panel = _build_study_with_panel(spark, data_dir, out_dir).panel
    return panel.select(
        "gvkey",
        "fyear",
        "permno",
        "datadate",
        "prcc_lag",
        "ep",
        "ret",
        "bad_news",
        "bad_ret",
    )


@job
def panel_descriptives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute descriptive statistics for the study's four variables over all firm-years."""
    return _build_study_with_panel(spark, data_dir, out_dir).save_descriptives()


@job
def bad_news_by_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the number of firms and the percentage with a negative return for each fiscal year."""
    return _build_study_with_panel(spark, data_dir, out_dir).save_bad_news_shares()


@job
def asymmetric_timeliness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate whether earnings respond more to bad news than to good, with standard errors clustered by firm."""
    return _build_study_with_panel(spark, data_dir, out_dir).save_sample_fits()


@job
def yearly_timeliness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the incremental response to bad news in each fiscal year with at least 50 firms."""
    return _build_study_with_panel(spark, data_dir, out_dir).save_yearly_fits()


@job
def timeliness_fixed_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check robustness to year, firm and two-way fixed effects, and to standard errors clustered by firm and year."""
    study = _build_study_with_panel(spark, data_dir, out_dir)
    return study.results.save(
        "timeliness_fixed_effects", timeliness.fit_fixed_effects(study.panel)
    )


def _build_study_with_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Study:
    study = Study(spark, data_dir, out_dir, saved_extracts=False)
    study.link()
    study.compound()
    study.build_panel()
    return study
