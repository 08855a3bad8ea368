"""Clean the country-level emissions panel and report on its latest complete year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from ceteris.operators.periods import last_complete_period
from ceteris.operators.relational import top_k
from ceteris.operators.summaries import share_pct
from ceteris.plans.catalog import job
from ceteris.sources.formats import read_csv
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.tables import read_table

# Emission sources. The last (other_industry) is not required for a country-year to be complete.
FUELS = ("coal", "oil", "gas", "cement", "flaring", "other_industry")
SHARE_COLUMNS = [f"{fuel}_share_pct" for fuel in FUELS]
REQUIRED_COLUMNS = [
    "population",
    "gdp",
    "co2",
    "co2_per_capita",
    *(f"{fuel}_co2" for fuel in FUELS[:-1]),
]
MEASURE_COLUMNS = [*REQUIRED_COLUMNS, "other_industry_co2", "energy_per_capita"]
MIN_COMPLETE_COUNTRIES = 100

_PER_CAPITA_COLUMNS = ["co2_per_capita", "gdp_per_capita"]


def clean_panel(emissions_df: DataFrame, first_year: int = 1990) -> DataFrame:
    """Drop regional aggregates, keep years through the last with enough complete records, and add derived ratios."""
    countries_df = emissions_df.filter(
        f"length(iso_code) = 3 AND obs_year >= {first_year}"
    )
    countries_df = countries_df.select(
        "country", "obs_year", *REQUIRED_COLUMNS, "other_industry_co2"
    ).distinct()
    final_year = last_complete_period(
        countries_df, "obs_year", REQUIRED_COLUMNS, MIN_COMPLETE_COUNTRIES
    )
    derived_cols = {
        "final_year": lit(final_year).cast("int"),
        "gdp_per_capita": expr("try_divide(gdp, population)"),
    }
    share_cols = {
        name: share_pct(f"{fuel}_co2", "co2")
        for fuel, name in zip(FUELS, SHARE_COLUMNS)
    }
    return countries_df.withColumns(derived_cols | share_cols).filter(
        "obs_year <= final_year"
    )


def cross_section(panel_df: DataFrame) -> DataFrame:
    """Select final-year rows for populous countries with GDP, emissions and coal share valid for a log-log plot."""
    filter_sql = "population >= 1e7 AND gdp_per_capita > 0 AND co2_per_capita > 0 AND coal_share_pct IS NOT NULL"
    final_year_df = panel_df.filter(f"obs_year = final_year AND {filter_sql}")
    return final_year_df.select(
        "country", "obs_year", "population", *_PER_CAPITA_COLUMNS, "coal_share_pct"
    )


@job
def emissions_clean_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    from_files: bool = False,
    year_column: str = "obs_year",
) -> DataFrame:
    """Clean the emissions panel and save it with its final-year cross-section.

    With ``from_files``, ``data_dir`` is a CSV file or directory with at least the emissions table's columns.
    """
    if from_files:
        measures_ddl = ", ".join(f"{name} double" for name in MEASURE_COLUMNS)
        emissions_df = read_csv(
            spark,
            data_dir,
            f"country string, {year_column} int, iso_code string, {measures_ddl}",
        )
    else:
        emissions_df = read_table(spark, data_dir, "emissions")
    output = OutputFolder(spark, out_dir)
    panel_df = output.save(
        "emissions_panel",
        clean_panel(emissions_df.withColumnRenamed(year_column, "obs_year")),
    )
    output.save("emissions_cross_section", cross_section(panel_df))
    year_exprs = ["min(obs_year) AS first_year", "max(obs_year) AS last_year"]
    coverage = panel_df.selectExpr(
        "count(*) AS rows", "count(DISTINCT country) AS countries", *year_exprs
    ).first()
    output.save_summary("emissions_coverage", [coverage.asDict()])
    return panel_df.select(
        "country", "obs_year", "final_year", "co2", *_PER_CAPITA_COLUMNS, *SHARE_COLUMNS
    )


@job
def top_emitters_fuel_mix(
    spark: SparkSession, data_dir: str, *, places: int = 12
) -> DataFrame:
    """Return the fuel mix of the largest emitters in the latest complete year."""
    final_year_df = clean_panel(read_table(spark, data_dir, "emissions")).filter(
        "obs_year = final_year AND co2 IS NOT NULL"
    )
    top_emitters_df = top_k(final_year_df, [desc("co2"), "country"], places)
    share_exprs = [f"bround(ifnull({name}, 0), 1) AS {name}" for name in SHARE_COLUMNS]
    return top_emitters_df.selectExpr(
        "place", "country", "obs_year", "co2", *_PER_CAPITA_COLUMNS, *share_exprs
    )
