"""Tests for job restarts, file inputs, saved outputs and the CLI."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from ceteris import cli
from ceteris.plans.catalog import all_jobs
from ceteris.plans.climate.emissions import emissions_clean_panel
from ceteris.plans.households.waves import household_split_folds
from ceteris.plans.housing.home_values import (
    housing_delivery_scoring,
    housing_penalized_study,
)
from ceteris.plans.income.classifiers import income_classifier_leaderboard
from ceteris.plans.income.records import (
    census_design_matrix,
    complete_cases,
    read_census,
)
from ceteris.plans.insurance.maintenance import policy_constraint_audit
from ceteris.plans.market import study, timeliness
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.tables import read_table
from tests.support.tables import assert_rows, physical_plan, read_pandas, to_sorted_rows


def test_failed_study_resumes_without_source_data(
    spark, small_tables, tmp_path, monkeypatch
):
    baseline_dir = f"{tmp_path}/whole"
    resumed_dir = f"{tmp_path}/stopped"
    row_counts = to_sorted_rows(
        study.timeliness_study_run(spark, small_tables, baseline_dir, last_year=2024)
    )
    with monkeypatch.context() as patch:
        patch.setattr(timeliness, "build_panel", lambda *_: 1 / 0)
        with pytest.raises(study.StageFailed, match=r"stage 4 \(build_panel\)"):
            study.timeliness_study_run(spark, small_tables, resumed_dir, last_year=2024)
    assert not (tmp_path / "stopped" / "results").exists()
    assert (
        to_sorted_rows(
            study.timeliness_study_run(
                spark, "/no/source", resumed_dir, last_year=2024, skip_pull=True
            )
        )
        == row_counts
    )
    for stage, name, _ in row_counts:
        table_path = (
            f"{'raw' if stage == 1 else 'clean' if stage < 5 else 'results'}/{name}"
        )
        assert_rows(
            read_table(spark, resumed_dir, table_path),
            read_table(spark, baseline_dir, table_path),
        )
    results_dir = f"{baseline_dir}/results"
    assert (
        read_table(spark, results_dir, "bad_news_by_year")
        .selectExpr("max(fyear)")
        .first()[0]
        == 2024
    )
    assert spark.read.csv(f"{results_dir}/yearly_timeliness.csv", header=True).columns[
        :2
    ] == ["fyear", "beta3"]
    assert spark.read.csv(f"{results_dir}/timeliness_table.csv", header=True).columns[
        2:
    ] == ["full", "early", "late"]


def test_source_filters_are_pushed_down_to_scan(spark, small_tables):
    predicate = timeliness.build_source_filters(2015, 2025)["fundamentals"]
    plan = physical_plan(
        read_table(spark, small_tables, "fundamentals").where(predicate)
    )
    assert (
        "GreaterThanOrEqual(datadate,2014-01-01)" in plan
        and "EqualTo(datafmt,STD)" in plan
    )


def test_jdbc_extract_matches_file_extract(spark, small_tables):
    # Derby runs embedded in this JVM and does not open a port.
    url = "jdbc:derby:memory:market;create=true"
    for name in study.EXTRACT_KEYS:
        df = read_table(spark, small_tables, name)
        column_types = ", ".join(
            f"{column} VARCHAR(80)" for column, dtype in df.dtypes if dtype == "string"
        )
        df.fillna("").write.jdbc(
            url,
            name,
            properties={"createTableColumnTypes": column_types} if column_types else {},
        )
    assert_rows(
        study.market_data_pull(spark, url), study.market_data_pull(spark, small_tables)
    )
    source = study.Study(spark, url, None, connections=5).source
    assert [
        source.table(name).rdd.getNumPartitions() for name in study.EXTRACT_KEYS
    ] == [5] * 4


def test_constraint_audit_preserves_all_rows(spark, small_tables, tmp_path):
    policy_constraint_audit(spark, small_tables, str(tmp_path))
    out = OutputFolder(spark, str(tmp_path))
    combined_df = out.table("policies_clean").union(
        out.table("policies_quarantine").drop("broken_rules")
    )
    assert_rows(combined_df, read_table(spark, small_tables, "policies"))


def test_saved_design_matrix_is_standardized(spark, small_tables, tmp_path):
    n_terms = census_design_matrix(spark, small_tables, str(tmp_path)).count()
    exploded_df = (
        read_table(spark, str(tmp_path), "design_matrix")
        .where("NOT is_test")
        .selectExpr("posexplode(features)")
    )
    moments = exploded_df.toPandas().groupby("pos").col.agg(["mean", "std"]).round(9)
    assert moments.values.tolist() == [[0, 1]] * n_terms


def test_each_household_is_assigned_to_one_split_and_fold(spark, small_tables):
    split_pdf = household_split_folds(spark, small_tables).toPandas()
    assert len(split_pdf) == len(
        read_pandas(small_tables, "household_waves").drop_duplicates()
    )
    assert (
        len(split_pdf.drop(columns="wave").drop_duplicates())
        == split_pdf.household_id.nunique()
    )
    assert list(split_pdf.fold.notna()) == list(split_pdf.split_name == "train")


def test_emissions_load_from_csv_with_extra_and_reordered_columns(
    spark, small_tables, tmp_path
):
    wide_pdf = (
        read_pandas(small_tables, "emissions")
        .assign(remark="x, y")
        .rename(columns={"obs_year": "year"})
    )
    wide_pdf[wide_pdf.columns[::-1]].to_csv(tmp_path / "wide.csv", index=False)
    result_df = emissions_clean_panel(
        spark, f"{tmp_path}/wide.csv", from_files=True, year_column="year"
    )
    assert_rows(result_df, emissions_clean_panel(spark, small_tables))


def test_housing_study_results_match_for_text_and_parquet_input(
    spark, small_tables, tmp_path
):
    tracts_pdf = read_pandas(small_tables, "tracts").assign(
        tract_id=lambda pdf: range(1, len(pdf) + 1)
    )
    (tmp_path / "files").mkdir()
    tracts_pdf.to_parquet(tmp_path / "tracts.parquet")
    for name, chunk in {"a": tracts_pdf[:101], "b": tracts_pdf[101:]}.items():
        chunk.iloc[:, 1:].to_csv(
            tmp_path / "files" / name, sep="\t", header=False, index=False, na_rep="NA"
        )
    result_df = housing_penalized_study(spark, f"{tmp_path}/files", from_files=True)
    assert_rows(result_df, housing_penalized_study(spark, str(tmp_path)), 1e-6)


def test_saved_housing_models_score_deliveries_without_training_table(
    spark, small_tables, tmp_path
):
    # The delivery consists of the test-set tracts, so its RMSE must match the study's test RMSE.
    tracts_pdf = read_pandas(small_tables, "tracts")
    delivery_pdf = tracts_pdf[tracts_pdf.tract_id % 5 == 0].iloc[:, 1:]
    delivery_pdf.loc[-1] = delivery_pdf.iloc[0].drop("chas")
    fetch_metadata = {"fetch_id": [1], "kind": "housing_txt", "http_status": 200}
    downloads_pdf = pd.DataFrame(
        fetch_metadata
        | {"body": delivery_pdf.to_csv(sep=" ", header=False, index=False, na_rep="NA")}
    )
    for input_dir in (tmp_path / "with", tmp_path / "without"):
        input_dir.mkdir()
        downloads_pdf.to_parquet(input_dir / "downloads.parquet")
    tracts_pdf.to_parquet(tmp_path / "with" / "tracts.parquet")
    scored_df = housing_delivery_scoring(spark, f"{tmp_path}/with", f"{tmp_path}/out")
    rmse_df = scored_df.groupBy("model", "penalty").agg(
        expr("sqrt(avg(pow(predicted - log_medv, 2)))")
    )
    assert_rows(
        rmse_df,
        housing_penalized_study(spark, small_tables).select(
            "model", "penalty", "test_rmse"
        ),
        1e-6,
    )
    assert (
        scored_df.where("predicted IS NULL").count()
        == 2 * delivery_pdf.drop(columns="medv").isna().any(axis=1).sum()
    )
    expected = to_sorted_rows(scored_df)
    rescored_df = housing_delivery_scoring(
        spark, f"{tmp_path}/without", f"{tmp_path}/out", skip_training=True
    )
    assert to_sorted_rows(rescored_df) == expected


def test_leaderboard_uses_complete_cases_from_csv_files(
    spark, small_tables, tmp_path, caplog
):
    census_df = read_census(spark, small_tables)
    census_df.drop("person_id").write.csv(f"{tmp_path}/files")
    options = {"from_files": True, "complete_only": True}
    leaderboard_df = income_classifier_leaderboard(
        spark, f"{tmp_path}/files", f"{tmp_path}/out", **options
    )
    # This format treats every comma as a delimiter, so a comma in a country name makes the record malformed.
    has_comma = "contains(native_country, ',')"
    assert f"{census_df.where(has_comma).count()} lines" in caplog.text
    n_complete = complete_cases(census_df.where(f"NOT {has_comma}")).count()
    assert (
        to_sorted_rows(leaderboard_df.selectExpr("n_train + n_test"))
        == [(n_complete,)] * 5
    )
    assert spark.read.text(f"{tmp_path}/out/leaderboard_summary.txt").count() == 5


def test_cli_runs_job_and_reports_failure(
    spark, small_tables, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    assert (
        cli.main(
            [
                "top_emitters_fuel_mix",
                small_tables,
                "--places",
                "3",
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert "coal_share_pct" in capsys.readouterr().out
    assert read_table(spark, str(tmp_path), "top_emitters_fuel_mix_result").count() == 3
    assert (
        cli.main(["wage_summary_table", f"{tmp_path}/absent.csv", "--from-files"]) == 1
    )


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_jobs() if f"`{name}`" not in job_docs] == []
