"""Test that jobs write their side outputs and that these are consistent with the main result."""

import pytest

from tests.support.tables import assert_rows, to_sorted_rows


def read_summary_rows(tables, job: str, name: str) -> list[dict[str, str]]:
    """Parse each line of a saved summary into a dict of metric names and values."""
    lines = tables.spark.read.text(tables.saved(job).path(f"{name}.txt")).collect()
    return [
        dict(metric.split(" = ") for metric in line.split(", ")) for (line,) in lines
    ]


def read_exported_csv(tables, job: str, name: str):
    return tables.spark.read.csv(
        tables.saved(job).path(f"{name}.csv"), header=True, inferSchema=True, escape='"'
    )


def result(tables, job: str):
    return tables.outcome(job)[0].to_pandas()


def test_study_summaries_report_sample_sizes(tables):
    linked = result(tables, "firm_years_linked")
    panel = result(tables, "earnings_return_panel")
    assert read_summary_rows(
        tables, "firm_years_linked", "clean/firm_years_linked_summary"
    ) == [{"rows": str(len(linked)), "firms": str(linked.gvkey.nunique())}]
    assert read_summary_rows(
        tables, "earnings_return_panel", "clean/earnings_return_panel_summary"
    ) == [
        {
            "rows": str(len(panel)),
            "first_year": str(panel.fyear.min()),
            "last_year": str(panel.fyear.max()),
        }
    ]


def test_emissions_cross_section_uses_latest_panel_year(tables):
    outputs = tables.saved("emissions_clean_panel")
    names = ["emissions_cross_section", "emissions_panel"]
    cross_section, panel = (
        to_sorted_rows(outputs.table(name), "obs_year", "country") for name in names
    )
    assert cross_section and set(cross_section) <= {
        row for row in panel if row[0] == panel[-1][0]
    }


def test_portfolio_preview_has_ten_rows_and_all_columns(tables):
    preview = read_exported_csv(
        tables, "insurance_portfolio_report", "portfolio_preview"
    )
    assert preview.count() == 10 and preview.columns == list(
        tables.read("policies").columns
    )


def test_label_agreement_counts_kmeans_and_mixture_label_pairs(tables):
    counts = result(tables, "tract_reduced_clustering").value_counts(
        ["kmeans_no", "mixture_no"]
    )
    agreement = read_exported_csv(
        tables, "tract_reduced_clustering", "label_agreement"
    ).where("n_rows > 0")
    assert_rows(
        agreement.drop("row_share"), [(*labels, n) for labels, n in counts.items()]
    )


def test_cluster_summaries_match_assignments(tables):
    sizes = result(tables, "tract_kmeans").cluster_no.value_counts().sort_index()
    assert [
        int(row["cluster_size"])
        for row in read_summary_rows(tables, "tract_kmeans", "kmeans_centres")
    ] == list(sizes)
    weights = [
        float(row["weight"])
        for row in read_summary_rows(
            tables, "tract_gaussian_mixture", "mixture_components"
        )
    ]
    assert weights == pytest.approx(
        list(result(tables, "tract_gaussian_mixture")[["p1", "p2", "p3"]].mean()),
        abs=0.02,
    )


def test_every_worker_has_class_probabilities(tables):
    saved = tables.saved("worker_latent_classes").table("worker_classes").toPandas()
    assert len(saved) == len(
        tables.read("workers").dropna(subset=["married", "union_job", "age", "exper"])
    )
    assert list(saved.class_probabilities.map(sum)) == pytest.approx([1] * len(saved))


def test_wage_comparisons_are_saved_side_by_side(tables):
    models = read_exported_csv(
        tables, "wage_imputation_comparison", "imputation_models"
    )
    assert {"complete", "mean", "predicted"} < set(models.columns)
    missingness, schooling_returns = read_summary_rows(
        tables, "wage_selection_comparison", "selection_summary"
    )
    schooling = result(tables, "wage_selection_comparison").query("term == 'hgc'")
    assert 0 < float(missingness["missing_wage_rate"]) < 1
    assert schooling_returns == {
        f"schooling_{row.treatment}": str(row.estimate)
        for row in schooling.itertuples()
    }


def test_linear_fit_summary_reports_agreement_and_convergence(tables):
    (summary,) = read_summary_rows(
        tables, "linear_fit_comparison", "linear_fit_summary"
    )
    gd_converged = result(tables, "linear_fit_comparison").gd_steps.max() < 5000
    assert float(summary.pop("largest_gap")) < 1e-6
    assert summary == {
        "ols_converged": "True",
        "gd_converged": str(gd_converged),
        "mle_converged": "True",
    }
