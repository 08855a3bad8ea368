"""Test that the CLI and the example in the package README work as documented."""

import re
from pathlib import Path

from ceteris import cli
from ceteris.llm import jobs

README = Path(jobs.__file__).with_name("README.md").read_text(encoding="utf-8")


def test_all_jobs_are_documented_and_cli_runs_a_job(
    spark, small_tables, monkeypatch, capsys
):
    assert [name for name in jobs.get_all_jobs() if f"`{name}`" not in README] == []
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    assert (
        cli.main(
            ["capped_source_mixture", small_tables, "--max-ratio", "1.5"],
            jobs.get_all_jobs(),
        )
        == 0
    )
    assert "deadline" in capsys.readouterr().out


def test_readme_example_writes_densely_packed_sequences(spark, small_tables, tmp_path):
    example = re.search("```python(.*?)```", README, re.DOTALL)[1]
    exec(
        example.replace("/data/tables", small_tables).replace(
            "/data/corpus", str(tmp_path)
        ),
        {"spark": spark},
    )
    token_counts = (
        spark.read.parquet(f"{tmp_path}/sequences.parquet")
        .selectExpr("length(ids) / 4 AS n")
        .toPandas()
        .n
    )
    assert token_counts.max() == 2048 and token_counts.mean() > 1950
