"""Serialize fitted recipes and models as a table of SQL expressions for reuse in later sessions."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ceteris.features.base import DeriveColumns
from ceteris.frames import create_local_df


def serialize_recipes(
    spark: SparkSession, recipes: Mapping[str, Sequence[DeriveColumns]]
) -> DataFrame:
    """Return one row per recipe. Each entry in ``steps`` maps output columns to SQL with statistics inlined."""
    records = [
        {"name": name, "steps": [list(step.outputs.items()) for step in steps]}
        for name, steps in recipes.items()
    ]
    return create_local_df(
        spark, records, "name string, steps array<map<string, string>>"
    )


def read_recipes(recipes_df: DataFrame) -> dict[str, PipelineModel]:
    """Load pipelines from :func:`serialize_recipes` output. Their SQL gets executed, so the input must be trusted."""
    return {
        row.name: PipelineModel([DeriveColumns(step) for step in row.steps])
        for row in recipes_df.collect()
    }
