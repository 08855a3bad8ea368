"""Base classes and shared helpers for feature steps."""

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ceteris.expressions import quoted

Columns = Sequence[str] | Mapping[str, str]


class DeriveColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Add or replace columns using SQL expressions, each evaluated against the input row."""

    expressions = Param(Params._dummy(), "expressions", "SQL text per output column")

    def __init__(self, expressions: Mapping[str, str] | None = None):
        super().__init__()
        self._set(expressions=dict(expressions or {}))

    @property
    def outputs(self) -> dict[str, str]:
        return self.getOrDefault(self.expressions)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {name: expr(sql) for name, sql in self.outputs.items()}
        )


class FeatureStep(Estimator):
    """Base feature estimator. ``columns`` lists columns to overwrite or maps input names to output names."""

    def __init__(self, columns: Columns):
        super().__init__()
        self.columns = (
            dict(columns)
            if isinstance(columns, Mapping)
            else {name: name for name in columns}
        )

    @abstractmethod
    def learn(self, df: DataFrame) -> dict[str, str]:
        """Return the SQL expression for each output column, with statistics from ``df`` inlined as literals."""

    def _fit(self, dataset: DataFrame) -> DeriveColumns:
        return DeriveColumns(self.learn(dataset))


def compute_column_stats(
    df: DataFrame, columns: Sequence[str], *aggregates: str
) -> dict[str, list[float | None]]:
    """Compute the given SQL aggregates for each column in a single scan."""
    agg_exprs = [
        ", ".join(f"{agg}(double({quoted(column)}))" for agg in aggregates)
        for column in columns
    ]
    return dict(
        zip(columns, df.selectExpr(*[f"array({sql})" for sql in agg_exprs]).first())
    )
