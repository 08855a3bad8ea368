"""Scaling, clipping and binning of numeric columns. All steps preserve nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ceteris.expressions import literal, quoted
from ceteris.features.base import Columns, FeatureStep, compute_column_stats
from ceteris.operators.ordering import cumulative_counts_near, quantile


class Standardize(FeatureStep):
    """Subtract the mean and divide by the sample standard deviation. A constant column becomes null."""

    def learn(self, df: DataFrame) -> dict[str, str]:
        z_scores = build_z_score_expressions(df, list(self.columns))
        return {
            output_col: z_scores.get(name, "double(NULL)")
            for name, output_col in self.columns.items()
        }


class MinMaxScale(FeatureStep):
    """Rescale the fitted range to [0, 1]. A constant column becomes null."""

    def learn(self, df: DataFrame) -> dict[str, str]:
        return {
            self.columns[name]: (
                f"({quoted(name)} - {literal(low)}) / {literal(high - low)}"
                if low != high
                else "double(NULL)"
            )
            for name, (low, high) in compute_column_stats(
                df, list(self.columns), "min", "max"
            ).items()
        }


class EqualWidthBins(MinMaxScale):
    """Assign 1-based equal-width bins over the fitted range. Out-of-range values go to the first or last bin."""

    def __init__(self, columns: Columns, bins: int):
        super().__init__(columns)
        self.bins = bins

    def learn(self, df: DataFrame) -> dict[str, str]:
        return {
            output_col: f"int({_build_clip_sql(f'1 + floor({self.bins} * ({scaled_sql}))', 1, self.bins)})"
            for output_col, scaled_sql in super().learn(df).items()
        }


class Winsorize(FeatureStep):
    """Clip to the exact quantiles ``tail`` and ``1 - tail``."""

    def __init__(self, columns: Columns, tail: float = 0.01):
        super().__init__(columns)
        self.tail = tail

    def learn(self, df: DataFrame) -> dict[str, str]:
        probs = [self.tail, 1 - self.tail]
        ranked_df = cumulative_counts_near(df, list(self.columns), probs)
        limits = {
            name: bounds
            for name, *bounds in ranked_df.groupBy("variable")
            .agg(*map(quantile, probs))
            .collect()
        }
        return {
            output_col: _build_clip_sql(
                f"double({quoted(name)})", *limits.get(name, (None, None))
            )
            for name, output_col in self.columns.items()
        }


class QuantileBins(FeatureStep):
    """Assign exact, 1-based quantile bins: 1 + floor(bins * fraction of strictly smaller values).

    Tied values share a bin, so some bins may be empty. Out-of-range values go to the first or last non-empty bin.
    """

    def __init__(self, columns: Columns, bins: int):
        super().__init__(columns)
        self.bins = bins

    def learn(self, df: DataFrame) -> dict[str, str]:
        bounds = compute_quantile_upper_bounds(df, list(self.columns), self.bins)
        return {
            output_col: _build_bin_search_sql(quoted(name), bounds[name])
            for name, output_col in self.columns.items()
        }


def compute_quantile_upper_bounds(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[tuple[int, float]]]:
    """Return sorted (bin number, maximum value) pairs for each column's non-empty quantile bins."""
    ranked_df = cumulative_counts_near(
        df, columns, [bin_id / bins for bin_id in range(1, bins + 1)]
    )
    bounds = sorted(
        ranked_df.groupBy("variable", expr(f"1 + {bins} * n_below DIV n_total"))
        .max("value")
        .collect()
    )
    return {
        name: [
            (bin_id, bound) for variable, bin_id, bound in bounds if variable == name
        ]
        for name in columns
    }


def build_z_score_expressions(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Build SQL for each column's z-score using statistics from ``df``. Constant columns are omitted."""
    return {
        name: f"(({quoted(name)} - {literal(mean)}) / {literal(stddev)})"
        for name, (mean, stddev, low, high) in compute_column_stats(
            df, columns, "avg", "stddev", "min", "max"
        ).items()
        if low != high
    }


def _build_clip_sql(value: str, low: float | None, high: float | None) -> str:
    low, high = literal(low), literal(high)
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def _build_bin_search_sql(value: str, upper_bounds: Sequence[tuple[int, float]]) -> str:
    """Build a SQL binary search for the first bin whose upper bound is at least ``value``."""

    def build_search(bins: Sequence[tuple[int, float]]) -> str:
        if len(bins) == 1:
            return str(bins[0][0])
        lower = bins[: len(bins) // 2]
        upper = bins[len(bins) // 2 :]
        return f"if({value} <= {literal(lower[-1][1])}, {build_search(lower)}, {build_search(upper)})"

    return (
        f"if({value} IS NULL, NULL, {build_search(upper_bounds)})"
        if upper_bounds
        else "int(NULL)"
    )
