"""Lags, differences, moving averages and interpolation per entity in panel data."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    last,
    least,
    try_divide,
    when,
)

from ceteris.expressions import Expression, as_column


@dataclass(frozen=True)
class EntityHistory:
    """Window functions over one entity's rows, ordered by time."""

    window: WindowSpec
    time: str

    def lag(self, value: Expression, consecutive: bool = False) -> Column:
        """Return the previous row's value; with ``consecutive``, null unless that row is exactly one period back."""
        previous = F.lag(as_column(value)).over(self.window)
        if consecutive:
            return when(
                F.lag(self.time).over(self.window) + 1 == col(self.time), previous
            )
        return previous

    def difference(self, value: Expression) -> Column:
        """Return the difference from the previous row."""
        return as_column(value) - self.lag(value)

    def growth(self, value: Expression) -> Column:
        """Return the growth rate from the previous row, or null if the previous value is 0."""
        return try_divide(as_column(value), self.lag(value)) - 1

    def centred_mean(self, value: Expression, window_size: int) -> Column:
        """Return the centred moving average over an odd number of rows, or null if any value is missing."""
        if window_size % 2 == 0:
            raise ValueError("a centred mean needs an odd number of rows")
        frame = self.window.rowsBetween(-(window_size // 2), window_size // 2)
        value = as_column(value)
        return when(count(value).over(frame) == window_size, avg(value).over(frame))


@dataclass(frozen=True)
class Panel:
    """Operations on panel data with at most one row per ``entity`` and ``time``.

    ``era`` is a SQL expression for a time bucket that increases with time, such as ``year(day)`` or
    ``floor(wave / 1000)``. Each sort covers at most one era of one entity, so an entity may have any number of rows.
    """

    entity: str
    time: str
    era: str

    def derive(
        self,
        df: DataFrame,
        max_offset: int,
        *steps: Callable[[EntityHistory], Mapping[str, Column]],
    ) -> DataFrame:
        """Add each step's columns in order. Their combined lag or lead must not exceed ``max_offset`` rows.

        Rows near an era boundary are computed separately, in a window over the boundary rows of all eras.
        """
        era_window = Window.partitionBy(self.entity, "_era")
        row_number = F.row_number().over(era_window.orderBy(self.time))
        boundary_distance = least(
            row_number, count("*").over(era_window) - row_number + 1
        )
        bucketed_df = df.withColumn("_era", expr(self.era)).withColumn(
            "_depth", boundary_distance
        )

        def apply_steps(subset_df: DataFrame, window: WindowSpec) -> DataFrame:
            for step in steps:
                subset_df = subset_df.withColumns(
                    dict(step(EntityHistory(window.orderBy(self.time), self.time)))
                )
            return subset_df

        interior_df = apply_steps(bucketed_df, era_window).filter(
            f"_depth > {max_offset}"
        )
        boundary_df = apply_steps(
            bucketed_df.filter(f"_depth <= {2 * max_offset}"),
            Window.partitionBy(self.entity),
        )
        return interior_df.unionByName(
            boundary_df.filter(f"_depth <= {max_offset}")
        ).drop("_era", "_depth")

    def interpolate(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``, a copy of ``value_col`` with nulls filled by linear interpolation.

        Nulls before an entity's first or after its last observation stay null. The time column must be numeric.
        """
        point = expr(
            f"if({value_col} IS NULL, NULL, struct(double({self.time}) AS t, double({value_col}) AS y))"
        )
        points_df = df.withColumns(
            {"_era": expr(self.era), "_point": point, "_at": col(self.time)}
        )

        # Pad each era with the nearest observation on either side, to interpolate across era boundaries.
        eras_df = points_df.groupBy(self.entity, "_era").agg(
            F.min("_point").alias("_first"), F.max("_point").alias("_last")
        )
        entity_window = Window.partitionBy(self.entity).rowsBetween(
            Window.unboundedPreceding, -1
        )
        adjacent_points = array(
            F.max("_last").over(entity_window.orderBy("_era")),
            F.min("_first").over(entity_window.orderBy(desc("_era"))),
        )
        padding_df = (
            eras_df.withColumn("_points", adjacent_points)
            .selectExpr(
                self.entity, "_era", "explode(array_compact(_points)) AS _point"
            )
            .selectExpr("*", "_point.t AS _at", "true AS _borrowed")
        )

        era_window = Window.partitionBy(self.entity, "_era").rowsBetween(
            Window.unboundedPreceding, 0
        )
        endpoints_df = points_df.unionByName(
            padding_df, allowMissingColumns=True
        ).withColumns(
            {
                "_from": last("_point", ignorenulls=True).over(
                    era_window.orderBy("_at")
                ),
                "_to": last("_point", ignorenulls=True).over(
                    era_window.orderBy(desc("_at"))
                ),
            }
        )
        interp_sql = "_from.y + (_to.y - _from.y) * (_at - _from.t) / (_to.t - _from.t)"
        result_df = endpoints_df.filter("_borrowed IS NULL").withColumn(
            output_col, expr(f"coalesce(_point.y, {interp_sql})")
        )
        return result_df.drop("_era", "_point", "_at", "_borrowed", "_from", "_to")
