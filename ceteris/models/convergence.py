"""Convergence diagnostics for chained imputation, treating each imputed dataset as an independent chain."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, stddev_pop

from ceteris.frames import create_local_df
from ceteris.models.imputation import Imputations


def build_chain_trace(cycles: Iterator[Imputations], n_cycles: int) -> DataFrame:
    """Summarize imputed values per ``cycle`` (1-based), incomplete ``variable`` and ``imputation_no``.

    Each row holds a ``statistic`` ('mean' or 'sd') and its ``value``. Only these aggregates are collected.
    """
    if n_cycles < 1:
        raise ValueError("a trace needs at least one cycle")
    records = []
    for cycle, imputations in enumerate(islice(cycles, n_cycles), 1):
        grouped_cells = imputations.filled_cells().groupBy("variable", "imputation_no")
        moments = grouped_cells.agg(
            avg("filled_value").alias("mean"), stddev_pop("filled_value").alias("sd")
        )
        records += [row.asDict() | {"cycle": cycle} for row in moments.collect()]
    schema = "cycle int, variable string, imputation_no int, mean double, sd double"
    wide_df = create_local_df(imputations.blocks.sparkSession, records, schema)
    return wide_df.unpivot(
        ["cycle", "variable", "imputation_no"], ["mean", "sd"], "statistic", "value"
    )


def compute_r_hat(trace: DataFrame) -> DataFrame:
    """Compute ``average``, ``lowest``, ``highest`` and ``r_hat`` across chains per variable, statistic and cycle.

    ``r_hat`` (Gelman and Rubin, 1992) compares pooled variance with within-chain variance over the second half of
    the cycles so far. It approaches 1 as the chains mix, and is null before cycle 3 or if every chain is constant.
    """
    group_cols = ["variable", "statistic", "judged_at"]
    windowed_trace = trace.withColumn(
        "judged_at", expr("explode(sequence(cycle, 2 * cycle - 1))")
    )
    moment_exprs = [
        "count(*) AS n",
        "avg(value) AS mean",
        "var_samp(value) AS variance",
    ]
    latest_exprs = ["max(cycle) AS cycle", "max_by(value, cycle) AS latest"]
    chain_stats = (
        windowed_trace.groupBy(*group_cols, "imputation_no")
        .agg(*map(expr, moment_exprs + latest_exprs))
        .filter("cycle = judged_at")
    )
    return chain_stats.groupBy("variable", "statistic", "cycle").agg(
        avg("latest").alias("average"),
        F.min("latest").alias("lowest"),
        F.max("latest").alias("highest"),
        expr(
            "sqrt(1 - 1 / max(n) + try_divide(var_samp(mean), avg(variance))) AS r_hat"
        ),
    )
