"""Capital gains inequality, as an example of applying a user-defined function to grouped data."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ceteris.operators.relational import trim_text
from ceteris.operators.user_functions import TableFunction, apply_groups
from ceteris.plans.catalog import job
from ceteris.plans.income.records import read_census


def pool_equal_gains(people: pd.DataFrame) -> pd.DataFrame:
    """Sum the weights and person counts of valid rows by capital gain, sorted by ascending gain."""
    valid = people[(people["fnlwgt"] > 0) & (people["capital_gain"] >= 0)]
    _, first_indices, group_ids = np.unique(
        valid["capital_gain"], return_index=True, return_inverse=True
    )
    totals = {
        name: np.bincount(group_ids, valid[name]).astype(np.int64)
        for name in ("fnlwgt", "n_persons")
    }
    return valid.iloc[first_indices].assign(**totals)


def lorenz_curve(people: pd.DataFrame) -> pd.DataFrame | None:
    """Compute the weighted Lorenz curve and Gini coefficient of capital gains, or None if there are no gains."""
    pooled = pool_equal_gains(people)
    gains, weights = (
        pooled[name].to_numpy(float) for name in ("capital_gain", "fnlwgt")
    )
    if not gains.any():
        return None
    weight_share, gain_share = (
        np.cumsum(amounts) / amounts.sum() for amounts in (weights, weights * gains)
    )
    gini = 1 - np.diff(weight_share, prepend=0) @ (
        gain_share + np.append(0, gain_share[:-1])
    )
    metrics = {
        "weight_share": weight_share,
        "gain_share": gain_share,
        "gini": gini if gini >= 1e-12 else 0.0,
    }
    return pooled[["capital_gain", "n_persons"]].assign(**metrics)


LORENZ_CURVE = TableFunction(
    lorenz_curve,
    "capital_gain int, n_persons bigint, weight_share double, gain_share double, gini double",
    condense=pool_equal_gains,
)


@job
def custom_group_inequality(
    spark: SparkSession,
    data_dir: str,
    *,
    by: tuple[str, ...] = ("native_country", "occupation"),
    columns: tuple[str, ...] = ("fnlwgt", "capital_gain"),
    function: TableFunction = LORENZ_CURVE,
) -> DataFrame:
    """Apply a table function to each census group; by default, compute weighted Lorenz curves and Gini coefficients.

    The function receives the ``by`` and ``columns`` columns, with strings trimmed, and ``n_persons``, initialised to 1.
    """
    people = read_census(spark, data_dir).withColumn(
        "fnlwgt", col("fnlwgt").cast("bigint")
    )
    return apply_groups(
        trim_text(people.selectExpr(*by, *columns, "1L AS n_persons")), by, function
    )
