"""Random splits and folds by key. Rows sharing a key get the same assignment without a shuffle."""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

from ceteris.functions.random import random_label, uniform


def assign_split(
    df: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    seed: int,
    output_col: str = "split_name",
) -> DataFrame:
    """Randomly assign each key to one of the named splits.

    If the fractions sum to less than 1, the remaining keys are dropped, so a single fraction gives a sample.
    """
    bounds = list(itertools.accumulate(fractions.values()))
    if not bounds or min(fractions.values()) < 0 or bounds[-1] > 1 + 1e-9:
        raise ValueError("fractions must not be negative and must sum to at most 1")
    if math.isclose(bounds[-1], 1):
        bounds[-1] = 1.0
    random_value = uniform(keys, seed, "split")
    split_label = coalesce(
        *[when(random_value < bound, label) for label, bound in zip(fractions, bounds)]
    )
    return df.filter(random_value < bounds[-1]).withColumn(output_col, split_label)


def fold_number(keys: Sequence[str], n_folds: int, seed: int) -> Column:
    """Assign each key a cross-validation fold from 0 to ``n_folds - 1``, independent of its split."""
    return random_label(keys, n_folds, seed, "fold")
