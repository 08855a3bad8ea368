"""Deterministic pseudorandom values derived by hashing a key and a seed.

Unlike ``rand()``, the results are stable across repartitioning and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64


def uniform(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Draw a uniform value in [0, 1) for each key. Different salts give independent draws."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *keys)
    return shiftrightunsigned(key_hash, 11) / float(2**53)


def random_label(keys: Sequence[str], n_labels: int, seed: int, salt: str) -> Column:
    """Assign each key a uniformly distributed label from 0 to ``n_labels - 1``."""
    return floor(uniform(keys, seed, salt) * n_labels).cast("int")
