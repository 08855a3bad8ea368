"""Dummy (one-hot) encoding of categorical columns."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from ceteris.expressions import literal, quoted
from ceteris.features.base import FeatureStep
from ceteris.frames import collect_bounded

MAX_DUMMIES = 2_000


def collect_factor_levels(
    df: DataFrame, factors: Sequence[str], limit: int = MAX_DUMMIES
) -> dict[str, list]:
    """Collect each factor's sorted non-null levels in a single scan. Raise if the total exceeds ``limit``."""
    if not factors:
        return {}
    columns = [quoted(name) for name in factors]
    levels_df = df.groupingSets([[column] for column in columns], *columns).agg(
        count("*")
    )
    rows = collect_bounded(
        levels_df.select(*columns).dropna(how="all"), limit, "category levels"
    )
    return {
        name: sorted(row[name] for row in rows if row[name] is not None)
        for name in factors
    }


class DummyEncoder(FeatureStep):
    """Encode each level as a 0/1 column, named like 'sex=Male'.

    With ``drop_first``, the smallest level is the reference category and gets no column. Levels not seen
    during fitting are encoded as all zeros.
    """

    def __init__(self, factors: Sequence[str], drop_first: bool = True):
        super().__init__(factors)
        self.drop_first = drop_first

    def learn(self, df: DataFrame) -> dict[str, str]:
        terms, name_counts = {}, Counter()
        for name, term in build_dummy_expressions(
            collect_factor_levels(df, list(self.columns)), self.drop_first
        ).items():
            # Column names are case-insensitive but levels are not, so add a suffix on collision.
            name_counts[name.lower()] += 1
            terms[
                (
                    name
                    if name_counts[name.lower()] == 1
                    else f"{name}#{name_counts[name.lower()]}"
                )
            ] = term
        return terms


def build_dummy_expressions(
    levels: dict[str, list], drop_first: bool = True
) -> dict[str, str]:
    """Build the SQL expression for each level's dummy column."""
    return {
        f"{factor}={level}": f"int({quoted(factor)} = {literal(level)})"
        for factor, factor_levels in levels.items()
        for level in factor_levels[1 if drop_first else 0 :]
    }
