"""Hot-deck imputation: fill each missing value from the most similar row with an observed value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ceteris.neighbours.points import DistanceRanking, as_points, nearest_neighbours


def impute_from_donors(
    df: DataFrame, key: str, column: str, features: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Return ``donor_id``, ``squared_distance`` and ``<column>_filled`` for each ``key`` whose ``column`` is null.

    Features are not rescaled, and distances are compared after rounding. All three columns are null if the
    row has a missing feature or there is no donor.
    """
    recipients = df.filter(f"{column} IS NULL")
    donors = df.dropna(subset=[column, *features])
    queries, corpus = (
        as_points(rows, key, features)
        for rows in (recipients.dropna(subset=list(features)), donors)
    )
    nearest = nearest_neighbours(
        queries, corpus, 1, DistanceRanking(decimals, squared=True)
    )
    matches = nearest.selectExpr(
        f"id AS {key}", "neighbour_id AS donor_id", "closeness AS squared_distance"
    )
    imputed = matches.join(
        donors.selectExpr(f"{key} AS donor_id", f"{column} AS {column}_filled"),
        "donor_id",
    )
    return recipients.select(key).join(imputed, key, "left")
