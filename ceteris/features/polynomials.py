"""Orthonormal polynomial features for numeric columns.

Cross-products of high powers lose most of their precision, so this module uses the R factor of a QR
decomposition instead. The R factors of row blocks can be stacked and factorized again (TSQR; Demmel
et al., 2012), which allows R to be computed as a distributed aggregation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ceteris.expressions import literal
from ceteris.features.base import FeatureStep
from ceteris.features.scaling import build_z_score_expressions
from ceteris.models.rows import NumericRows


@dataclass(frozen=True)
class PowerBasis:
    """Polynomial basis: an intercept followed by the powers of each column's z-score up to its degree."""

    scores: dict[str, str]
    degrees: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame, degrees: Mapping[str, int]) -> "PowerBasis":
        z_scores = build_z_score_expressions(df, list(degrees))
        return cls({name: z_scores.get(name, "0D") for name in degrees}, dict(degrees))

    def summarize(self, block: np.ndarray) -> tuple:
        """Return a block's row count, R factor and enough distinct values to check each degree is feasible.

        Columns after the z-scores, such as an outcome, are appended to the basis unchanged.
        """
        columns = list(zip(block.T, self.degrees.values()))
        powers = [
            np.vander(score, degree + 1, increasing=True)[:, 1:]
            for score, degree in columns
        ]
        design = np.column_stack(
            [np.ones(len(block)), *powers, block[:, len(columns) :]]
        )
        return (
            len(block),
            np.linalg.qr(design, "r"),
            [np.unique(score)[: degree + 1] for score, degree in columns],
        )

    def merge(self, left: tuple, right: tuple) -> tuple:
        distinct = [
            np.union1d(a, b)[: degree + 1]
            for a, b, degree in zip(left[2], right[2], self.degrees.values())
        ]
        return (
            left[0] + right[0],
            np.linalg.qr(np.vstack([left[1], right[1]]), "r"),
            distinct,
        )

    def positions(self) -> dict[str, list[int]]:
        """Return the basis indices of each column's powers, starting at power 0."""
        ends = np.cumsum(list(self.degrees.values())) + 1
        return {
            name: [0, *range(end - degree, end)]
            for (name, degree), end in zip(self.degrees.items(), ends)
        }

    def orthonormal(self, summary: tuple) -> dict[str, np.ndarray]:
        """Return polynomial coefficients, indexed by power and degree, for columns with enough distinct values."""
        _, r_factor, distinct = summary
        polynomials = {}
        for (name, indices), values in zip(self.positions().items(), distinct):
            if len(values) == len(indices):
                column_r = np.linalg.qr(r_factor[:, indices], "r")
                polynomials[name] = (
                    np.linalg.inv(column_r) * np.sign(np.diag(column_r))
                )[:, 1:]
        return polynomials

    def expression(self, name: str, coefficients: Sequence[float]) -> str:
        """Build SQL for a polynomial in one column's z-score, given coefficients in ascending order of power."""
        sql = literal(coefficients[-1])
        for coefficient in coefficients[-2::-1]:
            sql = f"({literal(coefficient)} + {self.scores[name]} * {sql})"
        return sql


class OrthogonalPolynomials(FeatureStep):
    """Add orthogonal polynomial columns, such as ``age_p1`` to ``age_p6``, with mean 0 and sum of squares 1.

    The polynomials are fitted on rows with no missing values in ``columns``. Outputs are null for a column
    with too few distinct values. Leading coefficients are positive.
    """

    def __init__(self, columns: Sequence[str], degree: int):
        super().__init__(columns)
        self.degree = degree

    def learn(self, df: DataFrame) -> dict[str, str]:
        basis = PowerBasis.of(df, dict.fromkeys(self.columns, self.degree))
        summary = NumericRows.of(df, basis.scores.values()).reduce(
            basis.summarize, basis.merge
        )
        coefs = basis.orthonormal(summary) if summary else {}
        return {
            f"{name}_p{degree}": (
                basis.expression(name, coefs[name][: degree + 1, degree - 1])
                if name in coefs
                else "double(NULL)"
            )
            for name in self.columns
            for degree in range(1, self.degree + 1)
        }
