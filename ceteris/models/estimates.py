"""Fitted model results: coefficients, inference statistics and predictions."""

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, Literal, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, expr, lit

from ceteris.expressions import Expression, literal
from ceteris.functions.probability import normal_cdf, sigmoid
from ceteris.models.distributions import two_sided_p_value

log = logging.getLogger(__name__)

INTERCEPT = "intercept"
_INVERSE_LINKS = {
    "identity": lambda index: index,
    "log": exp,
    "logit": sigmoid,
    "probit": normal_cdf,
}

T = TypeVar("T")


class NoFit(ValueError):
    """Raised when the data do not identify a unique, finite set of estimates."""


def attempt(fit: Callable[..., T], *args: Any, **kwargs: Any) -> T | None:
    """Run an estimator, logging a warning and returning None on :class:`NoFit`."""
    try:
        return fit(*args, **kwargs)
    except NoFit as exc:
        log.warning("%s found no fit: %s", fit.__name__, exc)
        return None


@dataclass(frozen=True, kw_only=True)
class Estimates:
    """Coefficient estimates by term. Tests use Student's t if ``residual_df`` is set, otherwise the normal."""

    coefficients: dict[str, float]
    n_obs: int
    covariance: np.ndarray | None = None
    residual_df: int | None = None
    statistics: dict[str, Any] = field(default_factory=dict)

    def records(self) -> list[dict[str, Any]]:
        """Return one record per term with its estimate, significance test and the model-level statistics."""
        return [
            {"term": term, "estimate": estimate, "n_obs": self.n_obs}
            | self._inference(i, estimate)
            | self.statistics
            for i, (term, estimate) in enumerate(self.coefficients.items())
        ]

    def _inference(self, term_idx: int, estimate: float) -> dict[str, float]:
        if self.covariance is None or not self.covariance[term_idx, term_idx] >= 0:
            return {}
        std_error = math.sqrt(self.covariance[term_idx, term_idx])
        if std_error == 0:
            return {"std_error": std_error}
        statistic = estimate / std_error
        name = "z_value" if self.residual_df is None else "t_value"
        return {
            "std_error": std_error,
            name: statistic,
            "p_value": two_sided_p_value(statistic, self.residual_df),
        }


@dataclass(frozen=True, kw_only=True)
class IndexModel(Estimates):
    """A model whose mean is the inverse ``link`` function applied to a linear predictor in ``terms``."""

    terms: dict[str, Expression]
    link: str = "identity"

    def index(self) -> Column:
        """Return the linear predictor, with the coefficients inlined as literals."""
        coef_terms = [
            (self.coefficients[name], term) for name, term in self.terms.items()
        ]
        sql_terms = [
            f"{literal(coef)} * double({term})"
            for coef, term in coef_terms
            if isinstance(term, str)
        ]
        column_terms = [
            term.cast("double") * coef
            for coef, term in coef_terms
            if not isinstance(term, str)
        ]
        return sum(
            column_terms,
            expr(
                " + ".join([literal(self.coefficients.get(INTERCEPT, 0.0)), *sql_terms])
            ),
        )

    def predict(
        self,
        df: DataFrame,
        output_col: str = "prediction",
        scale: Literal["response", "index"] = "response",
        at: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Add a prediction column. ``at`` overrides column values for scoring only."""
        at = at or {}
        backup_df = df.withColumns({f"_was_{column}": df[column] for column in at})
        scored_df = backup_df.withColumns(
            {column: lit(value) for column, value in at.items()}
        )
        scored_df = scored_df.withColumn(output_col, self.index())
        if scale == "response":
            scored_df = scored_df.withColumn(
                output_col, _INVERSE_LINKS[self.link](col(output_col))
            )
        restored_df = scored_df.withColumns(
            {column: col(f"_was_{column}") for column in at}
        )
        return restored_df.drop(*[f"_was_{column}" for column in at])

    def fill(self, df: DataFrame, column: str) -> DataFrame:
        """Impute nulls in ``column`` with this model's predictions."""
        return (
            self.predict(df, "_fill")
            .withColumn(column, coalesce(column, "_fill"))
            .drop("_fill")
        )

    def edited(
        self,
        fixed: Mapping[str, float] | None = None,
        scaled: Mapping[str, float] | None = None,
    ) -> "IndexModel":
        """Return a copy with some coefficients overridden or scaled, for prediction without refitting."""
        fixed, scaled = fixed or {}, scaled or {}
        if unknown_terms := (fixed.keys() | scaled.keys()) - self.coefficients.keys():
            raise KeyError(f"the model has no term {', '.join(sorted(unknown_terms))}")
        new_coefs = {
            term: fixed.get(term, value * scaled.get(term, 1))
            for term, value in self.coefficients.items()
        }
        return replace(self, coefficients=new_coefs, covariance=None, statistics={})


def counterfactual(
    df: DataFrame, baseline_model: IndexModel, counterfactual_model: IndexModel
) -> DataFrame:
    """Return one row with each model's mean prediction, their ``difference`` and the number of rows scored."""
    scored_df = counterfactual_model.predict(
        baseline_model.predict(df, "_baseline"), "_edited"
    )
    means_df = scored_df.selectExpr(
        "avg(_baseline) AS baseline",
        "avg(_edited) AS counterfactual",
        "count(_baseline) AS n_obs",
    )
    return means_df.selectExpr(
        "baseline", "counterfactual", "counterfactual - baseline AS difference", "n_obs"
    )
