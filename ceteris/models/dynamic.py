"""A forward-looking binary logit with a switching cost, fitted to panel data.

Option 1 has utility 0 and option 2 a linear index; changing options adds ``switch``. Choices depend on
the future only through the *advantage*: the discounted continuation value of option 2 minus that of
option 1. It is computed by backward induction from 0 at the end of an entity's horizon. Euler's
constant cancels out of the difference.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from ceteris.expressions import Expression, Terms, as_column, as_terms
from ceteris.models.distributions import logistic
from ceteris.models.estimates import INTERCEPT, Estimates, NoFit
from ceteris.models.likelihood import Whitening, maximize_likelihood, weighted_gram
from ceteris.models.moments import Moments
from ceteris.models.rows import NumericRows
from ceteris.operators.ordering import running_total
from ceteris.operators.panel import Panel
from ceteris.workspace import checkpoint

SWITCH = "switch"
# Periods discounted below this weight have no effect at double precision.
NEGLIGIBLE_WEIGHT = 1e-18

_SCORED, _IS_LAST, _REMAINING, _CHOICE, _PREVIOUS, _FIRST_TERM = range(6)


def dynamic_logit(
    df: DataFrame,
    panel: Panel,
    choice: Expression,
    previous: Expression,
    terms: Terms,
    discount: float,
) -> Estimates:
    """Fit the dynamic logit. ``choice`` and ``previous`` indicate option 2 in the current and previous period.

    Each entity's complete rows, ordered by time, are treated as consecutive periods.
    """
    if not 0 <= discount < 1:
        raise ValueError("the discount factor must be at least 0 and below 1")
    terms = as_terms(terms)
    with _build_history_segments(
        df, panel, [choice, previous, *terms.values()], discount
    ).cached() as rows:
        moments = Moments.by_label(rows).get(1)
        if moments is None:
            raise NoFit("there are no complete rows")
        whitening = Whitening.of(moments.select(slice(_FIRST_TERM - 1, None)))
        mle = maximize_likelihood(
            rows,
            lambda block, params: _compute_likelihood_sums(
                block, params, whitening, discount
            ),
            np.zeros(len(terms) + 2),
        )
    to_raw = np.eye(len(terms) + 2)
    to_raw[:-1, :-1] = whitening.to_raw()
    mle = mle.transformed(to_raw)
    return Estimates(
        coefficients=dict(zip([INTERCEPT, *terms, SWITCH], mle.estimates.tolist())),
        covariance=mle.covariance,
        n_obs=moments.n,
        statistics={
            "log_lik": mle.log_lik,
            "n_entities": round(moments.n * moments.mean[_IS_LAST - 1]),
        },
    )


def _build_history_segments(
    df: DataFrame, panel: Panel, exprs: list[Expression], discount: float
) -> NumericRows:
    """Split each entity's history into segments of bounded length, in reverse time order.

    Each segment also includes the later periods that can still affect it, as unscored lookahead rows.
    """
    lookahead = math.ceil(math.log(NEGLIGIBLE_WEIGHT) / math.log(max(discount, 0.5)))
    segment_length = 2 * lookahead
    columns = {f"_x{i}": as_column(expr).cast("double") for i, expr in enumerate(exprs)}
    complete_df = (
        df.withColumns(columns).select(panel.entity, panel.time, *columns).dropna()
    )
    counts_df = running_total(complete_df, "1", [panel.entity], panel.time, panel.era)
    indexed_df = counts_df.selectExpr("*", "group_total - total_before - 1 AS _later")
    segment_ids_sql = f"sequence(_later DIV {segment_length}, (_later + {lookahead}) DIV {segment_length})"
    period_sql = (
        f"array(double(_segment = _later DIV {segment_length}), double(_later = 0), "
        f"double(_later - greatest(_segment * {segment_length} - {lookahead}, 0)), {', '.join(columns)})"
    )
    segments_df = (
        indexed_df.withColumn("_segment", explode(F.expr(segment_ids_sql)))
        .groupBy(panel.entity, "_segment")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(_later, {period_sql} AS period))) AS run"
            )
        )
    )
    return NumericRows.of_runs(
        checkpoint(segments_df.select("run.period")),
        col("period"),
        _FIRST_TERM + len(exprs) - 2,
    )


def _compute_likelihood_sums(
    block: np.ndarray, params: np.ndarray, whitening: Whitening, discount: float
) -> tuple:
    """Return the log-likelihood, score and information matrix for a block of whole segments."""
    x = whitening.design(block[:, _FIRST_TERM:])
    advantage, gradient, hessian = _compute_future_advantage(
        x, block[:, _REMAINING], params, discount
    )
    design = np.column_stack([x, 1 - 2 * block[:, _PREVIOUS]])
    logit = design @ params + advantage
    logit_grad = design + gradient
    prob = logistic(logit)
    is_scored = block[:, _SCORED]
    choice = block[:, _CHOICE]
    residual = is_scored * (choice - prob)
    information = weighted_gram(
        logit_grad, is_scored * prob * (1 - prob)
    ) - np.tensordot(residual, hessian, 1)
    return (
        is_scored @ (choice * logit - np.logaddexp(0, logit)),
        residual @ logit_grad,
        information,
    )


def _compute_future_advantage(
    x: np.ndarray, remaining: np.ndarray, params: np.ndarray, discount: float
) -> tuple:
    """Compute each period's advantage with its gradient and Hessian, vectorised across segments."""
    n, k = len(x), len(params)
    advantage = np.zeros(n)
    gradient = np.zeros((n, k))
    hessian = np.zeros((n, k, k))
    indices_by_horizon = np.split(
        np.argsort(remaining), np.cumsum(np.bincount(remaining.astype(int)))[:-1]
    )
    for idx in indices_by_horizon[1:]:
        next_idx = idx - 1
        advantage[idx], gradient[idx, -1] = discount * params[-1], discount
        # The switching cost applies to option 1 when the previous choice was option 2, and vice versa.
        for switch_sign, weight in ((-1.0, discount), (1.0, -discount)):
            design = np.column_stack([x[next_idx], np.full(len(idx), switch_sign)])
            logit = design @ params + advantage[next_idx]
            logit_grad = design + gradient[next_idx]
            prob = logistic(logit)[:, None, None]
            advantage[idx] += weight * np.logaddexp(0, logit)
            gradient[idx] += weight * prob[:, 0] * logit_grad
            hessian[idx] += (
                weight
                * prob
                * (
                    hessian[next_idx]
                    + (1 - prob) * logit_grad[:, None] * logit_grad[..., None]
                )
            )
    return advantage, gradient, hessian
