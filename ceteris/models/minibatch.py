"""Mini-batch gradient descent for least squares on factors with too many levels for a cross-product matrix."""

import logging
from collections import deque
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ceteris.expressions import Expression, as_column
from ceteris.features.dummies import collect_factor_levels
from ceteris.frames import create_local_df
from ceteris.functions.random import random_label
from ceteris.models.estimates import INTERCEPT, Estimates, NoFit
from ceteris.models.rows import NumericRows
from ceteris.workspace import checkpoint

log = logging.getLogger(__name__)

MAX_TERMS = 1_000_000
MOMENTUM_EPOCHS = 4
# Changes in the error below this fraction of the sum of squared outcomes are rounding noise.
ROUNDOFF_TOLERANCE = 1e-14

_BATCH, _COUNT, _MEAN, _SQUARES, _FIRST_TERM = range(5)


def fit_minibatch(
    df: DataFrame,
    outcome: Expression,
    factors: Sequence[str],
    batches: int = 4,
    rate: float = 1.5,
    decay: float = 0.1,
    tolerance: float = 0.005,
    max_epochs: int = 50,
    seed: int = 100,
) -> Estimates:
    """Fit an intercept and a dummy variable per level, named like 'county=Kent', and report the ``mse``.

    The learning rate at step t is ``rate / (1 + decay * t)``, normalised by each term's row count so that rare
    levels converge as fast as common ones. Gradients are variance-reduced (Johnson and Zhang, 2013): each batch's
    deviation from the full gradient at the start of the epoch is subtracted, so a batch with many duplicates cannot
    bias the fit. Training stops once the relative change in the error is within ``tolerance``. Rows with the same
    batch and levels are pre-aggregated, which leaves every gradient unchanged.
    """
    term_names, cells = _aggregate_batch_cells(df, outcome, factors, batches, seed)
    with cells.cached() as blocks:
        estimates = np.zeros(len(term_names))
        if (
            initial_sums := _compute_residual_sums(blocks, estimates, range(batches))
        ) is None:
            raise NoFit("there are no complete rows")
        outcome_sums, batch_counts, total_ss = initial_sums
        counts = batch_counts.sum(axis=0)
        estimates[0] = outcome_sums[:, 0].sum() / counts[0]
        # Each row updates the intercept and one level per factor, so split the step size between them.
        scales = 1 / np.maximum(batch_counts, counts / batches) / (len(factors) + 1)

        steps, prev_sse, history = 0, np.inf, deque(maxlen=MOMENTUM_EPOCHS)
        while True:
            residuals, _, sse = _compute_residual_sums(
                blocks, estimates, range(batches)
            )
            estimates, residuals, sse = _apply_momentum(
                estimates, residuals, sse, history
            )
            history.append((estimates, residuals))
            converged = bool(
                abs(prev_sse - sse) <= tolerance * sse + ROUNDOFF_TOLERANCE * total_ss
            )
            if converged or steps >= max_epochs * batches:
                break
            batch_bias, prev_sse = (
                residuals - residuals.sum(axis=0) * batch_counts / counts,
                sse,
            )
            for batch_id in range(batches):
                gradient = (
                    _compute_residual_sums(blocks, estimates, [batch_id])[0][0]
                    - batch_bias[batch_id]
                )
                estimates = (
                    estimates + rate / (1 + decay * steps) * scales[batch_id] * gradient
                )
                steps += 1
    if not converged:
        log.warning("mini-batch descent had not converged after %d epochs", max_epochs)
    stats = {
        "mse": float(max(sse, 0) / counts[0]),
        "steps": steps,
        "converged": converged,
    }
    return Estimates(
        coefficients=dict(zip(term_names, estimates.tolist())),
        n_obs=int(counts[0]),
        statistics=stats,
    )


def _aggregate_batch_cells(
    df: DataFrame, outcome: Expression, factors: Sequence[str], batches: int, seed: int
) -> tuple[list[str], NumericRows]:
    """Return the term names and one aggregated row per batch and level combination, with its term indices."""
    complete_df = df.select(
        *factors, as_column(outcome).cast("double").alias("_y")
    ).dropna()
    batch_col = random_label(complete_df.columns, batches, seed, "batch").alias(
        "_batch"
    )
    aggs = [
        expr("count(*) AS _count"),
        expr("avg(_y) AS _mean"),
        expr("var_pop(_y) * count(*) AS _squares"),
    ]
    cells_df = checkpoint(complete_df.groupBy(batch_col, *factors).agg(*aggs))

    term_names = [INTERCEPT]
    for factor, levels in collect_factor_levels(cells_df, factors, MAX_TERMS).items():
        lookup_rows = [
            {factor: level, f"_{factor}": i}
            for i, level in enumerate(levels, len(term_names))
        ]
        schema = cells_df.select(factor, lit(0).alias(f"_{factor}")).schema
        cells_df = cells_df.join(
            create_local_df(df.sparkSession, lookup_rows, schema), factor
        )
        term_names += [f"{factor}={level}" for level in levels]
    term_index_exprs = ["0", *(f"_{factor}" for factor in factors)]
    return term_names, NumericRows.of(
        cells_df, ["_batch", "_count", "_mean", "_squares", *term_index_exprs]
    )


def _apply_momentum(
    estimates: np.ndarray, residuals: np.ndarray, sse: float, history: deque
) -> tuple:
    """Extrapolate along the updates since each epoch in ``history``, with step sizes that minimise the error.

    Residual sums are linear in the estimates, so this needs no extra pass over the data.
    """
    if not history:
        return estimates, residuals, sse
    directions = np.array([estimates - past_estimates for past_estimates, _ in history])
    residual_deltas = np.array(
        [residuals - past_residuals for _, past_residuals in history]
    )
    rhs = directions @ residuals.sum(axis=0)
    steps = np.linalg.lstsq(
        -directions @ residual_deltas.sum(axis=1).T, rhs, rcond=1e-10
    )[0]
    return (
        estimates + steps @ directions,
        residuals + np.tensordot(steps, residual_deltas, 1),
        sse - steps @ rhs,
    )


def _compute_residual_sums(
    blocks: NumericRows, estimates: np.ndarray, batches: Sequence[int]
) -> tuple | None:
    """Return the residual sums and row counts by batch and term, and the sum of squared errors."""

    def summarize(block: np.ndarray) -> tuple:
        cells = block[np.isin(block[:, _BATCH], batches)]
        term_idx = cells[:, _FIRST_TERM:].astype(int)
        counts = cells[:, _COUNT]
        residuals = cells[:, _MEAN] - estimates[term_idx].sum(axis=1)
        bins = (
            term_idx
            + len(estimates) * np.searchsorted(batches, cells[:, _BATCH])[:, None]
        )

        def sum_by_term(values: np.ndarray) -> np.ndarray:
            flat = np.bincount(
                bins.ravel(),
                np.repeat(values, term_idx.shape[1]),
                len(batches) * len(estimates),
            )
            return flat.reshape(len(batches), -1)

        return (
            sum_by_term(counts * residuals),
            sum_by_term(counts),
            cells[:, _SQUARES].sum() + counts @ residuals**2,
        )

    return blocks.reduce(summarize)
