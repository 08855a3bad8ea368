"""Multinomial and ordered choice models for outcomes with more than two categories."""

import math
from statistics import NormalDist
from typing import Any, Literal

import numpy as np
from pyspark.sql import DataFrame

from ceteris.expressions import Expression, Terms, as_terms, literal, quoted
from ceteris.features.dummies import collect_factor_levels
from ceteris.models.distributions import logistic, normal_log_cdf, normal_log_pdf
from ceteris.models.estimates import INTERCEPT, Estimates, IndexModel, NoFit
from ceteris.models.likelihood import Whitening, maximize_likelihood, weighted_gram
from ceteris.models.moments import Moments
from ceteris.models.rows import NumericRows

MAX_CATEGORIES = 500
# Finite substitute for the infinite outer cutpoints; both CDFs evaluate to exactly 0 or 1 at this magnitude.
_OUTER_CUTPOINT = 1e4


def multinomial_logit(
    df: DataFrame, outcome: str, terms: Terms
) -> dict[Any, IndexModel]:
    """Jointly fit a log-odds equation for each alternative, using the smallest as the reference category."""
    terms = as_terms(terms)
    with _encode_outcome(
        df, outcome, terms, levels := _collect_outcome_levels(df, outcome)
    ).cached() as rows:
        codes, _, moments = _summarize_categories(rows)
        whitening = Whitening.of(moments)
        n_coefs = len(terms) + 1
        n_equations = len(codes) - 1

        def compute_likelihood_sums(block: np.ndarray, parameters: np.ndarray) -> tuple:
            x = whitening.design(block[:, 1:])
            is_chosen = block[:, :1] == codes[1:]
            logits = x @ parameters.reshape(n_equations, n_coefs).T
            log_normalizer = np.logaddexp.reduce(logits, axis=1, initial=0.0)
            probs = np.exp(logits - log_normalizer[:, None])
            weighted_x = (probs[:, :, None] * x[:, None, :]).reshape(len(x), -1)
            block_diagonal = np.kron(
                np.eye(n_equations), np.ones((n_coefs, n_coefs))
            ) * np.tile(weighted_x.T @ x, n_equations)
            return (
                logits[is_chosen].sum() - log_normalizer.sum(),
                ((is_chosen - probs).T @ x).ravel(),
                block_diagonal - weighted_x.T @ weighted_x,
            )

        mle = maximize_likelihood(
            rows, compute_likelihood_sums, np.zeros(n_equations * n_coefs)
        )

    equations = {}
    for code, selector in zip(codes[1:], np.eye(n_equations)):
        equation_mle = mle.transformed(np.kron(selector, whitening.to_raw()))
        equations[levels[code]] = IndexModel(
            coefficients=dict(
                zip([INTERCEPT, *terms], equation_mle.estimates.tolist())
            ),
            covariance=equation_mle.covariance,
            n_obs=moments.n,
            statistics={"log_lik": mle.log_lik},
            terms=terms,
        )
    return equations


def ordered_choice(
    df: DataFrame, outcome: str, terms: Terms, link: Literal["logit", "probit"]
) -> Estimates:
    """Estimate the slopes and cutpoints (named like 'cut_2') of the model P(outcome <= c) = F(cut_c - index)."""
    terms = as_terms(terms)
    cdf_and_derivatives, quantile = {
        "logit": (_logistic_cdf_and_derivatives, _log_odds),
        "probit": (_normal_cdf_and_derivatives, NormalDist().inv_cdf),
    }[link]
    with _encode_outcome(
        df, outcome, terms, levels := _collect_outcome_levels(df, outcome)
    ).cached() as rows:
        codes, counts, moments = _summarize_categories(rows)
        whitening = Whitening.of(moments)
        n_slopes = len(terms)
        n_cutpoints = len(codes) - 1

        def compute_likelihood_sums(block: np.ndarray, parameters: np.ndarray) -> tuple:
            x = whitening.design(block[:, 1:])[:, 1:]
            category = np.searchsorted(codes, block[:, 0])
            cutpoints = np.concatenate(
                [[-_OUTER_CUTPOINT], parameters[n_slopes:], [_OUTER_CUTPOINT]]
            )
            lower, upper = (
                cutpoints[category + offset] - x @ parameters[:n_slopes]
                for offset in (0, 1)
            )
            d_lower, d_upper = (
                np.hstack([-x, np.eye(n_cutpoints + 2)[category + offset, 1:-1]])
                for offset in (0, 1)
            )
            # Reflect into the lower tail to avoid catastrophic cancellation when subtracting probabilities.
            sign = np.where(lower + upper > 0, -1, 1)
            cdf_lower, pdf_lower, dpdf_lower = cdf_and_derivatives(sign * lower)
            cdf_upper, pdf_upper, dpdf_upper = cdf_and_derivatives(sign * upper)
            probs = sign * (cdf_upper - cdf_lower)
            scores = (pdf_upper / probs)[:, None] * d_upper - (pdf_lower / probs)[
                :, None
            ] * d_lower
            curvature = weighted_gram(d_upper, sign * dpdf_upper / probs)
            curvature -= weighted_gram(d_lower, sign * dpdf_lower / probs)
            return (
                np.log(probs).sum(),
                scores.sum(axis=0),
                scores.T @ scores - curvature,
            )

        initial_parameters = [0.0] * n_slopes + [
            quantile(share) for share in np.cumsum(counts)[:-1] / moments.n
        ]
        mle = maximize_likelihood(
            rows, compute_likelihood_sums, np.array(initial_parameters)
        )

    to_raw = np.eye(n_slopes + n_cutpoints)
    to_raw[:n_slopes, :n_slopes] = whitening.matrix
    to_raw[n_slopes:, :n_slopes] = whitening.mean @ whitening.matrix
    mle = mle.transformed(to_raw)
    names = [*terms, *(f"cut_{levels[code]}" for code in codes[:-1])]
    return Estimates(
        coefficients=dict(zip(names, mle.estimates.tolist())),
        covariance=mle.covariance,
        n_obs=moments.n,
        statistics={"log_lik": mle.log_lik},
    )


def _collect_outcome_levels(df: DataFrame, outcome: str) -> list:
    levels = collect_factor_levels(df, [outcome], MAX_CATEGORIES)[outcome]
    if len(levels) < 2:
        raise NoFit("the outcome never varies")
    return levels


def _encode_outcome(
    df: DataFrame, outcome: str, terms: dict[str, Expression], levels: list
) -> NumericRows:
    code_expr = f"array_position(array({', '.join(map(literal, levels))}), {quoted(outcome)}) - 1"
    return NumericRows.of(df, [code_expr, *terms.values()])


def _summarize_categories(rows: NumericRows) -> tuple[np.ndarray, list[int], Moments]:
    """Return the category codes present in complete rows, their row counts, and the pooled moments of the terms."""
    moments_by_code = Moments.by_label(rows)
    if len(moments_by_code) < 2:
        raise NoFit("the outcome never varies among complete rows")
    return (
        np.array(list(moments_by_code)),
        [moments.n for moments in moments_by_code.values()],
        Moments.pooled(moments_by_code.values()),
    )


def _log_odds(share: float) -> float:
    return math.log(share / (1 - share))


def _logistic_cdf_and_derivatives(z: np.ndarray) -> tuple:
    """Return the logistic CDF and its first two derivatives."""
    cdf = logistic(z)
    pdf = cdf * logistic(-z)
    return cdf, pdf, pdf * (1 - 2 * cdf)


def _normal_cdf_and_derivatives(z: np.ndarray) -> tuple:
    """Return the standard normal CDF and its first two derivatives."""
    pdf = np.exp(normal_log_pdf(z))
    return np.exp(normal_log_cdf(z)), pdf, -z * pdf
