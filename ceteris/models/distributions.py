"""Vectorised distribution functions and p-values for test statistics."""

import itertools
import math

import numpy as np

from ceteris.functions.probability import (
    FAR_TAIL_THRESHOLD,
    LOG_SQRT_TWO_PI,
    far_tail_ratio,
    near_tail_ratio,
)

MIN_P_VALUE = 1e-12
# Beyond this many residual degrees of freedom, t and F match their limiting distributions to the precision of lgamma.
MAX_DEGREES_OF_FREEDOM = 1e8


def logistic(z: np.ndarray) -> np.ndarray:
    """Compute the logistic CDF. Numerically stable in both tails."""
    exp_neg_abs = np.exp(-np.abs(z))
    return np.where(z < 0, exp_neg_abs, 1) / (1 + exp_neg_abs)


def normal_log_pdf(z: np.ndarray) -> np.ndarray:
    return -0.5 * z * z - LOG_SQRT_TWO_PI


def normal_log_cdf(z: np.ndarray) -> np.ndarray:
    """Compute the log of the standard normal CDF, staying finite for extreme values of ``z``."""
    x = np.abs(z)
    ratio = near_tail_ratio(np.minimum(x, FAR_TAIL_THRESHOLD))
    ratio[x >= FAR_TAIL_THRESHOLD] = far_tail_ratio(x[x >= FAR_TAIL_THRESHOLD])
    log_tail = normal_log_pdf(x) + np.log(ratio)
    return np.where(z < 0, log_tail, np.log1p(-np.exp(log_tail)))


def inverse_mills(z: np.ndarray) -> np.ndarray:
    """Compute the inverse Mills ratio: the standard normal PDF divided by the CDF."""
    return np.exp(normal_log_pdf(z) - normal_log_cdf(z))


def two_sided_p_value(statistic: float, df: float | None = None) -> float:
    """Return the two-sided p-value under Student's t, or the standard normal if ``df`` is None."""
    if df is None:
        return _zero_small_p_value(math.erfc(abs(statistic) / math.sqrt(2)))
    return f_p_value(statistic**2, 1, df)


def critical_value(level: float, df: float | None = None) -> float:
    """Return the two-sided t critical value at confidence ``level``, or the normal one if ``df`` is None."""
    if not 0 < level < 1 - MIN_P_VALUE:
        raise ValueError("the level must lie between 0 and 1")
    low, high = 1e-100, 1e100
    while high > low * (1 + 1e-13):
        middle = math.sqrt(low * high)
        low, high = (
            (middle, high)
            if two_sided_p_value(middle, df) > 1 - level
            else (low, middle)
        )
    return high


def f_p_value(statistic: float, df1: float, df2: float) -> float:
    """Return the upper-tail probability of the F distribution."""
    df2 = min(df2, max(MAX_DEGREES_OF_FREEDOM, MAX_DEGREES_OF_FREEDOM * df1 / 100))
    denom = df2 + df1 * statistic
    return _zero_small_p_value(
        _incomplete_beta(df2 / 2, df1 / 2, df2 / denom, df1 * statistic / denom)
    )


def _zero_small_p_value(p_value: float) -> float:
    return 0.0 if p_value < MIN_P_VALUE else p_value


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Evaluate the regularised incomplete beta function at ``x`` using Lentz's continued fraction method."""
    if x == 0:
        return 0.0
    if x > (a + 1) / (a + b + 2):
        return 1 - _incomplete_beta(b, a, min(one_minus_x, (b + 1) / (a + b + 2)), x)
    log_prefactor = (
        math.lgamma(a + b)
        - math.lgamma(a)
        - math.lgamma(b)
        + a * math.log(x)
        + b * math.log(one_minus_x)
    )
    fraction, c, d = 1.0, 1.0, 0.0
    for step in itertools.count(1):
        m = step // 2
        term = (
            (-(a + m) * (a + b + m) if step % 2 else m * (b - m))
            * x
            / ((a + step - 1) * (a + step))
        )
        d = 1 / (1 + term * d or 1e-300)
        c = 1 + term / c or 1e-300
        fraction *= c * d
        if not abs(c * d - 1) > 1e-15:
            return math.exp(log_prefactor) / (a * fraction)
