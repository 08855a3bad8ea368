"""Probability distribution and activation functions as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, tanh, when

from ceteris.expressions import Expression, as_column

LOG_SQRT_TWO_PI = 0.5 * math.log(2 * math.pi)

# Hart (1968), approximation 5666: the normal tail is exp(-x^2 / 2) times the ratio of these
# polynomials, highest power first. For x >= FAR_TAIL_THRESHOLD, a continued fraction is used instead.
TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
FAR_TAIL_THRESHOLD = 6.0


def near_tail_ratio(x):
    """Compute the normal Mills ratio (upper tail / PDF) for 0 <= x < FAR_TAIL_THRESHOLD, on a Column or array."""
    return (
        _evaluate_polynomial(TAIL_NUMERATOR, x)
        / _evaluate_polynomial(TAIL_DENOMINATOR, x)
        * math.sqrt(2 * math.pi)
    )


def far_tail_ratio(x):
    """Compute the normal Mills ratio for x >= FAR_TAIL_THRESHOLD using Laplace's continued fraction."""
    fraction = x + 1.0
    for depth in range(8, 0, -1):
        fraction = x + float(depth) / fraction
    return 1.0 / fraction


def normal_pdf(z: Expression) -> Column:
    """Compute the standard normal PDF."""
    z = as_column(z)
    return exp(z * -0.5 * z - LOG_SQRT_TWO_PI)


def normal_cdf(z: Expression) -> Column:
    """Compute the standard normal CDF. ``z`` is referenced many times, so pass a plain column."""
    z = as_column(z)
    x = F.abs(z)
    tail = normal_pdf(z) * when(x < FAR_TAIL_THRESHOLD, near_tail_ratio(x)).otherwise(
        far_tail_ratio(x)
    )
    return when(z < 0, tail).otherwise(1.0 - tail)


def sigmoid(z: Expression) -> Column:
    """Compute the logistic CDF."""
    return 1.0 / (1.0 + exp(-as_column(z)))


def scaled_tanh(z: Expression, bound: float) -> Column:
    """Apply tanh, scaled to the range from ``-bound`` to ``bound``."""
    return tanh(as_column(z)) * bound


def zero_below(value: Expression, threshold: float = 1e-12) -> Column:
    """Replace values with magnitude below ``threshold`` with 0 to suppress floating-point noise."""
    value = as_column(value)
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def _evaluate_polynomial(coefficients, x):
    value = coefficients[0]
    for coefficient in coefficients[1:]:
        value = x * value + coefficient
    return value
