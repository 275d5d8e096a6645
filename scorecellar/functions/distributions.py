"""Tail probabilities missing from Spark SQL, numerically stable for counts in the trillions."""

import math
from itertools import count

_TINY = 1e-300

# Nodes and relative weights for double-exponential quadrature from 0 to infinity.
_QUADRATURE_POINTS = [
    (place := math.exp(t - math.exp(-t)), place * (1 + math.exp(-t)))
    for t in (step / 16 for step in range(-80, 81))
]


def _stirling_error(z: float) -> float:
    if z > 30:
        return (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    return math.lgamma(z) - (z - 0.5) * math.log(z) + z - 0.5 * math.log(math.tau)


def _log_ratio(value: float, base: float, difference: float) -> float:
    return (
        math.log1p(difference / base)
        if abs(difference) < base / 2
        else math.log(value / base)
    )


def _beta_prefactor(x: float, a: float, b: float) -> float:
    """Compute ``x^a (1-x)^b / B(a, b)``, expanded around the mean to avoid cancellation error."""
    total = a + b
    offset = x - a / total
    exponent = a * _log_ratio(x, a / total, offset) + b * _log_ratio(
        1 - x, b / total, -offset
    )
    exponent += _stirling_error(total) - _stirling_error(a) - _stirling_error(b)
    return math.sqrt(a * b / (math.tau * total)) * math.exp(exponent)


def _beta_lower_tail(x: float, a: float, b: float) -> float:
    """Evaluate the DLMF 8.17.22 continued fraction by Lentz's method; fast below the mean."""
    value, c, d = 1.0, 1.0, 0.0
    for step in count(1):
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = numerator * x / ((a + step - 1) * (a + step))
        c = (1 + term / c) or _TINY
        d = 1 / ((1 + term * d) or _TINY)
        value *= c * d
        if step % 2 and abs(c * d - 1) < 1e-14:
            return _beta_prefactor(x, a, b) / (a * value)


def beta_cdf(x: float, a: float, b: float) -> float:
    """Compute the regularised incomplete beta function."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x <= (a + 1) / (a + b + 2):
        return _beta_lower_tail(x, a, b)
    return 1 - _beta_lower_tail(1 - x, b, a)


def beta_quantile(p: float, a: float, b: float) -> float:
    """Invert :func:`beta_cdf` by bisection. Return 1 if ``b`` is zero, or 0 if only ``a`` is."""
    if a == 0 or b == 0:
        return float(b == 0)
    low, high = 0.0, 1.0
    while high - low > 1e-14 * high:
        mid = (low + high) / 2
        low, high = (mid, high) if beta_cdf(mid, a, b) < p else (low, mid)
    return (low + high) / 2


def binomial_upper_tail(successes: float, trials: float, rate: float) -> float:
    """Return the probability of at least ``successes`` in ``trials``."""
    return beta_cdf(rate, successes, trials - successes + 1) if successes else 1.0


def chi_square_upper_tail(statistic: float, df: float) -> float:
    """Compute the upper tail probability for integer degrees of freedom, as a finite sum."""
    half_statistic = statistic / 2
    if half_statistic == 0:
        return 1.0
    num_terms, is_odd = divmod(int(df), 2)
    powers = (k + is_odd / 2 for k in range(num_terms))
    terms = (
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(1.0, is_odd * math.erfc(math.sqrt(half_statistic)) + math.fsum(terms))


def correlation_two_sided_p_value(r: float, n: float) -> float:
    """Return the two-sided Student's t p-value for a correlation ``r`` over ``n`` rows.

    Under the null hypothesis, ``z = atanh(r)`` has a density proportional to
    ``cosh(z) ** (2 - n)``. Integrating it avoids computing ``1 - r * r``, which loses significant
    digits when ``n`` is very large.
    """
    if abs(r) >= 1:
        return 0.0
    df = n - 2

    def density(z: float) -> float:
        return math.exp(-df * math.log1p(2 * math.sinh(z / 2) ** 2))

    def integrate_tail(z: float) -> float:
        return math.fsum(
            weight * density(z + node / df**0.5) for node, weight in _QUADRATURE_POINTS
        )

    return integrate_tail(math.atanh(abs(r))) / integrate_tail(0.0)
