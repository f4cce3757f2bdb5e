"""Normal and Student-t distribution functions, as Spark columns and in Python.

Spark has no ``erf``.  The normal tail is written with Hart's double-precision
rational approximation, in the form published by West (2005): a ratio of
polynomials times ``exp(-z^2/2)`` up to 7.07 and a continued fraction beyond.
It computes the tail itself rather than ``1 - cdf``, so it keeps its relative
accuracy far out, and it agrees with the exact function to about 1e-15, so
probabilities rounded to a few places do not flip.  Quantiles of fixed
probabilities are literals from the standard library.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's approximation of P(Z <= -x) for 0 <= x < 7.07: numerator and denominator
# polynomial coefficients, highest power first.
HART_NUM = (
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
)
HART_DEN = (
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
)
HART_SWITCH = 7.07106781186547
SQRT_2PI = 2.506628274631


def _horner(x: Column, coeffs) -> Column:
    out = F.lit(coeffs[0])
    for c in coeffs[1:]:
        out = out * x + F.lit(c)
    return out


def _lower_tail_of_abs(a: Column) -> Column:
    """P(Z <= -a) for a >= 0."""
    e = F.exp(-a * a / F.lit(2.0))
    near = e * _horner(a, HART_NUM) / _horner(a, HART_DEN)
    frac = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = a + F.lit(k) / frac
    far = e / frac / F.lit(SQRT_2PI)
    return F.when(a > F.lit(37.0), F.lit(0.0)).when(a < F.lit(HART_SWITCH), near).otherwise(far)


def upper_tail(z: Column) -> Column:
    """P(Z >= z) for a standard normal Z, as a column expression."""
    tail = _lower_tail_of_abs(F.abs(z))
    return F.when(z >= 0, tail).otherwise(F.lit(1.0) - tail)


def cdf(z: Column) -> Column:
    """P(Z <= z) for a standard normal Z, as a column expression."""
    return upper_tail(-z)


def quantile(p: float) -> float:
    """Standard normal quantile of a fixed probability."""
    return NormalDist().inv_cdf(p)


# ---------------------------------------------------------------------------
# Student t, for confidence intervals and partial-correlation tests.


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _betacf(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    """P(T <= t) for Student's t with ``df`` degrees of freedom."""
    if math.isinf(df):
        return NormalDist().cdf(t)
    x = df / (df + t * t)
    tail = 0.5 * betainc(df / 2.0, 0.5, x)
    return 1.0 - tail if t > 0 else tail


def t_quantile(q: float, df: float) -> float:
    """Student t quantile by bisection on ``t_cdf`` (monotone, exact to 1e-12)."""
    if not 0.0 < q < 1.0:
        raise ValueError("q must lie in (0, 1)")
    if df <= 0:
        return float("nan")
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > q:
        lo *= 2.0
    while t_cdf(hi, df) < q:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)
