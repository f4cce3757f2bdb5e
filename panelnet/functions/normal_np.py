"""Normal distribution functions in NumPy with relative accuracy in both tails.

Used inside Arrow-batched tasks, where probabilities of narrow boxes far out in
a tail must keep their relative accuracy: the complementary error function
below has fractional error under 1.2e-7 everywhere (the Chebyshev fit published
in Numerical Recipes), and the inverse is Acklam's rational approximation.
``upper_tail`` is slower and exact to about 1e-15, for probabilities that are shown.
"""

from __future__ import annotations

import numpy as np

from .normal import HART_DEN, HART_NUM, HART_SWITCH, SQRT_2PI

# Coefficients of the erfc Chebyshev fit, t = 1 / (1 + z / 2), lowest order first.
ERFC_COEFFS = (
    -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
    0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
)

# Acklam's rational approximation of the normal quantile: central (a, b) and tail (c, d) coefficients.
ACKLAM_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
ACKLAM_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01, -1.328068155288572e01)
ACKLAM_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
ACKLAM_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)
ACKLAM_LOW = 0.02425

SQRT2 = np.sqrt(2.0)
SQRT2PI = np.sqrt(2.0 * np.pi)


def erfc(x):
    x = np.asarray(x, dtype=float)
    z = np.abs(x)
    t = 1.0 / (1.0 + 0.5 * z)
    poly = np.zeros_like(t)
    for c in reversed(ERFC_COEFFS[1:]):
        poly = np.multiply(np.add(poly, c, out=poly), t, out=poly) if poly.ndim else (poly + c) * t
    r = t * np.exp(-z * z + ERFC_COEFFS[0] + poly)
    return np.where(x >= 0, r, 2.0 - r)


def cdf(z):
    """P(Z <= z)."""
    return 0.5 * erfc(-np.asarray(z, dtype=float) / SQRT2)


def sf(z):
    """P(Z >= z), accurate far in the upper tail."""
    return 0.5 * erfc(np.asarray(z, dtype=float) / SQRT2)


def upper_tail(z: np.ndarray) -> np.ndarray:
    """P(Z >= z), as ``normal.upper_tail`` computes it.  NaN counts as larger than any number."""
    a = np.abs(z)
    with np.errstate(all="ignore"):
        e = np.exp(-a * a / 2.0)
        near = e * _poly(HART_NUM, a) / _poly(HART_DEN, a)
        frac = a + 0.65
        for k in (4.0, 3.0, 2.0, 1.0):
            frac = a + k / frac
        tail = np.where(a < HART_SWITCH, near, e / frac / SQRT_2PI)
    tail[~(a <= 37.0)] = 0.0
    return np.where(z < 0, 1.0 - tail, tail)


def pdf(z):
    z = np.asarray(z, dtype=float)
    return np.exp(-0.5 * z * z) / SQRT2PI


def box(a, b):
    """P(a <= Z <= b); an interval above the mean is mirrored below it, so the two
    CDF values are small and their difference keeps its relative accuracy."""
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    flip = a > 0
    return np.clip(cdf(np.where(flip, -a, b)) - cdf(np.where(flip, -b, a)), 0.0, 1.0)


def _poly(coeffs, x):
    out = np.zeros_like(x)
    for c in coeffs:
        out = out * x + c
    return out


def ppf(p):
    """Standard normal quantile of ``p`` in (0, 1), relative error below 1.2e-9."""
    p = np.clip(np.asarray(p, dtype=float), 1e-300, 1.0 - 1e-16)
    q = np.minimum(p, 1.0 - p)
    tail = q < ACKLAM_LOW
    c = np.where(tail, 0.0, q - 0.5)
    s = c * c
    lower = np.asarray(c * _poly(ACKLAM_A, s) / (_poly(ACKLAM_B, s) * s + 1.0))  # quantile of q (<= 0.5)
    r = np.sqrt(-2.0 * np.log(q[tail]))
    lower[tail] = _poly(ACKLAM_C, r) / (_poly(ACKLAM_D, r) * r + 1.0)
    return np.where(p <= 0.5, lower, -lower)


def lattice(n: int, dims: int, periodize: bool = True) -> np.ndarray:
    """``n`` points of a rank-1 lattice in ``[0, 1)^dims`` (Richtmyer: multiples of
    square roots of primes), shifted off the corners.  With ``periodize`` the
    baker's (tent) transform ``1 - |2u - 1|`` is applied, which makes a smooth
    integrand periodic and the lattice rule converge much faster."""
    primes = [2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43, 47, 53, 59, 61, 67, 71]
    if dims > len(primes):
        raise ValueError("too many dimensions for the lattice")
    i = np.arange(1, n + 1, dtype=float)[:, None]
    alpha = np.sqrt(np.asarray(primes[:dims], dtype=float))[None, :]
    u = np.mod(i * alpha + 0.5 / n, 1.0)
    return 1.0 - np.abs(2.0 * u - 1.0) if periodize else u
