"""Conditional probabilities of a joint normal law given interval evidence, per report.

Each report brings its own evidence: for every evidence node an interval
``[lo, hi]`` (a point when ``lo == hi``, missing when null), and for every
target node a few event intervals.  The answer is
``P(target in event | evidence)`` where the evidence is the intersection
(``all``) or the union (``any``) of its intervals.

Reports are handled in Arrow batches (``mapInPandas``), grouped inside the batch
by which evidence is a point, an interval or missing:

* point evidence is conditioned on exactly (a linear update of the mean);
* interval evidence is integrated by sequential conditioning (Genz 1992), which stays
  accurate for narrow intervals far in a tail where sampling would almost never land:
  over a few Gauss-Legendre points per interval, the more the wider it is, and over a
  fixed rank-1 lattice where that would take too many;
* a union of intervals is expanded by inclusion and exclusion over its subsets.

The points depend on the report alone, so results do not depend on partitioning.
"""

from __future__ import annotations

import itertools

import numpy as np

from ..functions import normal_np as nn
from .gaussian import JointNormal

ALL, ANY = "all", "any"
DEFAULT_POINTS = 1024
# Rows times points that are worked on at once; arrays of this size stay in a processor's cache.
MOST_VALUES = 2**14
# Points for an interval up to each width, in standard deviations; beyond the last, the lattice is used.
WIDEST = (0.03, 0.4, 1.2, 2.5, 5.0)
GRID_ORDERS = (1, 2, 3, 5, 8)


def _evidence_terms(mu_b, cov_bb, lo_b, hi_b, mu_t, cov_tb, var_t, ev_lo, ev_hi, u, share):
    """Box probability of the evidence and of each target event jointly with it.

    mu_b (R, k) evidence means; cov_bb (k, k); lo_b, hi_b (R, k); mu_t (R, T)
    target means; cov_tb (T, k); var_t (T,); ev_lo, ev_hi (R, T, E); u (N, k) points
    of the unit cube and share (N,) their weights, which add up to 1.
    Returns p_a (R,) and p_ea (R, T, E).
    """
    r_count, k = lo_b.shape
    n = u.shape[0]
    if k == 0:
        sd = np.sqrt(np.maximum(var_t, 0.0))[None, :, None]
        p_e = _event_prob(mu_t[:, :, None], sd, ev_lo, ev_hi)
        return np.ones(r_count), p_e
    chol = np.linalg.cholesky(cov_bb + np.eye(k) * 1e-300)
    weight = np.ones((r_count, n))
    ys = []
    for i in range(k):
        # The first interval's bounds do not depend on the sample: one value per row.
        a = (lo_b[:, i] - mu_b[:, i])[:, None]
        b = (hi_b[:, i] - mu_b[:, i])[:, None]
        for j in np.flatnonzero(chol[i, :i]):  # bounds stay one value per row while the evidence is independent
            a, b = a - chol[i, j] * ys[j], b - chol[i, j] * ys[j]
        a, b = a / chol[i, i], b / chol[i, i]
        # Work in the lower tail: an interval above the mean is mirrored, so both CDF
        # values stay small and keep their relative accuracy.
        flip = a > 0
        lo_z = np.where(flip, -b, a)
        hi_z = np.where(flip, -a, b)
        c_lo, c_hi = nn.cdf(lo_z), nn.cdf(hi_z)
        weight = weight * np.clip(c_hi - c_lo, 0.0, 1.0)
        with np.errstate(invalid="ignore", over="ignore"):
            z = nn.ppf(np.clip(c_lo + u[None, :, i] * (c_hi - c_lo), 1e-300, 1.0 - 1e-16))
        z = np.where(np.isfinite(z), z, np.where(np.isfinite(hi_z), hi_z, lo_z))
        y = np.where(flip, -z, z)
        ys.append(np.broadcast_to(y, (r_count, n)))
    y_all = np.stack(ys, axis=-1)  # (R, N, k)
    w = np.linalg.solve(cov_bb, cov_tb.T)  # (k, T)
    g = chol.T @ w  # (k, T)
    cond_var = var_t - np.einsum("tk,kt->t", cov_tb, w)
    sd = np.sqrt(np.maximum(cond_var, 0.0))
    means = mu_t[:, None, :] + y_all @ g  # (R, N, T)
    p_a = weight @ share
    p_ea = np.empty(ev_lo.shape)
    for t in range(ev_lo.shape[1]):
        for e in range(ev_lo.shape[2]):
            pe = _event_prob(means[:, :, t], sd[t], ev_lo[:, t, e][:, None], ev_hi[:, t, e][:, None])
            p_ea[:, t, e] = (weight * pe) @ share
    return p_a, p_ea


def _event_prob(mean, sd, lo, hi):
    if np.ndim(sd) == 0 and sd > 0:
        if np.isneginf(lo).all():
            return nn.cdf((hi - mean) / sd)
        if np.isposinf(hi).all():
            return nn.sf((lo - mean) / sd)
    with np.errstate(divide="ignore", invalid="ignore"):
        za = (lo - mean) / sd
        zb = (hi - mean) / sd
    inside = ((lo <= mean) & (mean <= hi)).astype(float)
    p = nn.box(np.nan_to_num(za, nan=0.0, posinf=np.inf, neginf=-np.inf), np.nan_to_num(zb, nan=0.0, posinf=np.inf, neginf=-np.inf))
    p = np.where(np.broadcast_to(sd, p.shape) > 0, p, np.broadcast_to(inside, p.shape))
    return np.where(np.broadcast_to(hi > lo, p.shape), p, 0.0)


def _grid(order: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Gauss-Legendre points of the unit cube, ``order`` of them along each of ``k`` dimensions, with their weights."""
    x, w = np.polynomial.legendre.leggauss(order)
    points = np.stack([g.ravel() for g in np.meshgrid(*[(x + 1) / 2] * k, indexing="ij")], axis=1)
    return points, np.prod([g.ravel() for g in np.meshgrid(*[w / 2] * k, indexing="ij")], axis=0)


def _orders(cov: np.ndarray, lo_b: np.ndarray, hi_b: np.ndarray, points: int) -> np.ndarray:
    """(R,) points that each row's intervals need, 0 where all of them together would take more than ``points``.

    What counts is the width against the standard deviation that the earlier intervals
    leave, and how far the interval moves a target's mean against the target's own.
    """
    k = lo_b.shape[1]
    chol = np.linalg.cholesky(cov[:k, :k] + np.eye(k) * 1e-300)
    gain = chol.T @ np.linalg.solve(cov[:k, :k], cov[k:, :k].T)
    left = np.diag(cov)[k:] - (gain**2).sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        reach = np.fmax(1.0, (np.abs(gain) / np.sqrt(np.maximum(left, 0.0))).max(axis=1))
    width = ((hi_b - lo_b) / np.diag(chol) * reach).max(axis=1)
    orders = np.append(GRID_ORDERS, 0)[np.searchsorted(WIDEST, width)]
    return np.where(orders.astype(float) ** k <= points, orders, 0)


def _ordered_terms(cmean, cov, lo_b, hi_b, ev_lo, ev_hi, points):
    """``_evidence_terms`` with the points that each row needs.

    On the lattice, a row's intervals are integrated most restrictive first (smallest
    marginal probability first, as Genz and Bretz advise): the weight of the later
    steps then varies little across the sample, even far in a tail.
    """
    nb = lo_b.shape[1]
    p_a, p_ea = np.empty(lo_b.shape[0]), np.empty(ev_lo.shape)

    def solve(rows, order, u, share):
        full = [*order, *range(nb, cov.shape[0])]
        c = cov[np.ix_(full, full)]
        for some in np.array_split(rows, 1 + rows.size * len(u) // MOST_VALUES):
            m = cmean[np.ix_(some, full)]
            p_a[some], p_ea[some] = _evidence_terms(
                m[:, :nb], c[:nb, :nb], lo_b[np.ix_(some, order)], hi_b[np.ix_(some, order)], m[:, nb:], c[nb:, :nb], np.diag(c)[nb:],
                ev_lo[some], ev_hi[some], u, share,
            )

    if nb == 0:
        solve(np.arange(len(p_a)), [], np.empty((1, 0)), None)
        return p_a, p_ea
    needed = _orders(cov, lo_b, hi_b, points)
    for order in set(needed[needed > 0].tolist()):
        solve(np.flatnonzero(needed == order), list(range(nb)), *_grid(order, nb))
    wide = np.flatnonzero(needed == 0)
    sd = np.sqrt(np.diag(cov)[:nb])
    marginal = nn.box((lo_b[wide] - cmean[wide, :nb]) / sd, (hi_b[wide] - cmean[wide, :nb]) / sd)
    orders = np.argsort(marginal, axis=1, kind="stable")
    for order in {tuple(o) for o in orders.tolist()}:
        solve(wide[(orders == np.asarray(order)).all(axis=1)], list(order), nn.lattice(points, nb), np.full(points, 1 / points))
    return p_a, p_ea


def _condition(joint: JointNormal, keep, given):
    """Gain and covariance of ``keep`` given exact values of ``given``."""
    ik, ig = joint.index(keep), joint.index(given)
    s_kk = joint.cov[np.ix_(ik, ik)]
    if not ig:
        return np.zeros((len(ik), 0)), s_kk
    s_kg = joint.cov[np.ix_(ik, ig)]
    s_gg = joint.cov[np.ix_(ig, ig)]
    gain = np.linalg.solve(s_gg, s_kg.T).T
    return gain, s_kk - gain @ s_kg.T


def conditional(
    joint: JointNormal,
    targets: list[str],
    ev_lo: np.ndarray,
    ev_hi: np.ndarray,
    evidence: list[str],
    lo: np.ndarray,
    hi: np.ndarray,
    mode: str = ALL,
    points: int = DEFAULT_POINTS,
) -> np.ndarray:
    """``P(target t in [ev_lo, ev_hi] | evidence)`` as an (R, T, E) array; NaN where
    the evidence has zero probability.

    ``lo``/``hi`` are (R, k) evidence bounds (NaN: missing); ``ev_lo``/``ev_hi`` are
    (R, T, E) event bounds.
    """
    if mode not in (ALL, ANY):
        raise ValueError(f"unknown evidence mode {mode!r}")
    r_count, k = lo.shape
    out = np.full(ev_lo.shape, np.nan)
    missing = np.isnan(lo) | np.isnan(hi)
    point = ~missing & (lo == hi)
    status = np.where(missing, 0, np.where(point, 1, 2))
    if mode == ANY:
        status = np.where(status == 1, 0, status)
    mu = joint.mean
    it = joint.index(targets)
    ie = joint.index(evidence)
    for pattern in {tuple(row) for row in status.tolist()}:
        rows = np.flatnonzero((status == np.asarray(pattern)).all(axis=1))
        pts = [i for i in range(k) if pattern[i] == 1]
        boxes = [i for i in range(k) if pattern[i] == 2]
        if mode == ALL:
            subsets = [(1.0, boxes)]
        elif boxes:
            subsets = [
                ((-1.0) ** (len(s) + 1), list(s))
                for size in range(1, len(boxes) + 1)
                for s in itertools.combinations(boxes, size)
            ]
        else:
            subsets = [(1.0, [])]
        num = np.zeros((rows.size,) + ev_lo.shape[1:])
        den = np.zeros(rows.size)
        for sign, sub in subsets:
            keep = [evidence[i] for i in sub] + list(targets)
            given = [evidence[i] for i in pts]
            gain, cov = _condition(joint, keep, given)
            base = np.concatenate([mu[[ie[i] for i in sub]], mu[it]])
            if pts:
                x_p = lo[np.ix_(rows, pts)]
                mu_p = mu[[ie[i] for i in pts]]
                cmean = base[None, :] + (x_p - mu_p[None, :]) @ gain.T
            else:
                cmean = np.broadcast_to(base, (rows.size, base.size)).copy()
            p_a, p_ea = _ordered_terms(cmean, cov, lo[np.ix_(rows, sub)], hi[np.ix_(rows, sub)], ev_lo[rows], ev_hi[rows], points)
            den += sign * p_a
            num += sign * p_ea
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = num / den[:, None, None]
        ratio = np.where((den > 1e-300)[:, None, None], np.clip(ratio, 0.0, 1.0), np.nan)
        if mode == ANY and not boxes:
            # Evidence given only as zero-width intervals makes an empty union.
            empty = (~missing[rows]).any(axis=1)
            ratio[empty] = np.nan
        out[rows] = ratio
    return out


def relative_band(v: np.ndarray, rel_tol: float = 0.05, abs_tol: float = 0.0):
    """``v +- max(rel_tol |v|, abs_tol)`` as (lo, hi); NaN for a missing value."""
    half = np.maximum(rel_tol * np.abs(v), abs_tol)
    return v - half, v + half
