"""Sector profiles and sector probabilities under the learned network.

The learned network is linear-Gaussian over the scaled nodes, with the sector as
a numeric node holding its dictionary code; a sector is selected by the band
``code +- 0.5``.  Given that band, the sector node is a truncated normal and every
indicator a normal mixture over it:

* ``sector_profiles`` integrates the mixture with Gauss-Legendre nodes and
  inverts its CDF by bisection -- one row per sector and indicator, so the rows
  are model-sized and run as one small ``mapInPandas`` job;
* ``sector_probability`` needs the union of several indicator ranges, which has
  no closed form, so each sector gets one fixed lattice sample of its conditional
  law (built once per task and cached), and each report averages the indicator
  of its own ranges over that sample.  Reports stream through ``mapInPandas``
  in any partitioning; a sector with a third of all reports costs a third of
  the tasks' time, with no shuffle and no hot task.

Results are converted back to the indicators' own units with the stored min-max
scaling.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import normal_np as nn
from ..operators import encoding, gaussian, scoring
from . import common, features, learning, sector
from .probability import spread

SPEC = common.SPEC
SECTOR_NODE = "sector_code"
BAND = 0.5
# Probabilities of the profile quantiles; 0 and 1 stand for the extremes of this many draws.
PROFILE_PROBS = (0.0, 0.05, 0.95, 1.0)
PROFILE_DRAWS = 1000
GAUSS_LEGENDRE_NODES = 48
SAMPLE_POINTS = 4096


def _profile_probs():
    lo, hi = 1.0 / (PROFILE_DRAWS + 1), PROFILE_DRAWS / (PROFILE_DRAWS + 1.0)
    return [lo if p <= 0 else hi if p >= 1 else p for p in PROFILE_PROBS]


def _truncated_nodes(mu: float, sd: float, lo: float, hi: float):
    """Gauss-Legendre nodes and weights of a normal law truncated to [lo, hi], placed
    in probability space so that narrow or far-out bands are handled alike."""
    x, w = np.polynomial.legendre.leggauss(GAUSS_LEGENDRE_NODES)
    u = 0.5 * (x + 1.0)
    a, b = (lo - mu) / sd, (hi - mu) / sd
    flip = a > 0
    lo_z, hi_z = (-b, -a) if flip else (a, b)
    c_lo, c_hi = nn.cdf(lo_z), nn.cdf(hi_z)
    z = nn.ppf(c_lo + u * (c_hi - c_lo))
    z = -z if flip else z
    return mu + sd * z, 0.5 * w, float(c_hi - c_lo)


def _unscale(value, node, fitted, spread_only=False):
    s = fitted.get(node)
    if s is None or s.min is None or s.max is None:
        return value
    return value * (s.max - s.min) if spread_only else s.min + value * (s.max - s.min)


def profile_rows(joint: gaussian.JointNormal, fitted, rows: pd.DataFrame) -> pd.DataFrame:
    """Mixture law of each (sector, node) row given the sector band."""
    probs = np.asarray(_profile_probs())
    i_s = joint.index([SECTOR_NODE])[0]
    mu_s, var_s = joint.mean[i_s], joint.cov[i_s, i_s]
    out = []
    for r in rows.itertuples():
        s, w, mass = _truncated_nodes(mu_s, np.sqrt(var_s), r.code - BAND, r.code + BAND)
        i_t = joint.index([r.node])[0]
        beta = joint.cov[i_t, i_s] / var_s
        var = max(joint.cov[i_t, i_t] - joint.cov[i_t, i_s] * beta, 0.0)
        means = joint.mean[i_t] + beta * (s - mu_s)
        if mass <= 0:
            out.append((r.sector_code, r.node, None, None, None))
            continue
        mean = float(w @ means)
        sd = float(np.sqrt(var + w @ (means - mean) ** 2))
        if var <= 0:
            qs = [float(np.interp(p, np.cumsum(w), means)) for p in probs]
        else:
            lo = np.full(probs.shape, means.min() - 12 * np.sqrt(var))
            hi = np.full(probs.shape, means.max() + 12 * np.sqrt(var))
            for _ in range(80):
                mid = 0.5 * (lo + hi)
                cdf = (w[None, :] * nn.cdf((mid[:, None] - means[None, :]) / np.sqrt(var))).sum(axis=1)
                lo = np.where(cdf < probs, mid, lo)
                hi = np.where(cdf < probs, hi, mid)
            qs = list(0.5 * (lo + hi))
        out.append((
            r.sector_code, r.node, float(_unscale(mean, r.node, fitted)),
            float(_unscale(sd, r.node, fitted, spread_only=True)),
            [float(_unscale(q, r.node, fitted)) for q in qs],
        ))
    return pd.DataFrame(out, columns=["sector_code", "node", "mean", "sd", "quantiles"])


def sector_profiles(spark: SparkSession, data_dir: str, complete: DataFrame | None = None) -> DataFrame:
    """Each sector's model-based distribution of every later-year indicator, given the
    sector code band, as quantiles in the indicator's own units.  The network learns from
    the ``complete`` windows where they are built already."""
    boot = learning.trained(spark, data_dir, complete)
    joint = gaussian.joint(boot.fits())
    fitted = boot.fitted
    targets = [n for n in SPEC.last_layer_nodes if n in boot.nodes]
    # One row per sector and indicator: the dictionary size times the node count.
    rows = boot.dictionary.select(
        F.col("level").alias("sector_code"), "code", F.explode(F.array(*[F.lit(t) for t in targets])).alias("node")
    )

    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield profile_rows(joint, fitted, pdf)

    return spread(rows).mapInPandas(
        run, "sector_code STRING, node STRING, mean DOUBLE, sd DOUBLE, quantiles ARRAY<DOUBLE>"
    )


class SectorSampler:
    """Lattice samples of the indicators given each sector band, built on demand."""

    def __init__(self, joint: gaussian.JointNormal, nodes: list[str], points: int = SAMPLE_POINTS):
        self.joint, self.nodes, self.points = joint, nodes, points
        self.u = nn.lattice(points, len(nodes) + 1)
        i_s = joint.index([SECTOR_NODE])[0]
        i_x = joint.index(nodes)
        self.mu_s, self.var_s = joint.mean[i_s], joint.cov[i_s, i_s]
        self.beta = joint.cov[i_x, i_s] / self.var_s
        cond = joint.cov[np.ix_(i_x, i_x)] - np.outer(joint.cov[i_x, i_s], self.beta)
        vals, vecs = np.linalg.eigh(0.5 * (cond + cond.T))
        self.root = vecs * np.sqrt(np.clip(vals, 0.0, None))
        self.mu_x = joint.mean[i_x]
        self._cache: dict[float, np.ndarray] = {}

    def sample(self, code: float) -> np.ndarray:
        hit = self._cache.get(code)
        if hit is None:
            sd = np.sqrt(self.var_s)
            a, b = (code - BAND - self.mu_s) / sd, (code + BAND - self.mu_s) / sd
            flip = a > 0
            lo_z, hi_z = (-b, -a) if flip else (a, b)
            c_lo, c_hi = nn.cdf(lo_z), nn.cdf(hi_z)
            z = nn.ppf(c_lo + self.u[:, 0] * (c_hi - c_lo))
            s = self.mu_s + sd * (-z if flip else z)
            eps = nn.ppf(self.u[:, 1:])
            hit = self.mu_x[None, :] + np.outer(s - self.mu_s, self.beta) + eps @ self.root.T
            self._cache[code] = hit
        return hit

    def shares(self, code: float, pick: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """(R,) share of the sector's sample in which any of a row's ``pick``ed nodes lies within its bounds.

        A node's bounds are steps between its sector's quantiles, so rows share them: each
        different range is compared with the sample once, and its points are kept as bits.
        """
        x = self.sample(code)
        inside = np.zeros((len(pick), self.points // 8 + 1), np.uint8)
        for k in np.flatnonzero(pick.any(axis=0)):
            rows = np.flatnonzero(pick[:, k])
            ranges, which = np.unique(np.stack([lo[rows, k], hi[rows, k]], axis=1), axis=0, return_inverse=True)
            for i, (least, most) in enumerate(ranges):
                bits = np.packbits((x[:, k] >= least) & (x[:, k] <= most))
                inside[rows[which.ravel() == i], : bits.size] |= bits
        return np.bitwise_count(inside).sum(axis=1) / self.points


def sector_probability(spark: SparkSession, data_dir: str, excepted: Collection[str] = ()) -> DataFrame:
    """Probability, under the learned network and given the report's sector band, that
    any of its anomalous indicators lies in its enclosing peer range; 1 when none is
    anomalous.  Indicators in ``excepted``, named like ``kpi_04_2``, don't count.  Reports whose sector the network does not know get no row."""
    peered, complete = sector.peered_reports(spark, data_dir)
    boot = learning.trained(spark, data_dir, complete)
    joint = gaussian.joint(boot.fits())
    fitted = boot.fitted
    nodes = [n for n in sector.NODES if n in boot.nodes and n not in excepted]
    peered = encoding.with_code(peered, boot.dictionary, SECTOR_NODE, "_code")
    k = len(features.PEER_PROBS)
    cols = [F.col("report_id"), F.col("_code").cast("double").alias("_code")]
    for n in nodes:
        score = sector.score_column(n)
        lo, hi = scoring.enclosing_range(F.col(n), F.col(f"{n}__q"), k)
        s = fitted[n]
        width = s.max - s.min
        cols += [
            ((score > -1) & (score <= sector.ANOMALY_THRESHOLD)).alias(f"_a_{n}"),
            ((lo - F.lit(s.min)) / F.lit(width)).alias(f"_lo_{n}"),
            ((hi - F.lit(s.min)) / F.lit(width)).alias(f"_hi_{n}"),
        ]
    prepared = peered.select(*cols).where(F.col("_code").isNotNull())

    def run(batches):
        sampler = SectorSampler(joint, nodes)
        for pdf in batches:
            flags = pdf[[f"_a_{n}" for n in nodes]].to_numpy(dtype=bool)
            lo = pdf[[f"_lo_{n}" for n in nodes]].to_numpy(dtype=float, na_value=np.nan)
            hi = pdf[[f"_hi_{n}" for n in nodes]].to_numpy(dtype=float, na_value=np.nan)
            pick = flags & ~np.isnan(lo) & ~np.isnan(hi)
            codes = pdf["_code"].to_numpy(dtype=float)
            probs = np.ones(len(pdf))
            some = np.flatnonzero(pick.any(axis=1))
            for code in np.unique(codes[some]):
                rows = some[codes[some] == code]
                probs[rows] = sampler.shares(code, pick[rows], lo[rows], hi[rows])
            yield pd.DataFrame({"report_id": pdf["report_id"], "prob": probs})

    return spread(prepared).mapInPandas(run, "report_id STRING, prob DOUBLE")


def sector_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band score of each report's later-year indicators against the learned network's
    profile of its sector (quantiles at 1/1001, 0.05, 0.95 and 1000/1001), beside the
    observed-peer scores of ``sector_scores``.  Reports whose sector has no profile
    get no rows."""
    reports, complete = features.scoring_base(spark, data_dir)
    profiles = sector_profiles(spark, data_dir, complete).where(F.col("quantiles").isNotNull())
    peered = sector.with_peers(reports, profiles)
    # An indicator the network could not learn (constant in training) has no profile.
    profiled = sector.long_peers(peered).where(F.col("quantiles").isNotNull())
    score = scoring.band_score(F.col("value"), F.col("quantiles"), sector.SECTOR_SCORE_TABLE)
    return profiled.select("report_id", "node", "value", score.alias("score"))
