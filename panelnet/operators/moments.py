"""Distributed first and second moments, optionally for many bootstrap replicates.

Every task reduces its rows to ``(replicate, n, mean[p], m2[p*p])`` -- centred
cross-products, so magnitudes from 1e-2 to 1e13 stay accurate -- and two grouped
steps merge the partials per replicate (Chan, Golub and LeVeque).  One scan of
the data serves every replicate; what a task emits depends on ``p`` and the
number of replicates, never on its row count.

Bootstrap replicates reweight rows by Poisson(1) counts drawn from a hash of the
row id and the replicate number (Hanley and MacGibbon), so a replicate does not
depend on partitioning or row order.  Replicate 0 is the data itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

MERGE_GROUPS = 1024
# Rows whose products of columns are held at once.
ROWS_AT_ONCE = 512
PARTIAL_SCHEMA = "replicate INT, n DOUBLE, mean ARRAY<DOUBLE>, m2 ARRAY<DOUBLE>"

# Cumulative Poisson(1) probabilities P(K <= k), k = 0..11 (e^-1 * sum 1/j!).
_POISSON1_CDF = np.cumsum([np.exp(-1.0) / float(np.prod(np.arange(1, k + 1))) for k in range(12)])

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _splitmix64(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = x + _GOLDEN
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def poisson_weights(row_hash: np.ndarray, replicates: int) -> np.ndarray:
    """(rows, replicates) Poisson(1) counts, a pure function of hash and replicate."""
    h = row_hash.astype(np.int64).view(np.uint64)[:, None]
    r = np.arange(1, replicates + 1, dtype=np.uint64)[None, :]
    with np.errstate(over="ignore"):
        mixed = _splitmix64(h ^ (r * np.uint64(0xD1B54A32D192ED03)))
    u = (mixed >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return np.searchsorted(_POISSON1_CDF, u, side="right").astype(np.float64)


def _partial(x: np.ndarray):
    n = float(x.shape[0])
    if n == 0:
        return 0.0, np.zeros(x.shape[1]), np.zeros((x.shape[1], x.shape[1]))
    mean = x.mean(axis=0)
    c = x - mean
    return n, mean, c.T @ c


def _merge(parts):
    n, mean, m2 = 0.0, None, None
    for pn, pmean, pm2 in parts:
        if pn == 0:
            continue
        if n == 0:
            n, mean, m2 = pn, pmean.copy(), pm2.copy()
            continue
        tot = n + pn
        delta = pmean - mean
        mean = mean + delta * (pn / tot)
        m2 = m2 + pm2 + np.outer(delta, delta) * (n * pn / tot)
        n = tot
    return n, mean, m2


def _replicated(x: np.ndarray, w: np.ndarray):
    """Total weight (R,), mean (R, p) and centred cross-products (R, p, p) of the rows ``x`` under each column of ``w``.

    The products of the columns are formed once, and one matrix product weighs them for all replicates.
    """
    p = x.shape[1]
    n, centre = w.sum(axis=0), x.mean(axis=0)
    c = x - centre
    i, j = np.triu_indices(p)
    sums = np.zeros((w.shape[1], i.size))
    for k in range(0, len(c), ROWS_AT_ONCE):
        some = c[k:k + ROWS_AT_ONCE]
        sums += w[k:k + ROWS_AT_ONCE].T @ (some[:, i] * some[:, j])
    shift = (w.T @ c) / np.maximum(n, 1.0)[:, None]
    sums -= n[:, None] * shift[:, i] * shift[:, j]
    m2 = np.empty((w.shape[1], p, p))
    m2[:, i, j] = m2[:, j, i] = sums
    return n, centre + shift, m2


def _merge_replicated(a, b):
    """The moments of two sets of rows together, for every replicate."""
    if a is None:
        return b
    (n, mean, m2), (more, other, other_m2) = a, b
    total = np.maximum(n + more, 1.0)
    delta = other - mean
    m2 = m2 + other_m2 + delta[:, :, None] * delta[:, None, :] * (n * more / total)[:, None, None]
    return n + more, mean + delta * (more / total)[:, None], m2


def partials(df: DataFrame, columns: list[str], replicates: int = 0, seed: int = 0, id_col: str | None = None) -> DataFrame:
    """Per-task moment partials of complete rows of ``columns``.

    With ``replicates > 0`` rows are also reweighted for replicates 1..R, keyed
    by ``id_col`` (required then) and ``seed``.
    """
    ship_package(df.sparkSession)
    p = len(columns)
    cols = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)]
    if replicates:
        if id_col is None:
            raise ValueError("bootstrap replicates need a row id column")
        cols.append(F.xxhash64(F.lit(seed), F.col(id_col)).alias("_h"))
    complete = df.dropna(subset=list(columns)).select(*cols)

    def reduce_partition(batches):
        own, resampled = (0.0, None, None), None
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[[f"x{i}" for i in range(p)]].to_numpy(dtype=float)
            own = _merge([own, _partial(x)])
            if replicates:
                resampled = _merge_replicated(resampled, _replicated(x, poisson_weights(pdf["_h"].to_numpy(), replicates)))
        rows = []
        for r, (n, mean, m2) in enumerate([own, *(zip(*resampled) if resampled else ())]):
            if n == 0:
                continue
            rows.append((r, n, mean.tolist(), m2.ravel().tolist()))
        if rows:
            yield pd.DataFrame(rows, columns=["replicate", "n", "mean", "m2"])

    return complete.mapInPandas(reduce_partition, PARTIAL_SCHEMA)


def merged(partial: DataFrame) -> DataFrame:
    """Merge partials into one row per replicate, in two steps.

    The first shares the partials of a replicate out over ``MERGE_GROUPS`` groups, so
    no task gets them all, however many partitions the data has.
    """

    def merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
        p2 = len(pdf["m2"].iloc[0])
        p = int(round(p2 ** 0.5))
        parts = [
            (float(r.n), np.asarray(r.mean, dtype=float), np.asarray(r.m2, dtype=float).reshape(p, p))
            for r in pdf.itertuples()
        ]
        n, mean, m2 = _merge(parts)
        return pd.DataFrame(
            [(int(pdf["replicate"].iloc[0]), n, mean.tolist(), m2.ravel().tolist())],
            columns=["replicate", "n", "mean", "m2"],
        )

    ship_package(partial.sparkSession)
    share = F.pmod(F.xxhash64("n", "mean"), F.lit(MERGE_GROUPS))
    shared = partial.groupBy("replicate", share.alias("share")).applyInPandas(merge_group, PARTIAL_SCHEMA)
    return shared.groupBy("replicate").applyInPandas(merge_group, PARTIAL_SCHEMA)


@dataclass
class Moments:
    columns: list[str]
    n: float
    mean: np.ndarray
    m2: np.ndarray  # centred cross-product sums

    @property
    def cov(self) -> np.ndarray:
        return self.m2 / (self.n - 1.0)

    def index(self, names) -> list[int]:
        pos = {c: i for i, c in enumerate(self.columns)}
        return [pos[c] for c in names]

    def corr(self) -> np.ndarray:
        d = np.sqrt(np.diag(self.m2))
        with np.errstate(divide="ignore", invalid="ignore"):
            r = self.m2 / np.outer(d, d)
        r[~np.isfinite(r)] = np.nan
        zero = d == 0
        r[zero, :] = np.nan
        r[:, zero] = np.nan
        return np.clip(r, -1.0, 1.0)


def rows_to_moments(rows, columns: list[str]) -> dict[int, Moments]:
    p = len(columns)
    return {
        int(r.replicate): Moments(list(columns), float(r.n), np.asarray(r.mean), np.asarray(r.m2).reshape(p, p))
        for r in rows
    }


def compute(df: DataFrame, columns: list[str], replicates: int = 0, seed: int = 0, id_col: str | None = None) -> dict[int, Moments]:
    """Moments per replicate, collected: ``replicates + 1`` rows of size p^2."""
    rows = merged(partials(df, columns, replicates, seed, id_col)).collect()
    out = rows_to_moments(rows, columns)
    if 0 not in out:
        out[0] = Moments(list(columns), 0.0, np.zeros(len(columns)), np.zeros((len(columns), len(columns))))
    return out
