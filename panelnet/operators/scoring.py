"""Scoring every report against a fitted linear-Gaussian model, as projections.

With exact (point) evidence the target of a report is normal with a mean that is
linear in the evidence and a variance that depends only on which evidence is
missing.  Both are literal column expressions; the normal tails are computed on whole
columns of a batch.  Scoring the report table needs no join and no shuffle of the
reports.  A low probability or score means suspicious.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import normal, normal_np
from ..session import ship_package
from . import moments as mom
from .gaussian import regress

MISSING = -1


@dataclass
class RegressionModel:
    """``target = intercept + sum slope_i * evidence_i + N(0, s2)`` with the evidence
    nodes independent normals ``N(mean_i, sd_i^2)``."""

    target: str
    evidence: list[str]
    intercept: float
    slopes: list[float]
    s2: float
    means: list[float]
    sds: list[float]
    n: float

    def rows(self):
        out = [(self.target, "intercept", self.intercept), (self.target, "sigma", float(np.sqrt(self.s2)))]
        out += [(self.target, e, b) for e, b in zip(self.evidence, self.slopes)]
        out += [(e, "mean", m) for e, m in zip(self.evidence, self.means)]
        out += [(e, "sd", s) for e, s in zip(self.evidence, self.sds)]
        out.append((self.target, "n", self.n))
        return out

    @classmethod
    def from_rows(cls, target: str, evidence: list[str], rows) -> "RegressionModel":
        d = {(n, t): v for n, t, v in rows}
        return cls(
            target,
            list(evidence),
            d[(target, "intercept")],
            [d[(target, e)] for e in evidence],
            d[(target, "sigma")] ** 2,
            [d[(e, "mean")] for e in evidence],
            [d[(e, "sd")] for e in evidence],
            d[(target, "n")],
        )


def fit_regression(windows: DataFrame, target: str, evidence: list[str]) -> RegressionModel:
    """Least squares on complete rows (one distributed moments pass)."""
    cols = list(evidence) + [target]
    m = mom.compute(windows, cols)[0]
    f = regress(m, target, list(evidence))
    dof = m.n - len(evidence) - 1
    idx = m.index(evidence)
    sds = [float(np.sqrt(m.m2[i, i] / (m.n - 1))) if m.n > 1 else float("nan") for i in idx]
    return RegressionModel(
        target, list(evidence), f.intercept, [float(b) for b in f.slopes],
        f.rss / dof if dof > 0 else float("nan"), [float(m.mean[i]) for i in idx], sds, m.n,
    )


def conditional_mean(model: RegressionModel) -> Column:
    mean = F.lit(model.intercept)
    for e, b, m in zip(model.evidence, model.slopes, model.means):
        mean = mean + F.lit(b) * F.coalesce(F.col(e), F.lit(m))
    return mean


def conditional_var(model: RegressionModel) -> Column:
    var = F.lit(model.s2)
    for e, b, s in zip(model.evidence, model.slopes, model.sds):
        var = var + F.when(F.col(e).isNull(), F.lit(b * b * s * s)).otherwise(F.lit(0.0))
    return var


def any_evidence(model: RegressionModel) -> Column:
    cond = F.lit(False)
    for e in model.evidence:
        cond = cond | F.col(e).isNotNull()
    return cond


PROBABILITY_COLUMNS = ("fraud_prob", "fraud_upper_prob", "fraud_lower_prob")


def with_fraud_probabilities(df: DataFrame, model: RegressionModel, keep, rel_tol: float = 0.05, digits: int = 3) -> DataFrame:
    """``keep`` columns of ``df`` plus the band, upper-tail and lower-tail probability
    of the report's target value, each rounded; -1 when the value is missing.  The
    band is empty (0) for a zero value.
    """
    keep = list(keep)
    v = F.col(model.target)
    law = df.select(*keep, v.alias("_v"), conditional_mean(model).alias("_mu"),
                    F.sqrt(conditional_var(model)).alias("_sd"))
    return law_probabilities(law, keep, rel_tol, digits)


def law_probabilities(law: DataFrame, keep, rel_tol: float = 0.05, digits: int = 3) -> DataFrame:
    """``with_fraud_probabilities`` of rows that bring their value ``_v`` and its normal law (``_mu``, ``_sd``)."""
    keep, bounds = list(keep), ["_z_lo", "_z_hi", "_z"]
    half = F.lit(rel_tol) * F.abs(F.col("_v"))
    standard = law.select(
        *keep, "_v",
        ((F.col("_v") - half - F.col("_mu")) / F.col("_sd")).alias("_z_lo"),
        ((F.col("_v") + half - F.col("_mu")) / F.col("_sd")).alias("_z_hi"),
        ((F.col("_v") - F.col("_mu")) / F.col("_sd")).alias("_z"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The tails are too long an expression for the JVM to compile.
        for batch in batches:
            lo, hi, z = (batch.column(c).to_numpy(zero_copy_only=False) for c in bounds)
            unknown = batch.column("_z").is_null().to_numpy(zero_copy_only=False)
            found = normal_np.upper_tail(-hi) - normal_np.upper_tail(-lo), normal_np.upper_tail(z), normal_np.upper_tail(-z)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in [*keep, "_v"]], *[pa.array(p, mask=unknown) for p in found]], [*keep, "_v", *PROBABILITY_COLUMNS]
            )

    ship_package(law.sparkSession)
    fields = standard.schema.fields[: len(keep) + 1]
    tails = standard.mapInArrow(run, T.StructType([*fields, *[T.StructField(n, T.DoubleType()) for n in PROBABILITY_COLUMNS]]))

    def out(name: str) -> Column:
        p = F.round(F.when(F.col("_v") == 0, F.lit(0.0)).otherwise(F.col(name)) if name == "fraud_prob" else F.col(name), digits)
        return F.when(F.col("_v").isNull(), F.lit(float(MISSING))).otherwise(p).alias(name)

    return tails.select(*keep, *map(out, PROBABILITY_COLUMNS))


def fraud_scores(reports: DataFrame, model: RegressionModel, rel_tol: float = 0.05, digits: int = 3) -> DataFrame:
    """``(report_id, fraud_prob, fraud_upper_prob, fraud_lower_prob)`` of every report."""
    return with_fraud_probabilities(reports, model, ["report_id"], rel_tol, digits)


def expected_values(reports: DataFrame, model: RegressionModel, id_col: str = "report_id") -> DataFrame:
    """Reported target beside its conditional mean given the non-null evidence."""
    t = model.target
    return reports.select(
        F.col(id_col).alias("id"),
        F.col(t).alias(f"{t}_actual"),
        conditional_mean(model).alias(f"{t}_mean"),
    )


PROFILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)


def profile_probabilities(n_samples: int = 10_000, probs=PROFILE_PROBS) -> list[float]:
    """Probabilities 0 and 1 are the expected positions of the extremes of ``n_samples``
    draws, 1/(N+1) and N/(N+1); a normal law has no finite minimum or maximum."""
    lo, hi = 1.0 / (n_samples + 1), n_samples / (n_samples + 1.0)
    return [lo if p <= 0 else hi if p >= 1 else p for p in probs]


def report_profiles(reports: DataFrame, model: RegressionModel, n_samples: int = 10_000, probs=PROFILE_PROBS, keep_value: bool = False) -> DataFrame:
    """Each report's own normal law of the target given its evidence, as quantiles.

    Reports without any evidence get no profile.
    """
    zs = [normal.quantile(p) for p in profile_probabilities(n_samples, probs)]
    mu = conditional_mean(model)
    sd = F.sqrt(conditional_var(model))
    cols = [
        "report_id",
        F.lit(model.target).alias("node"),
        mu.alias("mean"),
        sd.alias("sd"),
        F.array(*[mu + sd * F.lit(z) for z in zs]).alias("quantiles"),
    ]
    if keep_value:
        cols.append(F.col(model.target).alias("value"))
    return reports.where(any_evidence(model)).select(*cols)


def band_score(value: Column, quantiles: Column, table) -> Column:
    """Score of ``value`` against ascending quantiles ``q1..qk``: -1 when null; else
    ``table[i]`` for the first i in 2..k with value <= q_i; 0 above q_k.

    A value below q1 scores like the lowest band, as the original scorer did.
    """
    k = len(table)
    expr = F.lit(0)
    for i in range(k, 1, -1):
        expr = F.when(value <= F.get(quantiles, i - 1), F.lit(int(table[i - 1]))).otherwise(expr)
    return F.when(value.isNull(), F.lit(MISSING)).otherwise(expr).cast("int")


def band_scores(values: pa.Array, quantiles: pa.Array, table) -> np.ndarray:
    """``band_score`` of each of ``values``, which are doubles."""
    x = values.to_numpy(zero_copy_only=False)
    out = np.zeros(len(x), np.int64)
    for i in range(len(table) - 1, 0, -1):
        out[x <= pc.list_element(quantiles, i).to_numpy(zero_copy_only=False)] = table[i]
    out[values.is_null().to_numpy(zero_copy_only=False)] = MISSING
    return out


REPORT_SCORE_TABLE = (0, 5, 50, 50, 5)


def report_scores(profiles_with_value: DataFrame, table=REPORT_SCORE_TABLE) -> DataFrame:
    return profiles_with_value.select(
        "report_id", "node", "value", band_score(F.col("value"), F.col("quantiles"), table).alias("score")
    )


def enclosing_range(value: Column, quantiles: Column, k: int) -> tuple[Column, Column]:
    """The quantile interval holding ``value``, closed on the left: below q1 gives
    (-inf, q1), at or above qk gives (qk, +inf). Null value gives nulls."""
    q = [F.get(quantiles, i) for i in range(k)]
    inf = F.lit(float("inf"))
    lo = F.when(value < q[0], -inf)
    hi = F.when(value < q[0], q[0])
    for i in range(k - 1):
        inside = (q[i] <= value) & (value < q[i + 1])
        lo = lo.when(inside, q[i])
        hi = hi.when(inside, q[i + 1])
    lo = lo.when(value >= q[k - 1], q[k - 1])
    hi = hi.when(value >= q[k - 1], inf)
    null = F.lit(None).cast("double")
    return (F.when(value.isNull(), null).otherwise(lo), F.when(value.isNull(), null).otherwise(hi))
