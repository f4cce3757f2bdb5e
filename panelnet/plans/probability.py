"""Probability jobs with interval evidence: fraud scores under other evidence modes
and per-indicator probabilities under the known-structure network.

The joint normal law is model-sized and travels inside the task closure; the
reports stream through ``mapInPandas`` in Arrow batches.  Rounding and the ``-1``
for a missing value are applied afterwards as ordinary column expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gaussian, regions, scoring
from ..session import ship_package
from . import features, fraud, model

BAND_ALL, BAND_ANY, AT_MOST = "band_all", "band_any", "at_most"
REL_TOL = 0.05
# Lattice sizes: within about 0.001 of a 16k-point answer, both for two evidence
# intervals and for the four of the per-indicator probabilities.
FRAUD_POINTS = 256
KPI_POINTS = 1024

# Events and evidence of the per-indicator probabilities under the known structure.
KPI_EVENTS = ("kpi_03_2", "kpi_04_2")
KPI_EVIDENCE = ("kpi_01_1", "kpi_03_1", "kpi_01_2", "kpi_02_2")


def model_joint(m: scoring.RegressionModel) -> gaussian.JointNormal:
    """Joint law of model M: independent normal evidence, the target linear in it."""
    k = len(m.evidence)
    var_x = np.asarray(m.sds, dtype=float) ** 2
    b = np.asarray(m.slopes, dtype=float)
    cov = np.zeros((k + 1, k + 1))
    cov[:k, :k] = np.diag(var_x)
    cov[:k, k] = cov[k, :k] = b * var_x
    cov[k, k] = m.s2 + float(np.sum(b * b * var_x))
    mean = np.concatenate([np.asarray(m.means, dtype=float), [m.intercept + float(b @ np.asarray(m.means))]])
    return gaussian.JointNormal(list(m.evidence) + [m.target], mean, cov)


def evidence_bounds(values: np.ndarray, mode: str):
    """Per-node evidence intervals of a mode; NaN where the value is missing."""
    if mode == AT_MOST:
        lo = np.where(np.isnan(values), np.nan, -np.inf)
        return lo, values
    return regions.relative_band(values, REL_TOL)


def event_bounds(v: np.ndarray):
    """(R, 3) bounds of the band, upper-tail and lower-tail events of value ``v``."""
    v0 = np.nan_to_num(v, nan=0.0)
    blo, bhi = regions.relative_band(v0, REL_TOL)
    lo = np.stack([blo, v0, np.full_like(v0, -np.inf)], axis=-1)
    hi = np.stack([bhi, np.full_like(v0, np.inf), v0], axis=-1)
    return lo, hi


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the session's shuffle partitions, for Python tasks.

    Numeric work per report dominates these jobs by far, so a table that arrives
    as a few files is dealt out first.
    """
    ship_package(df.sparkSession)
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def fraud_region_scores(reports: DataFrame, m: scoring.RegressionModel, mode: str) -> DataFrame:
    """Band, upper and lower probabilities of each report's target under model M,
    given its evidence in ``mode``; rounded to 3 places, -1 for a missing value,
    null when the evidence has zero probability."""
    joint = model_joint(m)
    evidence, target = list(m.evidence), m.target
    evidence_mode = regions.ANY if mode == BAND_ANY else regions.ALL

    def score(batches):
        for pdf in batches:
            v = pdf[target].to_numpy(dtype=float, na_value=np.nan)
            e = pdf[evidence].to_numpy(dtype=float, na_value=np.nan)
            lo, hi = evidence_bounds(e, mode)
            elo, ehi = event_bounds(v)
            out = regions.conditional(joint, [target], elo[:, None, :], ehi[:, None, :], evidence, lo, hi, evidence_mode, FRAUD_POINTS)[:, 0, :]
            yield pd.DataFrame(
                {"report_id": pdf["report_id"], "_v": v, "_band": out[:, 0], "_upper": out[:, 1], "_lower": out[:, 2]}
            )

    raw = spread(reports.select("report_id", target, *evidence)).mapInPandas(
        score, "report_id STRING, _v DOUBLE, _band DOUBLE, _upper DOUBLE, _lower DOUBLE"
    )

    def finish(c):
        p = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.round(c, 3))
        return F.when(F.isnan("_v") | F.col("_v").isNull(), F.lit(-1.0)).otherwise(p)

    return raw.select(
        "report_id",
        finish(F.col("_band")).alias("fraud_prob"),
        finish(F.col("_upper")).alias("fraud_upper_prob"),
        finish(F.col("_lower")).alias("fraud_lower_prob"),
    )


def _fraud_mode(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    reports, complete = features.scoring_base(spark, data_dir)
    return fraud_region_scores(reports, fraud.fit_model(complete), mode)


def fraud_scores_band_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud scores with every evidence value known within +-5%."""
    return _fraud_mode(spark, data_dir, BAND_ALL)


def fraud_scores_band_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud scores given that at least one evidence value lies within 5% of its report."""
    return _fraud_mode(spark, data_dir, BAND_ANY)


def fraud_scores_at_most(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud scores given every evidence node at most its reported value."""
    return _fraud_mode(spark, data_dir, AT_MOST)


def event_probabilities(reports: DataFrame, joint: gaussian.JointNormal, events, evidence) -> DataFrame:
    """``(report_id, node, prob)``: each event node within +-5% of its value, given all
    non-null evidence within +-5%; -1 for a missing event, null for evidence of zero
    probability."""
    events, evidence = list(events), list(evidence)

    def score(batches):
        for pdf in batches:
            v = pdf[events].to_numpy(dtype=float, na_value=np.nan)
            e = pdf[evidence].to_numpy(dtype=float, na_value=np.nan)
            lo, hi = regions.relative_band(e, REL_TOL)
            elo, ehi = regions.relative_band(np.nan_to_num(v, nan=0.0), REL_TOL)
            out = regions.conditional(joint, events, elo[:, :, None], ehi[:, :, None], evidence, lo, hi, regions.ALL, KPI_POINTS)[:, :, 0]
            frames = [
                pd.DataFrame({"report_id": pdf["report_id"], "node": t, "_v": v[:, i], "_p": out[:, i]})
                for i, t in enumerate(events)
            ]
            yield pd.concat(frames, ignore_index=True)

    raw = spread(reports.select("report_id", *events, *evidence)).mapInPandas(
        score, "report_id STRING, node STRING, _v DOUBLE, _p DOUBLE"
    )
    prob = F.when(F.isnan("_p"), F.lit(None).cast("double")).otherwise(F.round("_p", 3))
    missing = F.isnan("_v") | F.col("_v").isNull()
    return raw.select("report_id", "node", F.when(missing, F.lit(-1.0)).otherwise(prob).alias("prob"))


def kpi_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report and event indicator, the probability of its value given the other
    evidence under the known-structure network."""
    reports, complete = features.scoring_base(spark, data_dir)
    fits, _, _ = model.fit_known(spark, data_dir, complete)
    joint = gaussian.joint(fits).marginal(list(KPI_EVIDENCE) + list(KPI_EVENTS))
    return event_probabilities(reports, joint, KPI_EVENTS, KPI_EVIDENCE)
