"""Year-ahead scores: each later-year indicator against what the network expects from
the same report's earlier-year figures.

Under the known-structure network the later-year nodes given the earlier-year ones
are normal, with one law for each pattern of missing values (see
``panelnet.operators.conditional``).  Scoring is a join by pattern and a projection,
with no Python per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import normal
from ..operators import conditional, gaussian, scoring
from . import common, features, model

SPEC = common.SPEC
EVIDENCE = [SPEC.node(v, 1) for v in SPEC.dynamic]
TARGETS = [SPEC.node(v, 2) for v in SPEC.dynamic]
PROFILE_PROBS = (1 / 10001, 0.25, 0.5, 0.75, 10000 / 10001)


def year_ahead_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report and later-year indicator: reported value, expected mean and sd given
    the earlier-year figures, and its band score (0, 5, 50, 50, 5) against that law.
    A value below the lowest quantile scores like the lowest band; a missing value
    scores -1."""
    reports, complete = features.scoring_base(spark, data_dir)
    fits, _, _ = model.fit_known(spark, data_dir, complete)
    joint = gaussian.joint(fits)
    tagged = reports.select("report_id", *EVIDENCE, *TARGETS, conditional.missing_mask(EVIDENCE).alias("mask"))
    laws = conditional.laws(tagged, joint, TARGETS, EVIDENCE)
    long = tagged.select(
        "report_id", "mask", F.array(*[F.coalesce(F.col(e), F.lit(0.0)) for e in EVIDENCE]).alias("_x"),
        F.explode(F.array(*[F.struct(F.lit(t).alias("node"), F.col(t).alias("value")) for t in TARGETS])).alias("_t"),
    ).select("report_id", "mask", "_x", "_t.node", "_t.value")
    joined = long.join(laws, ["mask", "node"])
    mean = F.col("intercept") + F.aggregate(
        F.zip_with("slopes", "_x", lambda b, x: b * x), F.lit(0.0), lambda acc, v: acc + v
    )
    quantiles = F.array(*[F.col("_mean") + F.col("sd") * F.lit(normal.quantile(p)) for p in PROFILE_PROBS])
    scored = joined.select("report_id", "node", "value", mean.alias("_mean"), "sd").select(
        "report_id", "node", "value", F.col("_mean").alias("mean"), "sd",
        scoring.band_score(F.col("value"), quantiles, scoring.REPORT_SCORE_TABLE).alias("score"),
    )
    return scored
