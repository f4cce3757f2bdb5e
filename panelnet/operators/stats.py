"""Column summaries over the training windows: shares, intervals, correlations.

All of them are one distributed aggregate whose result has a row per node (or
pair of nodes); only those model-sized results are brought to the driver, to
apply a t quantile or walk a keep-first rule.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.normal import t_quantile
from . import moments as mom


def value_shares(df: DataFrame, nodes: list[str], value) -> DataFrame:
    """``(node, share)``: share of rows whose value equals ``value`` (typed comparison)."""
    aggs = [F.avg(F.when(F.col(n) == F.lit(value), 1.0).otherwise(0.0)).alias(f"s{i}") for i, n in enumerate(nodes)]
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(n).alias("node"), F.col(f"s{i}").alias("share")) for i, n in enumerate(nodes)]
    return wide.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def dominated(df: DataFrame, nodes: list[str], value=0.0, threshold: float = 0.5) -> DataFrame:
    shares = value_shares(df, nodes, value)
    return shares.select("node", F.col("share").alias("zero_share"), (F.col("share") >= threshold).alias("dropped"))


def level_shares(labelled_long: DataFrame, nodes: list[str], levels, digits: int = 3) -> DataFrame:
    """Percentage of rows per node and level, ``round_half_even(count / rows, 3) * 100``.

    ``labelled_long`` has one ``(node, label)`` row per input row and node.
    """
    spark = labelled_long.sparkSession
    counts = labelled_long.groupBy("node", "label").agg(F.count(F.lit(1)).alias("k"))
    totals = labelled_long.groupBy("node").agg(F.count(F.lit(1)).alias("total"))
    grid = spark.createDataFrame([(n, lv) for n in nodes for lv in levels], "node STRING, level STRING")
    joined = (
        grid.join(F.broadcast(totals), "node", "left")
        .join(F.broadcast(counts.withColumnRenamed("label", "level")), ["node", "level"], "left")
    )
    share = F.bround(F.coalesce(F.col("k"), F.lit(0)) / F.col("total"), digits) * F.lit(100.0)
    return joined.select("node", "level", F.coalesce(share, F.lit(0.0)).alias("share"))


def mean_intervals(df: DataFrame, nodes: list[str], levels=(0.85, 0.95), digits: int = 5) -> DataFrame:
    """Mean and t-based confidence half-widths per node, each rounded to ``digits``."""
    spark = df.sparkSession
    aggs = []
    for i, n in enumerate(nodes):
        aggs += [F.count(F.col(n)).alias(f"n{i}"), F.avg(n).alias(f"m{i}"), F.stddev_samp(n).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    out = []
    for i, n in enumerate(nodes):
        cnt, mean, sd = row[f"n{i}"], row[f"m{i}"], row[f"s{i}"]
        widths = []
        for lv in levels:
            q = 1.0 - (1.0 - lv) / 2.0
            if cnt is None or cnt < 2 or sd is None:
                widths.append(None)
            else:
                widths.append(t_quantile(q, cnt - 1) * sd / math.sqrt(cnt))
        out.append((n, int(cnt or 0), mean, *widths))
    names = [f"half_width_{int(round(lv * 100))}" for lv in levels]
    frame = spark.createDataFrame(out, "node STRING, n BIGINT, mean DOUBLE, " + ", ".join(f"{c} DOUBLE" for c in names))
    return frame.select("node", "n", F.round("mean", digits).alias("mean"), *[F.round(c, digits).alias(c) for c in names])


def correlation_pairs(m: mom.Moments) -> list[tuple[str, str, float | None]]:
    """Absolute Pearson correlation per unordered pair, ``src < dst`` as text."""
    r = m.corr()
    out = []
    cols = m.columns
    for i in range(len(cols)):
        for j in range(len(cols)):
            if i != j and cols[i] < cols[j]:
                v = r[i, j]
                out.append((cols[i], cols[j], None if np.isnan(v) else float(abs(v))))
    return out


def keep_first(m: mom.Moments, order: list[str], threshold: float = 0.9) -> list[tuple[str, bool]]:
    """Walk ``order``; drop a node whose |correlation| with an earlier kept node
    exceeds ``threshold``. Undefined correlations never drop a node."""
    r = m.corr()
    idx = {c: i for i, c in enumerate(m.columns)}
    kept: list[str] = []
    out = []
    for n in order:
        drop = any(
            not np.isnan(r[idx[n], idx[k]]) and abs(r[idx[n], idx[k]]) > threshold for k in kept
        )
        if not drop:
            kept.append(n)
        out.append((n, not drop))
    return out


def correlation_frame(spark: SparkSession, m: mom.Moments) -> DataFrame:
    return spark.createDataFrame(correlation_pairs(m), "src STRING, dst STRING, abs_corr DOUBLE")
