"""Audit lists: ranking, suspects, largest gaps, per-report summaries.

Ranking all reports is a distributed sort: the range-partitioned order gives each
task a contiguous run of ranks, each task numbers its rows, and a table of one
count per task turns local numbers into global ranks -- no single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage
from . import quantiles as qnt


def global_rank(df: DataFrame, order: list[str], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based position of each row in the order of ``order`` (which must be a
    unique key, so ranks are distinct and deterministic)."""
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, because ranges are sampled: planned twice, they need not be the same.
    ranged = stage(df.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id()), "ranges")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_k"))
    # One row per task: small by construction.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_k").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return local.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_off") + F.col("_local")).cast("long").alias(name)
    )


def rank_reports(scores: DataFrame, prob: str = "fraud_prob") -> DataFrame:
    """Scored reports from most to least suspicious; -1 (no value) is left out."""
    scored = scores.where(F.col(prob) != -1).select("report_id", prob)
    return global_rank(scored, [prob, "report_id"], "report_rank")


def largest_gaps(expected: DataFrame, actual: str, mean: str, q: float = 0.9) -> DataFrame:
    """Reports whose |actual - expected| is at or above the q-quantile of all gaps."""
    gaps = expected.where(F.col(actual).isNotNull() & F.col(mean).isNotNull()).select(
        "id", F.abs(F.col(actual) - F.col(mean)).alias("gap")
    )
    cut = qnt.exact(gaps, [], "gap", [q]).select(F.get("quantiles", 0).alias("cut")).first()
    if cut is None or cut.cut is None:
        return gaps.limit(0)
    return gaps.where(F.col("gap") >= F.lit(cut.cut))
