"""Per-node scaling fitted on the training windows.

Fitting is a single scan: every batch of rows is summed up column by column, and the
sums are merged per node.  One aggregate over all nodes is too large for the JVM to
compile.  The fitted statistics are one row per node --
model-sized -- and are applied as literal column expressions that Catalyst folds
into the projection, keeping scaling inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package

NORMALIZER_SCHEMA = "node STRING, mean DOUBLE, min DOUBLE, sd DOUBLE, max DOUBLE"

MIN_MAX, MEAN, STANDARD = "min_max", "mean_normalization", "standardisation"
METHODS = (MIN_MAX, MEAN, STANDARD)


@dataclass(frozen=True)
class Stats:
    mean: float | None
    min: float | None
    sd: float | None
    max: float | None


def _summary(values: pa.Array) -> tuple:
    """Count, mean, squared deviations, min and max of the non-null ``values``."""
    x = values.drop_null().to_numpy(zero_copy_only=False)
    if not len(x):
        return 0, None, None, None, None
    with np.errstate(all="ignore"):
        mean = x.mean()
        return len(x), mean, ((x - mean) ** 2).sum(), np.fmin.reduce(x), x.max()


def fit(windows: DataFrame, nodes: list[str]) -> DataFrame:
    """Mean, min, sample sd and max of each node's non-null values, one row per node."""
    names = ["node", "n", "mean", "m2", "min", "max"]
    types = [pa.string(), pa.int64(), *[pa.float64()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*((n, *_summary(batch.column(n))) for n in nodes), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    spark = windows.sparkSession
    ship_package(spark)
    parts = windows.select(*[F.col(n).cast("double").alias(n) for n in nodes]).mapInArrow(
        run, "node string, n long, mean double, m2 double, min double, max double"
    )
    # A node without values has a row too, also where there are no windows.
    null = F.lit(None).cast("double")
    none = spark.range(1).select(F.explode(F.array(*map(F.lit, nodes))).alias("node"), F.lit(0).cast("long").alias("n"), *[null.alias(c) for c in names[2:]])
    # One row per batch and node is left, so a node's rows are few.
    each = Window.partitionBy("node")
    centre = F.sum(F.col("n") * F.col("mean")).over(each) / F.nullif(F.sum("n").over(each), F.lit(0))
    merged = parts.unionByName(none).withColumn("centre", centre).groupBy("node").agg(
        F.sum("n").alias("n"), F.max("centre").alias("centre"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("centre")) ** 2).alias("m2"),
    )
    # Rounding must not make a constant node look spread out.
    constant = F.col("min") == F.col("max")
    sd = F.when(F.col("n") > 1, F.when(constant, F.lit(0.0)).otherwise(F.sqrt(F.col("m2") / (F.col("n") - 1))))
    return merged.select("node", F.when(constant, F.col("min")).otherwise(F.col("centre")).alias("mean"), "min", sd.alias("sd"), "max")


def as_dict(normalizers: DataFrame) -> dict[str, Stats]:
    """Collect fitted statistics (one row per node, so bounded by the model size)."""
    return {r.node: Stats(r.mean, r.min, r.sd, r.max) for r in normalizers.collect()}


def to_frame(spark: SparkSession, stats: dict[str, Stats]) -> DataFrame:
    return spark.createDataFrame(
        [(n, s.mean, s.min, s.sd, s.max) for n, s in stats.items()], NORMALIZER_SCHEMA
    )


def scaled(column: str, s: Stats, method: str) -> Column:
    """The scaled value of ``column``; NULL where the statistic makes it undefined."""
    x = F.col(column)
    null = F.lit(None).cast("double")
    if method == MIN_MAX:
        if s.min is None or s.max is None or s.max == s.min:
            return null
        return (x - F.lit(s.min)) / F.lit(s.max - s.min)
    if method == MEAN:
        if s.min is None or s.max is None or s.max == s.min or s.mean is None:
            return null
        return (x - F.lit(s.mean)) / F.lit(s.max - s.min)
    if method == STANDARD:
        if s.sd is None or s.sd == 0 or s.mean is None:
            return null
        return (x - F.lit(s.mean)) / F.lit(s.sd)
    raise ValueError(f"unknown scaling method {method!r}; use one of {METHODS}")


def apply(df: DataFrame, stats: dict[str, Stats], method: str = MIN_MAX) -> DataFrame:
    """Scale every column that has statistics; other columns pass unchanged. No clipping."""
    if method not in METHODS:
        raise ValueError(f"unknown scaling method {method!r}; use one of {METHODS}")
    return df.select(
        *[scaled(c, stats[c], method).alias(c) if c in stats else F.col(c) for c in df.columns]
    )


def fit_missing(df: DataFrame, stats: dict[str, Stats], nodes: list[str]) -> dict[str, Stats]:
    """Stored statistics, completed by fitting on ``df`` the nodes that have none, or had no values so far."""
    missing = [n for n in nodes if n not in stats or stats[n].min is None]
    if not missing:
        return dict(stats)
    return {**stats, **as_dict(fit(df, missing))}
