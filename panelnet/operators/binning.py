"""Discretisation of indicator values into sign labels and quantile bins.

Labels: ``NAA`` missing, ``NEG`` negative, ``ZER`` zero, and for positives either
``Q1..Qk`` -- bins closed on the right, cut at the distinct quantiles of the
node's positive training values -- or ``OTHER`` when the node has too few
distinct positives to cut.  Breaks are fitted once on the training windows with
the distributed exact quantile and stored as a table; they are applied to whole
columns of a batch at once, since one projection over all nodes is too large for
the JVM to compile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from . import quantiles as qnt

NAA, NEG, ZER, POS, OTHER = "NAA", "NEG", "ZER", "POS", "OTHER"
BIN_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
LEVELS = (NEG, ZER, "Q1", "Q2", "Q3", "Q4", OTHER)

BREAKS_SCHEMA = "node STRING, breaks ARRAY<DOUBLE>, n_positive BIGINT, n_distinct BIGINT, other BOOLEAN"


@dataclass(frozen=True)
class Bins:
    breaks: tuple[float, ...]
    other: bool

    @property
    def inner(self) -> tuple[float, ...]:
        return self.breaks[1:-1]


def sign_label(x: Column) -> Column:
    return (
        F.when(x.isNull(), F.lit(NAA))
        .when(x < 0, F.lit(NEG))
        .when(x == 0, F.lit(ZER))
        .otherwise(F.lit(POS))
    )


def long_values(df: DataFrame, nodes: list[str], keep=()) -> DataFrame:
    """``(keep..., node, value)`` rows, one per input row and node."""
    items = [F.struct(F.lit(n).alias("node"), F.col(n).cast("double").alias("value")) for n in nodes]
    return df.select(*keep, F.explode(F.array(*items)).alias("_kv")).select(*keep, "_kv.node", "_kv.value")


def fit(windows: DataFrame, nodes: list[str], probs=BIN_PROBS, min_distinct: int | None = None) -> DataFrame:
    """Breaks per node from its positive values; ``other`` when the node has at most
    ``min_distinct`` (default: number of bins) distinct positives."""
    k = len(probs) - 1 if min_distinct is None else min_distinct
    spark = windows.sparkSession
    positives = long_values(windows, nodes).where(F.col("value") > 0)
    q = qnt.exact(positives, ["node"], "value", probs)
    all_nodes = spark.createDataFrame([(n,) for n in nodes], "node STRING")
    joined = all_nodes.join(F.broadcast(q), "node", "left")
    n_distinct = F.coalesce(F.col("n_distinct"), F.lit(0))
    return joined.select(
        "node",
        F.array_distinct(F.col("quantiles")).alias("breaks"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_positive"),
        n_distinct.cast("long").alias("n_distinct"),
        (n_distinct <= k).alias("other"),
    )


def as_dict(breaks: DataFrame) -> dict[str, Bins]:
    """Collect the breaks table: one row per node, so model-sized."""
    return {r.node: Bins(tuple(r.breaks or ()), bool(r.other)) for r in breaks.collect()}


def to_frame(spark: SparkSession, bins: dict[str, Bins]) -> DataFrame:
    return spark.createDataFrame(
        [(n, list(b.breaks), None, None, b.other) for n, b in bins.items()], BREAKS_SCHEMA
    )


def labels(values: pa.Array, bins: Bins) -> pa.Array:
    """The label of each of ``values``, which are doubles.  NaN counts as larger than any number."""
    x = values.to_numpy(zero_copy_only=False)
    inner = () if bins.other else bins.inner
    names = [NEG, ZER, *([OTHER] if bins.other or not bins.breaks else [f"Q{i + 1}" for i in range(len(inner) + 1)]), NAA]
    at = np.full(len(x), 2, np.int32)
    for cut in inner:
        at += ~(x <= cut)
    at[x == 0], at[x < 0] = 1, 0
    if values.null_count:
        at[values.is_null().to_numpy(zero_copy_only=False)] = len(names) - 1
    return pa.array(names).take(pa.array(at))


def apply(df: DataFrame, bins: dict[str, Bins]) -> DataFrame:
    """``df`` with labels in place of the values of each column in ``bins``."""
    columns = df.columns
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in bins else f for f in df.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([labels(batch.column(c), bins[c]) if c in bins else batch.column(c) for c in columns], columns)

    ship_package(df.sparkSession)
    return df.select(*[F.col(c).cast("double").alias(c) if c in bins else F.col(c) for c in columns]).mapInArrow(run, schema)
