"""Bootstrap structure learning on any table of numeric nodes, as one Spark job.

One scan reduces every input partition to the moments of the data (replicate 0)
and of each bootstrap replicate -- rows reweighted by Poisson(1) counts drawn
from a hash of a row id, so a replicate does not depend on partitioning.
Partials merge in two levels; then each replicate's structure search runs in
its own task.  Arc counts become strengths and directions, a threshold, an
averaged acyclic graph and the graph with decided directions, whose
least-squares parameters come from the same moments.  Only model-sized tables
-- moments, arcs, strengths -- are ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, stage
from . import arcs, gaussian, moments, structure

SEED = 20_170_101
GRAPH_SCHEMA = "algorithm STRING, replicate INT, src STRING, dst STRING"
STRENGTH_SCHEMA = "src STRING, dst STRING, strength DOUBLE, direction DOUBLE"


def replicate_moments(df: DataFrame, nodes: list[str], replicates: int, seed: int = SEED) -> DataFrame:
    """``(replicate, n, mean, m2)`` for the data (replicate 0) and each bootstrap replicate."""
    ship_package(df.sparkSession)
    part = moments.partials(df, nodes, replicates, seed, id_col="report_id" if replicates else None)
    fan_in = 64
    bucketed = part.withColumn("_b", F.spark_partition_id() % F.lit(fan_in))
    first = bucketed.groupBy("replicate", "_b").applyInPandas(
        lambda pdf: moments_merge(pdf), moments.PARTIAL_SCHEMA
    )
    return first.groupBy("replicate").applyInPandas(lambda pdf: moments_merge(pdf), moments.PARTIAL_SCHEMA)


def moments_merge(pdf: pd.DataFrame) -> pd.DataFrame:
    p = int(round(len(pdf["m2"].iloc[0]) ** 0.5))
    parts = [
        (float(r.n), np.asarray(r.mean, dtype=float), np.asarray(r.m2, dtype=float).reshape(p, p))
        for r in pdf.itertuples()
    ]
    n, mean, m2 = moments._merge(parts)
    return pd.DataFrame(
        [(int(pdf["replicate"].iloc[0]), n, mean.tolist(), m2.ravel().tolist())],
        columns=["replicate", "n", "mean", "m2"],
    )


def learn_graph_sets(mom: DataFrame, nodes: list[str], required, forbidden, algorithms: Sequence[str], replicates: int) -> DataFrame:
    """One structure per algorithm and replicate, each searched in its own task: ``(algorithm, replicate, src, dst)``.

    The data's own graph (replicate 0) is acyclic if the algorithm's score makes it so.  A
    resample's graph has both directions of an edge that its data leave open.
    """
    for algorithm in algorithms:
        check_algorithm(algorithm)
    p = len(nodes)

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for r in pdf.itertuples():
            m2 = np.asarray(r.m2, dtype=float).reshape(p, p)
            for s, d in structure.learn(r.algorithm, r.n, m2, nodes, required, forbidden, equivalent=r.replicate > 0):
                rows.append((r.algorithm, int(r.replicate), s, d))
        return pd.DataFrame(rows, columns=["algorithm", "replicate", "src", "dst"])

    ship_package(mom.sparkSession)
    each = mom.withColumn("algorithm", F.explode(F.array(*map(F.lit, algorithms))))
    spread = each.repartition(len(algorithms) * (replicates + 1), "algorithm", "replicate")
    return spread.groupBy("algorithm", "replicate").applyInPandas(search, GRAPH_SCHEMA)


def learn_graphs(mom: DataFrame, nodes: list[str], required, forbidden, algorithm: str, replicates: int) -> DataFrame:
    """The structures of one algorithm: ``(replicate, src, dst)``."""
    return learn_graph_sets(mom, nodes, required, forbidden, [algorithm], replicates).drop("algorithm")


def check_algorithm(algorithm: str) -> None:
    if algorithm not in structure.ALGORITHMS:
        raise ValueError(f"unknown structure learning algorithm {algorithm!r}; use one of {structure.ALGORITHMS}")


def strength_table(spark: SparkSession, graph_rows: DataFrame, nodes: list[str], replicates: int) -> DataFrame:
    """Per ordered pair: share of replicates joining the pair either way (strength) and
    share of those with this orientation, an undirected edge counting half (direction)."""
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    per_rep = (
        graph_rows.where(F.col("replicate") > 0)
        .groupBy("replicate", lo.alias("a"), hi.alias("b"))
        .agg(
            F.max((F.col("src") < F.col("dst")).cast("int")).alias("ab"),
            F.max((F.col("src") > F.col("dst")).cast("int")).alias("ba"),
        )
        .select("a", "b", (F.col("ab") / (F.col("ab") + F.col("ba"))).alias("w_ab"),
                (F.col("ba") / (F.col("ab") + F.col("ba"))).alias("w_ba"))
    )
    counts = per_rep.groupBy("a", "b").agg(F.count(F.lit(1)).alias("k"), F.sum("w_ab").alias("k_ab"), F.sum("w_ba").alias("k_ba"))
    # All ordered pairs of learned nodes: nodes^2 rows.
    pairs = spark.createDataFrame([(s, d) for s in nodes for d in nodes if s != d], "src STRING, dst STRING")
    joined = pairs.join(F.broadcast(counts), (lo == F.col("a")) & (hi == F.col("b")), "left")
    k = F.coalesce(F.col("k"), F.lit(0)).cast("double")
    mine = F.when(F.col("src") < F.col("dst"), F.col("k_ab")).otherwise(F.col("k_ba"))
    return joined.select(
        "src", "dst",
        (k / F.lit(float(replicates))).alias("strength"),
        F.when(k > 0, F.coalesce(mine, F.lit(0.0)) / k).otherwise(F.lit(0.0)).alias("direction"),
    )


def threshold_of(strengths: DataFrame) -> DataFrame:
    """The largest strength at most 0.5, or 0: the least-absolute-error cut between
    an all-or-nothing strength distribution and the observed one."""
    return strengths.agg(
        F.coalesce(F.max(F.when(F.col("strength") <= 0.5, F.col("strength"))), F.lit(0.0)).alias("threshold")
    )


def consensus(spark: SparkSession, strengths: DataFrame, threshold: float) -> DataFrame:
    """Significant arcs in their majority direction, strongest first, skipping any arc
    that would close a directed cycle.  The candidates are at most nodes^2 rows."""
    cand = (
        strengths.where((F.col("strength") > F.lit(threshold)) & (F.col("direction") >= 0.5))
        .orderBy(F.col("strength").desc(), F.col("direction").desc(), "src", "dst")
        .collect()
    )
    names = sorted({r.src for r in cand} | {r.dst for r in cand})
    index = {n: i for i, n in enumerate(names)}
    adj = np.zeros((len(names), len(names)), dtype=bool)
    kept = []
    for r in cand:
        i, j = index[r.src], index[r.dst]
        if i == j or structure.closure(adj)[j, i]:
            continue
        adj[i, j] = True
        kept.append((r.src, r.dst, float(r.strength), float(r.direction)))
    return spark.createDataFrame(kept, STRENGTH_SCHEMA)


def directed_only(averaged: DataFrame) -> DataFrame:
    """Averaged arcs whose direction the bootstrap decided (direction not exactly 0.5)."""
    return averaged.where(F.col("direction") != 0.5)


@dataclass
class LearnedNetwork:
    """What one bootstrap run produced, as small DataFrames plus the fitted law."""

    nodes: list[str]
    moments: DataFrame
    graphs: DataFrame
    strengths: DataFrame
    threshold: float
    averaged: DataFrame
    directed: DataFrame

    def point_graph(self) -> DataFrame:
        return self.graphs.where(F.col("replicate") == 0).select("src", "dst")

    def data_moments(self) -> moments.Moments:
        row = self.moments.where(F.col("replicate") == 0).first()
        p = len(self.nodes)
        return moments.Moments(list(self.nodes), float(row.n), np.asarray(row.mean), np.asarray(row.m2).reshape(p, p))

    def fits(self) -> dict[str, gaussian.NodeFit]:
        """Least squares of every node on its parents in the directed graph."""
        return gaussian.fit_graph(self.data_moments(), self.nodes, arcs.arc_pairs(self.directed))


class NetworkLearner:
    """Bootstrapped structure learning: ``fit(table, nodes, required, forbidden)``.

    ``table`` needs the node columns and a row id column (``id_col``) that keys
    the bootstrap weights.
    """

    def __init__(self, algorithm: str = structure.TABU, replicates: int = 100, seed: int = SEED, id_col: str = "report_id"):
        check_algorithm(algorithm)
        self.algorithm, self.replicates, self.seed, self.id_col = algorithm, replicates, seed, id_col

    def fit(self, table: DataFrame, nodes: list[str], required=(), forbidden=()) -> LearnedNetwork:
        return self.fit_each([self.algorithm], table, nodes, required, forbidden)[self.algorithm]

    def fit_each(self, algorithms: Sequence[str], table: DataFrame, nodes: list[str], required=(), forbidden=()) -> dict[str, LearnedNetwork]:
        """A network by each of ``algorithms``, all from one scan and the same resamples."""
        data = table.select(self.id_col, *nodes).withColumnRenamed(self.id_col, "report_id")
        mom = stage(replicate_moments(data, nodes, self.replicates, self.seed), "moments")
        graph_rows = stage(
            learn_graph_sets(mom, nodes, list(required), list(forbidden), algorithms, self.replicates), "graphs"
        )
        return {a: self._average(mom, graph_rows.where(F.col("algorithm") == a).drop("algorithm"), nodes) for a in algorithms}

    def _average(self, mom: DataFrame, graph_rows: DataFrame, nodes: list[str]) -> LearnedNetwork:
        spark = mom.sparkSession
        strengths = stage(strength_table(spark, graph_rows, nodes, self.replicates), "strengths")
        threshold = float(threshold_of(strengths).first().threshold)
        averaged = consensus(spark, strengths, threshold)
        return LearnedNetwork(list(nodes), mom, graph_rows, strengths, threshold, averaged, directed_only(averaged))
