"""Graph measures over arc tables, as joins: Markov blankets and neighbourhoods.

Each node's set of related nodes is built as ``(node, member)`` rows -- parents,
children and, for blankets, the children's other parents -- made distinct, and
counted per node.  Nodes with no arc count zero through a left join from the node
list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _relations(arcs: DataFrame, co_parents: bool) -> DataFrame:
    parents = arcs.select(F.col("dst").alias("node"), F.col("src").alias("member"))
    children = arcs.select(F.col("src").alias("node"), F.col("dst").alias("member"))
    rel = parents.unionByName(children)
    if co_parents:
        a = arcs.select(F.col("dst").alias("child"), F.col("src").alias("node"))
        b = arcs.select(F.col("dst").alias("child"), F.col("src").alias("member"))
        rel = rel.unionByName(a.join(b, "child").select("node", "member"))
    return rel.where(F.col("node") != F.col("member")).distinct()


def mean_size(arcs: DataFrame, nodes: DataFrame, co_parents: bool, digits: int = 2) -> DataFrame:
    """Mean over ``nodes`` (column ``node``) of each node's related-node count."""
    rel = _relations(arcs, co_parents).join(nodes.select("node"), "node", "left_semi")
    sizes = rel.groupBy("node").agg(F.count(F.lit(1)).alias("k"))
    per_node = nodes.select("node").distinct().join(sizes, "node", "left")
    return per_node.agg(F.round(F.avg(F.coalesce(F.col("k"), F.lit(0)).cast("double")), digits).alias("size"))


def blanket_size(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    return mean_size(arcs, nodes, co_parents=True).withColumnRenamed("size", "avg_mb_size")


def neighbour_size(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    return mean_size(arcs, nodes, co_parents=False).withColumnRenamed("size", "avg_nbr_size")
