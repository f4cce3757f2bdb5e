"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelnet.session import stage


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the least of them and the node; with ``both_ways``, only the larger neighbours.

    ``edges`` has ``a`` > ``b``.  Without ``both_ways`` a node's neighbours are the smaller ones.
    """
    if both_ways:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges
    least = seen.groupBy("a").agg(F.min("b").alias("least"))
    linked = seen.join(least, "a").select(F.col("b").alias("node"), F.least("least", "a").alias("to"), "a")
    if both_ways:
        moved = linked.where(F.col("node") > F.col("a"))
    else:
        moved = linked.unionByName(least.select(F.col("a").alias("node"), F.col("least").alias("to"), "a"))
    return moved.where(F.col("node") != F.col("to")).select(F.col("node").alias("a"), F.col("to").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node that can be reached) for each node of ``edges`` but the least ones.

    ``edges`` has the columns ``a`` and ``b``.  Nodes are hung under ever smaller
    neighbours until every tree is a star.  No node's neighbours are gathered:
    each step takes minima and joins them back, so a node with very many edges
    is split like any skewed join key.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    stars, mark = stage(ordered, "edges"), None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = found
        stars = stage(_to_least(_to_least(stars, both_ways=True), both_ways=False), "edges")
