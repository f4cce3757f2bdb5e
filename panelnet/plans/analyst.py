"""The network that analysts fix in arc files, fitted on the training windows.

Three CSV files with a ``from,to`` header name the known arcs, those that must be in
the network and those that must not.  They are typed by hand, so arcs that can't be
used are set aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import arcs, gaussian, moments
from ..session import stage
from ..sources import csv_io
from ..sources.store import TableStore
from . import common, features, learning, network

LISTS = (arcs.KNOWN, arcs.WHITELIST, arcs.BLACKLIST)


def write_arc_files(store: TableStore, known: DataFrame, rules: DataFrame) -> dict[str, str]:
    """The three arc files, from node arcs and analyst rules; returns their paths."""
    named = {arcs.KNOWN: known} | {name: rules.where(F.col("list_name") == name) for name in (arcs.WHITELIST, arcs.BLACKLIST)}
    for name, rows in named.items():
        store.write(f"{name}_file", rows.select(F.col("src").alias("from"), F.col("dst").alias("to")), fmt="csv", options=csv_io.WRITE_OPTIONS)
    return {name: store.read_path(f"{name}_file") for name in named}


def read_arc_files(spark: SparkSession, paths: dict[str, str], node_table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(list_name, src, dst)`` of the usable arcs, once each, and of the others with the ``reason``."""
    read = [csv_io.read_arcs(spark, path).select(F.lit(name).alias("list_name"), "src", "dst") for name, path in paths.items()]
    rows = read[0]
    for more in read[1:]:
        rows = rows.unionByName(more)
    checked = stage(arcs.with_reason(rows.distinct(), node_table), "arc_files")
    return checked.where("reason IS NULL").drop("reason"), checked.where("reason IS NOT NULL")


def fixed_network(listed: DataFrame, correlations: DataFrame, cut: float = network.CORRELATION_CUT) -> DataFrame:
    """The known arcs whose ends correlate above ``cut``, without the blacklist and with all of the whitelist."""
    known = arcs.correlated_arcs(arcs.arc_list(listed, arcs.KNOWN), correlations, cut).select(*arcs.ARC_COLUMNS)
    return known.join(arcs.arc_list(listed, arcs.BLACKLIST), arcs.ARC_COLUMNS, "left_anti").unionByName(arcs.arc_list(listed, arcs.WHITELIST)).distinct()


def fit_arc_files(spark: SparkSession, paths: dict[str, str], node_table: DataFrame, complete: DataFrame, store: TableStore) -> DataFrame:
    """Fit the network of the arc files on complete windows; stores it and returns its parameters.

    An indicator that is constant over the windows has no scaled values and gets no parameters.
    """
    usable, unusable = read_arc_files(spark, paths, node_table)
    store.write("quarantined_arcs", unusable)
    store.write("graph", fixed_network(usable, features.abs_correlation_of(complete)))
    data, nodes, _ = learning.learning_data_of(complete)
    pairs = [(s, d) for s, d in arcs.arc_pairs(store.read("graph")) if s in nodes]
    fits = gaussian.fit_graph(moments.compute(data, nodes)[0], nodes, pairs)
    store.write("parameters", spark.createDataFrame(gaussian.parameter_rows(fits), gaussian.PARAMETER_SCHEMA))
    return store.read("parameters")


def analyst_network_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysts' arc files, then build and store the network from these files alone."""
    store = common.run_store(spark, "analyst_network_run")
    paths = write_arc_files(store, network.known_arcs(spark, data_dir), common.table(spark, data_dir, "arc_rules"))
    return fit_arc_files(spark, paths, network.node_table(spark, data_dir), features.training_base(spark, data_dir), store)
