"""Known-structure model jobs: fit, persist, residuals and graph measures.

The analyst-known structure over the dynamic nodes is fitted by least squares
from one distributed moments pass over the complete windows; what reaches the
driver is the ``p x p`` moment matrix, never rows.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import arcs, gaussian, graphs, moments, scaling
from ..session import new_run_dir
from ..sources.store import TableStore
from . import common, features, network

SPEC = common.SPEC
RESIDUAL_TARGET = "kpi_03_2"
METADATA_SCHEMA = "trained_at TIMESTAMP, seconds DOUBLE, n_rows BIGINT, graph STRING"


def dynamic_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    n = network.node_table(spark, data_dir)
    return n.where(F.col("kind") == "dynamic").select("node")


def fit_known(spark: SparkSession, data_dir: str, complete: DataFrame | None = None):
    """(fits per node, known arcs DataFrame, row count) of the known structure."""
    complete = complete if complete is not None else features.training_base(spark, data_dir)
    known = network.known_arcs(spark, data_dir)
    node_list = SPEC.dynamic_nodes
    m = moments.compute(complete, node_list)[0]
    fits = gaussian.fit_graph(m, node_list, arcs.arc_pairs(known))
    return fits, known, m.n


def parameter_frame(spark: SparkSession, fits) -> DataFrame:
    return spark.createDataFrame(gaussian.parameter_rows(fits), gaussian.PARAMETER_SCHEMA)


def network_fit_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares parameters of the analyst-known network over the complete windows."""
    fits, _, _ = fit_known(spark, data_dir)
    return parameter_frame(spark, fits)


def model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the known-structure model's tables and read its parameters back."""
    started = time.monotonic()
    complete = features.training_base(spark, data_dir)
    fits, known, n = fit_known(spark, data_dir, complete)
    store = TableStore(spark, new_run_dir(spark, "model_export"))
    store.write("graph", known)
    store.write("parameters", parameter_frame(spark, fits))
    store.write("normalizers", scaling.fit(complete, SPEC.numeric_nodes))
    store.write("sector_dictionary", features.sector_dictionary(complete))
    seconds = time.monotonic() - started
    meta = [(datetime.now(timezone.utc), float(seconds), int(n), "known_structure")]
    store.write("metadata", spark.createDataFrame(meta, METADATA_SCHEMA))
    return store.read("parameters")


def prediction(fit: gaussian.NodeFit) -> Column:
    """``intercept + sum slope * parent`` as a column expression."""
    expr = F.lit(float(fit.intercept))
    for p, b in zip(fit.parents, fit.slopes):
        expr = expr + F.lit(float(b)) * F.col(p)
    return expr


def residual_summary(spark: SparkSession, data_dir: str, target: str = RESIDUAL_TARGET) -> DataFrame:
    """Mean and sample sd of the target's training residuals under the known structure."""
    complete = features.training_base(spark, data_dir)
    fits, _, _ = fit_known(spark, data_dir, complete)
    resid = F.col(target) - prediction(fits[target])
    return complete.agg(
        F.lit(target).alias("node"), F.avg(resid).alias("residual_mean"), F.stddev_samp(resid).alias("residual_sd")
    )


def blanket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Markov blanket size of the known-structure graph over the dynamic nodes."""
    return graphs.blanket_size(network.known_arcs(spark, data_dir), dynamic_nodes(spark, data_dir))


def neighbour_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of adjacent nodes of the known-structure graph over the dynamic nodes."""
    return graphs.neighbour_size(network.known_arcs(spark, data_dir), dynamic_nodes(spark, data_dir))
