"""Structure learning jobs on the filing windows: point graphs, the bootstrap, the
averaged network, training and its summaries.

Data: the min-max scaled complete windows with the sector replaced by its
dictionary code, under the arc constraints of ``panelnet.plans.network``.  The
distributed job itself -- one moments scan for all replicates, one search task
per replicate -- is ``panelnet.operators.bootstrap.NetworkLearner``.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone
from functools import reduce

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import arcs, encoding, gaussian, graphs, moments, scaling, stats, structure
from ..operators.bootstrap import LearnedNetwork, NetworkLearner, directed_only, learn_graphs, replicate_moments, threshold_of
from ..session import new_run_dir, stage
from ..sources.store import TableStore
from . import common, features, network

SPEC = common.SPEC
REPLICATES = 100
TARGET_VARIABLE = "kpi_03"
TARGET_NODE = "kpi_03_2"
METADATA_SCHEMA = "trained_at TIMESTAMP, seconds DOUBLE, n_rows DOUBLE, replicates INT, algorithm STRING"


# -- data -------------------------------------------------------------------------


def learning_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], dict]:
    """(scaled and coded training windows, learnable nodes, fitted scaling).

    A node that is constant over the training windows has no scaled value and is
    left out of learning.
    """
    return learning_data_of(features.training_base(spark, data_dir))


def learning_data_of(base: DataFrame, dictionary: DataFrame | None = None) -> tuple[DataFrame, list[str], dict]:
    """``learning_data`` of already built complete windows, and of their sector ``dictionary`` if there is one."""
    fitted = scaling.as_dict(scaling.fit(base, SPEC.numeric_nodes))
    scaled = scaling.apply(base, fitted, scaling.MIN_MAX)
    coded = encoding.encode(scaled, dictionary or features.sector_dictionary(base), list(SPEC.static_discrete))
    usable = [
        n for n in SPEC.numeric_nodes
        if fitted[n].min is not None and fitted[n].max is not None and fitted[n].max > fitted[n].min
    ]
    return coded, usable + list(SPEC.static_discrete), fitted


def constraint_lists(spark: SparkSession, data_dir: str, complete: DataFrame | None = None):
    """(required, forbidden) arcs; correlations come from ``complete`` when given."""
    if complete is None:
        return arcs.constraint_lists(network.arc_constraints(spark, data_dir))
    return arcs.constraint_lists(network.constraints_from(spark, data_dir, features.abs_correlation_of(complete)))


# -- one run ------------------------------------------------------------------------


class Training:
    """What every learner starts from: the windows, their scaling and sector codes, and the arc constraints."""

    def __init__(self, spark: SparkSession, data_dir: str, complete: DataFrame | None = None):
        """``complete`` are the windows to train on, by default all complete ones."""
        self.started = time.monotonic()
        base = features.training_base(spark, data_dir) if complete is None else complete
        self.dictionary = stage(features.sector_dictionary(base), "sector_dictionary")
        self.data, self.nodes, self.fitted = learning_data_of(base, self.dictionary)
        self.required, self.forbidden = constraint_lists(spark, data_dir, base)


class Bootstrap:
    """One training run on the filing windows, each piece built once and reused."""

    def __init__(self, spark: SparkSession, data_dir: str, replicates: int = REPLICATES, algorithm: str = structure.TABU,
                 training: Training | None = None, learned: LearnedNetwork | None = None):
        """Learns from ``training``, or takes over what has been ``learned`` from it."""
        self.spark = spark
        self.replicates = replicates
        self.algorithm = algorithm
        training = training or Training(spark, data_dir)
        self.started, self.dictionary = training.started, training.dictionary
        self.data, self.nodes, self.fitted = training.data, training.nodes, training.fitted
        self.required, self.forbidden = training.required, training.forbidden
        learned = learned or NetworkLearner(algorithm, replicates).fit(self.data, self.nodes, self.required, self.forbidden)
        self.learned = learned
        self.moments, self.graphs, self.strengths = learned.moments, learned.graphs, learned.strengths
        self.threshold, self.averaged, self.directed = learned.threshold, learned.averaged, learned.directed

    def point_graph(self) -> DataFrame:
        return self.learned.point_graph()

    def data_moments(self):
        return self.learned.data_moments()

    def fits(self) -> dict[str, gaussian.NodeFit]:
        return self.learned.fits()


class StoredModel:
    """A model written by ``train_network``, read back instead of trained again.

    It offers what scoring and summaries use: the fitted parameters, the scaling, the
    sector codes, the learned nodes, the strength table, threshold and averaged arcs.
    """

    def __init__(self, spark: SparkSession, data_dir: str, model_dir: str):
        store = TableStore(spark, model_dir)
        self.spark, self._data_dir = spark, data_dir
        self._fits = gaussian.fits_from_rows([tuple(r) for r in store.read("parameters").collect()])
        self.nodes = sorted(self._fits)
        self.fitted = scaling.as_dict(store.read("normalizers"))
        self.dictionary = store.read("sector_dictionary")
        self.strengths = store.read("arc_strength")
        self.threshold = float(store.read("strength_threshold").first().threshold)
        self.averaged = store.read("averaged_arcs")
        self.directed = directed_only(self.averaged)

    def fits(self) -> dict[str, gaussian.NodeFit]:
        return self._fits

    @property
    def data(self) -> DataFrame:
        """Today's complete windows in the model's own scale and sector codes."""
        scaled = scaling.apply(features.training_base(self.spark, self._data_dir), self.fitted, scaling.MIN_MAX)
        return encoding.encode(scaled, self.dictionary, list(SPEC.static_discrete))


MODEL_DIR_SETTING = "panelnet.model.dir"


def trained(spark: SparkSession, data_dir: str, complete: DataFrame | None = None):
    """The model stored in the folder the session names in ``panelnet.model.dir``
    (written by ``train_network``), or else a model trained now, on the ``complete`` windows
    of a caller that has built them already."""
    model_dir = spark.conf.get(MODEL_DIR_SETTING, None)
    if model_dir and TableStore(spark, model_dir).has("parameters"):
        return StoredModel(spark, data_dir, model_dir)
    return Bootstrap(spark, data_dir, training=None if complete is None else Training(spark, data_dir, complete))


def single_graph(spark: SparkSession, data_dir: str, algorithm: str) -> DataFrame:
    """One structure learned on the training windows themselves (no resampling)."""
    base = features.training_base(spark, data_dir)
    data, nodes, _ = learning_data_of(base)
    required, forbidden = constraint_lists(spark, data_dir, base)
    mom = replicate_moments(data, nodes, 0)
    return learn_graphs(mom, nodes, required, forbidden, algorithm, 0).select("src", "dst")


def learn_tabu_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabu search on the discretised training windows (label codes), within the arc
    constraints derived from the same codes: the discrete training mode.  One
    moments pass serves both the correlation cut and the search."""
    coded = features.binned_codes(features.training_base(spark, data_dir))
    mom = stage(replicate_moments(coded, SPEC.nodes, 0), "binned_moments")
    row = mom.first()
    p = len(SPEC.nodes)
    m = moments.Moments(list(SPEC.nodes), float(row.n), np.asarray(row.mean), np.asarray(row.m2).reshape(p, p))
    correlations = stats.correlation_frame(spark, m)
    required, forbidden = arcs.constraint_lists(network.constraints_from(spark, data_dir, correlations))
    return learn_graphs(mom, SPEC.nodes, required, forbidden, structure.TABU, 0).select("src", "dst")


def learn_hill_climb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy hill climbing on the Gaussian BIC within the arc constraints."""
    return single_graph(spark, data_dir, structure.HC)


def learn_tabu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabu search on the Gaussian BIC within the arc constraints."""
    return single_graph(spark, data_dir, structure.TABU)


def learn_iamb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow-shrink Markov blankets (IAMB), then orient colliders."""
    return single_graph(spark, data_dir, structure.IAMB)


def learn_fast_iamb(spark: SparkSession, data_dir: str) -> DataFrame:
    """IAMB adding several blanket candidates per round."""
    return single_graph(spark, data_dir, structure.FAST_IAMB)


def learn_inter_iamb(spark: SparkSession, data_dir: str) -> DataFrame:
    """IAMB shrinking each blanket after every addition."""
    return single_graph(spark, data_dir, structure.INTER_IAMB)


def arc_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrapped strength and direction of every ordered pair of nodes."""
    return trained(spark, data_dir).strengths


def strength_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The significance cut-off of the bootstrapped strengths."""
    return threshold_of(trained(spark, data_dir).strengths)


def consensus_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The averaged, acyclic network of significant arcs."""
    return trained(spark, data_dir).averaged


def directed_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averaged arcs whose direction the bootstrap decided."""
    return trained(spark, data_dir).directed.select("src", "dst")


def write_model(boot: Bootstrap, store: TableStore) -> None:
    spark = boot.spark
    store.write("point_graph", boot.point_graph())
    store.write("arc_strength", boot.strengths)
    store.write("strength_threshold", spark.createDataFrame([(boot.threshold,)], "threshold DOUBLE"))
    store.write("averaged_arcs", boot.averaged)
    store.write("arcs", boot.directed.select("src", "dst"))
    fits = boot.fits()
    params = gaussian.parameter_rows(fits)
    store.write("parameters", spark.createDataFrame(params, gaussian.PARAMETER_SCHEMA))
    coefficients = [(n, p, float(b)) for n, f in fits.items() for p, b in zip(f.parents, f.slopes)]
    store.write("coefficients", spark.createDataFrame(coefficients, "node STRING, parent STRING, beta DOUBLE"))
    node_params = [(n, float(f.intercept), float(f.sigma)) for n, f in fits.items()]
    store.write("node_params", spark.createDataFrame(node_params, "node STRING, intercept DOUBLE, sigma DOUBLE"))
    store.write("normalizers", scaling.to_frame(spark, boot.fitted))
    store.write("sector_dictionary", boot.dictionary)
    seconds = time.monotonic() - boot.started
    n_rows = boot.data_moments().n
    meta = [(datetime.now(timezone.utc), float(seconds), float(n_rows), boot.replicates, boot.algorithm)]
    store.write("metadata", spark.createDataFrame(meta, METADATA_SCHEMA))


def train_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full training job; writes the model tables and returns the parameters."""
    boot = Bootstrap(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "train_network"))
    write_model(boot, store)
    return store.read("parameters")


def _target_arcs(directed: DataFrame, node_table: DataFrame, target: str) -> DataFrame:
    return arcs.touches(directed.select("src", "dst"), node_table, target)


def strength_frame(boot: Bootstrap, node_table: DataFrame, target: str = TARGET_VARIABLE) -> DataFrame:
    arcs_s = boot.directed.select("src", "dst", "strength")
    target_arcs = _target_arcs(boot.directed, node_table, target).join(arcs_s, ["src", "dst"])
    # Sums of decimals don't depend on the order of the rows, so equal tables give equal means.
    mean = F.avg(F.col("strength").cast("decimal(20,15)")).cast("double")
    overall = arcs_s.agg(F.count(F.lit(1)).alias("total_arc"), mean.alias("arc_strength_mean"))
    around = target_arcs.agg(
        F.count(F.lit(1)).alias("total_target_arc"), mean.alias("target_arc_strength_mean")
    )
    return overall.crossJoin(around)


def strength_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean strengths of the directed arcs, overall and around the target."""
    boot = trained(spark, data_dir)
    return strength_frame(boot, network.node_table(spark, data_dir))


def model_summary(spark: SparkSession, data_dir: str, target: str = TARGET_NODE) -> DataFrame:
    """Key figures of a trained model: residuals, arcs, strengths, blanket and
    neighbour sizes, and the strength threshold, in one row."""
    return summary_frame(trained(spark, data_dir), network.node_table(spark, data_dir), target)


def summary_frame(boot: Bootstrap | StoredModel, node_table: DataFrame, target: str = TARGET_NODE) -> DataFrame:
    """The row of `model_summary` for one model."""
    spark, data = boot.spark, boot.data
    f = boot.fits()[target]
    pred = F.lit(float(f.intercept))
    for p, b in zip(f.parents, f.slopes):
        pred = pred + F.lit(float(b)) * F.col(p)
    resid = data.agg(
        F.avg(F.col(target) - pred).alias("residual_mean"), F.stddev_samp(F.col(target) - pred).alias("residual_sd")
    )
    learned = node_table.where(F.col("node").isin(*boot.nodes)).select("node")
    directed = boot.directed.select("src", "dst")
    parts = [
        resid,
        strength_frame(boot, node_table, TARGET_VARIABLE),
        graphs.blanket_size(directed, learned),
        graphs.neighbour_size(directed, learned),
        spark.createDataFrame([(boot.threshold,)], "arc_threshold DOUBLE"),
    ]
    out = parts[0]
    # Each part is a single row, so these products are single rows too.
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


COMPARED = (structure.TABU, structure.HC)


def algorithm_comparison_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with several structure learners at once, store each model and compare their key figures.

    All learners share one scan of the windows and the same resamples; every search of
    every learner is a task of one job.
    """
    training = Training(spark, data_dir)
    learned = NetworkLearner(replicates=REPLICATES).fit_each(COMPARED, training.data, training.nodes, training.required, training.forbidden)
    folder, node_table, rows = new_run_dir(spark, "algorithm_comparison_run"), network.node_table(spark, data_dir), []
    for algorithm, found in learned.items():
        boot = Bootstrap(spark, data_dir, REPLICATES, algorithm, training, found)
        write_model(boot, TableStore(spark, f"{folder}/{algorithm}"))
        rows.append(summary_frame(boot, node_table).select(F.lit(algorithm).alias("algorithm"), "*"))
    store = TableStore(spark, folder)
    store.write("comparison", reduce(DataFrame.unionByName, rows))
    return store.read("comparison")
