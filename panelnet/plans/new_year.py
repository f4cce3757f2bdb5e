"""The yearly cycle of a tax office: train on past years, store the model, score the newest year from it.

Nothing about the newest year enters the model, so its reports are scored one by one:
what one company files or corrects changes no other company's score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import conditional, encoding, gaussian, scaling, scoring
from ..session import new_run_dir, stage
from ..sources.store import TableStore
from . import common, features, learning

SPEC = common.SPEC
#: First year of the newest reports; training ends with the windows before them.
NEWEST = SPEC.starts[-1]
TARGET = "kpi_03_2"
SECTOR = "sector_code"
EVIDENCE = ("kpi_03_1", "kpi_01_1", "kpi_01_2", SECTOR)
#: The indicator that the tax office is taken to have introduced with the newest year.
NEW_INDICATOR = "kpi_16"


def _past_and_new(windows: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(complete windows before the newest year, all reports of the newest year)."""
    reports, complete = windows
    return complete.where(F.col("window_start") < NEWEST), reports.where(F.col("window_start") == NEWEST)


def stored_model_scores(reports: DataFrame, model: learning.StoredModel, target: str = TARGET, evidence=EVIDENCE) -> DataFrame:
    """Band and tail probabilities of each report's ``target`` given its non-null evidence, under a stored network.

    A sector that the model has never seen counts as missing, as does evidence that the
    network left out because it was constant.
    """
    known = [e for e in evidence if e in model.nodes]
    coded = encoding.with_code(reports, model.dictionary, SECTOR, "_code")
    value = lambda e: F.col("_code").cast("double") if e == SECTOR else scaling.scaled(e, model.fitted[e], scaling.MIN_MAX)
    rows = coded.select("report_id", F.col(target).alias("_v"), *[value(e).alias(e) for e in known])
    rows = rows.withColumn("mask", conditional.missing_mask(known))
    laws = conditional.laws(rows, gaussian.joint(model.fits()), [target], known)
    unit = model.fitted[target]
    law = rows.join(laws, "mask").select(
        "report_id", "_v", (F.lit(unit.min) + conditional.law_mean(known) * (unit.max - unit.min)).alias("_mu"),
        (F.col("sd") * (unit.max - unit.min)).alias("_sd"),
    )
    return scoring.law_probabilities(law, ["report_id"])


def new_year_fraud_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the network on the years before, then score the newest reports from the stored model alone."""
    past, new = _past_and_new(features.scoring_base(spark, data_dir))
    folder = new_run_dir(spark, "new_year_fraud_run")
    store = TableStore(spark, folder)
    learning.write_model(learning.Bootstrap(spark, data_dir, training=learning.Training(spark, data_dir, stage(past, "past_windows"))), store)
    store.write("fraud_scores", stored_model_scores(new, learning.StoredModel(spark, data_dir, folder)))
    return store.read("fraud_scores")


def scale_with_stored(store: TableStore, reports: DataFrame, nodes: list[str]) -> DataFrame:
    """``reports`` scaled with the store's ``normalizers``.

    Nodes without statistics get them from these reports, and the completed table is
    stored as a new version, so the next reports are scaled in the same way.
    """
    stored = scaling.as_dict(store.read("normalizers"))
    completed = scaling.fit_missing(reports, stored, nodes)
    if completed != stored:
        store.write("normalizers", scaling.to_frame(reports.sparkSession, completed))
    return scaling.apply(reports, {n: completed[n] for n in nodes})


def new_indicator_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the newest reports with the past years' scaling, completed for an indicator that the past years lack."""
    past, new = _past_and_new(features.scoring_base(spark, data_dir))
    store = common.run_store(spark, "new_indicator_scaling")
    old = [n for n in SPEC.numeric_nodes if not n.startswith(f"{NEW_INDICATOR}_")]
    store.write("normalizers", scaling.fit(past, old))
    return scale_with_stored(store, new, SPEC.numeric_nodes)
