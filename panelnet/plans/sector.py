"""Sector jobs: score each report's later-year indicators against its sector peers.

The peer quantiles are one row per (sector, indicator).  They are pivoted to one
row per sector, materialised, and joined to the reports after a size check, so
every report meets all of its sector's quantiles in a single broadcast join: the
band scores, the anomalous indicators, the enclosing ranges and the fraud
probability are then projections of the same report row.  Reports are never
shuffled, and a sector holding a third of all reports costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import quantiles, scoring
from ..operators import windows as win
from ..session import new_run_dir, ship_package, stage
from ..sources import corrections as corr
from ..sources import filings
from ..sources.store import TableStore
from . import common, features, fraud

SPEC = common.SPEC
NODES = SPEC.last_layer_nodes
# Sector band scores for the quantiles at 0, 0.05, 0.95 and 1.
SECTOR_SCORE_TABLE = (0, 5, 50, 5)
ANOMALY_THRESHOLD = 5


def _q(node: str) -> str:
    return f"{node}__q"


def peer_quantiles(complete: DataFrame) -> DataFrame:
    """``(sector_code, node, n, quantiles)`` over the complete windows (exact, type 7)."""
    q = quantiles.exact(features.peer_values(complete), ["sector_code", "node"], "value", features.PEER_PROBS, distinct=False)
    return q.select("sector_code", "node", "n", "quantiles")


def per_sector(peer: DataFrame, nodes=NODES) -> DataFrame:
    """One row per sector with each indicator's quantile array as a column."""
    return peer.groupBy("sector_code").agg(
        *[F.max(F.when(F.col("node") == n, F.col("quantiles"))).alias(_q(n)) for n in nodes]
    )


def with_peers(reports: DataFrame, peer: DataFrame) -> DataFrame:
    """Reports whose sector is profiled, each with its sector's quantile arrays."""
    wide = stage(per_sector(peer), "sector_quantiles")
    return reports.join(wide, "sector_code", "inner")


def score_column(node: str) -> Column:
    return scoring.band_score(F.col(node), F.col(_q(node)), SECTOR_SCORE_TABLE)


def long_peers(peered: DataFrame, nodes=NODES) -> DataFrame:
    """``(report_id, node, value, quantiles)``: a row for each indicator, beside its sector's quantiles.

    What is computed from these rows is one small expression, whatever the number of indicators.
    """
    items = [F.struct(F.lit(n).alias("node"), F.col(n).alias("value"), F.col(_q(n)).alias("quantiles")) for n in nodes]
    return peered.select("report_id", F.explode(F.array(*items)).alias("s")).select("report_id", "s.*")


def long_scores(peered: DataFrame, nodes=NODES) -> DataFrame:
    score = scoring.band_score(F.col("value"), F.col("quantiles"), SECTOR_SCORE_TABLE)
    return long_peers(peered, nodes).select("report_id", "node", "value", score.alias("score"))


def anomalous_names(nodes=NODES, threshold: int = ANOMALY_THRESHOLD) -> Column:
    """Sorted names of the indicators with ``-1 < score <= threshold``."""
    flagged = [F.when((score_column(n) > -1) & (score_column(n) <= threshold), F.lit(n)) for n in nodes]
    return F.array_sort(F.filter(F.array(*flagged), lambda x: x.isNotNull()))


def with_summary(peered: DataFrame, keep: list[str], nodes=NODES, threshold: int = ANOMALY_THRESHOLD) -> DataFrame:
    """``keep`` columns, the sum of the indicators' band scores and the names of the anomalous ones, or a dash.

    Computed on whole columns of a batch: one projection over all indicators is too large for the JVM to compile.
    """
    names = sorted(nodes)
    schema = T.StructType([*[peered.schema[c] for c in keep], T.StructField("kpi_score", T.LongType()), T.StructField("anomalous_kpis", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.stack([scoring.band_scores(batch.column(n), batch.column(_q(n)), SECTOR_SCORE_TABLE) for n in names])
            flags = np.packbits((scores > -1) & (scores <= threshold), axis=0)
            sets, which = np.unique(flags, axis=1, return_inverse=True)
            texts = [",".join(n for n, hit in zip(names, np.unpackbits(s)) if hit) or "-" for s in sets.T]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], pa.array(scores.sum(axis=0)), pa.array(texts, pa.string()).take(pa.array(which.ravel()))], schema.names
            )

    ship_package(peered.sparkSession)
    return peered.select(*dict.fromkeys([*keep, *names, *map(_q, names)])).mapInArrow(run, schema)


def peered_reports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(reports with their sector's quantiles, complete windows)."""
    reports, complete = features.scoring_base(spark, data_dir)
    return with_peers(reports, peer_quantiles(complete)), complete


def sector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band score of each report's later-year indicators against its sector's quantiles."""
    peered, _ = peered_reports(spark, data_dir)
    return long_scores(peered)


def anomalous_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report, the indicators whose sector band score marks them anomalous."""
    peered, _ = peered_reports(spark, data_dir)
    return peered.select("report_id", anomalous_names().alias("anomalous"))


def enclosing_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector quantile interval, closed on the left, enclosing each indicator value."""
    peered, _ = peered_reports(spark, data_dir)
    lo, hi = scoring.enclosing_range(F.col("value"), F.col("quantiles"), len(features.PEER_PROBS))
    return long_peers(peered).select("report_id", "node", lo.alias("range_lo"), hi.alias("range_hi"))


def audit_frame(peered: DataFrame, model: scoring.RegressionModel) -> DataFrame:
    summary = with_summary(peered, ["report_id", *model.evidence, model.target])
    scored = scoring.with_fraud_probabilities(summary, model, ["report_id", "kpi_score", "anomalous_kpis"])
    return scored.select("report_id", "kpi_score", F.col("fraud_prob").alias("prob_score"), "anomalous_kpis")


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report: total band score, fraud probability and anomalous indicator names."""
    peered, complete = peered_reports(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "audit_summary"))
    store.write("audit_summary", audit_frame(peered, fraud.fit_model(complete)))
    return store.read("audit_summary")


def run_sector_audit(spark: SparkSession, raw_filings: DataFrame, raw_corrections: DataFrame, out_dir: str) -> DataFrame:
    """Raw filings and corrections to the audit summary, every stage written.

    Stages already committed under ``out_dir`` are reused, so a rerun completes a
    failed run without redoing or duplicating earlier stages.
    """
    store = TableStore(spark, out_dir)
    store.write("quarantined_filings", filings.quarantine(raw_filings), reuse=True)
    store.write("clean_filings", filings.clean(raw_filings), reuse=True)
    panel = store.read("clean_filings")
    store.write("rejected_corrections", corr.rejected(panel, raw_corrections), reuse=True)
    store.write("corrected_panel", corr.apply(panel, raw_corrections), reuse=True)
    store.write("windows", win.build(store.read("corrected_panel"), SPEC), reuse=True)
    reports, complete = win.split(store.read("windows"))
    store.write("sector_peer_quantiles", peer_quantiles(complete), reuse=True)
    store.write("sector_quantiles_by_sector", per_sector(store.read("sector_peer_quantiles")), reuse=True)
    peered = reports.join(store.read("sector_quantiles_by_sector"), "sector_code", "inner")
    store.write("sector_scores", long_scores(peered), reuse=True)
    if not store.has("model"):
        store.write("model", spark.createDataFrame(fraud.fit_model(complete).rows(), fraud.MODEL_SCHEMA).coalesce(1))
    model = scoring.RegressionModel.from_rows(
        fraud.TARGET, fraud.EVIDENCE, [tuple(r) for r in store.read("model").collect()]
    )
    store.write("fraud_scores", scoring.fraud_scores(reports, model), reuse=True)
    store.write("audit_summary", audit_frame(peered, model), reuse=True)
    return store.read("audit_summary")


def sector_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end for the sector variant, in a fresh run folder."""
    return run_sector_audit(
        spark,
        common.table(spark, data_dir, "tax_filings"),
        common.table(spark, data_dir, "filing_corrections"),
        new_run_dir(spark, "sector_audit_run"),
    )
