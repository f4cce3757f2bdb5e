"""Report scoring jobs: is a report's tax payable plausible given its evidence?

Model M regresses this year's tax payable (``kpi_03_2``) on this year's revenue
(``kpi_01_2``) and last year's tax (``kpi_03_1``) over the complete windows, with
the two evidence nodes independent normals.  Every report is scored by a single
projection: band, upper and lower tail probabilities, the expected value, its
own profile and band score.  Low values mean suspicious.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as rep
from ..operators import scoring
from ..operators import windows as win
from ..session import input_id, job_dir, new_run_dir, stage
from ..sources import corrections as corr
from ..sources import filings
from ..sources.store import TableStore
from . import common
from .features import scoring_base

TARGET = "kpi_03_2"
EVIDENCE = ["kpi_01_2", "kpi_03_1"]
SUSPECT_CUTOFF = 0.1
MODEL_SCHEMA = "node STRING, term STRING, value DOUBLE"


def fit_model(complete: DataFrame) -> scoring.RegressionModel:
    return scoring.fit_regression(complete, TARGET, EVIDENCE)


def scored(spark: SparkSession, data_dir: str):
    reports, complete = scoring_base(spark, data_dir, [*EVIDENCE, TARGET])
    return reports, fit_model(complete)


def fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band and tail probabilities of every report's tax payable; writes the score table."""
    reports, model = scored(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "fraud_scores"))
    store.write("fraud_scores", scoring.fraud_scores(reports, model))
    return store.read("fraud_scores")


def expected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's expected tax payable given its evidence, beside the reported value."""
    reports, model = scored(spark, data_dir)
    return scoring.expected_values(reports, model)


def report_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's own expected distribution of tax payable, as quantiles."""
    reports, model = scored(spark, data_dir)
    return scoring.report_profiles(reports, model)


def report_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band score of each report's tax payable against its own profile."""
    reports, model = scored(spark, data_dir)
    return scoring.report_scores(scoring.report_profiles(reports, model, keep_value=True))


def rank_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored reports ordered from most to least suspicious."""
    reports, model = scored(spark, data_dir)
    return rep.rank_reports(scoring.fraud_scores(reports, model))


def scored_frame(reports: DataFrame, model: scoring.RegressionModel) -> DataFrame:
    """Every report's probabilities, with its reported and expected tax."""
    t = model.target
    base = reports.select("report_id", "tax_id", "window_start", *model.evidence, t)
    return scoring.with_fraud_probabilities(
        base.withColumn(f"{t}_mean", scoring.conditional_mean(model)), model,
        ["report_id", "tax_id", "window_start", t, f"{t}_mean"],
    ).withColumnRenamed(t, f"{t}_actual")


def suspects(scored: DataFrame, cutoff: float = SUSPECT_CUTOFF) -> DataFrame:
    """The suspect reports of a stored `scored_frame`.

    It has to be stored: a filter on the probability would otherwise be pushed below the
    projection with the whole normal-tail expression inlined into it.
    """
    picked = scored.where((F.col("fraud_prob") != -1) & (F.col("fraud_prob") <= cutoff))
    return picked.select("report_id", "tax_id", "window_start", "fraud_prob", "fraud_lower_prob", f"{TARGET}_actual", f"{TARGET}_mean")


def suspect_frame(reports: DataFrame, model: scoring.RegressionModel, cutoff: float = SUSPECT_CUTOFF) -> DataFrame:
    """Suspect reports with reported and expected tax."""
    return suspects(stage(scored_frame(reports, model), "scored_reports"), cutoff)


def suspect_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspect reports (band probability at most 0.1) with reported and expected tax."""
    reports, model = scored(spark, data_dir)
    return suspect_frame(reports, model)


def largest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose tax payable is furthest from its expected value: the top tenth."""
    reports, model = scored(spark, data_dir)
    ev = scoring.expected_values(reports, model)
    return rep.largest_gaps(ev, f"{TARGET}_actual", f"{TARGET}_mean", 0.9)


def suspect_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each suspect's reported against expected tax, the gap and its own band score."""
    reports, model = scored(spark, data_dir)
    t = model.target
    sus = suspect_frame(reports, model)
    profile = scoring.report_profiles(reports, model, keep_value=True)
    score = scoring.report_scores(profile).select("report_id", "score")
    joined = sus.join(score, "report_id", "left")
    return joined.select(
        "report_id", "fraud_prob", f"{t}_actual", f"{t}_mean",
        (F.col(f"{t}_actual") - F.col(f"{t}_mean")).alias("gap"), "score",
    )


# -- end to end ------------------------------------------------------------------


def run_fraud_audit(spark: SparkSession, raw_filings: DataFrame, raw_corrections: DataFrame, out_dir: str) -> DataFrame:
    """Raw filings and corrections to the ranked suspects, every stage written.

    Stages already committed under ``out_dir`` are reused, so a rerun after a
    failure completes the run without redoing or duplicating earlier stages.
    """
    store = TableStore(spark, out_dir)
    store.write("quarantined_filings", filings.quarantine(raw_filings), reuse=True)
    store.write("clean_filings", filings.clean(raw_filings), reuse=True)
    panel = store.read("clean_filings")
    store.write("rejected_corrections", corr.rejected(panel, raw_corrections), reuse=True)
    store.write("corrected_panel", corr.apply(panel, raw_corrections), reuse=True)
    store.write("windows", win.build(store.read("corrected_panel"), common.SPEC), reuse=True)
    reports, complete = win.split(store.read("windows"))
    if not store.has("model"):
        store.write("model", spark.createDataFrame(fit_model(complete).rows(), MODEL_SCHEMA).coalesce(1))
    model = scoring.RegressionModel.from_rows(TARGET, EVIDENCE, [tuple(r) for r in store.read("model").collect()])
    store.write("fraud_scores", scored_frame(reports, model), reuse=True)
    store.write("suspect_list", suspects(store.read("fraud_scores")), reuse=True)
    return store.read("suspect_list")


def fraud_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end from raw filings to the suspect list, in a fresh run folder.

    In a folder that the session names, a run that broke off is completed, and changed
    input starts a new one.
    """
    tables = [common.table(spark, data_dir, name) for name in ("tax_filings", "filing_corrections")]
    return run_fraud_audit(spark, *tables, f"{job_dir(spark, 'fraud_audit_run')}/input={input_id(*tables)}")
