"""How well each cut-off of the fraud probability would have picked the reports that auditors later corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import scoring
from ..operators import windows as win
from ..session import stage
from ..sources import corrections as corr
from . import common, fraud

SPEC = common.SPEC
#: The highest cut-off of the table, in thousandths.
HIGHEST_CUT = 200


def audited_reports(corrections: DataFrame) -> DataFrame:
    """``(tax_id, window_start)`` of the reports whose later year has a usable correction by an auditor, once each."""
    usable = corr.typed(corrections).where(F.col("reason").isNull() & (F.col("entered_by") == "auditor"))
    return usable.select(SPEC.entity, (F.col("fiscal_year") - (SPEC.window - 1)).alias("window_start")).distinct()


def cut_table(scores: DataFrame, highest: int = HIGHEST_CUT) -> DataFrame:
    """One row for each cut from 0 to ``highest`` thousandths.

    ``scores`` has ``fraud_prob`` and ``hit``.  Reports are counted by their probability
    in thousandths in one pass; what remains to sum up is at most 1,001 rows.
    """
    counts = scores.where(F.col("fraud_prob") != scoring.MISSING).groupBy(F.round(F.col("fraud_prob") * 1000).cast("int").alias("cut_permille"))
    counts = counts.agg(F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("hits"))
    every = scores.sparkSession.range(highest + 1).select(F.col("id").cast("int").alias("cut_permille"), F.lit(0).alias("n"), F.lit(0).alias("hits"))
    summed = counts.unionByName(every).groupBy("cut_permille").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    below = Window.orderBy("cut_permille").rowsBetween(Window.unboundedPreceding, 0)
    everywhere = Window.orderBy("cut_permille").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = summed.select("cut_permille", F.sum("n").over(below).alias("n_flagged"), F.sum("hits").over(below).alias("n_hits"), F.sum("hits").over(everywhere).alias("_all"))
    return totals.where(F.col("cut_permille") <= highest).select(
        "cut_permille", "n_flagged", "n_hits", F.try_divide("n_hits", "n_flagged").alias("hit_share"), F.try_divide("n_hits", "_all").alias("found_share")
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the reports as they were filed, and hold every cut-off against what auditors corrected afterwards."""
    filed = win.build(common.clean_panel(spark, data_dir), SPEC)
    built = stage(filed.select("report_id", SPEC.entity, "window_start", *fraud.EVIDENCE, fraud.TARGET, win.COMPLETE), "filed_windows")
    reports, complete = win.split(built)
    scores = scoring.with_fraud_probabilities(reports, fraud.fit_model(complete), [SPEC.entity, "window_start"])
    audited = audited_reports(common.table(spark, data_dir, "filing_corrections")).withColumn("hit", F.lit(True))
    # Stored first: a filter on the probability would be worked out along with the whole normal law.
    return cut_table(stage(scores.join(audited, [SPEC.entity, "window_start"], "left").select("fraud_prob", "hit"), "backtest"))
