"""Ranked lists and audit summaries against direct recomputation."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from panelnet.operators import reports as rep
from panelnet.plans import fraud, sector


def test_global_rank_equals_a_single_sorted_numbering(spark):
    rows = [(f"r{i:03d}", float((i * 37) % 11) / 10) for i in range(300)]
    df = spark.createDataFrame(rows, "report_id STRING, fraud_prob DOUBLE").repartition(7)
    got = {r.report_id: r.report_rank for r in rep.rank_reports(df).collect()}
    want = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == {rid: i + 1 for i, (rid, _) in enumerate(want)}


def test_rank_reports_leaves_out_missing_values(spark, tiny):
    ranked = fraud.rank_reports(spark, tiny)
    scores = fraud.fraud_scores(spark, tiny)
    assert ranked.count() == scores.where("fraud_prob != -1").count()
    w = Window.orderBy("fraud_prob", "report_id")
    direct = scores.where("fraud_prob != -1").select("report_id", F.row_number().over(w).alias("r"))
    assert ranked.join(direct, "report_id").where("r != report_rank").count() == 0


def test_suspects_are_the_low_probability_reports(spark, tiny):
    suspects = fraud.suspect_list(spark, tiny)
    scores = fraud.fraud_scores(spark, tiny)
    want = scores.where("fraud_prob != -1 AND fraud_prob <= 0.1").select("report_id")
    assert suspects.select("report_id").exceptAll(want).count() == 0
    assert want.exceptAll(suspects.select("report_id")).count() == 0
    expl = fraud.suspect_explanations(spark, tiny)
    assert expl.count() == suspects.count()
    bad = expl.where("abs(gap - (kpi_03_2_actual - kpi_03_2_mean)) > 1e-6 * abs(kpi_03_2_actual) + 1e-9")
    assert bad.count() == 0


def test_audit_summary_adds_up_the_sector_scores(spark, tiny):
    scores = sector.sector_scores(spark, tiny)
    summary = sector.audit_summary(spark, tiny)
    totals = scores.groupBy("report_id").agg(
        F.sum("score").alias("total"),
        F.array_join(F.array_sort(F.collect_list(F.when((F.col("score") > -1) & (F.col("score") <= 5), F.col("node")))), ",").alias("names"),
    )
    joined = summary.join(totals, "report_id")
    assert joined.count() == summary.count() == totals.count()
    assert joined.where("kpi_score != total").count() == 0
    assert joined.where("anomalous_kpis != CASE WHEN names = '' THEN '-' ELSE names END").count() == 0
    probs = fraud.fraud_scores(spark, tiny).select("report_id", F.col("fraud_prob").alias("p"))
    assert summary.join(probs, "report_id").where("NOT (prob_score <=> p)").count() == 0
