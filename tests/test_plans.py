"""Plan shapes that keep the jobs scalable."""

from panelnet.operators import scoring
from panelnet.plans import features, fraud, ingest, sector

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_scoring_is_a_projection(spark, tiny):
    reports, model = fraud.scored(spark, tiny)
    plan = plan_of(scoring.fraud_scores(reports, model))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Exchange" not in plan
    assert reports.columns == ["report_id", "tax_id", "window_start", *fraud.EVIDENCE, fraud.TARGET]


def test_sector_scoring_broadcasts_the_sector_row(spark, tiny):
    peered, _ = sector.peered_reports(spark, tiny)
    plan = plan_of(sector.long_scores(peered))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_panel_filter_reaches_the_scan(spark, tiny):
    df = ingest.filter_rows(spark, tiny)
    plan = df._jdf.queryExecution().optimizedPlan().toString() + plan_of(df)
    assert "fiscal_year" in plan and "PushedFilters" in plan


def test_training_scan_reads_only_what_it_needs(spark, tiny):
    complete = features.training_base(spark, tiny)
    plan = plan_of(complete.select("report_id", "kpi_03_2"))
    assert "ReadSchema: struct<report_id:string,kpi_03_2:double>" in plan
