"""End-to-end jobs: reruns reuse committed stages and give the same tables."""

import os
import tempfile

from panelnet.plans import fraud, sector
from panelnet.sources.store import TableStore


def test_fraud_audit_rerun_completes_without_duplicates(spark, tiny):
    raw_f = spark.read.parquet(os.path.join(tiny, "tax_filings.parquet"))
    raw_c = spark.read.parquet(os.path.join(tiny, "filing_corrections.parquet"))
    out = tempfile.mkdtemp(prefix="audit-")
    # A first attempt that stopped after cleaning: only that stage is committed.
    from panelnet.sources import filings

    TableStore(spark, out).write("clean_filings", filings.clean(raw_f))
    first = fraud.run_fraud_audit(spark, raw_f, raw_c, out)
    n = first.count()
    again = fraud.run_fraud_audit(spark, raw_f, raw_c, out)
    assert again.count() == n and again.exceptAll(first).count() == 0
    store = TableStore(spark, out)
    for name in ("clean_filings", "corrected_panel", "fraud_scores", "suspect_list", "model"):
        log = spark.read.parquet(f"{out}/{name}/_log")
        assert log.count() == 1, name
    assert store.read("suspect_list").count() == fraud.suspect_list(spark, tiny).count()


def test_sector_audit_matches_the_summary(spark, tiny):
    got = sector.sector_audit_run(spark, tiny)
    want = sector.audit_summary(spark, tiny)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_named_audit_folder_sees_changed_input(spark, tiny):
    data = tempfile.mkdtemp(prefix="audit-input-")
    for name in ("tax_filings", "filing_corrections"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    spark.conf.set("panelnet.job.fraud_audit_run.dir", f"{data}/job")
    try:
        first = fraud.fraud_audit_run(spark, data)
        assert fraud.fraud_audit_run(spark, data).inputFiles() == first.inputFiles()
        # Half of the companies file again, with ten times the tax.
        raw = spark.read.parquet(f"{tiny}/tax_filings.parquet")
        again = raw.where("filing_id % 2 = 0").selectExpr("* EXCEPT (filing_id, kpi_03)", "filing_id + 1000000000 AS filing_id", "kpi_03 * 10 AS kpi_03")
        again.select(raw.columns).write.mode("append").parquet(f"{data}/tax_filings.parquet")
        changed, want = fraud.fraud_audit_run(spark, data), fraud.suspect_list(spark, data)
        assert changed.exceptAll(want).isEmpty() and want.exceptAll(changed).isEmpty()
        assert not changed.exceptAll(first).isEmpty()
    finally:
        spark.conf.unset("panelnet.job.fraud_audit_run.dir")
