import os

import pytest

from panelnet.plans import ingest

from .oracle import assert_same, duck, rows_of

CASES = [
    ("clean_filings", ingest.clean_filings, ingest.CLEAN_FILINGS_SQL),
    ("quarantined_filings", ingest.quarantined_filings, ingest.QUARANTINED_FILINGS_SQL),
    ("corrected_panel", ingest.corrected_panel, ingest.CORRECTED_PANEL_SQL),
    ("rejected_corrections", ingest.rejected_corrections, ingest.REJECTED_CORRECTIONS_SQL),
    ("filter_rows", ingest.filter_rows, ingest.FILTER_ROWS_SQL),
    ("sector_levels", ingest.sector_levels, ingest.SECTOR_LEVELS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, query, sql, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} tables are absent")
    got = query(spark, data_dir)
    names, expected = duck(data_dir, sql)
    assert got.columns == names
    assert_same(rows_of(got), expected)


def test_clean_filings_has_one_row_per_key(spark, tiny):
    df = ingest.clean_filings(spark, tiny)
    assert df.count() == df.select("tax_id", "fiscal_year").distinct().count()


def test_repeated_loads_do_not_change_the_panel(spark, tiny):
    from panelnet.sources import filings

    raw = spark.read.parquet(os.path.join(tiny, "tax_filings.parquet"))
    once = filings.clean(raw)
    twice = filings.clean(raw.unionByName(raw).repartition(3))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_windows_do_not_shuffle_the_panel_again(spark, tiny):
    from panelnet.plans import common

    plan = common.all_windows(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" not in plan


def test_windows_refuse_two_rows_of_one_year(spark, tiny):
    from panelnet.operators import windows
    from panelnet.plans import common

    panel = common.corrected_panel(spark, tiny).limit(20)
    with pytest.raises(Exception, match="several rows in one fiscal_year"):
        windows.build(panel.unionByName(panel), common.SPEC).collect()
