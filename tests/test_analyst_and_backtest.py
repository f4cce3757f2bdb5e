"""Networks from arc files and the backtest of cut-offs, against plain recounts."""

import tempfile
from collections import Counter

import numpy as np
import pytest

from panelnet.plans import analyst, backtest, common, features, fraud, learning, network
from panelnet.sources import corrections as corr
from panelnet.sources.store import TableStore


def test_arc_files_are_checked_and_fitted(spark, tiny):
    store = TableStore(spark, tempfile.mkdtemp(prefix="analyst-"))
    complete = features.training_base(spark, tiny)
    # Arcs typed for this test: a loop, an unknown node, a repeat, and one that is in both lists.
    rules = [("whitelist", "kpi_05_2", "kpi_05_2"), ("whitelist", "kpi_05_1", "kpi_40"), ("whitelist", "kpi_01_1", "kpi_16_2"),
             ("whitelist", "kpi_01_1", "kpi_16_2"), ("blacklist", "kpi_01_1", "kpi_16_2"), ("blacklist", "kpi_01_1", "kpi_01_2")]
    known = network.known_arcs(spark, tiny)
    paths = analyst.write_arc_files(store, known, spark.createDataFrame(rules, "list_name STRING, src STRING, dst STRING"))
    found = analyst.fit_arc_files(spark, paths, network.node_table(spark, tiny), complete, store).collect()
    bad = {(r.src, r.dst, r.reason) for r in store.read("quarantined_arcs").collect()}
    assert bad == {("kpi_05_2", "kpi_05_2", "loop"), ("kpi_05_1", "kpi_40", "unknown node")}

    data, nodes, _ = learning.learning_data_of(complete)
    rows = data.select(*nodes).toPandas().astype(float)
    cor = rows.corr().abs()
    arcs = {(r.src, r.dst) for r in known.collect() if cor.loc[r.src, r.dst] > 0.4} - {("kpi_01_1", "kpi_01_2")} | {("kpi_01_1", "kpi_16_2")}
    assert {(r.src, r.dst) for r in store.read("graph").collect()} == arcs
    got = {(r.node, r.term): r.value for r in found}
    assert len(got) == 2 * len(nodes) + len(arcs)
    for node in nodes:
        parents = sorted(s for s, d in arcs if d == node)
        x = np.column_stack([np.ones(len(rows)), rows[parents]])
        beta, *_ = np.linalg.lstsq(x, rows[node], rcond=None)
        sigma = np.sqrt(((rows[node] - x @ beta) ** 2).sum() / (len(rows) - len(parents) - 1))
        assert np.allclose([got[node, t] for t in ("intercept", *parents, "sigma")], [*beta, sigma], rtol=1e-5, atol=1e-8)


def test_cuts_count_reports_and_hits(spark):
    rows = [(0.0, True), (0.0, None), (0.001, None), (0.2, True), (0.201, True), (0.9, None), (-1.0, True)]
    got = {r.cut_permille: tuple(r)[1:] for r in backtest.cut_table(spark.createDataFrame(rows, "fraud_prob DOUBLE, hit BOOLEAN")).collect()}
    assert sorted(got) == list(range(201))
    assert got[0] == (2, 1, 0.5, 1 / 3) and got[1] == got[199] == (3, 1, 1 / 3, 1 / 3) and got[200] == (4, 2, 0.5, 2 / 3)
    none = backtest.cut_table(spark.createDataFrame([(0.9, None)], "fraud_prob DOUBLE, hit BOOLEAN")).collect()
    assert {tuple(r)[1:] for r in none} == {(0, 0, None, None)}


def test_backtest_equals_a_recount(spark, tiny):
    corrections = common.table(spark, tiny, "filing_corrections")
    hits = {(r.tax_id, r.fiscal_year) for r in corr.typed(corrections).where("reason IS NULL AND entered_by = 'auditor'").collect()}
    panel = common.clean_panel(spark, tiny)
    from panelnet.operators import scoring
    from panelnet.operators import windows as win

    reports, complete = win.split(win.build(panel, common.SPEC).cache())
    keys = ["tax_id", "window_start"]
    scores = scoring.with_fraud_probabilities(reports, fraud.fit_model(complete), keys).select(*keys, "fraud_prob").collect()
    counts, found = Counter(), Counter()
    for r in scores:
        if r.fraud_prob != -1:
            counts[round(r.fraud_prob * 1000)] += 1
            found[round(r.fraud_prob * 1000)] += (r.tax_id, r.window_start + 1) in hits
    for row in backtest.threshold_backtest(spark, tiny).collect():
        n, h = (sum(v for k, v in c.items() if k <= row.cut_permille) for c in (counts, found))
        assert (row.n_flagged, row.n_hits) == (n, h)
        assert row.hit_share == pytest.approx(h / n if n else None) and row.found_share == pytest.approx(h / sum(found.values()))
