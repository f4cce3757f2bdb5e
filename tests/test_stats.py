"""Quantiles, intervals, shares and bins."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelnet import session
from panelnet.operators import binning, encoding, quantiles, reports, scaling, stats
from panelnet.plans import features


def test_mean_interval_example(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 6)], "x DOUBLE")
    r = stats.mean_intervals(df, ["x"]).first()
    assert (r.n, r.mean, r.half_width_95, r.half_width_85) == (5, 3.0, 1.96324, 1.25737)


def test_exact_quantiles_with_a_hot_group(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.integers(0, 50, 3000)]  # many ties in one big group
    rows += [("small", float(v)) for v in rng.normal(size=7)] + [("one", 2.5), ("nulls", None)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE").repartition(5)
    probs = [0.0, 0.05, 0.5, 0.95, 1.0]
    got = {r.g: r for r in quantiles.exact(df, ["g"], "v", probs, partitions=6).collect()}
    for g in ("hot", "small", "one"):
        vals = np.array([v for k, v in rows if k == g])
        assert got[g].n == len(vals)
        assert np.allclose(got[g].quantiles, np.quantile(vals, probs))
    assert "nulls" not in got


def test_approximate_quantiles_stay_within_rank_error(spark):
    rng = np.random.default_rng(4)
    vals = rng.lognormal(size=20000)
    df = spark.createDataFrame([("a", float(v)) for v in vals], "g STRING, v DOUBLE")
    r = quantiles.approximate(df, ["g"], "v", [0.0, 0.05, 0.95, 1.0], 0.001).first()
    s = np.sort(vals)
    assert r.quantiles[0] == s[0] and r.quantiles[-1] == s[-1]
    for p, q in zip([0.05, 0.95], r.quantiles[1:3]):
        rank = np.searchsorted(s, q)
        assert abs(rank - p * len(s)) <= 0.01 * len(s)
    assert r.quantiles == sorted(r.quantiles)


def test_level_shares_round_half_to_even(spark):
    rows = [("x", "NEG")] + [("x", "ZER")] * 3 + [("x", "Q1")] * 1996
    long = spark.createDataFrame(rows, "node STRING, label STRING")
    got = {r.level: r.share for r in stats.level_shares(long, ["x"], binning.LEVELS).collect()}
    # 1/2000 = 0.0005 rounds down to 0.000, 3/2000 = 0.0015 up to 0.002.
    assert got["NEG"] == 0.0 and got["ZER"] == pytest.approx(0.2) and got["Q1"] == pytest.approx(99.8)
    assert got["OTHER"] == 0.0


def test_bins_follow_positive_quantiles(spark, tiny):
    complete = features.complete_windows(spark, tiny)
    nodes = ["kpi_01_2", "kpi_05_1", "kpi_14_2"]
    bins = binning.as_dict(binning.fit(complete, nodes))
    labelled = binning.apply(complete.select(*nodes), bins).collect()
    raw = complete.select(*nodes).collect()
    for n in nodes:
        pos = np.array([r[n] for r in raw if r[n] is not None and r[n] > 0])
        if len(np.unique(pos)) <= 4:
            assert bins[n].other
            continue
        inner = np.unique(np.quantile(pos, [0, 0.25, 0.5, 0.75, 1.0]))[1:-1]
        for r, lab in zip(raw, labelled):
            x = r[n]
            want = "NAA" if x is None else "NEG" if x < 0 else "ZER" if x == 0 else f"Q{1 + int((inner < x).sum())}"
            assert lab[n] == want


def test_labels_of_unusual_values(spark):
    values = [None, float("nan"), float("-inf"), -1.0, -0.0, 0.0, 1e-300, 1.0, 1.5, 2.0, 3.0, float("inf")]
    df = spark.createDataFrame([(i, x, x, 7) for i, x in enumerate(values)], "i INT, cut DOUBLE, few DOUBLE, whole INT")
    bins = {"cut": binning.Bins((1.0, 1.0, 2.0, 9.0), False), "few": binning.Bins((1.0, 2.0), True), "whole": binning.Bins((), True)}
    rows = binning.apply(df, bins).orderBy("i").collect()
    assert [r.cut for r in rows] == ["NAA", "Q3", "NEG", "NEG", "ZER", "ZER", "Q1", "Q1", "Q2", "Q2", "Q3", "Q3"]
    assert [r.few for r in rows] == ["NAA", "OTHER", "NEG", "NEG", "ZER", "ZER"] + ["OTHER"] * 6
    assert {r.whole for r in rows} == {"OTHER"}


def test_label_codes_rank_the_labels_of_each_column(spark):
    rows = [("Q1", "ZER"), ("NEG", None), ("ZER", "OTHER"), ("Q1", "ZER")]
    df = spark.createDataFrame(rows, "a STRING, b STRING")
    assert sorted(map(str, features.label_codes(df, ["a", "b"]).collect())) == sorted(
        map(str, spark.createDataFrame([(2, 2), (1, None), (3, 1), (2, 2)], "a INT, b INT").collect())
    )


def test_binned_codes_need_no_projection_over_all_labels(spark):
    """An expression with the cuts and codes of every node is too large for the JVM to compile."""
    df = spark.createDataFrame([(1.0, 2.0), (3.0, -4.0)], "a DOUBLE, b DOUBLE")
    coded = features.label_codes(binning.apply(df, {c: binning.Bins((1.0, 2.0, 3.0), False) for c in df.columns}), df.columns)
    plan = coded._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN" not in plan and "map(" not in plan.lower()


def test_binned_csv_round_trip(spark, tiny):
    back = features.binned_csv_export(spark, tiny)
    orig = features.binned_training_windows(spark, tiny)
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_drop_correlated_keeps_first_of_a_duplicate_pair(spark):
    from panelnet.operators import moments

    rng = np.random.default_rng(5)
    a = rng.normal(size=200)
    rows = [(float(x), float(2 * x + 1), float(y), 1.0) for x, y in zip(a, rng.normal(size=200))]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c DOUBLE, k DOUBLE")
    m = moments.compute(df, ["a", "b", "c", "k"])[0]
    assert stats.keep_first(m, ["a", "b", "c", "k"], 0.9) == [("a", True), ("b", False), ("c", True), ("k", True)]


def test_normalizers_merge_batches_and_keep_nodes_without_values(spark):
    rng = np.random.default_rng(3)
    x = 1e9 + rng.normal(size=3000)
    rows = [(float(v), 0.1, None, 7.0 if i == 5 else None) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "x DOUBLE, same DOUBLE, none DOUBLE, once DOUBLE").repartition(7)
    fitted = scaling.fit(df, df.columns)
    got = scaling.as_dict(fitted)
    assert (got["x"].min, got["x"].max) == (x.min(), x.max())
    assert got["x"].mean == pytest.approx(x.mean(), rel=1e-15) and got["x"].sd == pytest.approx(x.std(ddof=1), rel=1e-6)
    assert got["same"] == scaling.Stats(0.1, 0.1, 0.0, 0.1)
    assert got["none"] == scaling.Stats(None, None, None, None) and got["once"] == scaling.Stats(7.0, 7.0, None, 7.0)
    assert scaling.as_dict(scaling.fit(df.limit(0), ["x"])) == {"x": scaling.Stats(None, None, None, None)}
    # An aggregate of every node's deviation at once is too large for the JVM to compile.
    assert "stddev_samp" not in fitted._jdf.queryExecution().optimizedPlan().toString()


def test_scaling_laws(spark, tiny):
    std = features.scale_standard(spark, tiny)
    mean = features.scale_mean(spark, tiny)
    for n in ["kpi_01_2", "kpi_07_1", "company_age"]:
        s = std.agg(F.avg(n), F.stddev_samp(n)).first()
        assert abs(s[0]) < 1e-9 and abs(s[1] - 1) < 1e-9
        m = mean.agg(F.avg(n), F.max(n) - F.min(n)).first()
        assert abs(m[0]) < 1e-9 and abs(m[1] - 1) < 1e-9


def test_pivot_panel_keeps_gaps(spark):
    from panelnet.operators import windows
    from panelnet.spec import PanelSpec

    spec = PanelSpec("e", "year", (2017, 2018, 2019), ("x",), ("age",), ("sector",), window=2)
    rows = [("a", 2017, 1.0, 5.0, "s1"), ("a", 2019, 3.0, 7.0, "s1"), ("b", 2018, 2.0, None, "s2"), ("b", 2030, 9.0, 1.0, "s9")]
    panel = spark.createDataFrame(rows, "e STRING, year INT, x DOUBLE, age DOUBLE, sector STRING")
    wide = {r.e: r.asDict() for r in windows.pivot_panel(panel, spec).collect()}
    assert (wide["a"]["x_2017"], wide["a"]["x_2018"], wide["a"]["x_2019"]) == (1.0, None, 3.0)
    assert (wide["b"]["x_2018"], wide["b"]["age_2018"], wide["b"]["sector_2018"]) == (2.0, None, "s2")
    assert "x_2030" not in wide["b"]


def test_quantiles_and_ranks_without_exchange_reuse(spark):
    rows = spark.range(400_000).select(F.col("id").alias("report_id"), (F.xxhash64("id") % 1_000_000_007).cast("double").alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = quantiles.exact(rows, [], "v", [0.1, 0.5, 0.9]).first().quantiles
        ranks = reports.global_rank(rows, ["v", "report_id"]).select("rank").distinct().count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == pytest.approx(rows.select(F.percentile("v", F.array(*map(F.lit, (0.1, 0.5, 0.9))))).first()[0])
    assert ranks == 400_000


def test_only_values_near_the_quantiles_are_sorted(spark, monkeypatch):
    stored = {}

    def stage(df, label):
        stored[label] = session.stage(df, label)
        return stored[label]

    monkeypatch.setattr(quantiles, "stage", stage)
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.lognormal(3, 2, 20_000), -rng.lognormal(3, 2, 20_000), [0.0] * 100])
    df = spark.createDataFrame([(float(v),) for v in values], "v DOUBLE")
    probs = [0.0, 0.05, 0.5, 0.95, 1.0]
    assert quantiles.exact(df, [], "v", probs, distinct=False).first().quantiles == pytest.approx(np.quantile(values, probs))
    assert stored["ranges"].count() < len(values) / 10


def test_categories_of_any_size_are_encoded(spark):
    rows = spark.range(120_000).select(F.format_string("%07d", "id").alias("level"))
    coded = encoding.encode(rows, encoding.fit_levels(rows, "level"), ["level"])
    assert coded.agg(F.min("level"), F.max("level"), F.count_distinct("level")).first()[:] == (1, 120_000, 120_000)
