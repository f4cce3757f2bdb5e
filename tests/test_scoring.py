"""Band scores, enclosing ranges, fraud probabilities and profiles."""

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelnet.operators import scoring
from panelnet.plans import fraud


def test_band_score_example(spark):
    df = spark.createDataFrame([(0.0,), (3.5,), (8.0,), (10.0,), (None,), (1.0,), (9.0,)], "v DOUBLE")
    q = F.array(*[F.lit(x) for x in (1.0, 3.0, 5.0, 7.0, 9.0)])
    got = [r.s for r in df.select(scoring.band_score(F.col("v"), q, scoring.REPORT_SCORE_TABLE).alias("s")).collect()]
    # Below q1 scores like the lowest band; above the top quantile scores 0.
    assert got == [5, 50, 5, 0, -1, 5, 5]


def test_enclosing_range_is_closed_on_the_left(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (2.0,), (4.0,), (5.0,), (None,)], "v DOUBLE")
    q = F.array(*[F.lit(x) for x in (1.0, 2.0, 3.0, 4.0)])
    lo, hi = scoring.enclosing_range(F.col("v"), q, 4)
    got = [(r.lo, r.hi) for r in df.select(lo.alias("lo"), hi.alias("hi")).collect()]
    inf = float("inf")
    assert got == [(-inf, 1.0), (1.0, 2.0), (2.0, 3.0), (4.0, inf), (4.0, inf), (None, None)]


def half_up(x: float, places: int = 3) -> float:
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_fraud_scores_follow_the_normal_law(spark, tiny):
    reports, model = fraud.scored(spark, tiny)
    got = {r.report_id: r for r in scoring.fraud_scores(reports, model).collect()}
    nd = NormalDist()
    checked = 0
    for r in reports.select("report_id", *model.evidence, model.target).collect():
        v = r[model.target]
        out = got[r.report_id]
        if v is None:
            assert (out.fraud_prob, out.fraud_upper_prob, out.fraud_lower_prob) == (-1.0, -1.0, -1.0)
            continue
        mean, var = model.intercept, model.s2
        for e, b, m, s in zip(model.evidence, model.slopes, model.means, model.sds):
            if r[e] is None:
                mean += b * m
                var += b * b * s * s
            else:
                mean += b * r[e]
        sd = math.sqrt(var)
        lower = nd.cdf((v - mean) / sd)
        half = 0.05 * abs(v)
        band = 0.0 if v == 0 else nd.cdf((v + half - mean) / sd) - nd.cdf((v - half - mean) / sd)
        upper = nd.cdf((mean - v) / sd)
        assert out.fraud_lower_prob == half_up(lower)
        assert out.fraud_upper_prob == half_up(upper)
        assert out.fraud_prob == half_up(band)
        checked += 1
    assert checked > 100


def test_profiles_are_normal_quantiles(spark, tiny):
    reports, model = fraud.scored(spark, tiny)
    nd = NormalDist()
    zs = [nd.inv_cdf(p) for p in (1 / 10001, 0.25, 0.5, 0.75, 10000 / 10001)]
    for r in scoring.report_profiles(reports, model).limit(50).collect():
        assert np.allclose(r.quantiles, [r.mean + r.sd * z for z in zs])


def test_largest_gaps_keep_the_top_tenth(spark, tiny):
    reports, model = fraud.scored(spark, tiny)
    ev = scoring.expected_values(reports, model).where("kpi_03_2_actual IS NOT NULL")
    gaps = np.array([abs(r.kpi_03_2_actual - r.kpi_03_2_mean) for r in ev.collect()])
    cut = np.quantile(gaps, 0.9)
    got = fraud.largest_gaps(spark, tiny)
    assert got.count() == int((gaps >= cut - 1e-9 * abs(cut)).sum())


def test_model_fit_matches_least_squares(spark, tiny):
    _, complete = fraud.scoring_base(spark, tiny)
    m = fraud.fit_model(complete)
    rows = complete.select(*m.evidence, m.target).collect()
    x = np.array([[1.0, r[0], r[1]] for r in rows])
    y = np.array([r[2] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    rss = float(((y - x @ beta) ** 2).sum())
    assert np.allclose([m.intercept, *m.slopes], beta, rtol=1e-9, atol=1e-9)
    assert m.s2 == pytest.approx(rss / (len(y) - 3), rel=1e-9)
    assert m.means == pytest.approx(list(x[:, 1:].mean(axis=0)), rel=1e-12)
    assert m.sds == pytest.approx(list(x[:, 1:].std(axis=0, ddof=1)), rel=1e-9)


def test_known_structure_fit_matches_least_squares(spark, tiny):
    from panelnet.plans import features, model

    complete = features.training_base(spark, tiny)
    fits, known, n = model.fit_known(spark, tiny, complete)
    rows = complete.select(*model.SPEC.dynamic_nodes).collect()
    data = {c: np.array([r[c] for r in rows]) for c in model.SPEC.dynamic_nodes}
    for node, f in fits.items():
        x = np.column_stack([np.ones(len(rows))] + [data[p] for p in f.parents])
        beta, *_ = np.linalg.lstsq(x, data[node], rcond=None)
        rss = float(((data[node] - x @ beta) ** 2).sum())
        assert np.allclose([f.intercept, *f.slopes], beta, rtol=1e-7, atol=1e-7 * abs(beta).max()), node
        assert f.sigma == pytest.approx((rss / (len(rows) - len(f.parents) - 1)) ** 0.5, rel=1e-7), node


def test_year_ahead_scores_follow_the_conditional_law(spark, tiny):
    from statistics import NormalDist as ND

    from panelnet.operators import gaussian
    from panelnet.plans import features, model, year_ahead

    reports, complete = features.scoring_base(spark, tiny)
    fits, _, _ = model.fit_known(spark, tiny, complete)
    joint = gaussian.joint(fits)
    got = {(r.report_id, r.node): r for r in year_ahead.year_ahead_scores(spark, tiny).collect()}
    assert len(got) == reports.count() * 16
    sample = reports.select("report_id", *year_ahead.EVIDENCE, *year_ahead.TARGETS).limit(40).collect()
    zs = [ND().inv_cdf(p) for p in year_ahead.PROFILE_PROBS]
    for r in sample:
        present = [e for e in year_ahead.EVIDENCE if r[e] is not None]
        for t in ("kpi_03_2", "kpi_10_2"):
            a, b, var = joint.condition(t, present)
            mean = a + float(np.dot(b, [r[e] for e in present])) if present else a
            out = got[(r.report_id, t)]
            assert out.mean == pytest.approx(mean, rel=1e-9, abs=1e-6)
            assert out.sd == pytest.approx(var ** 0.5, rel=1e-9)
            v = r[t]
            if v is None:
                assert out.score == -1
            else:
                q = [mean + var ** 0.5 * z for z in zs]
                want = next((s for s, qi in zip((5, 50, 50, 5), q[1:]) if v <= qi), 0)
                assert out.score == want
