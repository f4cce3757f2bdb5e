"""Scoring the newest year from a stored model, against the joint normal law worked out row by row."""

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelnet.operators import encoding, gaussian, scaling
from panelnet.plans import common, features, learning, new_year
from panelnet.sources.store import TableStore

SPEC = common.SPEC


@pytest.fixture(scope="module")
def windows(spark, tiny):
    return features.scoring_base(spark, tiny)


@pytest.fixture(scope="module")
def model(spark, tiny, windows):
    """Trained on the past years, stored and read back."""
    folder = tempfile.mkdtemp(prefix="past-model-")
    training = learning.Training(spark, tiny, new_year._past_and_new(windows)[0])
    learning.write_model(learning.Bootstrap(spark, tiny, replicates=4, training=training), TableStore(spark, folder))
    return learning.StoredModel(spark, tiny, folder)


def probabilities(row, codes, joint, fitted):
    """Band, upper and lower probability from the inverse of the evidence's covariance."""
    if row["kpi_03_2"] is None:
        return (-1, -1, -1)
    given = {e: codes.get(row[e]) if e == "sector_code" else row[e] for e in new_year.EVIDENCE}
    given = {e: v if e == "sector_code" else (v - fitted[e].min) / (fitted[e].max - fitted[e].min) for e, v in given.items() if v is not None}
    t, e = joint.index(["kpi_03_2"]), joint.index(list(given))
    mean, var = joint.mean[t], joint.cov[np.ix_(t, t)]
    if e:
        weights = joint.cov[np.ix_(t, e)] @ np.linalg.inv(joint.cov[np.ix_(e, e)])
        mean, var = mean + weights @ (np.array(list(given.values()), float) - joint.mean[e]), var - weights @ joint.cov[np.ix_(e, t)]
    unit = fitted["kpi_03_2"]
    cdf = lambda v: 0.5 * math.erfc(-((v - unit.min) / (unit.max - unit.min) - mean[0]) / math.sqrt(2 * var[0, 0]))
    v, band = row["kpi_03_2"], 0.05 * abs(row["kpi_03_2"])
    return cdf(v + band) - cdf(v - band), 1 - cdf(v), cdf(v)


def test_scores_equal_the_joint_law(spark, model, windows):
    new = new_year._past_and_new(windows)[1]
    # Also a sector that training has not seen, and each pattern of missing evidence.
    some = new.where("kpi_03_2 IS NOT NULL").orderBy("report_id").limit(1)
    odd = [some.withColumn("report_id", F.lit("unseen")).withColumn("sector_code", F.lit("none such"))]
    for mask in range(16):
        gaps = {e: F.lit(None).cast(new.schema[e].dataType) for i, e in enumerate(new_year.EVIDENCE) if mask >> i & 1}
        odd.append(some.withColumns(gaps | {"report_id": F.lit(f"gaps {mask}")}))
    for rows in odd:
        new = new.unionByName(rows)
    codes = {r.level: r.code for r in model.dictionary.collect()}
    joint = gaussian.joint(model.fits())
    want = {r.report_id: probabilities(r.asDict(), codes, joint, model.fitted) for r in new.collect()}
    got = {r.report_id: tuple(r)[1:] for r in new_year.stored_model_scores(new, model).collect()}
    assert got.keys() == want.keys() and len(got) > 50
    assert all(np.allclose(got[k], want[k], atol=6e-4) for k in want)
    assert got["unseen"] == got["gaps 8"]


def test_training_ends_before_the_newest_year(windows, model):
    past = new_year._past_and_new(windows)[0]
    assert past.agg(F.max("window_start")).first()[0] == new_year.NEWEST - 1
    assert scaling.as_dict(scaling.fit(past, SPEC.numeric_nodes)) == pytest.approx(model.fitted)
    assert {tuple(r) for r in model.dictionary.collect()} == {tuple(r) for r in encoding.fit_levels(past, "sector_code").collect()}


def test_new_indicator_gets_a_scaling_that_stays(spark, tiny, windows):
    past, new = new_year._past_and_new(windows)
    store = TableStore(spark, tempfile.mkdtemp(prefix="scaling-"))
    store.write("normalizers", scaling.fit(past, [n for n in SPEC.numeric_nodes if not n.startswith("kpi_16")]))
    first = new_year.scale_with_stored(store, new, SPEC.numeric_nodes)
    rows, version = sorted(map(repr, first.collect())), store.latest("normalizers")
    assert rows == sorted(map(repr, new_year.scale_with_stored(store, new, SPEC.numeric_nodes).collect()))
    assert store.latest("normalizers") == version and first.columns == new.columns
    low, high, other = first.agg(F.min("kpi_16_2"), F.max("kpi_16_2"), F.max("kpi_01_2")).first()
    assert (low, high) == (0, 1)
    top = past.agg(F.min("kpi_01_2"), F.max("kpi_01_2")).first()
    assert other == pytest.approx((new.agg(F.max("kpi_01_2")).first()[0] - top[0]) / (top[1] - top[0]))
    assert repr(sorted(map(repr, new_year.new_indicator_scaling(spark, tiny).collect()))) == repr(rows)


def test_indicators_without_values_stay_open(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0)], "a DOUBLE, b DOUBLE")
    stats = scaling.fit_missing(df, {}, ["a", "b"])
    later = scaling.fit_missing(spark.createDataFrame([(2.0, 9.0), (4.0, 9.0)], "a DOUBLE, b DOUBLE"), stats, ["a", "b"])
    assert (later["a"].min, later["a"].max, later["b"].max) == (2.0, 4.0, 3.0)
