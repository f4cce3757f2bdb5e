"""The fit-once preprocessor on a made-up panel and on the filing panel."""

import tempfile

import pytest

from panelnet.operators import scaling
from panelnet.operators.preprocess import FittedPanel, PanelPreprocessor
from panelnet.plans import common, features
from panelnet.sources.store import TableStore
from panelnet.spec import PanelSpec

SPEC = PanelSpec("e", "year", (2017, 2018, 2019), ("x",), ("age",), ("sector",), window=2)
ROWS = [
    ("a", 2017, 1.0, 10.0, "s1"), ("a", 2018, 3.0, 11.0, "s1"), ("a", 2019, 5.0, 12.0, "s1"),
    ("b", 2017, 2.0, 5.0, "s2"), ("b", 2018, None, 6.0, "s2"),
    ("c", 2019, 9.0, 1.0, "s3"),
]


def panel(spark):
    return spark.createDataFrame(ROWS, "e STRING, year INT, x DOUBLE, age DOUBLE, sector STRING")


def test_fit_and_apply(spark):
    fitted = PanelPreprocessor(SPEC).fit(panel(spark))
    train = {r.report_id: r for r in fitted.training(panel(spark)).collect()}
    # Complete windows: a's two windows only (b lacks x in 2018, c has one year).
    assert sorted(train) == ["2017_2018_a", "2018_2019_a"]
    assert (train["2017_2018_a"].x_1, train["2018_2019_a"].x_1) == (0.0, 1.0)
    scored = {r.report_id: r for r in fitted.scoring(panel(spark)).collect()}
    assert len(scored) == 6
    # Scaled with the training statistics: x_1 in training spans 1..3.
    assert scored["2017_2018_b"].x_1 == pytest.approx(0.5)
    assert scored["2018_2019_c"].x_1 is None and scored["2018_2019_c"].x_2 == pytest.approx(3.0)
    assert [tuple(r) for r in fitted.dictionary.collect()] == [("sector", "s1", 1)]
    coded = {r.report_id: r.sector for r in fitted.encoded(fitted.scoring(panel(spark))).collect()}
    assert coded["2017_2018_a"] == 1 and coded["2017_2018_b"] is None


def test_save_and_load(spark):
    fitted = PanelPreprocessor(SPEC, binned=True).fit(panel(spark))
    store = TableStore(spark, tempfile.mkdtemp(prefix="prep-"))
    fitted.save(store)
    back = FittedPanel.load(store, SPEC, scaling.MIN_MAX)
    assert back.normalizers == fitted.normalizers and back.dictionary.collect() == fitted.dictionary.collect()
    assert back.bins == fitted.bins


def test_matches_the_filing_training_table(spark, tiny):
    panel_df = common.corrected_panel(spark, tiny)
    fitted = PanelPreprocessor(common.SPEC).fit(panel_df)
    got = fitted.training(panel_df)
    want = features.training_windows(spark, tiny)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_cast_roles_turns_bad_numbers_into_nulls(spark):
    from panelnet.spec import cast_roles

    raw = spark.createDataFrame([("a", "2017", "1.5", "10", 7), ("b", "2018", "N/A", "x", 8)],
                                "e STRING, year STRING, x STRING, age STRING, sector INT")
    typed = cast_roles(raw, SPEC)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["string", "int", "double", "double", "string"]
    assert [tuple(r) for r in typed.collect()] == [("a", 2017, 1.5, 10.0, "7"), ("b", 2018, None, None, "8")]
