"""Analyst arc files, stored model tables and stage tables."""

import os
import tempfile

import numpy as np

from panelnet.operators import gaussian
from panelnet.plans import model
from panelnet.sources import csv_io
from panelnet.sources.store import TableStore


def test_arc_file_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="arcs-")
    path = os.path.join(folder, "whitelist.csv")
    with open(path, "w") as fh:
        fh.write("from,to\nkpi_01_2,kpi_03_2\nkpi_03_1,kpi_03_2\n")
    arcs = csv_io.read_arcs(spark, path)
    assert arcs.columns == ["src", "dst"]
    assert sorted(tuple(r) for r in arcs.collect()) == [("kpi_01_2", "kpi_03_2"), ("kpi_03_1", "kpi_03_2")]


def test_exported_parameters_rebuild_the_same_law(spark, tiny):
    fits, _, _ = model.fit_known(spark, tiny)
    back = model.model_export(spark, tiny)
    rebuilt = gaussian.fits_from_rows([tuple(r) for r in back.collect()])
    a, b = gaussian.joint(fits), gaussian.joint(rebuilt)
    assert a.nodes == b.nodes
    assert np.array_equal(a.mean, b.mean) and np.array_equal(a.cov, b.cov)


def test_table_store_reuses_committed_stages(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    first = store.write("t", spark.range(3))
    again = store.write("t", spark.range(5), reuse=True)
    assert first == again and store.read("t").count() == 3
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
