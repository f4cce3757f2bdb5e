"""Streaming upsert: split arrivals, out-of-order filings, stop and restart."""

import os
import tempfile

import pytest

from panelnet.plans import features
from panelnet.sources import corrections as corr
from panelnet.sources import filings
from panelnet.sources.store import BatchTable


def land(df, folder, parts):
    """Write ``df`` as ``parts`` files into ``folder`` (a landing folder)."""
    df.repartition(parts).write.mode("append").parquet(folder)


def test_batches_are_idempotent(spark):
    t = BatchTable(spark, tempfile.mkdtemp(prefix="batches-") + "/t", ["k"])
    t.write_batch(spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING"), 9)
    t.write_batch(spark.createDataFrame([(2, None)], "k INT, v STRING"), 10)
    t.write_batch(spark.createDataFrame([(2, None)], "k INT, v STRING"), 10)  # a replayed batch
    t.write_batch(spark.createDataFrame([], "k INT, v STRING"), 11)
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "a"), (2, None)]
