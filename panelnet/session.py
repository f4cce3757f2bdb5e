"""Where jobs keep what they write.

Lineage is cut and stage outputs are kept in the shared folder the cluster names
in ``spark.checkpoint.dir``.  Only a session on a single machine may have none; its
warehouse directory is used then.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
import zipfile
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_panelnet"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint()``, but through a plain
    Parquet write: the stored copy survives lost executors, and the plan that
    reads it is a file scan whose columns and filters are pushed down.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/stages/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def output_root(spark: SparkSession) -> str:
    """Root of the tables jobs write; ``panelnet.output.dir`` overrides it."""
    configured = spark.conf.get("panelnet.output.dir", None)
    return configured.rstrip("/") if configured else shared_dir(spark) + "/tables"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or reuse folders."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/run={stamp}-{uuid.uuid4().hex[:10]}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder that ``panelnet.job.<job>.dir`` names, where the job goes on from its last run, or else a fresh one."""
    named = spark.conf.get(f"panelnet.job.{job}.dir", None)
    return named.rstrip("/") if named else new_run_dir(spark, job)


def input_id(*tables: DataFrame) -> str:
    """A name for the files behind ``tables``, which changes when one comes, goes or is written again."""
    mark = F.xxhash64(*[f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")]).alias("mark")
    files = reduce(DataFrame.unionByName, [t.select(mark) for t in tables]).distinct()
    return f"{int(files.agg(F.sum(F.col('mark').cast('decimal(38,0)'))).first()[0] or 0) % 2**64:016x}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``'s application.

    Jobs that run Python in tasks (Arrow-batched moments, searches, integrations)
    call this first.  The package's modules are zipped once per application on
    the driver and added with ``addPyFile``, which is how Spark ships code to
    every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="panelnet-pyfiles-"), "panelnet.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(path)
    _SHIPPED.add(app)
