"""Versioned tables with an atomic commit log, written with plain DataFrame writes.

Each table lives in ``<root>/<name>/``.  A write goes to a new folder
``v=<version>`` and is published by appending one row to ``<name>/_log``.
Readers take the newest logged version, so a failed or half-written attempt is
never seen, nothing is ever overwritten or deleted, and a rerun of a job that
asks for ``reuse`` picks up every stage that already committed.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stage tables are written once and read a few times: smaller files are worth the time to pack them.
PARQUET_OPTIONS = {"compression": "zstd"}

LOG_SCHEMA = "version STRING, committed_at TIMESTAMP, rows BIGINT, tag STRING"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.path(name) + "/_log")
        except AnalysisException:
            return None

    def latest(self, name: str, tag: str | None = None) -> str | None:
        """Newest committed version of ``name`` (optionally with ``tag``), or None."""
        log = self._log(name)
        if log is None:
            return None
        if tag is not None:
            log = log.where(log.tag == tag)
        row = log.orderBy(log.version.desc()).select("version").first()
        return row.version if row else None

    def has(self, name: str, tag: str | None = None) -> bool:
        return self.latest(name, tag) is not None

    def read_path(self, name: str) -> str:
        """Folder of the newest committed version of ``name``."""
        version = self.latest(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return f"{self.path(name)}/v={version}"

    def read(self, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.read_path(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        fmt: str = "parquet",
        reuse: bool = False,
        tag: str | None = None,
        partition_by: list[str] | None = None,
        options: dict | None = None,
    ) -> str:
        """Write ``df`` as a new version and commit it; returns the version folder.

        With ``reuse`` an already committed version (with the same ``tag``) is
        kept and nothing is written, which makes reruns idempotent.
        """
        if reuse:
            existing = self.latest(name, tag)
            if existing is not None:
                return f"{self.path(name)}/v={existing}"
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path(name)}/v={version}"
        writer = df.write.format(fmt).mode("errorifexists")
        for k, v in ((PARQUET_OPTIONS if fmt == "parquet" else {}) | (options or {})).items():
            writer = writer.option(k, v)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        self._commit(name, version, tag)
        return target

    def _commit(self, name: str, version: str, tag: str | None) -> None:
        entry = self.spark.createDataFrame(
            [(version, datetime.now(timezone.utc), None, tag)], LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.path(name) + "/_log")


class BatchTable:
    """A keyed table kept current by micro-batches: plain Parquet, one folder for each batch id.

    A batch holds the new rows of the keys that it changed.  A batch that is run again
    after a failure overwrites its own folder only, so nothing is lost or applied twice.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str]):
        self.spark, self.root, self.key = spark, root.rstrip("/"), list(key)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def read(self) -> DataFrame:
        """The newest row of every key."""
        rows = self.spark.read.parquet(self.root)
        values = [c for c in rows.columns if c != "batch"]
        latest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), "batch").alias("_row"))
        return latest.select("_row.*")
