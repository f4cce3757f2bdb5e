"""Token totals by source, language and tokenizer, kept current by signed changes.

A batch of inserts, deletes and revised counts is summed to one signed row for
each group and stored under its own attempt; then one row in ``commits`` names the
attempt that counts for the batch.  A batch that is sent again, or whose first
attempt broke off, so changes the totals once.  Reading adds up the rows of the
committed attempts and never looks at the documents again.

Missing sources, languages and tokenizers are groups of their own; a missing
count is 0; an empty batch is committed and changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelnet.llm.token_files import slices
from panelnet.llm.tokens import default_tokenizer, encoder
from panelnet.session import new_run_dir, ship_package, stage

GROUP = ("source", "lang", "tokenizer")
_COMMITS = "batch string, attempt string"


def inserts(counts: DataFrame) -> DataFrame:
    """Changes for new documents; ``counts`` has the columns of ``GROUP`` and ``n_tokens``."""
    return counts.select(*GROUP, F.lit(1).alias("n_documents"), F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))


def deletes(counts: DataFrame) -> DataFrame:
    """Changes for documents that go, with the counts they came with."""
    return inserts(counts).select(*GROUP, (-F.col("n_documents")).alias("n_documents"), (-F.col("n_tokens")).alias("n_tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents whose count, source, language or tokenizer is another now."""
    return deletes(before).unionByName(inserts(after))


class TokenRollup:
    """The totals stored in the folder ``path``, which this class alone writes to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._changes, self._commits = spark, f"{path}/changes", f"{path}/commits"

    def _committed(self) -> DataFrame:
        """The attempt that counts for each batch."""
        try:
            rows = self._spark.read.schema(_COMMITS).parquet(self._commits)
        except AnalysisException:  # nothing is committed yet
            rows = self._spark.createDataFrame([], _COMMITS)
        return rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add ``changes`` under the name ``batch``; returns False if that was done before."""
        if self._committed().where(F.col("batch") == batch).count():
            return False
        attempt = uuid.uuid4().hex
        sums = changes.groupBy(*GROUP).agg(*[F.sum(c).cast("long").alias(c) for c in ("n_documents", "n_tokens")])
        sums.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(self._changes)
        self._spark.createDataFrame([(batch, attempt)], _COMMITS).coalesce(1).write.mode("append").parquet(self._commits)
        return True

    def totals(self) -> DataFrame:
        """``n_documents`` and ``n_tokens`` of each group that has documents."""
        stored = self._spark.read.parquet(self._changes).join(self._committed(), "attempt")
        return stored.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("n_documents", "n_tokens")]).where("n_documents != 0")


def token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (its file's name), ``n_tokens`` and ``text_hash`` of each document."""
    ship_package(docs.sparkSession)
    path = tokenizer or default_tokenizer()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(path)
        for batch in slices(batches):
            n = pa.array([len(known.encode(t)) // 4 for t in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], n], [*batch.schema.names[:-1], "n_tokens"])

    name = F.lit(os.path.basename(path)).alias("tokenizer")
    rows = docs.select("doc_id", "source", "lang", name, F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_hash"), "text")
    return rows.mapInArrow(counted, rows.drop("text").withColumn("n_tokens", F.lit(0).cast("long")).schema)


def unique_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the corpus: all documents come in as one batch, and later copies of a text go in a second one."""
    counts = stage(token_counts(spark.read.parquet(f"{data_dir}/documents.parquet")), "token-counts")
    first = counts.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = counts.join(first, "text_hash").where("doc_id != first_id")
    rollup = TokenRollup(spark, new_run_dir(spark, "token_totals"))
    rollup.commit("documents", inserts(counts))
    rollup.commit("copies", deletes(copies))
    return rollup.totals()
