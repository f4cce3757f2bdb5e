"""Token ids in Parquet files that training jobs can read in parts.

Each document is one row with its ids as a list column, in ascending order of
``doc_id``.  The ids are dictionary-encoded (16 bits or less for a vocabulary of
50,000), row groups and pages have set sizes, and every page has its bounds in
the column index, so a reader that wants some documents, or only the metadata,
fetches those pages alone.

Rows with the same ``doc_id`` are all kept, next to each other.  A missing text
is empty and holds the end id only.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelnet.llm.tokens import default_tokenizer, encoder
from panelnet.session import new_run_dir, ship_package

#: Rows that a task turns into lists at once.
ROWS_AT_ONCE = 1_000


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def token_lists(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``part``, ``start_in_part``, ``n_tokens`` and ``tokens``, in ascending order of ``doc_id``.

    ``part`` numbers the ranges of documents in order; ``start_in_part`` counts
    the ids that come before a document in its range.
    """
    ship_package(docs.sparkSession)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end, before = encoder(tokenizer), end_id.to_bytes(4, "little"), 0
        part = TaskContext.get().partitionId()
        for batch in slices(batches):
            ids = [known.encode(text) + end for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(before + ends[:-1]),
                 pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                ["doc_id", "part", "start_in_part", "n_tokens", "tokens"],
            )
            before += int(ends[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(encoded, "doc_id long, part int, start_in_part long, n_tokens long, tokens array<int>")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Write the ids of all ``docs``, each with ``end_id`` behind it, as Parquet files under the new folder ``path``."""
    (
        token_lists(docs, tokenizer or default_tokenizer(), end_id)
        .write.option("parquet.enable.dictionary", "true")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .parquet(path)
    )


def _placed(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Replace ``part`` and ``start_in_part`` of ``rows`` by ``start``, the ids of all documents before one."""
    # One row for each range of documents, of which there are as many as files.
    parts = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    start = (F.col("part_start") + F.col("start_in_part")).alias("start")
    others = [c for c in rows.columns if c not in ("doc_id", "part", "start_in_part")]
    return rows.join(starts, "part").select("doc_id", start, *others)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``tokens`` of stored documents."""
    return _placed(spark, path, spark.read.parquet(path))


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            kept = [batch.column(n) for n in ("doc_id", "part", "start_in_part", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64())], [*batch.schema.names[:4], "ids_crc32"])

    stored = spark.read.parquet(path).select("doc_id", "part", "start_in_part", "n_tokens", "tokens")
    schema = "doc_id long, part int, start_in_part long, n_tokens long, ids_crc32 long"
    return _placed(spark, path, stored.mapInArrow(summed, schema))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return each document's place and checksum, read back from them."""
    path = new_run_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_checksums(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
