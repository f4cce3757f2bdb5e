"""Finding benchmark items in training documents by winnowing.

A text's fingerprints are the least hashes of its word runs of ``GRAM`` words in
every window of runs.  Two texts that share ``SPAN`` words in a row share a
window, and with it a fingerprint, so the join of fingerprints misses none.
Each hit is then extended: every run of ``SPAN`` words of the item that occurs in the
document marks its words.  An item shorter than that is one run of its own.

Only documents that pass a bit table of the items' fingerprints reach the join,
so hardly any clean text moves between tasks.  Missing and empty texts have no
words and no hits; rows with the same ``doc_id`` are judged one by one; repeated
items count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelnet.llm.token_files import slices
from panelnet.llm.words import alphanumeric_words, shingles, window_minima
from panelnet.session import ship_package, stage

SPAN = 10
GRAM = 5
#: Bits of the table that filters the documents' fingerprints; it takes an eighth of this in bytes.
FILTER_BITS = 1 << 25


def fingerprints(words: np.ndarray) -> np.ndarray:
    return window_minima(shingles(words, GRAM), SPAN - GRAM + 1)


def item_fingerprints(items: DataFrame) -> DataFrame:
    """``item_id``, ``text``, ``size`` (of the item's runs of words) and ``hash``, a row for each fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = alphanumeric_words(text)
                size = min(SPAN, len(words))
                found = fingerprints(words) if size == SPAN else shingles(words, size) if size else words
                rows += [(item, text, size, h) for h in np.unique(found).view(np.int64).tolist()]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    schema = pa.schema({"item_id": pa.string(), "text": pa.string(), "size": pa.int32(), "hash": pa.int64()})
    texts = items.select(F.col("item_id").cast("string"), "text")
    return texts.mapInArrow(run, "item_id string, text string, size int, hash long")


def _suspects(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """All rows of ``docs`` as ``row``, ``doc_id``, ``n_words``, ``hashes`` and, where there are hashes, ``text``."""
    slot = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = np.zeros(FILTER_BITS, bool)  # holds any number of items, so the driver's share is bounded
    bits[prints.select(slot.alias("slot")).distinct().toPandas().slot.to_numpy(np.int64)] = True
    short = sorted(r.size for r in prints.select(F.col("size").alias("size")).where(F.col("size") < SPAN).distinct().collect())
    table = docs.sparkSession.sparkContext.broadcast(np.packbits(bits, bitorder="little"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, mask, row = table.value, np.uint64(FILTER_BITS - 1), TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            texts, counts, hashes = batch.column("text").to_pylist(), [], []
            for text in texts:
                words = alphanumeric_words(text)
                found = np.concatenate([fingerprints(words), *(shingles(words, size) for size in short)])
                at = found & mask
                passed = known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1
                hashes.append(np.unique(found[passed == 1]).view(np.int64))
                counts.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(texts))), batch.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array(hashes, pa.list_(pa.int64())),
                 pa.array([t if len(h) else None for t, h in zip(texts, hashes, strict=True)], pa.string())],
                ["row", "doc_id", "n_words", "hashes", "text"],
            )
            row += len(texts)

    schema = "row long, doc_id long, n_words long, hashes array<long>, text string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the words of each document that lie in a run of words of its items."""
    for batch in batches:
        rows = []
        for row, text, items in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "items")), strict=True):
            words = alphanumeric_words(text)
            runs: dict[int, np.ndarray] = {}
            hit, found = np.zeros(len(words), bool), set()
            for item in items:
                wanted = alphanumeric_words(item["text"])
                size = min(SPAN, len(wanted))
                if size not in runs:
                    runs[size] = shingles(words, size)
                at = np.flatnonzero(np.isin(runs[size], shingles(wanted, size)))
                if len(at):
                    found.add(item["item_id"])
                    for k in range(size):
                        hit[at + k] = True
            rows.append((row, int(hit.sum()), sorted(i for i in found if i is not None)))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        types = (pa.int64(), pa.int64(), pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["row", "n_hit", "items"])


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words within shared runs) and ``items`` (sorted ids, as strings) of every document."""
    ship_package(docs.sparkSession)
    prints = stage(item_fingerprints(items), "item-fingerprints")
    every = stage(_suspects(docs, prints), "fingerprints")
    suspects = every.where(F.size("hashes") > 0)
    pairs = (
        suspects.select("row", F.explode("hashes").alias("hash"))
        .join(prints.select("hash", "item_id", F.col("text").alias("item_text")), "hash")
        .groupBy("row").agg(F.collect_set(F.struct("item_id", F.col("item_text").alias("text"))).alias("items"))
    )
    hits = suspects.select("row", "text").join(pairs, "row").mapInArrow(_extended, "row long, n_hit long, items array<string>")
    return every.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = contamination(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
