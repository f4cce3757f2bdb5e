"""Groups of near-duplicate documents: equal or similar sets of word runs, linked exactly.

1. Documents with equal sets are one class from the start.
2. Each class is posted under coordinate-value pairs of its MinHash signature.
   Two classes that are similar enough agree in at least ``LEAST_POSTED`` of the
   ``POSTED`` coordinates, so of its lists a class can skip the ``LEAST_POSTED`` - 1
   longest: one common list remains.  Boilerplate fills exactly those.
3. Within a list, collisions are counted over whole signatures.  Pairs above the
   match threshold give candidate groups.
4. Within a candidate group, full sets are compared, all with all.

Long lists and large groups are dealt out in pairs of blocks, and each task
returns each member with the first one that its links lead to: enough for the
components, and never more rows than members.  At the default similarity a pair is missed with a
chance below one in a million.

Missing texts and texts without words have an empty set and are linked with
nothing.  Rows with the same ``doc_id`` are judged each by its own text, and each
gets a row of the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from panelnet.llm.components import components
from panelnet.llm.token_files import slices
from panelnet.llm.words import shingles, spaced_words
from panelnet.session import ship_package, stage

COORDINATES, LEAST_MATCHES = 64, 34
POSTED, LEAST_POSTED = 32, 13
#: Members of a list or group that meet in one block, and word runs in a block of a group.
LIST_BLOCK, GROUP_BLOCK, BLOCK_SHINGLES = 1_000, 700, 500_000

_FACTORS = np.random.default_rng(1).integers(1 << 63, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, in ascending order; a shorter text is one run."""
    words = spaced_words(text)
    return np.unique(shingles(words, min(size, len(words)))) if len(words) else words


def signature(values: np.ndarray) -> np.ndarray:
    least = [np.multiply.outer(values[at : at + 4096], _FACTORS).min(axis=0) for at in range(0, len(values), 4096)]
    return (np.minimum.reduce(least) >> np.uint64(32)).astype(np.uint32)


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` (of the set) and ``signature``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text, size) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "digest", "signature"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "doc_id long, n_shingles long, digest binary, signature binary")


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Each member with the first one that ``linked`` leads to, directly or not."""
    free, links = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if free[root]:
            free[root], reached = False, [root]
            while reached:
                at = reached.pop()
                new = np.flatnonzero(linked[at] & free)
                free[new] = False
                links += [(root, k) for k in new.tolist()]
                reached += new.tolist()
    return links


def _matching(values: list[bytes]) -> np.ndarray:
    columns = np.frombuffer(b"".join(values), np.uint32).reshape(len(values), COORDINATES).T
    matches = np.zeros((len(values), len(values)), np.uint8)
    for column in columns:
        matches += column[:, None] == column
    return matches >= LEAST_MATCHES


def _similar(percent: int) -> Callable[[list[bytes]], np.ndarray]:
    def compare(values: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(v, np.uint64) for v in values]
        n = np.array([len(s) for s in sets])
        _, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times[at] > 1
        number = np.cumsum(times > 1)[at] - 1
        rows, columns = np.repeat(np.arange(len(sets)), n)[shared], number[shared]
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        common, width = np.zeros((len(sets), len(sets)), np.float32), 2048
        for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
            a, b = np.searchsorted(columns, (first, first + width))
            has = np.zeros((len(sets), width), np.float32)
            has[rows[a:b], columns[a:b] - first] = 1
            common += has @ has.T
        return 100 * common >= percent * (n[:, None] + n - common)

    return compare


def _links(members: DataFrame, key: list[str], value: str, blocks: Column, compare: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """The links ``a``, ``b`` that ``compare`` finds among the ``id`` with an equal ``key``, which are spread over ``blocks``."""
    own = F.pmod(F.xxhash64("id"), F.col("_blocks"))
    met = members.withColumn("_blocks", blocks.cast("long")).withColumn("_own", own).select(
        *key, "id", value, "_own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_other")
    )
    pair = (F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"))
    groups = met.groupBy(*key, *pair).agg(F.collect_list(F.struct("id", F.col(value).alias("value"))).alias("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for group in batch.column("members"):
                # By id, so that all lists with the same members give the same links.
                ids, values = zip(*sorted(zip(*(group.values.field(c).to_pylist() for c in ("id", "value")), strict=True)), strict=True)
                found += [(ids[a], ids[b]) for a, b in _forest(compare(values))]
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return groups.where(F.size("members") > 1).select("members").mapInArrow(run, "a long, b long").distinct()


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the classes whose signatures match in enough coordinates, directly or through others."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(POSTED, dtype=np.int64) << 32
        for batch in batches:
            found = [np.frombuffer(s, np.uint32)[:POSTED] + place for s in batch.column("signature").to_pylist()]
            ids = np.repeat(batch.column("id").to_numpy(), POSTED)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate([*found, place[:0]]))], ["id", "key"])

    posted = classes.select("id", "signature").mapInArrow(keys, "id long, key long")
    lists = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # Lists of one are the shortest; they take the first places, so what is skipped are the longest of the others.
    shared = posted.join(lists, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("lists"))
    short = F.slice("lists", F.lit(1), F.greatest(F.size("lists") - LEAST_POSTED + 1, F.lit(0)))
    kept = shared.select("id", F.explode(short).alias("list")).select("id", "list.*")
    members = kept.join(classes.select("id", "signature"), "id")
    return components(_links(members, ["key"], "signature", F.ceil(F.col("n") / LIST_BLOCK), _matching))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id`` that links lead to.

    Two documents are linked if their sets of runs of ``shingle`` words have at least
    ``percent`` percent of their union in common.
    """
    ship_package(docs.sparkSession)
    signed = stage(_signed(docs, shingle), "signatures")
    alike = signed.where("n_shingles > 0").groupBy("digest", "n_shingles", "signature")
    classes = stage(alike.agg(F.min("doc_id").alias("id")), "classes")
    groups = _candidate_groups(classes)
    least = groups.select(F.col("component").alias("node"), "component").distinct()
    grouped = groups.unionByName(least).withColumnRenamed("node", "id").join(classes.select("id", "digest", "n_shingles"), "id")
    sizes = grouped.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / GROUP_BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            found = [shingle_set(text, shingle).tobytes() for text in batch.column("text").to_pylist()]
            same = pa.array([xxh3_128_digest(s) == d for s, d in zip(found, batch.column("digest").to_pylist(), strict=True)])
            kept = [batch.column(c) for c in ("component", "blocks", "id")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.binary())], ["component", "blocks", "id", "set"]).filter(same)

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    chosen = texts.join(grouped.join(sizes, "component").select("component", "blocks", "id", "digest"), "id")
    members = chosen.mapInArrow(sets, "component long, blocks long, id long, set binary")
    found = components(_links(members, ["component"], "set", F.col("blocks"), _similar(percent)))
    named = classes.join(found, classes.id == found.node, "left").select(
        "digest", F.coalesce("component", "id").alias("component_id")
    )
    return signed.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates by runs of four words; one document of each group is kept."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
