"""Passages that documents share, exactly or nearly, by collinear chaining.

1. Each document is sampled at seeds: the word runs with the least hash in every
   window of runs.  Documents that share a passage share its seeds.
2. A seed links every document that has it to the first one, so a passage in a
   thousand documents makes a thousand links and not a million.  The first one may
   have no more than the seed, so every run of ``min_words`` words links its
   documents in the same way: no unchanged passage depends on who has its parts.
3. For each linked pair, seeds in the same order on both sides are chained.  A
   chain gains ``GRAM`` for each seed and pays for the words it skips; a Fenwick
   tree finds each seed's best predecessor.
4. The words around each chain are aligned, and what is long and similar enough
   is a passage.  A chain over two passages with other words between them is parted.
5. Edited passages may share seeds whose first documents have neither of them.  So
   the stretches that passages link so far are put into groups, and two seeds in a
   row link every two documents that have both, unless one group holds them already.
   Links between groups are thus never left out, and a passage in a thousand
   documents still makes about a thousand.  Only runs of some 20 words that many
   documents share outside of passages cost time with the square of their number.

A passage that a document repeats is listed at its first place.  Missing and short
texts have none.  Rows without ``doc_id`` are left out; rows that share one are
looked through under the same number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelnet.llm.components import components
from panelnet.llm.token_files import slices
from panelnet.llm.words import overlapped, shingles, spaced_words, window_minima
from panelnet.session import ship_package, stage

GRAM, WINDOW = 5, 16
#: What a chain pays for each word that it skips, on either side.
GAP_COST = 0.05
#: An alignment ends where its score lies this far below its best.
DROP = 8

Match = tuple[int, int]


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the seeds of a text, and the first place of each."""
    runs = shingles(words, GRAM)
    if len(runs) < WINDOW:
        return runs[:0], np.empty(0, np.int64)
    least = window_minima(runs, WINDOW)
    chosen = np.zeros(len(runs), bool)
    for k in range(WINDOW):
        chosen[k : k + len(least)] |= runs[k : k + len(least)] == least
    places = np.flatnonzero(chosen)
    found, first = np.unique(runs[places], return_index=True)
    return found, places[first]


def long_runs(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different runs of ``size`` words at their first places, in groups of neighbours with the same anchor.

    Returns the anchor and the first place of each group, where it begins among the runs, and the runs.
    An anchor is the least hash of the shorter runs in a run, so equal runs have equal anchors.
    """
    part = max((size + 1) // 2, size - WINDOW + 1)
    parts = overlapped(words, 1, part)
    least = window_minima(parts, size - part + 1)
    if not len(least):
        return least, *[np.empty(0, np.int64)] * 3
    runs = overlapped(parts, part, size).view(np.int64)
    places = np.sort(np.unique(runs, return_index=True)[1])
    groups = np.flatnonzero(np.r_[True, (np.diff(places) > 1) | (least[places[1:]] != least[places[:-1]])])
    return least[places[groups]], places[groups], groups, runs[places]


def spread(runs: list[Match], size: int) -> list[Match]:
    """Matches all along the equal stretches that ``runs`` of ``size`` words, given by their starts, make up."""
    found, last, reach = [], None, 0
    for shift, a in sorted((b - a, a) for a, b in runs):
        if shift != last or a >= reach:
            found += [(k, k + shift) for k in range(a, a + max(size - GRAM, 0) + 1, GRAM)]
            last, reach = shift, a + size
    return found


def chains(matches: list[Match]) -> list[list[Match]]:
    """Split ``matches`` (places in two texts) into chains that ascend in both, the best ones first."""
    matches = sorted(set(matches))
    ranks = {b: k + 1 for k, b in enumerate(sorted({b for _, b in matches}))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ranks) + 1)  # best value up to a rank, and its match
    score, before, waiting = [0.0] * len(matches), [-1] * len(matches), []
    for i, (a, b) in enumerate(matches):
        while waiting and matches[waiting[0]][0] < a:  # a predecessor lies before in both texts
            j = waiting.pop(0)
            value, k = (score[j] + GAP_COST * sum(matches[j]), j), ranks[matches[j][1]]
            while k < len(tree):
                tree[k] = max(tree[k], value)
                k += k & -k
        best, k = (0.0, -1), ranks[b] - 1
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - GAP_COST * (a + b)
        score[i], before[i] = (GRAM + gain, best[1]) if best[1] >= 0 and gain > 0 else (GRAM, -1)
        waiting.append(i)
    found, used = [], [False] * len(matches)
    for i in sorted(range(len(matches)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(matches[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _between(a: np.ndarray, b: np.ndarray) -> int:
    """Words that two short stretches have in common, in the same order."""
    if len(a) == len(b) and (same := int((a == b).sum())) >= 0.5 * len(a):
        return same
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == word)))
    return int(row[-1])


def _onward(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two stretches go on alike from their start, and in how many words."""
    n = min(len(a), len(b))
    same = a[:n] == b[:n]
    value = np.cumsum(np.where(same, 1, -2))
    if not n:
        return 0, 0
    ends = np.flatnonzero(value < np.maximum(np.maximum.accumulate(value), 0) - DROP)
    value = value[: ends[0]] if len(ends) else value
    reach = int(value.argmax()) + 1 if value.max() > 0 else 0
    return reach, int(same[:reach].sum())


def align(chain: list[Match], a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, int, int]:
    """The passage around ``chain`` as start and end in ``a`` and ``b``, and the words that agree."""
    (a0, b0), (a1, b1) = chain[0], chain[-1]
    left, agreed = _onward(a[:a0][::-1], b[:b0][::-1])
    at_a, at_b = a0, b0
    for next_a, next_b in [*chain[1:], (a1 + GRAM, b1 + GRAM)]:
        agreed += _between(a[at_a:next_a], b[at_b:next_b])
        at_a, at_b = next_a, next_b
    right, more = _onward(a[at_a:], b[at_b:])
    return a0 - left, at_a + right, b0 - left, at_b + right, agreed + more


def alike(chain: list[Match], a: np.ndarray, b: np.ndarray, min_words: int, least_agreed: float) -> list[tuple[int, int, int, int, int]]:
    """The passages along ``chain`` that are long and similar enough; where all of it is not, it is parted at its widest gap."""
    found, parts = [], [chain]
    while parts:
        chain = parts.pop()
        start, end, other_start, other_end, agreed = passage = align(chain, a, b)
        if end - start < min_words:
            continue
        if agreed >= least_agreed * max(end - start, other_end - other_start):
            found.append(passage)
        elif len(chain) > 1:
            k = max(range(1, len(chain)), key=lambda k: sum(chain[k]) - sum(chain[k - 1]))
            parts += [chain[:k], chain[k:]]
    return found


def _seeded(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [seeds(spaced_words(text)) for text in batch.column("text").to_pylist()]
            ids = np.repeat(batch.column("id").to_numpy(), [len(h) for h, _ in found])
            hashes = np.concatenate([h for h, _ in found]).view(np.int64)
            places = np.concatenate([p for _, p in found]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(ids), pa.array(places)], ["seed", "id", "place"])

    return docs.mapInArrow(run, "seed long, id long, place int")


def _in_several(found: DataFrame, key: str) -> DataFrame:
    """The rows of ``found`` whose ``key`` stands in several documents."""
    several = found.groupBy(key).agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select(key)
    return found.join(several, key)


def _long_runs(docs: DataFrame, size: int) -> DataFrame:
    """``anchor``, ``run``, ``id`` and ``place`` of the runs of ``size`` words whose anchor stands in several documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [long_runs(spaced_words(text), size) for text in batch.column("text").to_pylist()]
            anchors, runs = (np.concatenate([f[k] for f in found]) for k in (0, 3))
            places = np.concatenate([f[1] for f in found]).astype(np.int32)
            ids = np.repeat(batch.column("id").to_numpy(), [len(f[0]) for f in found])
            before = np.cumsum([0, *(len(f[3]) for f in found)])
            offsets = np.concatenate([*(f[2] + n for f, n in zip(found, before, strict=False)), before[-1:]]).astype(np.int32)
            columns = [pa.array(anchors.view(np.int64)), pa.array(ids), pa.array(places), pa.ListArray.from_arrays(offsets, pa.array(runs))]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "id", "start", "runs"])

    anchored = docs.mapInArrow(run, "anchor long, id long, start int, runs array<long>")
    runs = stage(_in_several(anchored, "anchor"), "anchored").select("anchor", "id", "start", F.posexplode("runs").alias("k", "run"))
    return runs.select("anchor", "run", "id", (F.col("start") + F.col("k")).alias("place"))


def _links(found: DataFrame, *key: str) -> DataFrame:
    """Each place in ``found`` with the first document that has the same ``key``."""
    first = found.groupBy(*key).agg(F.min(F.struct("id", "place")).alias("first"), F.max("id").alias("last_id"))
    shared = first.where("first.id < last_id").select(*key, F.col("first.id").alias("other_id"), F.col("first.place").alias("other_place"))
    return found.join(shared, list(key)).where("id != other_id").select("id", "other_id", "place", "other_place")


def _chained(pairs: DataFrame, min_words: int) -> DataFrame:
    """A row for each chain that may lie in a passage; ``pairs`` has the ``matches`` of ``id`` and ``other_id``."""
    # The outer seeds of an unchanged passage lie at most a window from its ends.
    least = min_words - 2 * (WINDOW - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, matches in zip(*(batch.column(c).to_pylist() for c in ("id", "other_id", "matches")), strict=True):
                seeded, long = ([(m["place"], m["other_place"]) for m in matches if m["long"] == k] for k in (False, True))
                for chain in chains(seeded + spread(long, min_words)):
                    if len(chain) > 1 and chain[-1][0] + GRAM - chain[0][0] >= least:
                        rows.append((a, b, [p for p, _ in chain], [p for _, p in chain]))
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["id", "other_id", "places", "other_places"]
    return pairs.mapInArrow(run, "id long, other_id long, places array<int>, other_places array<int>")


def _stretches(docs: DataFrame, chained: DataFrame, margin: int) -> DataFrame:
    """The hashed words of both sides of each chain, with ``margin`` words around it: ``chain``, ``side``, ``first``, ``words``."""
    sides = [
        chained.select("chain", F.lit(side).alias("side"), F.col(i).alias("id"), F.get(p, F.lit(0)).alias("first"), F.element_at(p, -1).alias("last"))
        for side, i, p in ((0, "id", "places"), (1, "other_id", "other_places"))
    ]
    wanted = sides[0].unionByName(sides[1]).groupBy("id").agg(F.collect_list(F.struct("chain", "side", "first", "last")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            rows = []
            for text, parts in zip(batch.column("text").to_pylist(), batch.column("parts").to_pylist(), strict=True):
                words = spaced_words(text)
                for part in parts:
                    first = max(0, part["first"] - margin)
                    rows.append((part["chain"], part["side"], first, words[first : part["last"] + GRAM + margin].tobytes()))
            types = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["chain", "side", "first", "words"]
    return docs.join(wanted, "id").select("text", "parts").mapInArrow(run, "chain long, side int, first int, words binary")


def _passages(texts: DataFrame, pairs: DataFrame, min_words: int, least_agreed: float) -> DataFrame:
    """The passages that the ``matches`` of ``pairs`` lead to."""
    chained = stage(_chained(pairs, min_words).withColumn("chain", F.monotonically_increasing_id()), "chains")
    parts = _stretches(texts, chained, margin=min_words)
    a, b = (parts.where(F.col("side") == s).select("chain", F.col("first").alias(f"first_{s}"), F.col("words").alias(f"words_{s}")) for s in (0, 1))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                a, b = (np.frombuffer(r[f"words_{s}"], np.uint64) for s in (0, 1))
                chain = [(p - r["first_0"], q - r["first_1"]) for p, q in zip(r["places"], r["other_places"], strict=True)]
                if chain[-1][0] + GRAM > len(a) or chain[-1][1] + GRAM > len(b):
                    continue  # another text under the same number
                for start, end, other_start, other_end, agreed in alike(chain, a, b, min_words, least_agreed):
                    rows.append((r["id"], start + r["first_0"], end + r["first_0"], r["other_id"], other_start + r["first_1"], other_end + r["first_1"], agreed))
            columns = zip(*rows, strict=True) if rows else ((),) * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["doc_id", "start", "end", "other_id", "other_start", "other_end", "agreed"]
    return chained.join(a, "chain").join(b, "chain").mapInArrow(aligned, ", ".join(f"`{n}` long" for n in names)).distinct()


def _groups(passages: DataFrame) -> DataFrame:
    """``id``, ``start``, ``end`` and ``group`` of the stretches that ``passages`` cover; links lead from each to all of its group."""
    linked = passages.withColumn("link", F.xxhash64(*passages.columns))
    sides = linked.select("link", F.col("doc_id").alias("id"), "start", "end").unionByName(
        linked.select("link", F.col("other_id").alias("id"), F.col("other_start").alias("start"), F.col("other_end").alias("end"))
    )
    order = Window.partitionBy("id").orderBy("start", "end", "link")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begun = sides.withColumn("begins", F.when(F.col("start") < reached, 0).otherwise(1))
    nodes = stage(begun.withColumn("node", F.xxhash64("id", F.sum("begins").over(order))), "stretches")
    found = components(nodes.groupBy("link").agg(F.min("node").alias("a"), F.max("node").alias("b")))
    stretches = nodes.groupBy("id", "node").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return stretches.join(found, "node", "left").select("id", "start", "end", F.coalesce("component", "node").alias("group"))


def _seed_pairs(seeded: DataFrame, groups: DataFrame, min_words: int) -> DataFrame:
    """``key``, ``id``, ``places`` and ``group`` (null outside of all) of every two seeds that a chain may begin with."""
    # Changed words may make one side shorter, and a chain that goes on further has a seed in between.
    least, most = (min_words - 2 * (WINDOW - 1)) * 4 // 5 - GRAM, min_words + WINDOW - GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for number, seeds, stretches in zip(*(batch.column(c).to_pylist() for c in ("id", "seeds", "stretches")), strict=True):
                places, hashes = np.array(sorted((s["place"], s["seed"]) for s in seeds), np.int64).T
                low, high = np.searchsorted(places, places + max(least, 1)), np.searchsorted(places, places + most, "right")
                n = np.maximum(high - low, 0)
                first = np.repeat(np.arange(len(places)), n)
                second = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
                starts, ends, names = np.array([(-1, -1, 0), *sorted((s["start"], s["end"], s["group"]) for s in stretches or ())], np.int64).T
                at = np.searchsorted(starts, places[first], "right") - 1
                keys = (hashes[first] ^ (hashes[first] >> 31)) * 0x1E3779B97F4A7C15 + hashes[second]
                found.append((keys, np.full(len(first), number), places[first], places[second], names[at], ends[at] < places[second] + GRAM))
            if found:
                *columns, outside = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns[:4]), pa.array(columns[4], mask=outside)], ["key", "id", "place", "next", "group"])

    by_id = seeded.groupBy("id").agg(F.collect_list(F.struct("place", "seed")).alias("seeds"))
    covered = groups.groupBy("id").agg(F.collect_list(F.struct("start", "end", "group")).alias("stretches"))
    return by_id.join(covered, "id", "left").mapInArrow(run, "key long, id long, place long, next long, group long")


def _across(keyed: DataFrame) -> DataFrame:
    """The ``matches`` of every two documents that have a ``key`` in common which no group holds in both."""
    lists = keyed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.max("group").alias("main")).where("a < b")
    # Of two that are not in one group, one at least lies outside of the list's main group.
    outside = keyed.join(lists, "key").where("group is null or group != main").select("key", *[F.col(c).alias(f"{c}_0") for c in ("id", "place", "next", "group")])
    met = outside.join(keyed, "key").where("id != id_0 and (group is null or group_0 is null or group != group_0)")
    later = F.col("id_0") > F.col("id")

    def match(place: str) -> Column:
        a, b = F.col(f"{place}_0").cast("int"), F.col(place).cast("int")
        return F.struct(F.when(later, a).otherwise(b).alias("place"), F.when(later, b).otherwise(a).alias("other_place"), F.lit(False).alias("long"))

    pairs = met.select(F.greatest("id", "id_0").alias("id"), F.least("id", "id_0").alias("other_id"), F.array(match("place"), match("next")).alias("two"))
    return pairs.groupBy("id", "other_id").agg(F.flatten(F.collect_set("two")).alias("matches"))


def shared_passages(docs: DataFrame, min_words: int = 50, least_agreed: float = 0.8) -> DataFrame:
    """``doc_id``, ``start``, ``end``, ``other_id``, ``other_start``, ``other_end`` and ``agreed`` of each passage.

    Places count words, ends are exclusive.  A passage that many documents share
    is listed once or more for each of them, with earlier documents that have it: links lead
    from each document that has it to all the others.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    seeded = stage(_in_several(_seeded(texts), "seed"), "seeds")
    links = _links(seeded, "seed").withColumn("long", F.lit(False))
    links = links.unionByName(_links(_long_runs(texts, min_words), "anchor", "run").withColumn("long", F.lit(True)))
    pairs = (
        links.groupBy("id", "other_id").agg(F.collect_list(F.struct("place", "other_place", "long")).alias("matches"), F.max("long").alias("long"))
        .where(F.col("long") | (F.size("matches") > 1)).drop("long")
    )
    first = stage(_passages(texts, pairs, min_words, least_agreed), "passages")
    keyed = stage(_seed_pairs(seeded, _groups(first), min_words), "seed_pairs")
    return first.unionByName(_passages(texts, _across(keyed), min_words, least_agreed)).distinct()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one."""
    return shared_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
