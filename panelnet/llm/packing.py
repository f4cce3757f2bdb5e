"""Packing documents into training sequences of a fixed length.

Every task packs its own pieces by best fit, largest first.  Bins that are
nearly full are done.  The others go on as items of their own into a round with
fewer and larger groups, and so up a tree until one group is left, or until a
round joins next to nothing because no two bins fit together.  Only the
underfull bins move between tasks, and a group never holds more than
``GROUP_ROWS`` of them at once.

A missing text is empty and holds the end id only; rows with the same
``doc_id`` are packed like any others; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelnet.llm.token_files import slices
from panelnet.llm.tokens import default_tokenizer, encoder
from panelnet.session import ship_package, stage

#: Bins that one call of best fit sees.
GROUP_ROWS = 20_000
#: A round that joins a smaller share of the bins than this is the last.
LEAST_GAIN = 0.01


def token_pieces(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Cut the ids of ``docs`` into pieces of ``capacity``: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    Only documents longer than ``capacity`` are cut, and only their first piece
    is shorter.  ``ids`` holds little-endian unsigned 32-bit integers.
    """
    ship_package(docs.sparkSession)
    path = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = encoder(path), end_id.to_bytes(4, "little")
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = known.encode(text) + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each size, by best fit, largest first; a size never exceeds ``capacity``."""
    bins, count = np.empty(len(sizes), np.int64), 0
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by the room they have
    rooms = 0  # bit r is set if a bin has room r
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, at, count = capacity, count, count + 1
        bins[k] = at
        open_bins[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def _packed(bins: DataFrame, capacity: int, round_no: int) -> DataFrame:
    """Best fit within each task; ``bins`` has ``sequence_id``, ``fill`` and ``items`` with ``length`` and ``offset``."""

    def joined(table: pa.Table, first_id: int) -> pa.RecordBatch:
        table = table.combine_chunks()
        at = best_fit(table.column("fill").to_numpy(), capacity)
        order = np.argsort(at, kind="stable")
        lists = table.column("items").take(pa.array(order)).combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        starts = np.flatnonzero(np.diff(at[order], prepend=-1))  # the first row of each bin
        ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        items = lists.flatten()
        edges = np.append(ends[starts], ends[-1])
        length = items.field("length").to_numpy()
        reach = np.concatenate([[0], np.cumsum(length)])
        offset = reach[:-1] - np.repeat(reach[edges[:-1]], np.diff(edges))
        names = [f.name for f in items.type]
        fields = [pa.array(offset) if n == "offset" else items.field(n) for n in names]
        merged = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(fields, names))
        ids = pa.array(first_id + np.arange(len(starts)))
        fill = pa.array(np.diff(reach[edges]))
        return pa.RecordBatch.from_arrays([ids, fill, merged], ["sequence_id", "fill", "items"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = (round_no << 56) + (TaskContext.get().partitionId() << 32)
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= GROUP_ROWS:
                yield (out := joined(pa.Table.from_batches(held), next_id))
                next_id, held = next_id + out.num_rows, []
        if sum(b.num_rows for b in held):
            yield joined(pa.Table.from_batches(held), next_id)

    return bins.mapInArrow(run, bins.schema)


def pack(items: DataFrame, capacity: int = 1024, slack: int = 8) -> DataFrame:
    """Put all ``items`` into bins of ``capacity``: their columns with ``sequence_id`` and ``offset``.

    ``length`` holds an item's size, from 1 to ``capacity``; a bin with
    at most ``slack`` left is done after its round.
    """
    ship_package(items.sparkSession)
    item = F.struct(*items.columns, F.lit(0).cast("long").alias("offset"))
    bins = items.select(F.lit(0).cast("long").alias("sequence_id"), F.col("length").alias("fill"), F.array(item).alias("items"))
    is_done, done = F.col("fill") >= capacity - slack, []
    round_no, before, last_groups = 0, math.inf, 0
    while True:
        bins = stage(_packed(bins, capacity, round_no), "packing")
        left = bins.where(~is_done).count()
        groups = math.ceil(left / GROUP_ROWS)
        if left == 0 or last_groups == 1 or left > (1 - LEAST_GAIN) * before:
            break
        done.append(bins.where(is_done))
        bins = bins.where(~is_done).repartition(groups)
        round_no, before, last_groups = round_no + 1, left, groups
    every = reduce(DataFrame.unionByName, [*done, bins])
    return every.select("sequence_id", F.explode("items").alias("item")).select("item.*", "sequence_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's pieces with their sequence, their place there and a checksum of their ids."""
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"))
    packed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
