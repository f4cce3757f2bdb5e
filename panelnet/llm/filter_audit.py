"""What each document filter removes in every order that the filters could run in.

Which filter gets the credit for a removal depends on the order.  Documents are
first counted by part and by the set of filters that they fail, which leaves at most
``2 ** n`` rows a part, however large it is.  Those counts become a decision diagram
with one level per filter.  Swapping two neighbouring levels leaves all that lies
below them as it is, and neighbour swaps lead through all orders; in each, the path
of the documents that pass everything tells what every step keeps and removes.

A missing text counts as empty, a missing part as the empty string.  Rows that share
a ``doc_id`` count one by one.  Without documents there are no parts and no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelnet.llm.token_files import slices
from panelnet.session import ship_package, stage

#: The counts that the diagrams carry: documents, good ones, toxic ones.
WEIGHTS = ("n", "good", "toxic")
#: All orders of more filters than this would be too many to list.
MOST_FILTERS = 7


class Node(NamedTuple):
    """Documents that reached a level: ``weight`` counts them; ``passed`` and ``failed`` are the nodes a level below."""

    weight: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """The counts of failure masks as a decision diagram; equal nodes of a level are one object."""

    def __init__(self, counts: dict[int, tuple[int, ...]], n_filters: int) -> None:
        """``counts`` has the weights by mask; bit ``k`` of a mask stands for filter ``k``."""
        self.order = list(range(n_filters))
        zero = (0,) * len(next(iter(counts.values())))
        leaves: dict[tuple[int, ...], Node] = {}
        nodes = {m: leaves.setdefault(w, Node(w)) for m in range(2**n_filters) for w in [counts.get(m, zero)]}
        self._shared: dict[tuple, Node] = {}
        for level in reversed(range(n_filters)):  # the last filter's bit is the highest
            nodes = {mask: self._node(nodes[mask], nodes[mask | 1 << level]) for mask in range(2**level)}
        self.root = nodes[0]

    def _node(self, passed: Node, failed: Node) -> Node:
        key = (id(passed), id(failed))
        if key not in self._shared:
            self._shared[key] = Node(tuple(map(sum, zip(passed.weight, failed.weight, strict=True))), passed, failed)
        return self._shared[key]

    def swap(self, level: int) -> None:
        """Let the filters of ``level`` and the next one change places."""
        done: dict[int, Node] = {}

        def swapped(node: Node, depth: int) -> Node:
            if id(node) not in done:
                p, f = node.passed, node.failed
                if depth == level:
                    done[id(node)] = self._node(self._node(p.passed, f.passed), self._node(p.failed, f.failed))
                else:
                    done[id(node)] = self._node(swapped(p, depth + 1), swapped(f, depth + 1))
            return done[id(node)]

        self.root = swapped(self.root, 0)
        self.order[level : level + 2] = self.order[level : level + 2][::-1]

    def steps(self) -> list[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Filter, weight kept and weight removed of each step, along the path of the documents that pass."""
        node, found = self.root, []
        for k in self.order:
            found.append((k, node.passed.weight, node.failed.weight))
            node = node.passed
        return found

    def fail_only_last(self) -> tuple[int, ...]:
        """The weight of the documents that fail the last filter of the order and no other."""
        node = self.root
        for _ in self.order[:-1]:
            node = node.passed
        return node.failed.weight


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one, one after the other, so that ``n`` things take each of their orders once."""
    if n > 1:
        inner = neighbour_swaps(n - 1)
        for turn in range(math.factorial(n - 1)):
            yield from (range(n - 1) if turn % 2 else reversed(range(n - 1)))  # the last thing walks through the others
            if (at := next(inner, None)) is not None:
                yield at if turn % 2 else at + 1


def audit(counts: dict[int, tuple[int, ...]], names: str) -> list[dict[str, object]]:
    """A row for each order and step of one part, from its weights by failure mask."""
    diagram, n = Diagram(counts, len(names)), len(names)
    failing = [sum(w[0] for mask, w in counts.items() if mask >> k & 1) for k in range(n)]
    unique, credit, rows = [0] * n, [0] * n, []
    for swap in [None, *neighbour_swaps(n)]:
        if swap is not None:
            diagram.swap(swap)
        unique[diagram.order[-1]] = diagram.fail_only_last()[0]
        for step, (k, kept, removed) in enumerate(diagram.steps(), 1):
            credit[k] += removed[0]
            rows.append({
                "filter_order": "".join(names[i] for i in diagram.order), "step": step, "filter": k, "kept": kept[0], "removed": removed[0],
                "redundant": failing[k] - removed[0], "good_lost": removed[1], "toxic_lost": removed[2],
            })
    return [row | {"unique_fails": unique[k], "shapley": credit[k]} for row in rows if (k := row.pop("filter")) is not None]


COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(failures: DataFrame, names: str) -> DataFrame:
    """The audit of every part in every order of the filters, which ``names`` has one letter each for.

    ``failures`` has a row for each document: ``part``, ``mask`` (bit ``k`` set: it fails
    filter ``k``), and ``good`` and ``toxic`` (booleans).  ``redundant`` counts documents
    that fail the step's filter and went earlier, ``unique_fails`` those that fail no
    other filter, and ``shapley`` sums the filter's removals over all orders.
    """
    if not 1 <= len(names) <= MOST_FILTERS:
        raise ValueError(f"from 1 to {MOST_FILTERS} filters can be audited")
    ship_package(failures.sparkSession)
    weights = [F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")]
    masks = failures.groupBy("part", "mask").agg(*weights)
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("mask", *WEIGHTS)).alias("masks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 10):
            rows = []
            for part in batch.to_pylist():
                counts = {m["mask"]: tuple(m[w] for w in WEIGHTS) for m in part["masks"]}
                rows += [{"part": part["part"]} | row for row in audit(counts, names)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *((c, pa.int64()) for c in COLUMNS)])
    return parts.mapInArrow(run, f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in COLUMNS)}")


#: The text filters: under 200 words, few distinct words, many capitals, symbols, a copy of an earlier document.
TEXT_FILTERS = "ABCDE"
_CAPITALS, _SYMBOLS = bytes(range(65, 91)), b"#$%&*|"


def text_failures(text: str | None) -> tuple[int, bytes]:
    """The mask of the first four text filters, and a digest that is the same for equal texts."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, n_chars = data.split(), len(text or "")
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    failed = (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * n_chars, len(data.translate(None, _SYMBOLS)) < len(data),
    )
    return sum(f << k for k, f in enumerate(failed)), blake2b(data, digest_size=16).digest()


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask``, ``good`` and ``toxic`` of every document, for the filters of ``TEXT_FILTERS``.

    A copy is a document whose text a smaller ``doc_id`` has too; one without
    ``doc_id`` is none.  The smallest id of each text is joined back by text and id
    together, so that even a text with a third of all rows spreads over all tasks.
    Of several labels for a document, one that says good or toxic is enough.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            masks, digests = zip(*map(text_failures, batch.column("text").to_pylist()), strict=True)
            arrays = [batch.column("doc_id"), batch.column("lang"), pa.array(np.array(masks, np.int32)), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "part", "mask", "digest"])

    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    judged = stage(rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, part string, mask int, digest binary"), "failures")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left").select(
        "part", (F.col("mask") + F.when(copy, 2 ** TEXT_FILTERS.index("E")).otherwise(0)).alias("mask"), "good", "toxic"
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the text filters remove from the documents of each language, in every order."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return filter_interactions(document_failures(docs, labels), TEXT_FILTERS)
