"""Which tokens of two tokenizers cover the same bytes, and how firmly their ids go together.

The places where a token of both ends cut a text into groups, the smallest units that
both vocabularies can express.  Within a group, tokens whose bytes overlap are linked.
How many documents link a pair of ids says which id of one vocabulary stands for which
of the other, as is needed to carry embeddings or probabilities over.

Texts are cut into ranges of bounded size, wherever those end.  A range yields a
`Fragment`: tokens up to its first common end, closed groups, and tokens after its last
common end.  Joining neighbours closes the group between them, and it doesn't matter
which neighbours are joined first, so the ranges of a very long document are worked on
in different tasks and then joined as a tree.

Missing and empty texts have no tokens, nor has a text whose bytes one of the tokenizers
doesn't give back.  Rows that share a ``doc_id`` count as documents of their own.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelnet.llm.token_files import slices
from panelnet.llm.tokens import _BYTE_SIGNS, _SPACE, _SPACES_MEET, default_tokenizer
from panelnet.session import ship_package, stage

#: Characters of a range.  Shorter texts are a single one.
RANGE = 50_000
#: A range never ends within a word longer than this, which two tasks would both have to encode.
LONGEST_CUT = 1_000
#: Fragments that are joined at once.
JOINED = 8
#: Linked pairs of the documents that look up their counts together.
BLOCK = 500_000
#: The code of a pair is the first id times this, plus the second.
IDS = 2**31

#: Both tokenizers always end a token in front of a space or line end that follows a visible character.
_CUT = re.compile(f"(?<=[^{_SPACE}])[ \\n]")
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+(?:(?![ \\n])[{_SPACE}]+[^{_SPACE}]*)*|[{_SPACE}]+")


def split_words(text: str) -> list[str]:
    """The words of ``text``, each with the white space before it."""
    if "\0" in text or _SPACES_MEET.search(text):
        return _WORD.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").removeprefix("\0").split("\0")  # the same, but faster


def default_pieces() -> str:
    """Path of the piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Fragment(NamedTuple):
    """The alignment of a byte range, as far as the range alone tells.

    ``head`` has both tokenizers' ids up to the first common end, ``tail`` those after
    the last one.  Without a common end (``ended`` is false) all ids are in ``head``.
    """

    head: tuple[tuple[int, ...], tuple[int, ...]] = ((), ())
    ended: bool = False
    groups: str = ""
    codes: np.ndarray = np.empty(0, np.int64)
    times: np.ndarray = np.empty(0, np.int64)
    n_tokens: tuple[int, int] = (0, 0)
    tail: tuple[tuple[int, ...], tuple[int, ...]] = ((), ())


def _sum_by_code(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(codes, return_inverse=True)
    return unique, np.bincount(place, times, len(unique)).astype(np.int64)


class Aligner(dict):
    """The groups, link codes and token numbers of words, which it keeps; None if bytes are lost.

    ``limit`` bounds the memory: a full dictionary is emptied and fills again.
    """

    def __init__(self, first: str, second: str, limit: int = 450_000) -> None:
        super().__init__()
        self._limit, self._first, self._second = limit, Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self._first.encode_special_tokens = True  # their strings in a text are ordinary text
        pieces = [self._second.id_to_piece(i) for i in range(len(self._second))]
        if any(re.search(r"[^▁]▁|[^\W\d_][,.]", p) and "²" not in p for p in pieces):
            raise ValueError(f"{second} has pieces that run over the end of a word")
        back = {ord(sign): b for b, sign in enumerate(_BYTE_SIGNS)}
        self.bytes = (
            {i: t.translate(back).encode("latin-1", "replace") for t, i in self._first.get_vocab().items()},
            [bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
        )
        self.sizes = {i: len(t) for i, t in self.bytes[0].items()}, list(map(len, self.bytes[1]))
        self._space = self._second.piece_to_id("▁")
        self._signs = {s: self._entry(s.encode(), self._first.encode(s, add_special_tokens=False).ids, [self._second.piece_to_id(s)]) for s in ",."}

    def ids(self, word: str) -> tuple[Sequence[int], Sequence[int]]:
        """Both tokenizers' ids of a word with the space or line end before it."""
        if word[0] == " " and word[1:].isalpha() and max(word) < "ɐ":  # letters are one piece, so the model can answer
            first = [t.id for t in self._first.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_SIGNS))]
        else:
            first = self._first.encode(word, add_special_tokens=False).ids
        if word[0] == " ":  # the model puts a space first
            return first, self._second.encode(word[1:]) or [self._space]
        return first, self._second.encode(word)[1:]

    def ends(self, ids: Sequence[int], which: int) -> list[int]:
        sizes, at = self.sizes[which], 0
        return [at := at + sizes[i] for i in ids]

    def align(self, first: Sequence[int], second: Sequence[int]) -> tuple[str, list[int]]:
        """The groups of ids that cover the same bytes from start to end, and the codes of all linked pairs."""
        (sizes, others), groups, codes = self.sizes, [], []
        i = j = a = b = x = y = 0  # x and y: where the tokens i and j end, counted from the last common end
        while i < len(first):
            x, y = x or sizes[first[i]], y or others[second[j]]
            codes.append(first[i] * IDS + second[j])
            if x < y:
                i += 1
                x += sizes[first[i]]
            elif y < x:
                j += 1
                y += others[second[j]]
            else:
                i, j, x, y = i + 1, j + 1, 0, 0
                alone = i - a == j - b == 1
                groups.append(f"{first[a]}|{second[b]}" if alone else f"{','.join(map(str, first[a:i]))}|{','.join(map(str, second[b:j]))}")
                a, b = i, j
        return ";".join(groups), codes

    def _entry(self, data: bytes, first: Sequence[int], second: Sequence[int]) -> tuple[str, bytes, int, int] | None:
        if b"".join(map(self.bytes[0].__getitem__, first)) != data or b"".join(map(self.bytes[1].__getitem__, second)) != data:
            return None
        groups, codes = self.align(first, second)
        return groups, array("q", codes).tobytes(), len(first), len(second)

    def __missing__(self, word: str) -> tuple[str, bytes, int, int] | None:
        if word[-1] in self._signs and word[-2:-1].isalpha():  # no token joins a letter and such a sign
            start, sign = self[word[:-1]], self._signs[word[-1]]
            entry = start and (f"{start[0]};{sign[0]}", start[1] + sign[1], start[2] + sign[2], start[3] + sign[3])
        else:
            entry = self._entry(word.encode(), *self.ids(word))
        if len(word) <= 64:
            if len(self) >= self._limit:
                self.clear()
            self[word] = entry
        return entry

    def words(self, words: Sequence[str]) -> Fragment | None:
        """The fragment of whole words; None if bytes are lost."""
        entries = list(map(self.__getitem__, words))
        if None in entries:
            return None
        if not entries:
            return Fragment()
        groups, links, first, second = zip(*entries, strict=True)
        codes, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        return Fragment(ended=True, groups=";".join(groups), codes=codes, times=times, n_tokens=(sum(first), sum(second)))

    def part(self, word: str, start: int, end: int) -> Fragment | None:
        """The fragment of the tokens that end in the bytes from ``start`` (exclusive) to ``end`` of ``word``."""
        if self[word] is None:
            return None
        within = [[(i, e) for i, e in zip(ids, self.ends(ids, k), strict=True) if start < e <= end] for k, ids in enumerate(self.ids(word))]
        common = {e for _, e in within[0]} & {e for _, e in within[1]}
        low, high = min(common, default=end), max(common, default=end)
        pick = lambda least, most: tuple(tuple(i for i, e in side if least < e <= most) for side in within)
        closed = pick(low, high)
        groups, codes = self.align(*closed)
        codes, times = np.unique(np.array(codes, np.int64), return_counts=True)
        return Fragment(pick(start, low), bool(common), groups, codes, times, tuple(map(len, closed)), pick(high, end))

    def join(self, left: Fragment | None, right: Fragment | None) -> Fragment | None:
        """The fragment of two neighbouring ranges."""
        if left is None or right is None:
            return None
        add = lambda x, y: (x[0] + y[0], x[1] + y[1])
        if not left.ended:
            return right._replace(head=add(left.head, right.head))
        if not right.ended:
            return left._replace(tail=add(left.tail, right.head))
        group = add(left.tail, right.head)
        text, codes = self.align(*group)
        codes, times = _sum_by_code(
            np.concatenate([left.codes, np.array(codes, np.int64), right.codes]), np.concatenate([left.times, np.ones(len(codes), np.int64), right.times])
        )
        groups = ";".join(filter(None, (left.groups, text, right.groups)))
        n_tokens = tuple(map(sum, zip(left.n_tokens, map(len, group), right.n_tokens, strict=True)))
        return Fragment(left.head, True, groups, codes, times, n_tokens, right.tail)

    def range(self, text: str, lead: int, rest: int) -> Fragment | None:
        """The fragment of ``text``, whole words, without the first ``lead`` and the last ``rest`` bytes."""
        first, *middle = split_words(text)
        last = middle.pop() if middle and rest else ""
        if not lead and not (rest and not last):
            parts = [self.words([first, *middle])]
        else:
            parts = [self.part(first, lead, len(first.encode()) - (0 if last else rest)), self.words(middle)]
        return reduce(self.join, [*parts, self.part(last, 0, len(last.encode()) - rest)] if last else parts)


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """The aligner of this Python process, which tasks that follow one another share with all it has seen."""
    return Aligner(first, second)


def ranges(text: str, size: int = RANGE, longest: int = LONGEST_CUT) -> Iterator[tuple[str, int, int]]:
    """Ranges of ``size`` characters of ``text`` with the space before it: whole words, and the bytes at both ends that lie outside.

    A range that would end in a word of over ``longest`` characters takes in the whole word.
    """
    text, low, start = " " + text, 0, 0
    while low < len(text):
        high = low + size
        after = _CUT.search(text, high)
        end = after.start() if after else len(text)
        before = max((m.start() for m in _CUT.finditer(text, max(start, high - longest), high + 1)), default=None)
        if high >= len(text) or before is None or end - before > longest:
            high = before = end
        yield text[start:end], len(text[start:low].encode()), len(text[high:end].encode())
        low, start = high, before


FRAGMENT = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("whole", pa.bool_()), ("ended", pa.bool_()), ("groups", pa.string()),
    *((n, pa.list_(pa.int64())) for n in ("codes", "times", "n_tokens", "head_a", "head_b", "tail_a", "tail_b")),
])
FRAGMENT_TYPES = "row long, doc_id long, place long, whole boolean, ended boolean, groups string, " + ", ".join(
    f"{n} array<long>" for n in ("codes", "times", "n_tokens", "head_a", "head_b", "tail_a", "tail_b")
)
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>, block long"


def _to_row(f: Fragment | None, row: int, doc_id: int | None, place: int) -> dict[str, object]:
    key = {"row": row, "doc_id": doc_id, "place": place, "whole": f is not None}
    f = f or Fragment()
    return key | {
        "ended": f.ended, "groups": f.groups, "codes": f.codes, "times": f.times, "n_tokens": f.n_tokens,
        "head_a": f.head[0], "head_b": f.head[1], "tail_a": f.tail[0], "tail_b": f.tail[1],
    }


def _from_row(r: dict[str, object]) -> Fragment | None:
    pair = lambda name: (tuple(r[f"{name}_a"]), tuple(r[f"{name}_b"]))
    codes, times = (np.array(r[n], np.int64) for n in ("codes", "times"))
    return Fragment(pair("head"), r["ended"], r["groups"], codes, times, tuple(r["n_tokens"]), pair("tail")) if r["whole"] else None


def _batch(doc_ids: pa.Array, fragments: list[Fragment | None], block: int) -> pa.RecordBatch:
    """Rows of ``ALIGNED``."""
    found = [f or Fragment() for f in fragments]
    offsets = pa.array(np.cumsum([0, *(len(f.codes) for f in found)]), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([getattr(f, n) for f in found]))) for n in ("codes", "times")]
    numbers = [(*f.n_tokens, f.groups.count("|"), int(f.times.sum())) for f in found]
    digests = pa.array([sha256(f.groups.encode()).hexdigest() if f.groups else "" for f in found])
    arrays = [doc_ids, *(pa.array(n, pa.int64()) for n in zip(*numbers, strict=True)), digests, *lists, pa.array([block] * len(found), pa.int64())]
    return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in ALIGNED.split(", ")])


def _block(series: int) -> Iterator[int]:
    """Ends never: the block's number, after each batch's number of pairs has been sent."""
    block, pairs = (2 * TaskContext.get().partitionId() + series) << 32, 0
    while True:
        pairs += yield block
        if pairs >= BLOCK:
            block, pairs = block + 1, 0


def _long_documents(docs: DataFrame, tokenizers: tuple[str, str], size: int) -> DataFrame:
    """Rows of ``ALIGNED`` of texts with several ranges."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            (r,) = batch.to_pylist()
            for place, (text, lead, rest) in enumerate(ranges(r["text"], size)):
                yield pa.RecordBatch.from_pylist([{"row": r["row"], "doc_id": r["doc_id"], "place": place, "text": text, "lead": lead, "rest": rest}], schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(*tokenizers)
        for batch in slices(batches, 10):
            rows = [_to_row(known.range(r["text"], r["lead"], r["rest"]), r["row"], r["doc_id"], r["place"]) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, FRAGMENT)

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.select(FRAGMENT.names).to_pylist(), key=lambda r: r["place"])
        joined = reduce(aligner(*tokenizers).join, map(_from_row, rows))
        return pa.Table.from_pylist([_to_row(joined, rows[0]["row"], rows[0]["doc_id"], rows[0]["place"] // JOINED)], FRAGMENT)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _block(1)
        block = next(blocks)
        for batch in slices(batches, 10):
            fragments = [_from_row(r) for r in batch.to_pylist()]
            yield _batch(batch.column("doc_id"), fragments, block)
            block = blocks.send(sum(len(f.codes) for f in fragments if f))

    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("text", pa.string()), ("lead", pa.int64()), ("rest", pa.int64())])
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = numbered.mapInArrow(cut, "row long, doc_id long, place long, text string, lead long, rest long").repartition("row", "place")
    fragments = stage(parts.mapInArrow(align, FRAGMENT_TYPES), "fragments")
    while not fragments.where("place > 0").isEmpty():
        grouped = fragments.groupBy("row", F.floor(F.col("place") / JOINED).alias("_next"))
        fragments = stage(grouped.applyInArrow(join, FRAGMENT_TYPES), "fragments")
    return fragments.mapInArrow(finish, ALIGNED)


def aligned(docs: DataFrame, first: str | None = None, second: str | None = None, size: int = RANGE) -> DataFrame:
    """The alignment of every text of ``docs`` (``doc_id``, ``text``): numbers, a digest of its groups, linked pairs and how often each is linked.

    ``first`` is a byte-level BPE file and ``second`` a piece model.  The result is stored.
    """
    ship_package(docs.sparkSession)
    tokenizers = first or default_tokenizer(), second or default_pieces()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, blocks = aligner(*tokenizers), _block(0)
        block = next(blocks)
        for batch in slices(batches, 100):
            fragments = [known.words(split_words(" " + text)) if text else None for text in batch.column("text").to_pylist()]
            yield _batch(batch.column("doc_id"), fragments, block)
            block = blocks.send(sum(len(f.codes) for f in fragments if f))

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    short = F.coalesce(F.length("text"), F.lit(0)) <= size
    return stage(docs.where(short).mapInArrow(run, ALIGNED).unionByName(_long_documents(docs.where(~short), tokenizers, size)), "aligned")


def pair_counts(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From the result of `aligned`: its pairs by block, and every pair's count of documents with the highest of its first id."""
    blocks = stage(found.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count(F.lit(1)).alias("n")), "pairs")
    counts = blocks.groupBy("pair").agg(F.sum("n").alias("documents"))
    # An id has at most as many partners as the other vocabulary has ids.
    best = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 31)))
    return blocks, counts.withColumn("best", best)


def link_strengths(found: DataFrame) -> DataFrame:
    """``found``, the result of `aligned`, with ``n_best`` and ``count_sum`` in place of its lists.

    ``n_best`` counts links whose pair is the commonest of its first id, ties included;
    ``count_sum`` adds up the documents that have the pair, over all links.  Documents
    of a block look up their pairs together, each pair once, which keeps both the
    shuffle and the work on one frequent pair small.
    """
    blocks, counts = pair_counts(found)
    wanted = blocks.select("block", "pair").join(stage(counts, "pair-counts"), "pair")
    names = [c for c in found.columns if c not in ("pairs", "times", "block")]

    def look_up(docs: pa.Table, table: pa.Table) -> pa.Table:
        docs, order = docs.combine_chunks(), np.argsort(table["pair"].to_numpy())
        pairs, documents, best = (table[c].to_numpy()[order] for c in ("pair", "documents", "best"))
        lists = docs["pairs"].combine_chunks()
        times = docs["times"].combine_chunks().flatten().to_numpy()
        at = np.searchsorted(pairs, lists.flatten().to_numpy())
        ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
        per_document = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends]).astype(np.int64)
        made = [per_document(times * (documents[at] == best[at])), per_document(times * documents[at])]
        return pa.table([*(docs[n] for n in names), *map(pa.array, made)], [*names, "n_best", "count_sum"])

    schema = f"{', '.join(f'{n} {found.schema[n].dataType.simpleString()}' for n in names)}, n_best long, count_sum long"
    return found.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(look_up, schema)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two default tokenizers' tokens of every document go together."""
    found = link_strengths(aligned(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
