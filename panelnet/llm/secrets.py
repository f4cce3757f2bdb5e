"""Finding secrets in texts by form, and passwords by how many guesses they would take.

Keys and tokens have forms that a pattern finds.  A password has none, so every value in
the context of a credential is rated: dynamic programming splits it into the
cheapest row of words, dates, repeats, keyboard walks and letters tried by brute
force.  ``password: changeme2020`` falls at once and may stay; what resists
``10 ** least_cost`` guesses is a secret.

The word list is an attacker's: some well-known ones, those that the most different
credential values of all the documents have, and a dictionary of the words that the
most documents have elsewhere.  So ``secret: something wonderful`` is no secret, while
a password stays one however often its document was copied.  Each of the two lists has
a set length, as an attacker's would.

Missing and empty texts have no secrets; repeated rows have the same ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from string import punctuation

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelnet.llm.token_files import slices
from panelnet.llm.words import LETTERS
from panelnet.session import ship_package

#: What a pattern finds, in the order that equal starts are listed in, with the least length of the group it checks.
FORMS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
GUESSED = "password"
KINDS = (*FORMS, GUESSED)
#: A context word starts where no letter stands before it, or with a capital behind a small letter.
_CONTEXT = re.compile(
    r"""(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?ai:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth|(?:api|access|private)[_ -]?key)["']?\s{0,3}[:=]>?\s{0,3}["']?([^\s"'<>,;]{6,})"""
)

COMMON_WORDS = (
    "password passwd pass admin root user guest login welcome letmein changeme secret default example test demo sample hello "
    "master monkey dragon shadow sunshine princess football baseball superman batman iloveyou love money freedom whatever "
    "trustno qwerty abc your here none null true false the and for my token key"
).split()
KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
_DATE = re.compile(r"(?:19|20)\d\d(?:([-./]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-./]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
_LEET = str.maketrans("013457@$!", "oleastasi")
_LONGEST = 24  # characters of a word or unit
#: Different credential values, or texts, that a word must stand in before an attacker would know it.
LEAST_VALUES = 20

_BESIDE = {row[i : i + 2] for row in KEYBOARD for i in range(len(row) - 1)}
_BESIDE |= {pair[::-1] for pair in _BESIDE}


def _brute(text: str) -> float:
    """Decimal logarithm of the guesses that trying all characters of these kinds takes."""
    return sum(1.0 if c.isdigit() else math.log10(26) if c.isalpha() else math.log10(33) for c in text)


def _run_lengths(joined: list[bool]) -> list[int]:
    """How many true values follow one another from each place on."""
    lengths = [0] * (len(joined) + 1)
    for i in reversed(range(len(joined))):
        lengths[i] = lengths[i + 1] + 1 if joined[i] else 0
    return lengths


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Decimal logarithm of the guesses that ``value`` takes, by its cheapest split; ``ranks`` counts words from 1."""
    small, n = value.lower(), len(value)
    plain = small.translate(_LEET)
    cost = [0.0] + [math.inf] * n

    def part(a: int, b: int, guesses: float) -> None:
        # Each further part doubles the ways to order them.
        cost[b] = min(cost[b], cost[a] + guesses + (math.log10(2) if a else 0.0))

    # Runs are measured once, so that the time grows with the length and not with its square.
    walks = _run_lengths([small[i : i + 2] in _BESIDE for i in range(n - 1)] + [False])
    repeats = [_run_lengths([x == y for x, y in zip(value, value[size:])]) for size in range(1, min(_LONGEST, n // 2) + 1)]

    for a in range(n):
        cost[a + 1] = min(cost[a + 1], cost[a] + _brute(value[a]))
        for b in range(a + 3, min(n, a + _LONGEST) + 1):
            for text, tried in ((small, 0.0), (plain, math.log10(4))):
                if rank := ranks.get(text[a:b]):
                    part(a, b, math.log10(rank) + tried + (0.0 if value[a:b].islower() else math.log10(2)))
        if date := _DATE.match(value, a):
            part(a, date.end(), math.log10(150) if date.end() - a == 4 else math.log10(150 * 365))
        longest = walks[a] + 1
        for length in {*range(3, min(longest, _LONGEST) + 1), longest} if longest >= 3 else ():
            part(a, a + length, math.log10(47 * length))
        for size, runs in enumerate(repeats, 1):
            times = 1 + runs[a] // size if a < len(runs) else 1
            if times > 1 and times * size >= 3:
                part(a, a + times * size, _brute(value[a : a + size]) + math.log10(times))
    return cost[n]


Span = tuple[int, int, str]


def find_secrets(text: str | None, ranks: dict[str, int], least_cost: float) -> list[Span]:
    """Start, end and kind of each secret in ``text``, in order."""
    text = text or ""
    found = []
    for kind, (pattern, group, least) in FORMS.items():
        if kind != "assign" or ":" in text or "=" in text:
            found += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    if ":" in text or "=" in text:
        for m in _CONTEXT.finditer(text):
            start, end = m.span(1)
            if all(end <= a or b <= start for a, b, _ in found) and guess_cost(m[1], ranks) >= least_cost:
                found.append((start, end, GUESSED))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _dictionary(docs: DataFrame, size: int) -> list[str]:
    """The words that the most texts have outside the values of credentials, the commonest first."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Counter()
            for text in batch.column("text").to_pylist():
                text = _CONTEXT.sub(" ", text) if text and (":" in text or "=" in text) else text or ""
                texts.update(set(text.lower().encode("utf-8", "replace").translate(LETTERS).split()))
            yield pa.RecordBatch.from_arrays([pa.array(list(texts), pa.binary()), pa.array(texts.values(), pa.int64())], ["word", "n"])

    word = F.col("word").cast("string").alias("word")
    counts = docs.select("text").mapInArrow(words, "word binary, n long").select(word, "n").where(F.length("word").between(3, _LONGEST))
    common = counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_VALUES)
    return [r.word for r in common.orderBy(F.desc("n"), "word").limit(size).collect()]


def guess_ranks(docs: DataFrame, max_words: int = 10_000, dictionary: int = 100_000) -> dict[str, int]:
    """The words that an attacker tries, by rank: well-known ones, the commonest of credential values in ``docs``, and a dictionary.

    Equal values count once, for a copied text makes its password no easier to guess.
    """
    ship_package(docs.sparkSession)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t for t in batch.column("text").to_pylist() if t and (":" in t or "=" in t)]
            found = {m[1].lower().strip(punctuation) for t in texts for m in _CONTEXT.finditer(t)}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string())], ["value"])

    # Every value has the empty word too, which thus counts the values.
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all("value", F.lit("[a-z]{3,}"), F.lit(0))))
    counts = (
        docs.select("text").mapInArrow(values, "value string").distinct().select(F.explode(words).alias("word"))
        .where(F.length("word") <= _LONGEST).groupBy("word").count().where(F.col("count") >= LEAST_VALUES)
    )
    rows = counts.orderBy(F.desc("count"), "word").limit(max_words + 1).collect()
    # One of max_words guesses is worth its while only for a word that as large a share of the values has.
    common = [r.word for r in rows[1:] if r["count"] * max_words >= rows[0]["count"]]
    return {w: k + 1 for k, w in enumerate(dict.fromkeys([*COMMON_WORDS, *common, *_dictionary(docs, dictionary)]))}


def _by_text(docs: DataFrame, least_cost: float, column: str, kind: str, make: Callable[[str | None, list[Span]], object]) -> DataFrame:
    """``docs`` with ``column``, which ``make`` derives from each text and its secrets."""
    ranks, names = guess_ranks(docs), [c for c in docs.columns if c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            made = pa.array([make(t, find_secrets(t, ranks, least_cost)) for t in texts], types[column])
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), made], [*names, column])

    types = {
        "text": pa.string(),
        "secrets": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])),
    }
    schema = docs.select(*names, F.lit(None).cast(kind).alias(column)).schema
    return docs.mapInArrow(run, schema)


def with_secrets(docs: DataFrame, least_cost: float = 12.0) -> DataFrame:
    """``docs`` with ``secrets``, the ``start``, ``end`` and ``kind`` of each one in ``text``, in place of a column of that name.

    Places count characters; ends are exclusive.
    """
    make = lambda _, spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]
    return _by_text(docs, least_cost, "secrets", "array<struct<start: long, end: long, kind: string>>", make)


def without_secrets(docs: DataFrame, least_cost: float = 12.0, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret in ``text``; missing texts stay missing."""

    def make(text: str | None, spans: list[Span]) -> str | None:
        parts, at = [], 0
        for start, end, _ in spans:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if spans else text

    return _by_text(docs, least_cost, "text", "string", make).select(docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each form every document has, and where they all are."""
    found = with_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id", *[count(kind) for kind in FORMS],
        F.sha2(listed(F.filter("secrets", lambda s: s.kind != GUESSED)), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
        count(GUESSED),
    )
