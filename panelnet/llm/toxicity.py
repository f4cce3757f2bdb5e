"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary text.

An expression is a word, the stem that a word begins with, or two words in a row.
Each class counts in how many of its texts an expression stands, gives up
``DISCOUNT`` of that, and spreads it by what both classes share: a word by the
number of different words with its stem, a stem by the number of different words
at all.  A word too rare for either class is thus judged by its stem.  Two words
count for what they say beyond each of them, so an insult made of ordinary words
is seen.  A text is judged by the log-likelihood ratio of its expressions per word
and by its strongest ones, which in a long text would drown; a logistic curve turns
these into a score from 0 to 1.

Counts cover all labelled texts, and the models hold every expression that more
than ``DISCOUNT`` texts of a class have, so they grow with the corpus.  Each task
gets the ratios of the ``HEAD`` commonest ones and a filter of at most
``FILTER_BITS`` bits, which tells what else may be in the models; those ratios are
joined.  Neither size changes a score.  Only the curve is fitted on a bounded
sample, of up to ``max_curve_rows`` texts that the counts leave out.

Missing and empty texts have no words and get the score of a text without
evidence; unlabelled rows don't train; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelnet.llm.token_files import slices
from panelnet.llm.words import LETTERS, hashes, shingles
from panelnet.session import ship_package, stage

#: Bytes of a word that are its stem.
STEM = 5
#: What each count gives up to the shared back-off: chance finds in a few texts count for nothing.
DISCOUNT = 3
#: A ratio beyond this is a strong one.
STRONG = 2.0
HEAD = 100_000
FILTER_BITS = 1 << 28

_STEM_KEY = np.uint64(0x5851F42D4C957F2D)  # tells a stem from the word that is spelt like it
_BITMAP = 1 << 15  # bits that Spark's bitmap functions put into one value
_EVIDENCE = ("total", "strong", "peak")


def _words_and_stems(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of ``text`` in order, and of their stems."""
    words = (text or "").lower().encode("utf-8", "replace").translate(LETTERS).split()
    return hashes(words), hashes([w[:STEM] for w in words]) ^ _STEM_KEY


class _Filter:
    """Tells which keys may be among those of a table, and errs only by letting through too many."""

    def __init__(self, keys: DataFrame) -> None:
        self.bits = min(FILTER_BITS, max(_BITMAP, 1 << (32 * keys.count()).bit_length()))
        slot = F.col("key").bitwiseAND(F.lit(self.bits - 1))
        maps = keys.groupBy(F.shiftright(slot, 15).alias("at")).agg(F.bitmap_construct_agg(slot % _BITMAP).alias("bits"))
        self.map = np.zeros(self.bits // 8, np.uint8)
        for row in maps.toLocalIterator():
            self.map[row["at"] * _BITMAP // 8 :][: _BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = keys & np.uint64(self.bits - 1)
        return (self.map[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _summed(keys: list[np.ndarray], labels: list[int], *others: list[np.ndarray]) -> list[pa.Array]:
    """The different ``keys`` of some texts, what ``others`` say of them, and how many toxic and ordinary texts have them."""
    every = np.concatenate([*keys, np.empty(0, np.uint64)])
    toxic = np.repeat(np.array(labels, np.int64), [len(k) for k in keys])
    found, first, place, n = np.unique(every, return_index=True, return_inverse=True, return_counts=True)
    marked = np.bincount(place, toxic, len(found)).astype(np.int64)
    told = [np.concatenate([*o, np.empty(0, np.uint64)])[first] for o in others]
    return [*(pa.array(c.view(np.int64)) for c in (found, *told)), pa.array(marked), pa.array(n - marked)]


def _pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the different pairs of neighbours in ``words``, and their first places."""
    return np.unique(shingles(words, 2), return_index=True)


def _counts(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """In how many ``toxic`` and ``ordinary`` texts each ``key`` stands: words with their ``stem``, and pairs with their words ``a`` and ``b``.

    Pairs are those that more than ``DISCOUNT`` toxic texts have.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for text in batch.column("text").to_pylist():
                keys, stems = _words_and_stems(text)
                keys, first = np.unique(keys, return_index=True)
                found.append((keys, stems[first]))
            columns = _summed([k for k, _ in found], batch.column("label").to_pylist(), [s for _, s in found])
            yield pa.RecordBatch.from_arrays(columns, ["key", "stem", "toxic", "ordinary"])

    def toxic_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for text in batch.column("text").to_pylist():
                keys = _words_and_stems(text)[0]
                pairs, first = _pairs(keys)
                found.append((pairs, keys[first], keys[first + 1]))
            columns = _summed([f[0] for f in found], [1] * len(found), [f[1] for f in found], [f[2] for f in found])
            yield pa.RecordBatch.from_arrays(columns[:-1], ["key", "a", "b", "toxic"])

    toxic, ordinary = (F.sum(c).alias(c) for c in ("toxic", "ordinary"))
    by_word = labelled.select("text", "label").mapInArrow(words, "key long, stem long, toxic long, ordinary long")
    by_word = stage(by_word.groupBy("key").agg(F.first("stem").alias("stem"), toxic, ordinary), "words")
    pairs = labelled.where("label = 1").select("text").mapInArrow(toxic_pairs, "key long, a long, b long, toxic long")
    pairs = stage(pairs.groupBy("key").agg(F.first("a").alias("a"), F.first("b").alias("b"), toxic).where(F.col("toxic") > DISCOUNT), "pairs")
    wanted = labelled.sparkSession.sparkContext.broadcast(_Filter(pairs))

    def ordinary_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [_pairs(_words_and_stems(text)[0])[0] for text in batch.column("text").to_pylist()]
            columns = _summed([p[wanted.value(p)] for p in found], [0] * len(found))
            yield pa.RecordBatch.from_arrays([columns[0], columns[2]], ["key", "ordinary"])

    others = labelled.where("label = 0").select("text").mapInArrow(ordinary_pairs, "key long, ordinary long").groupBy("key").agg(ordinary)
    return by_word, pairs.join(others, "key", "left").fillna(0, ["ordinary"])


def _ratio(own: Callable[[str], Column], given_up: Callable[[str], Column], of: Callable[[str], Column], shared: Column) -> Column:
    """Log-likelihood ratio of the classes, each by its own counts, what it gave up, and the shared share of that."""
    chance = lambda c: F.when(of(c) > 0, (F.greatest(own(c) - DISCOUNT, F.lit(0)) + given_up(c) * shared) / of(c)).otherwise(shared)
    return F.log(chance("toxic") / chance("ordinary"))


def _ratios(words: DataFrame, pairs: DataFrame, texts: dict[str, int]) -> DataFrame:
    """``key``, ``ratio`` and ``n``, its texts, of every expression in the models; ``texts`` counts those of each class."""
    classes, often = ("toxic", "ordinary"), F.greatest("toxic", "ordinary") > DISCOUNT
    given_up = [F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_given_up") for c in classes]
    stems = stage(words.groupBy("stem").agg(*[F.sum(c).alias(c) for c in classes], *given_up, F.count("*").alias("kinds")), "stems")
    every = stems.agg(*[F.sum(c).alias(c) for c in (*classes, "kinds")], *given_up).first()
    total = lambda name: F.lit(float(every[name] or 0))
    by_stem = stems.where(often).select(
        F.col("stem").alias("key"), (F.col("toxic") + F.col("ordinary")).alias("n"),
        _ratio(F.col, lambda c: total(f"{c}_given_up"), total, F.col("kinds") / total("kinds")).alias("ratio"),
    )
    known = words.where(often).join(stems.select("stem", "kinds", *[F.col(c).alias(f"{c}_of") for c in classes], *[f"{c}_given_up" for c in classes]), "stem")
    by_word = known.select(
        "key", (F.col("toxic") + F.col("ordinary")).alias("n"),
        _ratio(F.col, lambda c: F.col(f"{c}_given_up"), lambda c: F.col(f"{c}_of"), 1 / F.col("kinds")).alias("ratio"), "stem",
    )
    # A word's ratio includes its stem's; a pair counts for what it says beyond either word.
    of_stem = by_stem.select(F.col("key").alias("stem"), F.col("ratio").alias("of_stem"))
    by_word = by_word.join(of_stem, "stem").select("key", "n", (F.col("ratio") + F.col("of_stem")).alias("ratio"))
    for side in ("a", "b"):
        pairs = pairs.join(by_word.select(F.col("key").alias(side), F.col("ratio").alias(f"{side}_says")), side, "left")
    n = F.col("toxic") + F.col("ordinary")
    # The back-off that both share: as rare as what DISCOUNT texts of the smaller class have.
    fewest = max(min(texts.values()), 1)
    says = _ratio(F.col, lambda c: F.lit(DISCOUNT * texts[c] / fewest), lambda c: F.lit(texts[c]), F.lit(1.0))
    by_pair = pairs.select("key", n.alias("n"), (says - F.greatest(F.lit(0.0), "a_says", "b_says")).alias("ratio")).where("ratio > 0")
    return by_stem.unionByName(by_word).unionByName(by_pair)


class _Evidence:
    """Weighs the common expressions of texts, and lists the others that the models may have."""

    def __init__(self, ratios: DataFrame) -> None:
        self._filter = _Filter(ratios)
        head = ratios.orderBy(F.desc("n"), "key").limit(HEAD).select("key", "ratio").toPandas().sort_values("key")
        self._keys, self._ratios = head["key"].to_numpy(np.int64), head["ratio"].to_numpy(np.float64)

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ratios of common ``keys`` (0 for others), which ones these are, and which others may have one."""
        ratios, common, signed = np.zeros(len(keys)), np.zeros(len(keys), bool), keys.view(np.int64)
        if len(self._keys):
            at = np.minimum(np.searchsorted(self._keys, signed), len(self._keys) - 1)
            common = self._keys[at] == signed
            ratios[common] = self._ratios[at[common]]
        return ratios, common, ~common & self._filter(keys)

    def of(self, text: str | None) -> tuple:
        """Different words, the evidence of common expressions, and of each rare one its key, its stem's, and the stem's ratio if that is common."""
        words, stems = _words_and_stems(text)
        different, first = np.unique(words, return_index=True)
        stems = stems[first]
        (own, common, rare), (of_stem, _, rare_stem) = self._look_up(different), self._look_up(stems)
        open_words = ~common & (rare | rare_stem)
        pairs = _pairs(words)[0]
        of_pair, _, open_pairs = self._look_up(pairs)
        found = np.concatenate([np.where(common, own, of_stem)[~open_words], of_pair])
        keys = np.concatenate([different[open_words], pairs[open_pairs]]).view(np.int64)
        # Where no stem is to be looked up, the key stands in its place and finds none.
        others = np.concatenate([np.where(rare_stem, stems, different)[open_words], pairs[open_pairs]]).view(np.int64)
        known = np.concatenate([of_stem[open_words], np.zeros(open_pairs.sum())])
        return len(different), found.sum(), np.maximum(found - STRONG, 0).sum(), found.max(initial=0.0), keys, others, known


def _with_evidence(texts: DataFrame, ratios: DataFrame, evidence) -> DataFrame:
    """``texts`` with ``total``, ``strong`` and ``peak`` in place of ``text``; ``evidence`` is a broadcast ``_Evidence``."""
    kept = [c for c in texts.columns if c != "text"]
    made = {"n": pa.int64(), **dict.fromkeys(_EVIDENCE, pa.float64()), "key": pa.list_(pa.int64()), "stem": pa.list_(pa.int64()), "of_stem": pa.list_(pa.float64())}

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = zip(*map(evidence.value.of, batch.column("text").to_pylist()), strict=True)
            columns = [pa.array(c, t) for c, t in zip(columns, made.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, *made])

    types = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in texts.schema if f.name != "text")
    types += "n long, total double, strong double, peak double, key array<long>, stem array<long>, of_stem array<double>"
    weighed = stage(texts.mapInArrow(weigh, types).withColumn("row", F.monotonically_increasing_id()), "weighed")
    rare = weighed.select("row", F.inline(F.arrays_zip("key", "stem", "of_stem")))
    rare = rare.join(ratios.select("key", F.col("ratio").alias("own")), "key", "left")
    rare = rare.join(ratios.select(F.col("key").alias("stem"), F.col("ratio").alias("stem_too")), "stem", "left")
    ratio = F.coalesce("own", "stem_too", "of_stem")
    rare = rare.select("row", ratio.alias("total"), F.greatest(ratio - STRONG, F.lit(0.0)).alias("strong"), ratio.alias("peak"))
    both = weighed.drop("key", "stem", "of_stem").unionByName(rare, allowMissingColumns=True)
    summed = both.groupBy("row").agg(*[F.max(c).alias(c) for c in (*kept, "n", "peak")], *[F.sum(c).alias(c) for c in ("total", "strong")])
    return summed.select(*kept, (F.col("total") / F.greatest("n", F.lit(1))).alias("total"), "strong", "peak")


def _curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, for standardised evidence and an intercept.

    Both classes weigh the same, however rare toxic texts are in the sample.
    """
    share = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) if len(y) else y
    x, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - y)) + ridge * weights
        weights -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), slope)
    return weights


def train(labelled: DataFrame, max_curve_rows: int = 20_000) -> Callable[[DataFrame], DataFrame]:
    """Learn from ``text`` and ``label`` (1 toxic, 0 ordinary); returns the function that scores a table with ``text``.

    Its result has the table's ``doc_id`` and ``score``.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    sure = labelled.select("text", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    # Up to a fifth of the texts is for the curve, and no more than it uses.
    turn = F.when(F.pmod(F.xxhash64("text"), F.lit(5)) == 0, F.xxhash64("text", F.lit(1)))
    sure = stage(sure.withColumn("turn", turn), "labelled")
    last = sure.where("turn is not null").select("turn").orderBy("turn").limit(max_curve_rows).agg(F.max("turn")).first()[0]
    sure = sure.withColumn("for_curve", F.coalesce(F.col("turn") <= F.lit(last).cast("long"), F.lit(False)))
    counted = sure.where("not for_curve")
    texts = {r.label: r["count"] for r in counted.groupBy("label").count().collect()}
    ratios = stage(_ratios(*_counts(counted), {"toxic": texts.get(1, 0), "ordinary": texts.get(0, 0)}), "ratios")
    evidence = spark.sparkContext.broadcast(_Evidence(ratios))

    sample = _with_evidence(sure.where("for_curve").select("text", "label", "turn"), ratios, evidence)
    rows = sample.orderBy("turn").limit(max_curve_rows).select("label", *_EVIDENCE).collect()
    x = np.array([r[1:] for r in rows], float).reshape(-1, len(_EVIDENCE))
    scale = np.maximum(x.std(axis=0), 1e-9) if len(x) else np.ones(x.shape[1])
    *weights, start = _curve(x / scale, np.array([r.label for r in rows], float)).tolist()
    value = sum((F.col(c) * (w / s) for c, w, s in zip(_EVIDENCE, weights, scale.tolist(), strict=True)), F.lit(start))

    def scored(docs: DataFrame) -> DataFrame:
        weighed = _with_evidence(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ratios, evidence)
        return weighed.select("doc_id", (1 / (1 + F.exp(-value))).alias("score"))

    return scored


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models of the labelled ones, a third of which is held out for tests."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    marks = labels.where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("label")).where("label is not null")
    scores = train(docs.where(~held_out).select("doc_id", "text").join(marks, "doc_id"))(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
