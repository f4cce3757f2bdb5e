"""Line-first quality rules for documents, in DataFrame functions alone.

Each line is judged by itself.  Lines of menus and link lists, lines full of
symbols, boilerplate and lines seen before in the same text go; then a document
that lost too much of its text goes as a whole.  Good documents so lose their
clutter and stay, and documents made of clutter don't.

A missing text has no words and counts as an empty one, and a document without
words is not kept.  The measures of a row depend on that row only, so repeated
rows get equal ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"
#: Signs of menus, markup and shouting.
CLUTTER = r"(?:[#*$%&|<>{}»›•]|[!?]{2,})+"
BOILERPLATE = (
    r"(?i)all rights reserved|privacy policy|terms of (?:use|service)|cookies? (?:policy|settings)|"
    r"accept (?:all )?cookies|enable javascript|subscribe to|sign up for|licen[sc]ed under|released under the"
)


def _symbol_share(line: Column) -> Column:
    return 1 - F.length(F.regexp_replace(line, CLUTTER, "")) / F.length(line)


def is_clean(line: Column, most_symbols: float = 0.05, short: int = 40, boilerplate_length: int = 200) -> Column:
    """Whether a line with words reads like text.

    It fails with a share of clutter signs over ``most_symbols``, as a menu item
    (shorter than ``short`` and not ended by a punctuation mark), or as a line
    of up to ``boilerplate_length`` characters with a boilerplate phrase.
    """
    unfinished = (F.length(line) < short) & ~line.rlike(rf"[\p{{P}}][{SPACE}]*$")
    boilerplate = (F.length(line) <= boilerplate_length) & line.rlike(BOILERPLATE)
    return ~unfinished & ~boilerplate & (_symbol_share(line) <= most_symbols)


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words within 3-word windows that occur at least twice among ``words``.

    Windows are compared by 64-bit hashes.  Only texts that repeat one get past
    the first step, which sorts the windows by hash and place.
    """
    window = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    windows = F.slice(F.transform("words", window), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    df = df.withColumn("_windows", windows)
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    df = df.withColumn("_placed", F.when(repeats, F.sort_array(placed)))
    twice = lambda x, k: (
        F.coalesce(x.h == F.get("_placed", k + 1).h, F.lit(False))
        | F.coalesce((k > 0) & (x.h == F.get("_placed", F.greatest(k - 1, F.lit(0))).h), F.lit(False))
    )
    df = df.withColumn("_starts", F.sort_array(F.transform(F.filter("_placed", twice), lambda x: x.i)))
    # Each window adds three words, or as many as lie before the next one.
    added = F.transform("_starts", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("_starts", k + 1) - i, F.lit(3))))
    total = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_windows", "_placed", "_starts")


def line_quality(docs: DataFrame, most_lost: float = 0.4) -> DataFrame:
    """``docs`` with a column ``quality``, in place of any of that name.

    It holds the measures of the whole text, ``base_failed`` (under 50 words, or
    over half of them in repeated windows), ``clean_text`` (the lines that pass,
    once each, without blank ones), ``lost`` (the share of text that went) and
    ``kept``: not ``base_failed``, with ``lost`` at most ``most_lost``.

    Store the result before filtering by it.  Spark moves a filter below the steps
    that it depends on and would repeat them for each word.
    """
    text = F.coalesce("text", F.lit(""))
    has_word = lambda line: line.rlike(f"[^{SPACE}]")
    df = docs.select(
        F.struct(*[c for c in docs.columns if c != "quality"]).alias("_doc"),
        text.alias("_text"),
        F.filter(F.split(text, f"[{SPACE}]+"), lambda word: word != "").alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("_lines"),
    )
    df = _repeated_words(df)
    df = df.withColumn("_clean", F.array_join(F.array_distinct(F.filter("_lines", lambda line: is_clean(line))), "\n"))
    n_words = F.size("words").cast("long")
    df = df.select(
        "_doc",
        n_words.alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", f"{SYMBOLS}+", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        ((n_words < 50) | (100 * F.col("n_repeat_words") > 50 * n_words)).alias("base_failed"),
        F.col("_clean").alias("clean_text"),
        F.coalesce(1 - F.try_divide(F.length("_clean"), F.length(F.array_join("_lines", "\n"))), F.lit(0.0)).alias("lost"),
    )
    measures = [c for c in df.columns if c != "_doc"]
    kept = (~F.col("base_failed") & (F.col("lost") <= most_lost)).alias("kept")
    return df.select("_doc.*", F.struct(*measures, kept).alias("quality"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    judged = line_quality(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[f"quality.{n}" for n in names])
