"""Quality measures against a plain recount, and the verdicts on typical pages."""

import random
import re
from collections import Counter

from panelnet.llm.quality import line_quality

SPACE = " \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def recount(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    lines = [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    n = len(words)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            n < 50 or 100 * len(repeated) > 50 * n)


def judged(spark, texts):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    rows = line_quality(docs).orderBy("doc_id").collect()
    assert all(r.words == "mine" for r in rows)
    return [r.quality for r in rows]


def test_measures_equal_a_plain_recount(spark):
    rng = random.Random(5)
    words = ["a", "b", "the", "été", "漢字", "x|y", "%%", "😀", "a\x1cb", " "]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t", "\r\n", "\x0b"]) for _ in range(rng.randint(0, 90)))
             for _ in range(300)]
    texts += [None, "", " \n ", "one", "one two", "a a a", "a a a a", "\n\nx\nx\n", " lead", "word " * 20_000]
    for text, got in zip(texts, judged(spark, texts), strict=True):
        assert tuple(got[m] for m in MEASURES) == recount(text), repr(text)


def test_verdicts(spark):
    rng = random.Random(7)
    prose = [" ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 9))) for _ in range(14)).capitalize() + "."
             for _ in range(12)]
    menu = ["Home | Products | Prices | About | Contact | Help", "Log in", "Basket", "All rights reserved."]
    text = "\n".join(prose)
    shouting = " ".join(w.upper() + "!!" for w in text.split())
    good, cluttered, menus, loud, short = judged(
        spark, [text, "\n".join([*menu, *prose, *menu]), "\n".join(f"{m} {i}" for i in range(30) for m in menu), shouting, prose[0]]
    )
    assert good.kept and good.clean_text == text and good.lost == 0
    assert cluttered.kept and cluttered.clean_text == text and 0 < cluttered.lost < 0.4
    assert not menus.kept and not loud.kept and not short.kept


def test_empty_table(spark):
    assert line_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
