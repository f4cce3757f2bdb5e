"""Decontamination and near duplicates against plain searches over small made-up texts."""

import random
import re

import pytest

from panelnet.llm.components import components
from panelnet.llm.decontamination import contamination
from panelnet.llm.near_duplicates import near_duplicates


def prose(rng, n):
    return [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randint(0, 60)) for _ in range(n)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_every_shared_run_is_found(spark):
    rng = random.Random(11)
    items = [prose(rng, n) for n in (30, 10, 9, 3, 1, 12)]
    docs = [prose(rng, 80) for _ in range(60)]
    for doc in docs[:40]:
        item = rng.choice(items)
        a = rng.randint(0, len(item) - 1)
        at = rng.randint(0, 80)
        doc[at:at] = [w.upper() for w in item[a : a + rng.randint(5, 30)]]
    texts = [rng.choice([" ", ", ", "\n"]).join(d) for d in docs] + [None, "", "?!", "é" * 50_000]
    bench = [(i, " - ".join(w)) for i, w in enumerate(items)] + [(0, " ".join(items[0])), (7, None), (8, "..."), (None, None)]
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    got = contamination(
        spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hash string"),
        spark.createDataFrame(bench, "item_id long, text string"),
    ).collect()
    assert len(got) == len(texts)
    for r in got:
        words = word.findall(lower(texts[r.doc_id]))
        hit, found = set(), set()
        for item, text in bench:
            wanted = word.findall(lower(text))
            size = min(10, len(wanted))
            runs = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in runs:
                    found.add(str(item))
                    hit |= set(range(i, i + size))
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found))


def test_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(300, 500)] + [(rng.randint(600, 900), rng.randint(600, 900)) for _ in range(150)]
    parent = {n: n for e in edges for n in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: root(n) for n in parent if root(n) != n}


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(4)
    texts = [None, None, "", "  ", "one", "ONE", "one two", "two one"]
    for size in (1, 2, 3, 40, 400):
        base = prose(rng, 60 + size)
        for _ in range(size):
            edited = list(base)
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = f"edit{rng.random()}"
            texts.append(" ".join(edited))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("shingle", [4, 5])
def test_groups_equal_a_search_over_all_pairs(spark, copies, shingle, monkeypatch):
    # Small blocks, so that the large groups are spread over many.
    monkeypatch.setattr("panelnet.llm.near_duplicates.LIST_BLOCK", 50)
    monkeypatch.setattr("panelnet.llm.near_duplicates.GROUP_BLOCK", 60)
    docs = spark.createDataFrame([(i + 5, t, "x") for i, t in enumerate(copies)], "doc_id long, text string, digest string")
    got = {r.doc_id: r for r in near_duplicates(docs, shingle).collect()}
    sets = {}
    for i, text in enumerate(copies):
        words = re.findall("[^ \t-\r]+", lower(text))
        size = min(shingle, len(words))
        sets[i + 5] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
    component = {i: i for i in sets}
    for a in sorted(sets):
        if component[a] == a:
            reached = [a]
            while reached:
                at = reached.pop()
                for b in sets:
                    if b > a and component[b] == b and sets[b] and 100 * len(sets[at] & sets[b]) >= 80 * len(sets[at] | sets[b]):
                        component[b] = a
                        reached.append(b)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), component[i]) for i, s in sets.items()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(none).count() == 0
    assert contamination(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
