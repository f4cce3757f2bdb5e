"""The alignment of two tokenizers against encoding whole texts and comparing all pairs of tokens."""

import random
from collections import Counter, defaultdict
from functools import reduce
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelnet.llm.alignment import Aligner, aligned, default_pieces, document_alignment, link_strengths, ranges
from panelnet.llm.tokens import _BYTE_SIGNS, default_tokenizer

FIRST = Tokenizer.from_file(default_tokenizer())
FIRST.encode_special_tokens = True
SECOND = SentencePieceProcessor(model_file=default_pieces())
KNOWN = Aligner(default_tokenizer(), default_pieces(), limit=50)  # so few that it is emptied now and then
SIGNS = "abZé ,.'s1漢\n\t\r\x0b\x85\xa0 ▁²<|>endoftx😀-"


def plain(text):
    """Groups and linked pairs of a text, by the byte spans of all its tokens; None without tokens."""
    if not text:
        return None
    spans = []
    encoded = FIRST.encode(" " + text, add_special_tokens=False)
    pieces = SECOND.encode(text)
    for ids, data in (
        (encoded.ids, [bytes(_BYTE_SIGNS.index(c) for c in t) for t in encoded.tokens]),
        (pieces, [bytes([int(SECOND.id_to_piece(i)[3:5], 16)]) if SECOND.is_byte(i) else SECOND.id_to_piece(i).replace("▁", " ").encode() for i in pieces]),
    ):
        if b"".join(data) != (" " + text).encode():
            return None
        at = 0
        spans.append([(i, at, at := at + len(d)) for i, d in zip(ids, data, strict=True)])
    a, b = spans
    links = Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e)
    groups, low = [], 0
    for end in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(i) for i, s, _ in side if low <= s < end) for side in spans))
        low = end
    return ";".join(groups), links, len(a), len(b)


def result(f):
    return f and f.groups and (f.groups, Counter({divmod(int(c), 2**31): int(t) for c, t in zip(f.codes, f.times, strict=True)}), *f.n_tokens)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=SIGNS, min_size=1, max_size=30), st.integers(1, 9), st.integers(1, 12), st.randoms())
def test_ranges_in_any_tree_equal_the_whole(text, size, longest, rng):
    parts = [KNOWN.range(*r) for r in ranges(text, size, longest)]
    whole = reduce(KNOWN.join, parts)
    assert result(whole) == plain(text)
    assert whole is None or whole.tail == whole.head == ((), ())
    while len(parts) > 1:
        k = rng.randrange(len(parts) - 1)
        parts[k : k + 2] = [KNOWN.join(*parts[k : k + 2])]
    assert result(parts[0]) == plain(text)


def test_ranges_may_end_within_tokens():
    text = "thonnd hein onea inndsh unbelievablely tokenizations"
    parts = [KNOWN.range(*r) for size in range(1, 40) for r in ranges(text, size)]
    assert any(any(f.head) for f in parts) and any(any(f.tail) for f in parts) and not all(f.ended for f in parts)


def expected(texts):
    found = [plain(t) for t in texts]
    counts = Counter(pair for f in found if f for pair in f[1])
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [
        (f[2], f[3], f[0].count("|"), sum(f[1].values()), sum(t for p, t in f[1].items() if counts[p] == best[p[0]]),
         sum(t * counts[p] for p, t in f[1].items()), sha256(f[0].encode()).hexdigest()) if f else (0, 0, 0, 0, 0, 0, "")
        for f in found
    ]


def test_long_documents_are_joined_over_tasks(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "a▁b", "<|endoftext|> <s>"]
    texts += ["".join(rng.choices(SIGNS.replace("▁", "") + "eeaaiioonn     ", k=rng.randint(1, 1500))) for _ in range(40)] + ["x" * 3000, "same text"] * 2
    docs = spark.createDataFrame([(i // 2, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, block string, n_a long")
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    got = [(r.doc_id, *(r[c] for c in columns)) for r in link_strengths(aligned(docs, size=60)).collect()]
    assert sorted(got) == sorted((i // 2, *row) for i, row in enumerate(expected(texts)))
    assert link_strengths(aligned(docs.limit(0))).count() == 0


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_documents(spark, data_root, table):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/{table}/documents.parquet").collect() if len(r.text or "") < 1500]
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) for r in document_alignment(spark, f"{data_root}/{table}").collect()}
    for (doc_id, _), row in zip(docs, expected([t for _, t in docs]), strict=True):
        assert got[doc_id] == (*row[:4], row[6])
