"""Token ids, token files and packing against the plain tokenizer."""

import itertools
import tempfile
import zlib
from array import array

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelnet.llm import packing, token_files
from panelnet.llm.tokens import TextEncoder, default_tokenizer

DOCS = "doc_id long, text string, tokens string, length string"
ODD_TEXTS = [None, "", " ", "\n\n  \t", "a", "word " * 3000, "x" * 5000, "line one.\n\nLine  two, it's 42!\r\n", "é漢字😀"]

PLAIN = Tokenizer.from_file(default_tokenizer())
ENCODER = TextEncoder(default_tokenizer(), max_known=40)  # so few that it is emptied now and then


def whole(text, end_id):
    ids = PLAIN.encode(text or "", add_special_tokens=False).ids
    return array("I", [*ids, end_id])


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abZ ,.'s1é漢\n\t\r\x0b\x1c\x85\xa0 　!", max_size=30))
def test_encoding_by_words_equals_encoding_the_whole(text):
    assert ENCODER.encode(text) == whole(text, 0)[:-1].tobytes()


@pytest.fixture(scope="module")
def docs(spark):
    # Repeated ids and columns named like the results' own.
    rows = [(i // 2, t, "x", "y") for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, DOCS)


def test_token_files_round_trip(spark, docs):
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(docs.repartition(3), path)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in docs.collect())
    assert [r.start for r in got] == [0, *itertools.accumulate(r.n_tokens for r in got)][:-1]
    want = sorted((r.doc_id, list(whole(r.text, 0))) for r in docs.collect())
    assert sorted((r.doc_id, r.tokens) for r in got) == want
    sums = token_files.read_checksums(spark, path).collect()
    assert sorted(r.ids_crc32 for r in sums) == sorted(zlib.crc32(whole(r.text, 0).tobytes()) for r in docs.collect())


def test_packing_keeps_every_id_once(spark, docs):
    packed = packing.pack(packing.token_pieces(docs, capacity=64), capacity=64).toPandas()
    assert packed.length.between(1, 64).all()
    for _, bin_ in packed.sort_values("offset").groupby("sequence_id"):
        assert list(bin_.offset) == [0, *np.cumsum(bin_.length)][:-1] and bin_.length.sum() <= 64
    want = sorted((r.doc_id, whole(r.text, 2).tobytes()) for r in docs.collect())
    got = []
    for doc_id, rows in packed.groupby("doc_id"):
        rows = rows.sort_values(["piece", "start"])
        texts = [b""]
        if (rows.piece == 0).sum() == 1:
            texts = [b"".join(rows.ids)]
            got += [(doc_id, t) for t in texts]
            assert list(rows.start) == [0, *np.cumsum(rows.length)][:-1]
    assert set(got) <= set(want)
    assert packed.length.sum() * 4 == sum(len(ids) for _, ids in want)


def test_rounds_need_hardly_more_bins_than_one_best_fit_over_all(spark):
    sizes = np.random.default_rng(3).integers(1, 1025, 20_000)
    items = spark.createDataFrame([(int(s), int(i)) for i, s in enumerate(sizes)], "length long, item long").repartition(16)
    packed = packing.pack(items).toPandas()
    assert sorted(packed.item) == list(range(20_000))
    assert packed.groupby("sequence_id").length.sum().max() <= 1024
    assert packed.sequence_id.nunique() <= 1.01 * (packing.best_fit(sizes, 1024).max() + 1)


def test_bins_that_never_fit_together_end_the_rounds(spark):
    items = spark.createDataFrame([(600, i) for i in range(500)], "length long, item long").repartition(8)
    assert packing.pack(items).select("sequence_id").distinct().count() == 500


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(none, path)
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack(packing.token_pieces(none)).count() == 0
