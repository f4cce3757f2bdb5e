"""Personal data against a plain search with Python's patterns.  All addresses and numbers are made up for these tests."""

import hashlib
import random
import re

import pytest

from panelnet.llm.personal_data import SOUND, document_personal_data, with_personal_data, without_personal_data

SCHEMA = "doc_id long, text string, personal_data string, _text string"


def luhn(digits):
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d // 10 + d % 10 for d in twice)) % 10 == 0


def only_digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(only_digits(m)) <= 19 and luhn(only_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(only_digits(m)) <= 15),
}


def searched(text):
    return [(k, m.start(), m.end()) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, text or "") if ok(m[0])]


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    rows = with_personal_data(docs).orderBy("doc_id").collect()
    assert all(r._text == "y" for r in rows)
    return [r.personal_data for r in rows]


def test_sound_forms_equal_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["a@b.co", "_x%y@q-r.example.com", "@", ".", "1.2.3.4", "256.1.1.1", "001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (743) 555-3824", "+49 30 12345", "12", "-", " ", "(", "+", "é😀", "\n", "x", "7"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", "a@b.c " * 500, "+1" + "(" * 3000, "1" * 3000, "1.2.3." * 3000, "x@y." * 3000]
    for text, spans in zip(texts, found(spark, texts), strict=True):
        assert [(s.kind, s.start, s.end) for s in spans if s.kind in SOUND] == searched(text), (text or "")[:200]


def test_long_runs_take_linear_time(spark):
    mails = "a@b.co " * 30_000
    runs, many = found(spark, ["a" * 1_000_000 + "@ " + "1" * 1_000_000 + " " + "+1" + "(" * 1_000_000, mails])
    assert runs == [] and [(s.start, s.end) for s in many] == [(7 * k, 7 * k + 6) for k in range(30_000)]


def test_weak_forms_need_their_checksum_or_context(spark):
    texts = ["pay to DE89 3704 0044 0532 0130 00 now", "pay to DE89 3704 0044 0532 0130 01 now", "NL91ABNA0417164300", "call (030) 555 1234",
             "order 030 555 1234", "born 1984-05-12 in", "since 1984-05-12 in", "SSN: 123-45-6789", "part 123-45-6789", "call +1 (743) 555-3824"]
    kinds = [[(s.kind, t[s.start : s.end]) for s in spans] for t, spans in zip(texts, found(spark, texts), strict=True)]
    assert kinds == [
        [("iban", "DE89 3704 0044 0532 0130 00")], [], [("iban", "NL91ABNA0417164300")], [("local_phone", "(030) 555 1234")], [],
        [("birth_date", "1984-05-12")], [], [("ssn", "123-45-6789")], [], [("phone", "+1 (743) 555-3824")],
    ]


def test_replacing(spark):
    texts = ["write to a@b.co, c@d.org!", "none here", None, "", "born 1.2.1990; since 1.2.1990"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    clean = without_personal_data(docs).orderBy("doc_id")
    assert clean.columns == docs.columns
    assert [r.text for r in clean.collect()] == ["write to [email], [email]!", "none here", None, "", "born [birth_date]; since 1.2.1990"]
    assert with_personal_data(docs.limit(0)).count() == without_personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_documents(spark, data_root, table):
    texts = spark.read.parquet(f"{data_root}/{table}/documents.parquet").select("doc_id", "text").collect()
    want = []
    for r in texts:
        spans = searched(r.text)
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        want.append((r.doc_id, *(sum(s[0] == k for s in spans) for k in PLAIN), digest))
    got = document_personal_data(spark, f"{data_root}/{table}").collect()
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)[:6]) for r in got)
