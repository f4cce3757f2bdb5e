"""The filter audit against applying the filters one after the other, in every order."""

import re
from collections import defaultdict
from itertools import permutations

import pytest

from panelnet.llm.filter_audit import COLUMNS, document_filter_audit, filter_interactions, neighbour_swaps


def applied(docs, names):
    """Rows of the audit, from lists of ``(part, set of failed letters, good, toxic)``."""
    parts, rows = defaultdict(list), {}
    for part, *doc in docs:
        parts[part].append(doc)
    for part, members in parts.items():
        credit = defaultdict(int)
        for order in permutations(names):
            left = members
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                credit[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in d[0] for d in members) - len(gone), sum(d[0] == {name} for d in members),
                    sum(bool(d[1]) for d in gone), sum(bool(d[2]) for d in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(credit[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def audited(df):
    rows = df.collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in rows}
    assert len(found) == len(rows)
    return found


def test_neighbour_swaps_visit_every_order():
    for n in range(1, 7):
        order = list(range(n))
        seen = {tuple(order)}
        for at in neighbour_swaps(n):
            order[at : at + 2] = order[at : at + 2][::-1]
            seen.add(tuple(order))
        assert seen == set(permutations(range(n)))


def test_three_filters(spark):
    docs = [("a", m, m % 3 == 0, m % 2 == 1) for m in (0, 1, 1, 3, 5, 7, 6, 2, 0)] + [("", 0, None, None), ("b", 7, True, True)]
    failures = spark.createDataFrame(docs, "part string, mask int, good boolean, toxic boolean")
    plain = [(p, {x for k, x in enumerate("XYZ") if m >> k & 1}, g, t) for p, m, g, t in docs]
    assert audited(filter_interactions(failures, "XYZ")) == applied(plain, "XYZ")
    assert filter_interactions(failures.limit(0), "XYZ").count() == 0
    with pytest.raises(ValueError):
        filter_interactions(failures, "")


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_documents(spark, data_root, table):
    read = lambda name: spark.read.parquet(f"{data_root}/{table}/{name}.parquet").collect()
    rows, first, marks = read("documents"), {}, defaultdict(set)
    for r in rows:
        first[r.text or ""] = min(r.doc_id, first.get(r.text or "", r.doc_id))
    for r in read("labels"):
        marks[r.doc_id] |= {("good", r.quality), ("toxic", r.toxic)}
    docs = []
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < r.doc_id,
        }
        docs.append((r.lang or "", {k for k, f in failed.items() if f}, ("good", 1) in marks[r.doc_id], ("toxic", 1) in marks[r.doc_id]))
    assert audited(document_filter_audit(spark, f"{data_root}/{table}")) == applied(docs, "ABCDE")
