"""Filter interactions against a walk through every order, document by document."""

import re
from itertools import permutations

from scdflow.llm.filter_audit import corpus_filter_audit, filter_interactions
from scdflow.sources import load_table


def _expected(docs, labels):
    """docs: (doc_id, text, lang); labels: (doc_id, quality, toxic)."""
    named = [(i if i is not None else float("inf"), t or "", lang or "") for i, t, lang in docs]
    least = {}
    for i, t, _ in named:
        least[t] = min(i, least.get(t, float("inf")))
    fails, parts = [], {}
    for i, t, part in named:
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        rules = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
                 "D": bool(re.search(r"[#$%&*|]", t)), "E": i > least[t]}
        own = [r for r in labels if r[0] == i]
        fails.append(({k for k, v in rules.items() if v}, any(q == 1 for _, q, _ in own), any(x == 1 for _, _, x in own)))
        parts.setdefault(part, []).append(fails[-1])
    out = {}
    for part, rows in parts.items():
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                shares[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum(r[0] == {f} for r in rows),
                                                   sum(r[1] for r in gone), sum(r[2] for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return out


def _found(frame):
    return {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in frame.collect()}


def test_real_documents(spark, small):
    docs, labels = load_table(spark, small, "documents"), load_table(spark, small, "labels")
    want = _expected([(r.doc_id, r.text, r.lang) for r in docs.collect()], [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])
    assert _found(corpus_filter_audit(docs, labels)) == want


def test_odd_rows(spark):
    # Made-up rows: nulls, copies, repeated ids, white space of all kinds, and columns named like those in use.
    long = " ".join(f"w{i}" for i in range(250))
    rows = [(1, None, "en"), (2, "", "en"), (3, "", None), (None, "", "en"), (4, long, "en"), (4, long, "en"), (5, long, "de"), (6, long + " #", ""),
            (7, "A B\x0bc\x1cd " * 300, "en"), (8, "x " * 400, None), (None, "alone", "fr"), (None, "alone", "fr"), (9, long.upper(), "en")]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, lang string, part string, potential int")
    marks = [(4, 1, 0), (4, 0, 1), (5, None, 1), (9, 1, None), (70, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    assert _found(corpus_filter_audit(docs, labels)) == _expected(rows, marks)
    assert corpus_filter_audit(docs.limit(0), labels).count() == 0


def test_three_filters_of_any_name(spark):
    # Flags are made up; null counts as passed.
    flags = spark.createDataFrame([("p", True, None, False), ("p", True, True, False), (None, False, False, None)], "part string, a boolean, b boolean, c boolean")
    rows = {(r.part, r.filter_order, r.step): r for r in filter_interactions(flags, ["a", "b", "c"]).collect()}
    assert len(rows) == 2 * 6 * 3
    assert rows["p", "bac", 1].removed == 1 and rows["p", "bac", 2].removed == 1 and rows["p", "bac", 3].kept == 0
    assert [rows["p", "abc", k].shapley for k in (1, 2, 3)] == [9, 3, 0] and rows[None, "abc", 3].kept == 1
