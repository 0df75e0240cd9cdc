"""Removed words against a plain count of all windows."""

import random
import re
from collections import Counter

from scdflow.llm.repeated_passages import without_repeats
from scdflow.sources import load_table


def _expected(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    often = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = {i + k for i in range(len(w) - window + 1) if often[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append((doc_id or 0, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def _got(docs, window, **b):
    return sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept_text) for r in without_repeats(docs, window, **b).collect())


def test_real_documents(spark, tables_root):
    docs = load_table(spark, f"{tables_root}/sf0.01", "documents").select("doc_id", "text")
    want = _expected([tuple(r) for r in docs.collect()], 35)
    assert sum(r[2] for r in want) > 1_000
    assert _got(docs, 35) == want


def test_made_up_repeats(spark):
    # Texts are made up: few words, so that passages overlap, repeat inside a text and branch everywhere.
    chance = random.Random(2)
    passages = [[chance.choice("abc") for _ in range(chance.randint(4, 30))] for _ in range(6)]
    rows = [(i, " ".join(sum((chance.choice(passages) + [chance.choice("defgh")] for _ in range(chance.randint(0, 6))), []))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n"), (None, "x y z"), (103, "q " * 30_000), (7, rows[7][1]), (104, "a b\x1cc " * 4)]
    docs = spark.createDataFrame([(d, t, "old") for d, t in rows], "doc_id long, text string, kept_text string")
    for window in (3, 8):
        assert _got(docs, window, k=3) == _expected(rows, window)
    assert without_repeats(docs.limit(0)).count() == 0


def test_equal_rows_with_one_id(spark):
    # Made-up text, repeated with one id; before, each row gathered the marks of all others.
    text = " ".join(f"w{i}" for i in range(300))
    docs = spark.createDataFrame([(7, text, i) for i in range(5_000)] + [(8, "alone " * 5, 1)], "doc_id long, text string, row int")
    got = without_repeats(docs, 35).select("doc_id", "row", "n_words", "n_removed").collect()
    assert len(got) == 5_001 and {r.row for r in got if r.doc_id == 7} == set(range(5_000))
    assert {(r.doc_id, r.n_words, r.n_removed) for r in got} == {(7, 300, 300), (8, 5, 0)}
