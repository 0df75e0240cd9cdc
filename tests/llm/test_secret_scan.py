"""Certain secrets against Python's regular expressions; weak ones by the company they keep. All secrets here are made up."""

import hashlib
import re
import time

from scdflow.llm.secret_scan import secret_spans, secrets_report
from scdflow.sources import load_table

KINDS = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
         ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32)]
KEY = "AKIA" + "Q7" * 8
TEXTS = [None, "", "password=short Token: 'abcdefgh' API_KEY==abcdefgh apikey = \"a.b-c_d+e/\" tokentoken=12345678", "token=\nabcdefgh secret  :  x.=-y.=-z",
         f"{KEY} AKIAAKIAAKIA AKIA0123456789AB {'0f' * 16} {'0f' * 15}0 x{'ab' * 40}g", "é😀 secret:" + "a" * 50_000, "0123456789abcdef" * 5_000,
         "password=a1b2c3d4 " * 3_000, "token=token=token=token", "AKIA" * 2_000]


def _expected(text):
    spans = [(m.start(), i, m.end(), k) for i, (k, p, ok) in enumerate(KINDS) for m in re.finditer(p, text or "") if ok(m)]
    listed = ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(spans))
    return (*(sum(s[3] == k for s in spans) for k, *_ in KINDS), hashlib.sha256(listed.encode()).hexdigest())


def test_certain_kinds(spark, tables_root):
    real = [r.text for r in load_table(spark, f"{tables_root}/sf0.01", "documents").collect()]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS + real)], "doc_id long, text string, secrets string, same int")
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in secrets_report(docs).collect()}
    for i, text in enumerate(TEXTS + real):
        assert got[i] == _expected(text), (text or "")[:80]
    assert secrets_report(docs.limit(0)).count() == 0


def _kinds(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.secrets] for r in secret_spans(docs).collect()}


def test_weak_parts_need_company(spark):
    word, address = "Zx81Kq93Lm02Vb77", "postgres://db.example:5432/main"
    texts = [f"the build {word} is out", "login: mira", f"see {address} for more",  # each part alone is harmless
             f"login: mira\nthen {word}\nat {address}",
             f"login: mira\n\n{word}",  # another scope
             f"login: mira {'far away ' * 40}{word}",
             f"{address} {KEY}", f"é {KEY} {address}\nsecret = hunter2hunter2"]
    got = _kinds(spark, texts)
    assert [got[i] for i in (0, 1, 2, 4, 5)] == [[]] * 5
    assert got[3] == [("identity", "login: mira"), ("value", word), ("endpoint", address)]
    assert got[6] == [("access", KEY)]
    assert got[7] == [("access", KEY), ("endpoint", address), ("assign", "secret = hunter2hunter2")]


def test_repeated_rows_and_rows_without_id(spark):
    text = "user=ana Zx81Kq93Lm02Vb77"
    docs = spark.createDataFrame([(1, text)] * 3 + [(None, text), (None, None), (1, "other")], "doc_id int, text string")
    assert sorted(len(r.secrets) for r in secret_spans(docs, keep=("text",)).collect()) == [0, 0, 2, 2, 2, 2]


def test_time_grows_with_the_length_of_a_text(spark):
    def seconds(n):
        line = "login=mira password=a1b2c3d4e5 Zx81Kq93Lm02Vb77 https://x.example/a\n"
        docs = spark.createDataFrame([(1, line * n)], "doc_id int, text string")
        began = time.monotonic()
        assert len(secret_spans(docs).first().secrets) == 4 * n
        return time.monotonic() - began

    seconds(10)
    assert seconds(8_000) < 8 * seconds(2_000) + 5
