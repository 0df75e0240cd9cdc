"""Fixed kinds against Python's regular expressions; learned kinds on values that the test hides."""

import hashlib
import re
import time

import numpy as np
from pyspark.sql import functions as F

from scdflow.llm.personal_data import estimate_reliability, masked, private_data_report, train_spans, with_private_spans
from scdflow.llm.spans import running_totals
from scdflow.sources import load_table


def _luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


KINDS = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
         ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
         ("card", r"[0-9]([\x20-]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and _luhn(d)),
         ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15)]


def _expected(text):
    spans = [(m.start(), i, m.end(), k) for i, (k, p, ok) in enumerate(KINDS) for m in re.finditer(p, text or "")
             if ok(m[0], re.sub("[^0-9]", "", m[0]))]
    listed = ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(spans))
    return (*(sum(s[3] == k for s in spans) for k, _, _ in KINDS), hashlib.sha256(listed.encode()).hexdigest())


# All addresses and numbers in these texts are made up.
TEXTS = [None, "", "a@b.c%d@e.f a.b+c@x-y.zz.q@r.s", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.0255 0.0.0.0", "4111 1111 1111 1111, 4111-1111-1111-1111 5",
         "é😀 +49 (30) 1234-5678. +1 2 +12345678901234567", "😀 x@y.de " * 3_000, "1" * 50_000, "a" * 50_000 + "@b.c", "1.1.1." * 9_000, "+1" + "(" * 9_000,
         "@@.. + 1@1.1.1.1 192.168.0.1:80", "4111111111111111 4111111111111112"]


def test_fixed_kinds(spark, tables_root):
    real = [r.text for r in load_table(spark, f"{tables_root}/sf0.01", "documents").collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS + real)], "doc_id int, text string, email string")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in private_data_report(docs).collect()}
    for i, text in enumerate(TEXTS + real):
        assert got[i] == _expected(text), (text or "")[:80]
    assert private_data_report(docs.limit(0)).count() == 0


def test_learned_spans_and_masks(spark):
    # The tokens are made up: hashes of numbers.
    secret = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'config token = "{secret(i)}" ends' if i % 2 else f"released version10000{i} of part{i}00000 today") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = with_private_spans(docs, train_spans(docs)).withColumn("masked", masked(F.col("text"), F.col("private_spans"))).collect()
    for r in found:
        assert r.masked == ('config token = "[SECRET]" ends' if r.doc_id % 2 else r.text)


def test_secrets_with_a_late_digit(spark):
    # All secrets here are made up: letters from a random generator, with the only digit near the end.
    chance = np.random.default_rng(1)
    word = lambda n: "".join(chance.choice(list("abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"), n))
    secrets = [word(n) + "7" + word(k) for n in (7, 12, 20) for k in (0, 1, 3) for _ in range(20)]
    texts = [f'key="{s}" ends' for s in secrets] + [f"released part{i}00000 of version10000{i} today" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = with_private_spans(docs, train_spans(docs)).withColumn("masked", masked(F.col("text"), F.col("private_spans"))).collect()
    for r in found:
        assert r.masked == ('key="[SECRET]" ends' if r.doc_id < len(secrets) else r.text)


def test_reliability_tells_good_labelers_from_bad():
    chance = np.random.default_rng(0)
    truth = chance.random(20_000) < 0.3
    right = np.array([0.95, 0.9, 0.85, 0.5])
    fired = np.where(chance.random((20_000, 4)) < right, truth[:, None], ~truth[:, None])
    combinations, at, counts = np.unique(fired, axis=0, return_inverse=True, return_counts=True)
    private = estimate_reliability(combinations.astype(float), counts.astype(float))
    assert ((private[at.ravel()] > 0.5) == truth).mean() > 0.95


def test_running_totals(spark):
    got = spark.range(1).select(*(running_totals(F.sequence(F.lit(1), F.lit(n))).alias(f"n{n}") for n in (1, 63, 64, 65, 1_000))).first()
    for n, values in zip((1, 63, 64, 65, 1_000), got):
        assert values == np.cumsum(np.arange(1, n + 1)).tolist()


def test_masks_of_many_and_overlapping_spans(spark):
    # The spans are random, so that some lie in others or touch.
    chance = np.random.default_rng(3)
    text = "".join(chance.choice(list("abcdé😀 \n"), 5_000))
    rows = []
    for i, n in enumerate((0, 1, 63, 64, 65, 700)):
        starts = np.sort(chance.integers(0, 4_990, n))
        rows.append((i, [(int(s), int(s + chance.integers(1, 12)), "ab"[int(s) % 2]) for s in starts]))
    docs = spark.createDataFrame(rows, "doc_id int, spans array<struct<start:int,end:int,kind:string>>").withColumn("text", F.lit(text))
    for r in docs.withColumn("masked", masked(F.col("text"), F.col("spans"))).collect():
        out, at = "", 0
        for s in r.spans:
            if s.start >= at:
                out += text[at:s.start] + f"[{s.kind.upper()}]"
            at = max(at, s.end)
        assert r.masked == out + text[at:]


def test_time_grows_with_the_length_of_a_text(spark):
    # A made-up log full of addresses and long words.
    def seconds(n):
        line = "mail ana.b@x-y.example from 10.0.0.1 key=Zx81Kq93Lm02Vb77 +49 30 1234567 part1000000\n"
        docs = spark.createDataFrame([(1, line * n)], "doc_id int, text string")
        began = time.monotonic()
        found = with_private_spans(docs, train_spans(docs)).select(masked(F.col("text"), F.col("private_spans")).alias("masked")).first()
        assert "ana.b" not in found.masked and found.masked.count("[EMAIL]") == n
        return time.monotonic() - began

    seconds(10)
    assert seconds(12_000) < 8 * seconds(3_000) + 5  # a megabyte
