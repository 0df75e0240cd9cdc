"""Text counts against a plain version, learned rules against labels that no rule saw."""

import re
from collections import Counter

import numpy as np

from scdflow.llm.quality_rules import learn_rules, quality_report, text_counts, train_rules, verdict, with_counts
from scdflow.sources import load_table


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines, seen, dup = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(inside)


def test_counts(spark, small, odd_texts):
    # The last texts are made up to hold repeats.
    texts = [r.text for r in load_table(spark, small, "documents").collect()] + odd_texts
    texts += ["a b c d e a b c d e", "x " * 9, "a b c d e f\n \n\na b c d e f\n|x|", " a\x1cb "]
    for text in texts:
        assert text_counts(text)[:5] == _plain_counts(text)


def test_rules_hold_on_unseen_labels(spark, tables_root):
    docs, labels = (load_table(spark, f"{tables_root}/sf0.1", t) for t in ("documents", "labels"))
    unseen = labels.where("doc_id % 3 = 0")
    rules = train_rules(docs, labels.where("doc_id % 3 != 0"))
    assert rules
    rows = with_counts(docs.join(unseen, "doc_id")).select("quality", verdict(rules).alias("kept")).collect()
    good, poor = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert np.mean(good) > 0.98 and np.mean(poor) < 0.35


def test_learned_conjunction():
    chance = np.random.default_rng(1)
    values = {"upper_share": chance.random(3_000), "digit_share": chance.random(3_000)}
    poor = (values["upper_share"] > 0.7) & (values["digit_share"] < 0.4)
    (first, *_) = learn_rules(values, poor)
    assert {(c.name, c.at_least) for c in first} == {("upper_share", True), ("digit_share", False)}


def test_odd_rows(spark):
    # Rows and labels are made up for this test.
    docs = spark.createDataFrame([(1, None, 5), (None, "", 5), (3, "w " * 50_000, 5), (3, "one two", 5)], "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([(1, 0), (None, 1), (3, None)], "doc_id long, quality int")
    rows = quality_report(docs, labels).collect()
    assert len(rows) == 4 and all(r.base_failed and not r.kept for r in rows)
    assert quality_report(docs.limit(0), labels.limit(0)).count() == 0
