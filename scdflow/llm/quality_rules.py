"""Filter documents by readable rules that are learned from labelled ones.

Sequential covering builds a decision list. A rule grows by one threshold at a time, whichever separates
poor documents best from good ones, and loses the conditions that don't hold up on labelled documents kept
aside. The documents that it catches are taken out and the next rule is grown, until no rule is precise
enough. The list becomes one ordered conditional expression, so applying it costs no more than a comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
WHITE_SPACE = np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)
PUNCTUATION = np.frombuffer(b"!\"'(),-./:;?@[\\]^_`{}~+=", np.uint8)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks"]

#: What rules may test, as (count, what it is divided by).
FEATURES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in a run of `window` words found twice or more, its first place included."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - window + 1
    runs = np.zeros(n, np.uint64)
    for k in range(window):
        runs = (runs ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    border = np.zeros(len(words) + 1, np.int64)
    starts = order[np.append(same, False) | np.append(False, same)]
    border[starts] += 1
    np.subtract.at(border, starts + window, 1)
    return int((np.cumsum(border[:-1]) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS. Words are parted by ASCII white space alone."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0,) * len(COUNTS)
    bytes_ = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = len(data) - int(bytes_[0x80:0xC0].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), chars - int(bytes_[WHITE_SPACE].sum()), int(bytes_[SYMBOLS].sum()), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), int(bytes_[65:91].sum()), int(bytes_[48:58].sum()), int(bytes_[PUNCTUATION].sum()))


def with_counts(docs: DataFrame) -> DataFrame:
    """Replace `text` by the counts that rules use; other columns stay, except those named like a count.

    A null or empty text, or one of white space alone, has no words and counts 0 everywhere.
    """
    inputs = docs.drop(*COUNTS)
    columns = [c for c in inputs.columns if c != "text"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t) for t in batch.column("text").to_pylist()], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *map(pa.array, counts.T.copy())],
                                             names=[*columns, *COUNTS])

    return inputs.mapInArrow(counted, StructType([*(inputs.schema[c] for c in columns), *(StructField(c, LongType()) for c in COUNTS)]))


def feature(name: str) -> Column:
    part, whole = FEATURES[name]
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


@dataclass(frozen=True)
class Condition:
    """A feature is at least the threshold, or below it."""

    name: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        return feature(self.name) >= self.threshold if self.at_least else feature(self.name) < self.threshold

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.name] >= self.threshold) == self.at_least


Rule = list[Condition]


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(and_, (c.holds(values) for c in rule), np.ones(len(next(iter(values.values()))), bool))


def _grow(values: dict[str, np.ndarray], poor: np.ndarray, most: int) -> Rule:
    rule: Rule = []
    inside = np.ones(len(poor), bool)
    while len(rule) < most and (inside & ~poor).any():
        p, n = (inside & poor).sum(), (inside & ~poor).sum()
        best = (0.0, None)
        for name, column in values.items():
            own = np.unique(column[inside])
            own = own[np.linspace(0, len(own) - 1, min(len(own), 200)).astype(int)]
            for threshold in ((own[1:] + own[:-1]) / 2).tolist():
                for at_least in (True, False):
                    now = inside & ((column >= threshold) == at_least)
                    p1, n1 = (now & poor).sum(), (now & ~poor).sum()
                    if p1 and (gain := p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))) > best[0]:
                        best = (gain, Condition(name, at_least, threshold))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.95, least: int = 3,
                most_conditions: int = 4) -> list[Rule]:
    """Rules that catch poor rows, in the order found. Each is right in at least `precision` of the rows kept aside for it."""
    rules: list[Rule] = []
    chance = np.random.default_rng(11)
    left = np.ones(len(poor), bool)
    while (left & poor).sum() >= 2 * least:
        aside = left & (chance.random(len(poor)) < 1 / 3)
        grown = left & ~aside
        of = lambda rows: {k: v[rows] for k, v in values.items()}
        rule = _grow(of(grown), poor[grown], most_conditions)

        def worth(r: Rule) -> tuple[float, float]:
            hit = _covers(r, of(aside))
            right = (hit & poor[aside]).sum()
            return ((2 * right - hit.sum()) / max(hit.sum(), 1), right)

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=[])
        hit = _covers(rule, values) & left
        checked = _covers(rule, of(aside)) if rule else np.zeros(aside.sum(), bool)
        if not rule or checked.sum() < least or (checked & poor[aside]).sum() < precision * checked.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[Rule]) -> Column:
    """False for rows that a rule catches, tried in order; true for all others."""
    chain = F
    for rule in rules:
        chain = chain.when(reduce(and_, (c.column() for c in rule)), False)
    return chain.otherwise(True) if rules else F.lit(True)


def train_rules(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> list[Rule]:
    """Learn rules from `labels` (`doc_id`, `quality` 0 for poor) and the texts of these documents.

    At most `sample` labelled documents are used, chosen by a hash of their id; that bounds what is sent to
    the workers and back. Rows without an id or label teach nothing, and without labels there are no rules.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    counts = with_counts(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    rows = counts.select("quality", *(feature(name).alias(name) for name in FEATURES)).orderBy("quality", *FEATURES).collect()
    table = np.array([tuple(r) for r in rows], float).reshape(-1, 1 + len(FEATURES))
    return learn_rules(dict(zip(FEATURES, table[:, 1:].T)), table[:, 0] == 0)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of every document, whether it fails the fixed limits, and whether the learned rules keep it.

    The fixed limits ask for at least 10 words, with at most a fifth of them in repeated runs of five.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (with_counts(docs.select("doc_id", "text"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(train_rules(docs, labels)))
            .select("doc_id", *COUNTS[:5], "base_failed", "kept"))
