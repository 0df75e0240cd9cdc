"""Identify the languages of texts, also where one text mixes several.

Each word is scored by the letter groups it holds, for the languages that use its script. The labels of a
text's words then form the path of highest score in which every change of language costs a penalty
(Viterbi), so a foreign word changes nothing and a foreign passage becomes a span of its own.

Paths are found for blocks of words at once: a block's scores give the best way from each language before
it to each language at its end, those are chained along each text, and then the words inside are labelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

#: First code point of each stretch of letters of one script, in order.
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "other", 0x0E00: "Thai", 0x0E80: "other", 0x10A0: "Georgian", 0x1100: "Hangul",
    0x1200: "other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other", 0x3040: "Kana", 0x3100: "other",
    0x3400: "Han", 0xA000: "other", 0xAC00: "Hangul", 0xD7B0: "other", 0xF900: "Han", 0xFB00: "other", 0x20000: "Han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
STARTS = np.array(sorted(SCRIPT_STARTS))
SCRIPT_AT = np.array([SCRIPTS.index(SCRIPT_STARTS[s]) for s in sorted(SCRIPT_STARTS)])
BUCKETS = 1 << 16
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = re.compile(r"[\W\d_]+")
RESULT = "lang_pred string, score double, language_spans array<struct<start:int,end:int,lang:string>>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of each two and three letters in a row, word ends included; words hold letters only."""
    codes = np.frombuffer("".join(f"\0{w}\0" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    at, groups = [], []
    for n, factor in ((2, 0x9E3779B97F4A7C15), (3, 0xC2B2AE3D27D4EB4F)):
        inside = np.flatnonzero(word[n - 1:] == word[:len(word) - n + 1])
        mixed = np.zeros(len(inside), np.uint64)
        for k in range(n):
            mixed = (mixed ^ codes[inside + k]) * np.uint64(factor)
            mixed ^= mixed >> np.uint64(29)
        at.append(word[inside])
        groups.append((mixed % BUCKETS).astype(np.int64))
    return np.concatenate(at), np.concatenate(groups)


def scripts_of(words: list[str]) -> np.ndarray:
    """The script of each word's first letter."""
    return SCRIPT_AT[np.searchsorted(STARTS, np.array([ord(w[0]) for w in words]), "right") - 1]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    groups: np.ndarray  # log probability of a letter group's bucket in each language
    scripts: np.ndarray  # whether a language uses a script

    def scores(self, words: list[str]) -> np.ndarray:
        """A row of scores for each word of letters; 0 is the best, and a word of an unknown script favours none."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        if words:
            at, groups = letter_groups(words)
            for k in range(len(self.languages)):
                out[:, k] = np.bincount(at, self.groups[groups, k], len(words))
            allowed = self.scripts[scripts_of(words)]
            out[~allowed & allowed.any(1, keepdims=True)] = -1e4
            out[~allowed.any(1)] = 0
            out -= out.max(1, keepdims=True)
        return out


def train_languages(docs: DataFrame, per_language: int = 2_000) -> LanguageModel:
    """Learn from the rows of `docs` that have a `text` and a `lang`.

    Of each language about `per_language` rows are used, chosen by a hash of their text, so training costs
    the same for a corpus of any size. Their letter groups are counted in Spark; only counts come back.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    groups = np.full((BUCKETS, len(languages)), 0.05)
    scripts = np.zeros((len(SCRIPTS), len(languages)))
    if languages:
        share = F.element_at(F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, per_language / n))), F.col("lang"))
        chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
        counts = chosen.mapInArrow(_counted, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
        for lang, place, n in counts.toLocalIterator():
            table, row = (groups, place) if place < BUCKETS else (scripts, place - BUCKETS)
            table[row, languages.index(lang)] += n
    return LanguageModel(languages, np.log(groups / groups.sum(0)).astype(np.float32),
                         scripts >= 0.01 * np.maximum(scripts.sum(0), 1))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            if words := NOT_LETTERS.sub(" ", text.lower()).split():
                own = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                own[:BUCKETS] += np.bincount(letter_groups(words)[1], minlength=BUCKETS)
                own[BUCKETS:] += np.bincount(scripts_of(words), minlength=len(SCRIPTS))
    for lang, own in totals.items():
        places = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(places)), pa.array(places.astype(np.int32)), pa.array(own[places])],
                                         names=["lang", "place", "n"])


def best_labels(scores: np.ndarray, lengths: np.ndarray, penalty: float, block: int = 32) -> np.ndarray:
    """The best label of each word. `scores` has a row per word, text after text; `lengths` has each text's words."""
    k = scores.shape[1]
    n_blocks = -(-lengths // block)
    first = np.cumsum(n_blocks) - n_blocks
    place = np.arange(len(scores)) + np.repeat(first * block - (np.cumsum(lengths) - lengths), lengths)
    padded = np.zeros((int(n_blocks.sum()) * block, k), np.float32)  # a word without scores never changes the label
    padded[place] = scores
    padded = padded.reshape(-1, block, k)

    ways = np.empty((len(padded), k, k), np.float32)  # from the language before a block to the one at its end
    step = max(1, (1 << 22) // (k * k))
    for a in range(0, len(padded), step):
        way = np.broadcast_to(np.where(np.eye(k, dtype=bool), 0, -np.inf), (len(padded[a:a + step]), k, k)).astype(np.float32)
        for t in range(block):
            way = np.maximum(way, way.max(2, keepdims=True) - penalty) + padded[a:a + step, t, None, :]
        ways[a:a + step] = way

    before = np.zeros((len(padded), k), np.float32)
    longest_first = np.argsort(-n_blocks, kind="stable")
    now = np.zeros((len(lengths), k), np.float32)
    active = [longest_first[:np.searchsorted(-n_blocks[longest_first], -b)] for b in range(int(n_blocks.max(initial=0)))]
    for b, texts in enumerate(active):
        before[first[texts] + b] = now[texts]
        now[texts] = (now[texts][:, :, None] + ways[first[texts] + b]).max(1)
    last = now.argmax(1)
    after = np.zeros(len(padded), np.int64)
    for b, texts in reversed([*enumerate(active)]):
        own = first[texts] + b
        after[own] = last[texts]
        last[texts] = (before[own] + ways[own, :, last[texts]]).argmax(1)

    came_from = np.empty((block, len(padded), k), np.int16)
    for t in range(block):
        best = before.argmax(1)
        changed = before.max(1, keepdims=True) - penalty
        came_from[t] = np.where(before >= changed, np.arange(k), best[:, None])
        before = np.maximum(before, changed) + padded[:, t]
    labels = np.empty((len(padded), block), np.int64)
    for t in reversed(range(block)):
        labels[:, t] = after
        after = came_from[t][np.arange(len(padded)), after]
    return labels.reshape(-1)[place]


class _KnownWords(dict):
    """A number for each word as written; `scores` has its row. Word 0 has no letters."""

    def __init__(self, model: LanguageModel, remembered: int = 400_000):
        super().__init__()
        self.model, self.remembered = model, remembered
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.scores = np.zeros((1, len(self.model.languages)), np.float32)
        self.letters = np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        plain = NOT_LETTERS.sub("", word.lower())
        if plain:
            self.new.append(plain)
        self[word] = n = len(self.letters) + len(self.new) - 1 if plain else 0
        return n

    def of(self, words: list[str]) -> np.ndarray:
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            self.scores = np.concatenate([self.scores, self.model.scores(self.new)])
            self.letters = np.concatenate([self.letters, np.fromiter(map(len, self.new), np.int64, len(self.new))])
            self.new = []
        return numbers


def _spans(text: str, labels: np.ndarray, languages: list[str]) -> list[dict]:
    """Stretches of one language; white space belongs to the span before it."""
    changes = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist()]
    if len(changes) == 1:
        starts = [0]
    else:
        words = [m.start() for m in re.finditer(r"\S+", text)]
        starts = [0, *(words[c] for c in changes[1:])]
    return [{"start": s, "end": e, "lang": languages[labels[c]]} for s, e, c in zip(starts, [*starts[1:], len(text)], changes)]


def with_language(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, keep_text: bool = True,
                  batch_chars: int = 2_000_000) -> DataFrame:
    """Add `lang_pred`, `score` and `language_spans` from each row's whole text.

    `lang_pred` is the language of most letters and `score` their share. It is `und`, with score 0 and no
    spans, for a null text or one without a letter, and null if the model has learned no language. All rows
    stay; columns already named like the results are replaced. `keep_text=False` leaves `text` out.
    Span borders count code points.
    """
    added = _parse_datatype_string(RESULT)
    inputs = docs.drop(*added.names)
    columns = [c for c in inputs.columns if keep_text or c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = _KnownWords(model)

        def results(texts: list[str]) -> Iterator[tuple]:
            split = [re.findall(r"\S+", x) if re.search(r"[\x1c-\x1f]", x) else x.split() for x in texts]
            lengths = np.fromiter(map(len, split), np.int64, len(split))
            numbers = known.of([w for words in split for w in words])
            labels = best_labels(known.scores[numbers], lengths, penalty)
            letters = known.letters[numbers]
            if len(known.letters) > known.remembered:
                known.forget()
            for text, end, n in zip(texts, np.cumsum(lengths), lengths):
                own = labels[end - n:end]
                share = np.bincount(own, letters[end - n:end], len(model.languages))
                best = int(share.argmax())
                yield model.languages[best], float(share[best] / share.sum()), _spans(text, own, model.languages)

        for batch in batches:
            texts = batch.column("text").to_pylist()
            out: list[tuple] = [(UNDETERMINED, 0.0, [])] * len(texts)
            waiting, chars = [], 0
            for i, text in enumerate(texts):
                if text and LETTER.search(text):
                    waiting.append(i)
                    chars += len(text)
                    if not model.languages:
                        out[i] = (None, 0.0, [])
                if waiting and model.languages and (chars >= batch_chars or i == len(texts) - 1):
                    for j, found in zip(waiting, results([texts[j] for j in waiting])):
                        out[j] = found
                    waiting, chars = [], 0
            arrays = [pa.array(c, k) for c, k in zip(zip(*out), (pa.string(), pa.float64(), SPANS))]
            if out:
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *arrays], names=[*columns, *added.names])

    return inputs.mapInArrow(labelled, StructType([*(inputs.schema[c] for c in columns), *added.fields]))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language from a model that never saw a fixed quarter of the documents.

    `held_out` marks that quarter (by a checksum of `doc_id`), so accuracy can be measured on it.
    """
    marked = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = train_languages(marked.where(~F.col("held_out")))
    return (with_language(marked.select("doc_id", "held_out", "text"), model, keep_text=False)
            .select("doc_id", "held_out", "lang_pred", "score", "language_spans"))
