"""Exact token counts of byte-level byte-pair vocabularies, without building the tokens.

A word's count is its number of bytes minus the number of merges that apply to it. Merges are found with
a heap of adjacent pairs over a linked list of symbols: the pair of lowest rank, leftmost first, merges
until none is left, so a word of n bytes takes n log n steps however long it is.

Texts are cut before single spaces first. No token crosses such a cut, so each distinct word is counted
once per worker and then looked up.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: The split of byte-level vocabularies into the stretches within which merges apply.
STRETCHES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A space next to other white space may share a token with it, so such texts aren't cut at spaces.
ADJACENT_SPACE = re.compile(r" \s|\s ")


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 on, in order.
    """
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return {b: chr(b) if b in printable else chr(next(others)) for b in range(256)}


class MergeCounter:
    """Counts the tokens of texts under the vocabulary given as the text of a tokenizers JSON file."""

    def __init__(self, vocabulary: str, remembered: int = 400_000):
        spec = json.loads(vocabulary)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self.symbols = byte_symbols()
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.remembered = remembered
        self.stretches: dict[str, int] = {}
        self.words = _SpacedWords(self)

    def merged_length(self, stretch: str) -> int:
        """Symbols left after all merges within one stretch."""
        symbols: list[str | None] = [self.symbols[b] for b in stretch.encode()]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self.ranks
        heap = [(rank, i) for i in range(n - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= n or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two has merged with another neighbour since
            symbols[i] += symbols[j]
            symbols[j] = None
            after[i] = k = after[j]
            merges += 1
            if k < n:
                before[k] = i
                if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (rank, i))
            h = before[i]
            if h >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (rank, h))
        return n - merges

    def count_ordinary(self, text: str) -> int:
        total, known = 0, self.stretches
        for stretch in STRETCHES.findall(text):
            n = known.get(stretch)
            if n is None:
                n = known[stretch] = self.merged_length(stretch)
            total += n
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; strings of special tokens inside it count as one token each."""
        if self.special and (found := len(self.special.findall(text))):
            return found + sum(map(self.count_ordinary, self.special.split(text)))
        if ADJACENT_SPACE.search(text):
            return self.count_ordinary(text)
        first, *rest = text.split(" ")
        return self.count_ordinary(first) + sum(map(self.words.__getitem__, rest))

    def forget(self) -> None:
        """Keep memory bounded: start over once too many distinct words are known."""
        for known in (self.stretches, self.words):
            if len(known) > self.remembered:
                known.clear()


class _SpacedWords(dict):
    """Token counts of words that follow a space, found when first asked for."""

    def __init__(self, counter: MergeCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        self[word] = n = self.counter.count_ordinary(" " + word)
        return n


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> MergeCounter:
    return MergeCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_file: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each row's whole text, as the vocabulary's own library counts them.

    All rows and columns stay; a column already named `output` is replaced. A null or empty text has 0
    tokens. The vocabulary file is read here and sent to the workers, which need no copy of it.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = docs.drop(output)
    schema = StructType([*kept.schema.fields, StructField(output, LongType())])
    at = kept.columns.index(text)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            n = np.fromiter((counter.count(x) if x else 0 for x in batch.column(at).to_pylist()), np.int64, batch.num_rows)
            counter.forget()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n)], names=[*batch.schema.names, output])

    return kept.mapInArrow(counted, schema)


def token_report(docs: DataFrame, vocabulary_file: str, limit: int = 512) -> DataFrame:
    """Per document: bytes, tokens and whether the tokens exceed a model's limit."""
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return (count_tokens(sized, vocabulary_file)
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
