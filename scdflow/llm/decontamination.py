"""Find documents that hold passages of a benchmark, also when their parts were reordered.

Documents and benchmark items that share a run of a few words are compared by greedy string tiling: the
longest common run of words that are still free is marked as a tile, again and again, until no run of the
least length is left. An item counts as contained when its tiles cover enough of its words, in whatever
order they stand in the document.

Common runs are found with running Karp-Rabin hashes, taken for all places of a text at once from prefix
sums, and checked word by word. Words are compared in lower case without punctuation.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, _parse_datatype_string

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)
MATCH = "item_id string, coverage double, words int, longest int, tiles int"
MATCH_KIND = pa.list_(pa.struct([("item_id", pa.string()), ("coverage", pa.float64()), ("words", pa.int32()),
                                 ("longest", pa.int32()), ("tiles", pa.int32())]))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def run_hashes(values: np.ndarray, length: int, up: np.ndarray, down: np.ndarray) -> np.ndarray:
    """Hashes of all runs of `length` words; equal runs have equal hashes wherever they stand."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)], dtype=np.uint64)])
    return (sums[length:] - sums[:-length]) * down[:len(values) - length + 1]


class Words(dict):
    """Number of each word as written: 0 if no benchmark item has it, -1 if it is punctuation alone."""

    def __init__(self, items: list[str | None], remembered: int = 400_000):
        super().__init__()
        self.numbers: dict[str, int] = {}
        self.items = [[self.numbers.setdefault(p, len(self.numbers) + 1) for w in (text or "").split() if (p := self.plain(w))]
                      for text in items]
        self.remembered = remembered

    @staticmethod
    def plain(word: str) -> str:
        return re.sub(r"[\W_]+", "", word.lower())

    def __missing__(self, word: str) -> int:
        plain = self.plain(word)
        self[word] = n = self.numbers.get(plain, 0) if plain else -1
        return n

    def of(self, text: str) -> np.ndarray:
        if len(self) > self.remembered:
            self.clear()
        words = text.split()
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return found[found >= 0]


class Benchmark:
    """A bounded block of benchmark items, indexed by their shortest runs of words."""

    def __init__(self, items: list[tuple[str, str | None]], shortest: int):
        self.names, self.shortest = [name for name, _ in items], shortest
        self.words = Words([text for _, text in items])
        self.values = np.random.default_rng(7).integers(1, 1 << 63, len(self.words.numbers) + 1, np.uint64)
        self.up = self.down = powers(1, 0)
        self.seeds: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for i, item in enumerate(self.words.items):
            if item:
                length = min(shortest, len(item))
                for h in self.hashes(np.array(item), length).tolist():
                    self.seeds[length][h].add(i)
        self.sorted = {length: np.sort(np.fromiter(found, np.uint64, len(found))) for length, found in self.seeds.items()}

    def hashes(self, words: np.ndarray, length: int) -> np.ndarray:
        if len(words) < length:
            return np.zeros(0, np.uint64)
        if len(words) > len(self.up):
            self.up, self.down = powers(BASE, 2 * len(words)), powers(INVERSE, 2 * len(words))
        return run_hashes(self.values[words], length, self.up, self.down)

    def tiles(self, text: np.ndarray, item: list[int]) -> list[int]:
        """Lengths of the tiles that greedy string tiling marks."""
        words, found, least = text.tolist(), [], min(self.shortest, len(item))
        free_text, free_item = [True] * len(words), [True] * len(item)

        def common(i: int, j: int) -> int:
            n = 0
            while i + n < len(words) and j + n < len(item) and words[i + n] == item[j + n] and free_text[i + n] and free_item[j + n]:
                n += 1
            return n

        length = max(least, len(item) // 2)
        while True:
            starts = defaultdict(list)
            for j, h in enumerate(self.hashes(np.array(item), length).tolist()):
                starts[h].append(j)
            own = self.hashes(text, length)
            runs = []
            for i in np.flatnonzero(np.isin(own, np.fromiter(starts, np.uint64, len(starts)))).tolist():
                for j in starts[int(own[i])]:
                    inside = i and j and words[i - 1] == item[j - 1] and free_text[i - 1] and free_item[j - 1]
                    if not inside and (n := common(i, j)) >= length:
                        runs.append((-n, i, j))
            heapq.heapify(runs)
            while runs:
                n, i, j = heapq.heappop(runs)
                while n and not (free_text[i] and free_item[j]):  # a longer tile took the head
                    n, i, j = n + 1, i + 1, j + 1
                now = min(-n, common(i, j)) if n else 0
                if now < length:
                    continue
                if now < -n or (runs and now < -runs[0][0]):
                    heapq.heappush(runs, (-now, i, j))
                    continue
                free_text[i:i + now], free_item[j:j + now] = [False] * now, [False] * now
                found.append(now)
            if length == least:
                return found
            length = max(least, length // 2)

    def matches(self, text: str, coverage: float) -> list[dict]:
        words, items = self.words.of(text), set()
        for length, known in self.sorted.items():
            own = self.hashes(words, length)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            for h in np.unique(own[known[at] == own]).tolist():
                items |= self.seeds[length][h]
        out = []
        for i in sorted(items):
            item = self.words.items[i]
            tiles = self.tiles(words, item)
            if sum(tiles) >= coverage * len(item):
                out.append({"item_id": self.names[i], "coverage": sum(tiles) / len(item), "words": sum(tiles),
                            "longest": max(tiles), "tiles": len(tiles)})
        return out


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, shortest: int = 4,
                           keep_text: bool = True, block_bytes: int = 8_000_000) -> DataFrame:
    """Add `benchmark_matches`: the items of `benchmark` (`item_id`, `text`) that each row's text contains.

    All rows stay, repeated ones too; a null or empty text matches nothing, and so does an item without
    words. An item of fewer than `shortest` words must occur whole. A column already named
    `benchmark_matches` is replaced. The benchmark goes to the workers in blocks of about `block_bytes`, with one
    pass over the documents for each, so it may be of any size. `keep_text=False` leaves `text` out.
    """
    matches = "benchmark_matches"
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total / block_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    out = docs.drop(matches).withColumn(matches, F.array().cast(f"array<struct<{MATCH.replace(' ', ':').replace(',:', ',')}>>"))
    for k in range(n_blocks):
        rows = benchmark.where(block == k).select(F.col("item_id").cast("string"), "text").collect()
        items = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])
        columns = [c for c in out.columns if c != matches and (keep_text or k < n_blocks - 1 or c != "text")]
        schema = StructType([*(out.schema[c] for c in columns), StructField(matches, ArrayType(_parse_datatype_string(MATCH)))])
        out = out.mapInArrow(_matcher(items, shortest, coverage, columns, matches), schema)
    return out


def _matcher(items, shortest: int, coverage: float, columns: list[str], matches: str):
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Benchmark(items.value, shortest)
        for batch in batches:
            found = [before + index.matches(text, coverage) if text else before
                     for text, before in zip(batch.column("text").to_pylist(), batch.column(matches).to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(found, MATCH_KIND)],
                                             names=[*columns, matches])
    return matched


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item that it contains, with the share of the item's words."""
    return (with_benchmark_matches(docs.select("doc_id", "text"), benchmark, keep_text=False)
            .select("doc_id", F.inline("benchmark_matches")))
