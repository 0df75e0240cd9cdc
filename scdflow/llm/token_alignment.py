"""Which tokens of two tokenizers stand for the same text, and how often.

Both tokenizers cut the same bytes. Where a token of each ends at one place, the two are linked, and the tokens
since the last such place form a group. How telling a link is depends on how often its pair of ids is linked in
the whole corpus, so the corpus is read twice:

1. Every task aligns its documents and sums up the pairs it meets. The distinct pairs get numbers without gaps from
   a minimal perfect hash, so counts become plain vectors, which are added up in a tree.
2. Every task aligns its documents again and looks the counts up by hash. A pair is compared with the one that
   owns its number, so a pair that was never counted is told apart.

Linked tokens end alike: the bytes of one are the end of the other's. A token has as many ends as bytes, so the two
vocabularies bound the number of distinct pairs (about 650,000 for vocabularies of 50,000 and 32,000 tokens), and
with it all that is gathered and broadcast, however large the corpus is.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from scdflow.llm.token_counts import STRETCHES, byte_symbols

BLOCK = 1 << 14
FAN_IN = 16
BATCH_BYTES = 2_000_000


class ByteTokens:
    """Ids and byte lengths of a byte-level vocabulary in tokenizers' JSON; its special strings are plain text here."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        special = {t["content"] for t in spec["added_tokens"]}
        byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=STRETCHES.pattern, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        self.vocabulary = vocabulary

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special=set(), disallowed_special=()).astype(np.int64)
        except ValueError:  # its pattern gives up on some hundred thousand white-space characters in a row
            whole = Tokenizer.from_str(self.vocabulary)
            whole.encode_special_tokens = True
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.int64)


class PieceTokens:
    """Ids and bytes of a sentencepiece model, which puts a space before each text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = np.array(list(map(len, self.bytes)), np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def _tokenizers(vocabulary: str, model: bytes) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(vocabulary), PieceTokens(model)


class Aligned:
    """Tokens of several texts, one after the other, and where tokens of both kinds end together.

    `a` and `b` are ids, `ends_a` and `ends_b` tell which of them end a group, and `upto_a` and `upto_b` how many tokens the
    texts have up to each one's end. A text that is absent, empty or changed by a tokenizer has no tokens.
    """

    def __init__(self, texts: list[str | None], first: ByteTokens, second: PieceTokens):
        some = [i for i, t in enumerate(texts) if t]
        ids = {}
        for i, b in zip(some, second.encode([texts[i] for i in some])):
            whole = " " + texts[i]
            in_bytes = whole.encode()
            if second.joined(b) == in_bytes:
                a = first.encode(whole)
                if first.lengths[a].sum() == len(in_bytes):
                    ids[i] = a, b
        none = np.zeros(0, np.int64), []
        n_a, n_b = (np.array([len(ids.get(i, none)[k]) for i in range(len(texts))], np.int64) for k in (0, 1))
        self.upto_a, self.upto_b = np.cumsum(n_a), np.cumsum(n_b)
        self.a = np.concatenate([none[0], *(a for a, _ in ids.values())])
        self.b = np.fromiter(chain.from_iterable(b for _, b in ids.values()), np.int64, int(n_b.sum()))
        places_a, places_b = np.cumsum(first.lengths[self.a]), np.cumsum(second.lengths[self.b])
        size = int(places_a[-1]) + 1 if len(places_a) else 1
        here = np.zeros((2, size), bool)
        here[0, places_a] = here[1, places_b] = True
        self.ends_a, self.ends_b = here[1, places_a], here[0, places_b]

    def pairs(self) -> np.ndarray:
        """Both ids of each link as one number, in order."""
        return self.a[self.ends_a] << 32 | self.b[self.ends_b]

    def links_upto(self) -> np.ndarray:
        """How many links the texts have up to each one's end."""
        return np.append(0, np.cumsum(self.ends_a))[self.upto_a]

    def written(self) -> pa.StringArray:
        """Each text's groups as `a1,a2|b1;a3|b2,b3`, in decimal ids."""
        last_a, last_b = np.flatnonzero(self.ends_a), np.flatnonzero(self.ends_b)
        group_a, group_b = (np.cumsum(e) - e for e in (self.ends_a, self.ends_b))
        place_a = np.arange(len(self.a)) + np.append(0, last_b + 1)[group_a]
        place_b = np.arange(len(self.b)) + (last_a + 1)[group_b]
        ids, signs = np.empty((2, len(self.a) + len(self.b)), np.int64)
        ids[place_a], ids[place_b] = self.a, self.b
        signs[place_a] = np.where(self.ends_a, ord("|"), ord(","))
        signs[place_b] = np.where(self.ends_b, ord(";"), ord(","))
        upto = self.upto_a + self.upto_b
        signs[upto[np.diff(upto, prepend=0) > 0] - 1] = 0
        digits, lengths = _decimals(int(ids.max(initial=0)) | 0xFFFF)
        out = np.take(digits, ids, axis=0)
        out[:, -1] = signs
        offsets = np.append(0, np.append(0, np.cumsum(lengths[ids] + (signs != 0)))[upto]).astype(np.int32)
        out = out.ravel()
        return pa.StringArray.from_buffers(len(upto), pa.py_buffer(offsets), pa.py_buffer(out[out != 0]))


@lru_cache(maxsize=2)
def _decimals(largest: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of each number up to the largest, after zero bytes and with one more at the end, and how many they are."""
    width = len(str(largest)) + 1
    texts = [str(i) for i in range(largest + 1)]
    digits = np.frombuffer("".join(t.rjust(width - 1, "\0") + "\0" for t in texts).encode(), np.uint8).reshape(-1, width)
    return digits, np.array(list(map(len, texts)), np.int64)


class PairHash:
    """A minimal perfect hash: each of n distinct keys has a number of its own below n.

    On each level keys fall into twice as many places as there are keys left. A key alone in its place is settled, and
    its number is the count of such places before it; the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, left, settled = [], np.unique(keys), 0
        self.keys = np.zeros(len(left), np.int64)
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            place = self._place(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            before = settled + np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1])
            self.levels.append((bits, before))
            done = alone[place]
            self.keys[self._numbers(place[done], bits, before)] = left[done]
            settled += int(done.sum())
            left = left[~done]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
        return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def _numbers(place: np.ndarray, bits: np.ndarray, before: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return before[place >> 6] + np.bitwise_count(bits[place >> 6] & below)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for one that is not among those hashed."""
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            place = self._place(keys[open_], level, 64 * len(bits))
            alone = bits[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1) == 1
            found[open_[alone]] = self._numbers(place[alone], bits, before)
            open_ = open_[~alone]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)


@dataclass(frozen=True)
class PairCounts:
    """How often each pair of ids is linked in a corpus, by the pair's number, and whether no other partner of its second id is linked more often."""

    hash: PairHash
    counts: np.ndarray
    best: np.ndarray

    def table(self) -> dict[tuple[int, int], int]:
        return {(k >> 32, k & 0xFFFFFFFF): n for k, n in zip(self.hash.keys.tolist(), self.counts.tolist())}


def _by_size(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that its texts stay within a few megabytes, or are alone."""
    start, held = 0, 0
    for i, length in enumerate(pc.binary_length(batch.column(text)).fill_null(0).to_pylist()):
        if held and held + length > BATCH_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += length
    if start < batch.num_rows:
        yield batch.slice(start)


def _sources(docs: DataFrame, vocabulary_file: str, model_file: str):
    with open(vocabulary_file, encoding="utf-8") as v, open(model_file, "rb") as m:
        return docs.sparkSession.sparkContext.broadcast((v.read(), m.read()))


def count_pairs(docs: DataFrame, vocabulary_file: str, model_file: str) -> PairCounts:
    """Count the links of every pair of ids over the column `text` of all rows; an empty table gives no pairs."""
    spark, files = docs.sparkSession, _sources(docs, vocabulary_file, model_file)

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met_here: dict[int, int] = {}
        for part in chain.from_iterable(_by_size(b, 0) for b in batches):
            pairs = Aligned(part.column(0).to_pylist(), *_tokenizers(*files.value)).pairs()
            values, counts = pc.value_counts(pa.array(pairs)).flatten()
            for pair, n in zip(values.to_pylist(), counts.to_pylist()):
                met_here[pair] = met_here.get(pair, 0) + n
        yield pa.RecordBatch.from_arrays([pa.array(met_here.keys(), pa.int64()), pa.array(met_here.values(), pa.int64())], names=["pair", "n"])

    path = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/pairs-{uuid.uuid4().hex}"
    docs.select("text").mapInArrow(met, "pair long, n long").write.parquet(path)
    sums = spark.read.parquet(path)
    pairs = sums.select("pair").distinct().toArrow().column(0).to_numpy()  # bounded by the vocabularies, as the module text shows
    hashed = PairHash(pairs)
    shared = spark.sparkContext.broadcast(hashed)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            np.add.at(counts, shared.value.numbers(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        blocks = [counts[i:i + BLOCK] for i in range(0, len(counts), BLOCK)]
        leaf = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array([leaf] * len(blocks), pa.int32()), pa.array(range(len(blocks)), pa.int32()),
                                          pa.array([b.tobytes() for b in blocks], pa.binary())], names=["branch", "block", "counts"])

    def added(key: tuple, table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist()], axis=0, dtype=np.int64)
        return pa.table({"branch": pa.array([key[1].as_py()], pa.int32()), "block": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    shape = "branch int, block int, counts binary"
    tree, branches = sums.mapInArrow(vectors, shape), sums.rdd.getNumPartitions()
    while branches > 1:
        branches = -(-branches // FAN_IN)
        tree = tree.withColumn("branch", F.floor(F.col("branch") / FAN_IN).cast("int")).groupBy("block", "branch").applyInArrow(added, shape)
    counts = np.frombuffer(b"".join(r.counts for r in sorted(tree.collect(), key=lambda r: r.block)), np.int64)
    second = hashed.keys & 0xFFFFFFFF
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, counts)
    return PairCounts(hashed, counts, counts == most[second])


def with_alignment(docs: DataFrame, counts: PairCounts, vocabulary_file: str, model_file: str) -> DataFrame:
    """Add how both tokenizers cut each row's `text`: `n_a`, `n_b`, `n_groups`, `n_links`, `n_best`, `count_sum` and `groups`.

    `groups` lists ids as `a1,a2|b1;a3|b2,b3`; `n_best` counts links whose pair is the most frequent of its second id, ties
    included, and `count_sum` adds up the counts of all links. A text that is null, empty or not restored by its tokens
    has zeros and ''. A pair that `counts` lacks counts 0. All rows and columns stay, except ones named like the results.
    """
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    kept = docs.drop(*numbers, "groups")
    files, known = _sources(docs, vocabulary_file, model_file), docs.sparkSession.sparkContext.broadcast(counts)
    text = kept.columns.index("text")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(_by_size(b, text) for b in batches):
            found, table = Aligned(part.column(text).to_pylist(), *_tokenizers(*files.value)), known.value
            pairs = pa.array(found.pairs()).dictionary_encode()  # a pair that is met often is looked up once
            number = table.hash.numbers(pairs.dictionary.to_numpy())[pairs.indices.to_numpy()]
            links = found.links_upto()
            own = lambda upto: np.diff(upto, prepend=0)
            of = lambda values: np.where(number >= 0, np.append(values, 0)[number], 0)
            total = lambda values: own(np.append(0, np.cumsum(values, dtype=np.int64))[links])
            sums = [own(found.upto_a), own(found.upto_b), own(links), own(links), total(of(table.best)), total(of(table.counts))]
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, sums), found.written()], names=[*part.schema.names, *numbers, "groups"])

    schema = kept.withColumns({n: F.lit(0).cast("long") for n in numbers} | {"groups": F.lit("")}).schema
    return kept.mapInArrow(aligned, schema)


def alignment_report(docs: DataFrame, vocabulary_file: str, model_file: str) -> DataFrame:
    """Per document: how its tokens align, how usual the links are in the corpus, and a digest of its groups."""
    counts = count_pairs(docs, vocabulary_file, model_file)
    found = with_alignment(docs.select(F.col("doc_id").cast("long"), "text"), counts, vocabulary_file, model_file)
    return found.drop("text").withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
