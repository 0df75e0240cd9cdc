"""Pack documents into training sequences of a few fixed lengths.

Every document becomes token ids followed by an end id. Whole context windows are cut off long documents
first; what remains of each document is routed to the shortest window length (tier) that holds it. Each
tier is packed from its longest remainder down: a window takes one remainder, its gap is filled with the
longest shorter ones that fit, and what is still open takes the head of one more document. So every window
is full except the last of a task. Windows of one length are then dealt to step groups in snake order of
their attention cost, which keeps the groups of a training run equally heavy.

Packing needs no shuffle: each task packs the rows it reads, `buffer_tokens` at a time, so neither a
frequent source nor a very large table gathers anywhere.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from scdflow.llm.token_counts import STRETCHES, byte_symbols

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                "window int, step_group long, ids binary")


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit numbers, for a byte-level vocabulary in tokenizers' JSON."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=STRETCHES.pattern, mergeable_ranks=ranks, special_tokens=special)
        self.vocabulary = vocabulary

    def encode(self, text: str) -> bytes:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:  # its pattern gives up on some hundred thousand white-space characters in a row
            ids = Tokenizer.from_str(self.vocabulary).encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


@dataclass(frozen=True)
class Piece:
    """`length` ids of a document from `start` on; `doc` is the document's place in the buffer."""

    length: int
    doc: int
    start: int


def fill_windows(pieces: list[Piece], tiers: tuple[int, ...]) -> Iterator[tuple[int, list[Piece]]]:
    """Yield (window length, its pieces): all full, but for the last one. `tiers` ascend; no piece exceeds the last."""
    order = lambda p: (p.length, p.doc, p.start)
    left = sorted(pieces, key=order)
    while left:
        inside = [left.pop()]
        window = next(t for t in tiers if t >= inside[0].length)
        gap = window - inside[0].length
        while gap and left:
            at = bisect_right(left, gap, key=lambda p: p.length)
            if at:
                piece = left.pop(at - 1)
            else:  # all that is left is longer than the gap: cut the shortest
                longer = left.pop(0)
                piece = Piece(gap, longer.doc, longer.start)
                rest = Piece(longer.length - gap, longer.doc, longer.start + gap)
                left.insert(bisect_right(left, order(rest), key=order), rest)
            inside.append(piece)
            gap -= piece.length
        yield window, inside


def step_groups(windows: list[tuple[int, list[Piece]]], step_tokens: int) -> tuple[np.ndarray, int]:
    """A group for each window, and how many there are: one window length each, at most `step_tokens`, even attention cost."""
    groups, used = np.zeros(len(windows), np.int64), 0
    lengths = np.array([w for w, _ in windows])
    cost = np.array([sum(p.length ** 2 for p in inside) for _, inside in windows])
    for window in np.unique(lengths):
        own = np.flatnonzero(lengths == window)
        own = own[np.argsort(-cost[own], kind="stable")]
        n = -(-len(own) * int(window) // step_tokens)
        turn = np.arange(len(own)) % (2 * n)
        groups[own] = used + np.minimum(turn, 2 * n - 1 - turn)
        used += n
    return groups, used


def pack(docs: DataFrame, vocabulary_file: str, tiers: tuple[int, ...] = (128, 256, 512, 1024), end_id: int = 0,
         step_tokens: int = 65_536, buffer_tokens: int = 2_000_000) -> DataFrame:
    """Pack `doc_id` and `text` into sequences; one row per piece of a document, with its ids.

    A null or empty text is packed as its end id alone, repeated rows are packed as often as they occur,
    a null `doc_id` stays null, and further columns are ignored. An empty table gives no pieces.
    `offset` is the piece's place in its sequence, `window` the sequence's length, `start` the piece's
    place in its document of `doc_tokens` ids. The rows should come from a stored table: a task that is
    run again must read the same rows in the same order to give its sequences the same numbers.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    tiers, end = tuple(sorted(tiers)), np.array([end_id], "<u4").tobytes()
    longest = tiers[-1]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        numbers = {"sequence": TaskContext.get().partitionId() << 40, "group": TaskContext.get().partitionId() << 40}
        buffer: list[tuple[int | None, bytes]] = []

        def emptied() -> pa.RecordBatch:
            pieces, windows = [], []
            for d, (_, ids) in enumerate(buffer):
                n = len(ids) // 4
                cut = n - n % longest
                windows += [(longest, [Piece(longest, d, s)]) for s in range(0, cut, longest)]
                if cut < n:
                    pieces.append(Piece(n - cut, d, cut))
            windows += fill_windows(pieces, tiers)
            groups, used = step_groups(windows, step_tokens)
            rows = []
            for i, (window, inside) in enumerate(windows):
                offset = 0
                for p in inside:
                    doc_id, ids = buffer[p.doc]
                    rows.append((doc_id, p.start, p.length, len(ids) // 4, numbers["sequence"] + i, offset, window,
                                 numbers["group"] + int(groups[i]), ids[4 * p.start:4 * (p.start + p.length)]))
                    offset += p.length
            numbers["sequence"] += len(windows)
            numbers["group"] += used
            buffer.clear()
            kinds = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
            names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        held = 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encoder.encode(text or "") + end
                buffer.append((doc_id, ids))
                held += len(ids) // 4
                if held >= buffer_tokens:
                    yield emptied()
                    held = 0
        if buffer:
            yield emptied()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECE_SCHEMA)


def packed_pieces(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Each piece of the packed documents with a checksum in place of its ids."""
    return (pack(docs, vocabulary_file)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                    "offset", "window", "step_group"))
