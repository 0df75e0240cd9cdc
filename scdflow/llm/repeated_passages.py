"""Remove passages that occur more than once in a corpus, word by word exact, by compacting a de Bruijn graph.

Every window of `window` words holds an anchor: its k-mer of least hash. Anchors are the nodes of a de Bruijn
graph thinned out to about a tenth of its size, and the stretch of text that all windows around an anchor
span is the edge through it. Equal windows have equal anchors, so repeats can only lie on repeated nodes:

* An edge that occurs twice is a repeat as a whole: all its windows are, without a look at them. This
  compacts the inside of copies and shared passages, where paths don't branch.
* Where different edges meet in one node, the paths branch: a shared passage begins or ends there. Only there
  are single windows compared, one source for each distinct edge.

Joins bring the repeats back to their sources' coordinates, and words that any repeated window covers go.

Most nodes occur once, and shuffles would mostly carry those. Bloom filters of a fixed size leave them out first.
They only save work: what passes by chance is sorted out by exact joins, so results don't depend on their size.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from scdflow.llm.similar_documents import filter_bits

FILTER_BITS = 1 << 26
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)


class Texts:
    """The words of several texts in one row, with hashes of any stretch of them."""

    def __init__(self, texts: list[str | None]):
        words = [(t or "").encode().split() for t in texts]
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.ends = np.cumsum(self.lengths)
        n = int(self.lengths.sum())
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for own in words for w in own), np.uint64, n)
        factors = np.full((2, n + 1), [[BASE], [INVERSE]], np.uint64)
        factors[:, 0] = 1
        up, self.down = np.multiply.accumulate(factors, axis=1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:n], dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Equal stretches have equal hashes wherever they stand."""
        value = (self.sums[starts + lengths] - self.sums[starts]) * self.down[starts] + np.asarray(lengths, np.uint64)
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
        return value ^ (value >> np.uint64(33))

    def edges(self, window: int, k: int) -> tuple[np.ndarray, ...]:
        """For each run of windows with one anchor: text, first window in it, number of windows, anchor's and edge's hash."""
        n = int(self.lengths.sum()) - window + 1
        if n < 1:
            return (np.zeros(0, np.int64),) * 5
        value = self.hashes(np.arange(n + window - k), k)
        place = np.arange(len(value))
        span, width = 1, window - k + 1
        while span < width:  # the leftmost least value of ever wider stretches
            step = min(span, width - span)
            left = value[:-step] <= value[step:]
            value, place = np.where(left, value[:-step], value[step:]), np.where(left, place[:-step], place[step:])
            span += step
        text = np.searchsorted(self.ends, np.arange(n), "right")
        whole = np.arange(n) + window <= self.ends[text]
        first = whole & np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]))
        starts = np.flatnonzero(first)
        counts = np.add.reduceat(whole.astype(np.int64), starts) if len(starts) else starts
        origin = self.ends[text[starts]] - self.lengths[text[starts]]
        # where the anchor stands belongs to the edge: equal stretches with other anchors hold other windows
        edge = self.hashes(starts, counts + window - 1) ^ (place[starts] - starts).astype(np.uint64)
        return text[starts], starts - origin, counts, value[starts].view(np.int64), edge.view(np.int64)


def _over_texts(found: Callable[[list, Texts], tuple | None], names: str, rows: int = 500):
    """A function for mapInArrow: `found` gets the columns of some rows and the words of the last one, `text`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                columns = [c.to_pylist() for c in batch.slice(start, rows).columns]
                out = found(columns[:-1], Texts(columns[-1]))
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in out], names=names.split())
    return run


def _passes(bits: bytes, values: np.ndarray) -> np.ndarray:
    places = values % FILTER_BITS
    return np.frombuffer(bits, np.uint8)[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1


def _stored(table: DataFrame) -> DataFrame:
    """The table written as Parquet in the session's checkpoint folder: numbers take a third of what a checkpoint needs."""
    path = f"{table.sparkSession.conf.get('spark.checkpoint.dir').rstrip('/')}/passages-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def without_repeats(docs: DataFrame, window: int = 50, k: int = 12) -> DataFrame:
    """Add `n_words`, `n_removed` and `kept_text`: the words outside all passages of `window` words that occur twice.

    A passage counts as repeated if its words also start anywhere else, in the same text or another; every
    place of it goes, the first one too. Words are parted by ASCII white space, compared as written, and
    joined by single spaces. All rows stay, also repeated ones, which lose all of `window` words or more; a
    null or empty text has no words. Columns named like the results are replaced. Passages are told apart
    by 64-bit hashes.
    """
    results = ["n_words", "n_removed", "kept_text"]
    rows = docs.drop(*results).withColumn("row__", F.xxhash64("doc_id", "text"))
    texts = rows.select(F.col("row__").alias("row"), "text")

    def edges_of(columns: list, words: Texts) -> tuple:
        text, start, n, node, edge = words.edges(window, k)
        return np.array(columns[0], np.int64)[text], start, n, node, edge

    edges = _stored(texts.mapInArrow(_over_texts(edges_of, "row start n node edge"), "row long, start long, n long, node long, edge long"))
    often = filter_bits(edges.groupBy("node").agg(F.count("*").alias("times")).where("times > 1").select("node"), FILTER_BITS)

    def on_repeated_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_passes(often.value, batch.column("node").to_numpy())))

    # `place` tells the sources of one edge apart
    edges = edges.mapInArrow(on_repeated_nodes, edges.schema).withColumn("place", F.col("row").bitwiseXOR(F.col("start")))
    distinct = edges.groupBy("edge").agg(F.min("node").alias("node"), F.count("*").alias("times"), F.min("place").alias("place")).checkpoint()
    repeated = edges.join(distinct.where("times > 1").select("edge"), "edge").select("row", "start", "n")

    branching = distinct.groupBy("node").agg(F.count("*").alias("edges")).where("edges > 1").select("node")
    sources = distinct.join(branching, "node").select("place", "edge", "times")
    asked_for = filter_bits(sources.select(F.col("place").alias("node")), FILTER_BITS)

    def windows_of(columns: list, words: Texts) -> tuple:
        text, start, n, _, edge = words.edges(window, k)
        row = np.array(columns[0], np.int64)[text]
        asked = _passes(asked_for.value, row ^ start)
        text, start, n, edge, row = (c[asked] for c in (text, start, n, edge, row))
        upto = np.append(0, np.cumsum(n))
        each = np.repeat(start + (words.ends - words.lengths)[text] - upto[:-1], n) + np.arange(upto[-1])
        passages = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(words.hashes(each, window).view(np.int64)))
        return row, start, row ^ start, edge, passages

    found = texts.mapInArrow(_over_texts(windows_of, "row start place edge passages"), "row long, start long, place long, edge long, passages array<long>")
    windows = _stored(found.dropDuplicates(["place", "edge"]).join(sources, ["place", "edge"])
                      .select("row", "start", "times", F.posexplode("passages").alias("after", "passage"))
                      .select("row", (F.col("start") + F.col("after")).alias("start"), "passage", "times"))
    shared = windows.groupBy("passage").agg(F.sum("times").alias("all")).where("all > 1").select("passage")
    single = windows.where("times = 1").join(shared, "passage").select("row", "start", F.lit(1).cast("long").alias("n"))

    # equal rows with one id have the same marks: each counts once, before the shuffle already
    marks = (repeated.union(single).groupBy(F.col("row").alias("row__")).agg(F.collect_set(F.struct("start", "n")).alias("marks__"))
             .select("row__", F.col("marks__.start").alias("starts__"), F.col("marks__.n").alias("counts__")))
    kept = [c for c in rows.columns if c not in ("row__", "text")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_kept(t, s, n, window) for t, s, n in zip(*(batch.column(c).to_pylist() for c in ("text", "starts__", "counts__")))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in [*kept, "text"]), *(pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.string())))]
                if out else [*(batch.column(c) for c in [*kept, "text"]), *(pa.array([], k) for k in (pa.int64(), pa.int64(), pa.string()))],
                names=[*kept, "text", *results])

    marked = rows.join(marks, "row__", "left").drop("row__")
    schema = rows.select(*kept, "text").withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "kept_text": F.lit("")}).schema
    return marked.mapInArrow(cut, schema)


def _kept(text: str | None, starts: list[int] | None, counts: list[int] | None, window: int) -> tuple[int, int, str]:
    words = (text or "").encode().split()
    if not starts:
        return len(words), 0, b" ".join(words).decode()
    border = np.zeros(len(words) + 1, np.int64)
    np.add.at(border, np.array(starts), 1)
    np.subtract.at(border, np.array(starts) + np.array(counts) + window - 1, 1)
    stays = np.cumsum(border[:-1]) == 0
    left = [w for w, s in zip(words, stays.tolist()) if s]
    return len(words), len(words) - len(left), b" ".join(left).decode()


def repeats_report(docs: DataFrame, window: int = 35) -> DataFrame:
    """Per document: words, words removed with repeated passages, and a digest of the text that is left."""
    return (without_repeats(docs.select("doc_id", "text"), window)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
