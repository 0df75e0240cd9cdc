"""Group documents whose word shingles overlap, exactly, by partitioning the universe of shingles.

A document's set of shingles is dealt into segments by hash. Two sets of high Jaccard similarity differ in a
bounded number of shingles, so if there are more segments than differences, some segments are equal
(pigeonhole). The number of segments follows from the band of set sizes a pair lies in; every set is indexed
once as the smaller and once as the larger partner. A tenth more segments than the bound asks for guarantees
that similar sets share several of them, not just one, which leaves out nearly all chance meetings.

Small sets would have segments of a shingle or two, or of none, in which unrelated sets meet. Segments can
instead be indexed with their one-deletion neighbourhood, the segment without each of its shingles in turn: it
takes two differences to part such segments, so fewer and larger ones do. Each size band gets the mix of both
kinds that costs least, counting index entries and the meetings expected of segments that say little.

1. Index: each segment of each set, and each neighbour, becomes one number. A task indexes equal sets once.
2. Sets that share enough segments join the group of the least set in each shared segment, so one group
   stands for all the segments that it leads, and two similar sets always meet in one.
3. Each group is compared in cells of bounded size. Parity sketches bound the difference of two sets from
   below and rule out most pairs at once; the rest are intersected exactly. A cell returns only links that
   connect something new, so a group of n near copies gives fewer than n rows, never all its pairs.
4. Links become connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from scdflow.operators.components import connected_components

GROUP_BITS = 10
SKETCH_BITS = 1024
FILTER_BITS = 1 << 23
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Shingles that a task compares at once.
CELL_SHINGLES = 16_000_000
#: Index entries that one meeting of unrelated sets may cost, and the most segments for which both kinds are weighed.
MEETING_COST, MOST_WEIGHED = 10_000, 64


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `words` words, A-Z in lower case; a shorter text is one run."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    words = min(words, len(found))
    runs = np.full(len(found) - words + 1, words, np.uint64)
    for k in range(words):
        runs = mixed(runs ^ hashes[k:k + len(runs)]) + np.uint64(k)
    return np.unique(runs)


def set_number(values: np.ndarray) -> int:
    """One number for a whole set."""
    return int(np.frombuffer(xxhash.xxh3_64_digest(values.tobytes()), ">i8")[0])


class Segments:
    """How sets are dealt into segments for a least similarity of `percent` / 100."""

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1]  # of the size bands: similar sets lie in the same band or in neighbouring ones
        while self.starts[-1] < 1 << 40:
            self.starts.append(self.starts[-1] * 100 // percent + 1)

    def most_differences(self, band: int) -> int:
        """Of two similar sets, the smaller of which lies in the band."""
        return (self.starts[band + 1] - 1) * (100 - self.percent) // self.percent

    def cost(self, band: int, exact: int, near: int) -> float:
        """Index entries of a set of the band, and the meetings expected of keys that name no shingle."""
        size, n = self.starts[band], exact + near

        def at_most(k: int, tries: int, chance: float) -> float:
            return sum(math.comb(tries, i) * chance ** i * (1 - chance) ** (tries - i) for i in range(min(k, tries) + 1))

        weak = (exact * at_most(0, size, 1 / n) + near * at_most(1, size, 1 / n)) / n
        return n + near * size / n + MEETING_COST * (1 - at_most(self.least(band, exact, near) - 1, n, weak))

    def least(self, band: int, exact: int, near: int) -> int:
        """Keys that two similar sets have in common at least: a difference parts an exact segment, two part a near one."""
        spare = exact + 2 * near - self.most_differences(band)
        return spare if not near else math.ceil(spare / 2)

    @lru_cache
    def allocation(self, band: int) -> tuple[int, int]:
        """How many segments of the band are indexed as they are, and how many with their neighbourhoods."""
        cover = math.ceil((self.most_differences(band) + 1) / 0.9)
        if cover > MOST_WEIGHED:
            return cover, 0
        mixes = [(total - 2 * near, near) for total in range(self.most_differences(band) + 1, cover + 1) for near in range(total // 2 + 1)]
        return min(mixes, key=lambda mix: self.cost(band, *mix))

    def shared(self, band: int) -> int:
        return self.least(band, *self.allocation(band))

    def of(self, values: np.ndarray) -> np.ndarray:
        """A number for each segment of the set and each neighbour; its highest bits tell the band it stands for."""
        own = int(np.searchsorted(self.starts, len(values), "right")) - 1
        out = []
        for band in {own, max(own - 1, 0)}:
            exact, near = self.allocation(band)
            segment = (mixed(values + np.uint64(band)) % np.uint64(exact + near)).astype(np.int64)
            place, parts = np.arange(exact + near, dtype=np.uint64), mixed(values)
            sums = place.copy()
            np.add.at(sums, segment, parts)
            if near:  # the first segments are the near ones
                inside = segment < near
                sums = np.concatenate([sums, sums[segment[inside]] - parts[inside]])
                place = np.concatenate([place, place[segment[inside]]])
            keys = mixed(mixed(sums) + place) >> np.uint64(GROUP_BITS)
            out.append(keys | np.uint64(band << (64 - GROUP_BITS)))
        return np.concatenate(out).view(np.int64)


@lru_cache
def segments(percent: int) -> Segments:
    return Segments(percent)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """Cut batches, so that what is derived from their texts needs little memory at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def index_entries(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """From texts: the keys of each different set, with its number. Copies within a task add nothing."""
    known = set()
    for batch in small_batches(batches):
        keys, nodes = [], []
        for text in batch.column(0).to_pylist():
            values = shingle_set(text, words)
            node = set_number(values)
            if len(values) and node not in known:
                known.add(node)
                keys.append(segments(percent).of(values))
                nodes.append(np.full(len(keys[-1]), node))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(nodes))], names=["key", "node"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, node) in order: for each key with several nodes, every node with the first one, its leader."""
    last_key, leader, last, told = None, None, None, False
    for batch in batches:
        keys, nodes = (c.to_numpy() for c in batch.columns)
        if not len(keys):
            continue
        new = np.append(last_key is None or keys[0] != last_key, keys[1:] != keys[:-1])
        start = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
        lead = np.where(start >= 0, nodes[np.maximum(start, 0)], leader if leader is not None else 0)
        before = np.append(last if last is not None else 0, nodes[:-1])
        follows = ~new & (nodes != before)
        first = follows & (before == lead)  # the leader is told with its first follower
        if len(first) and first[0] and told:
            first[0] = False
        if follows.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([a[follows], b[first]])) for a, b in ((nodes, lead), (lead, lead), (keys, keys))],
                names=["node", "leader", "key"])
        last_key, leader, last = keys[-1], lead[-1], nodes[-1]
        told = nodes[-1] != lead[-1]


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (i, j) between similar sets that connect all that similarity connects, without a cycle."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    sketches = np.zeros((len(sets), SKETCH_BITS // 64), np.uint64)
    for row, i in enumerate(order):
        bits = np.bincount((sets[i] % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
        sketches[row] = np.packbits(bits.astype(np.uint8)).view(np.uint64)
    label, links = np.arange(len(sets)), []
    for row, i in enumerate(order):
        upto = np.searchsorted(sizes, sizes[row] * 100 // percent, "right")
        others = np.arange(row + 1, upto)
        others = others[label[others] != label[row]]
        differ = np.bitwise_count(sketches[others] ^ sketches[row]).sum(1, dtype=np.int64)
        both = sizes[others] + sizes[row]
        # similar sets differ in at most (1 - s) / (1 + s) of their summed sizes
        for other in others[differ * (100 + percent) <= both * (100 - percent)].tolist():
            if label[other] == label[row]:
                continue
            common = len(np.intersect1d(sets[i], sets[order[other]], assume_unique=True))
            if 100 * common >= percent * (sizes[row] + sizes[other] - common):
                links.append((i, order[other]))
                label[label == label[other]] = label[row]
    return links


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, cell: int = 3_000) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id`, the least `doc_id` reachable over similar texts, for every row.

    Texts are similar if their sets of `words`-word shingles have a Jaccard similarity of `percent` / 100 or
    more. A null or empty text, or one of white space, has no shingles and is similar to nothing. Rows
    with a null `doc_id` get the component of rows with the same words, or null if there are none; repeated
    rows stay, and further columns are ignored.
    Sets are told apart by 64-bit hashes. `cell` bounds how many sets a task compares at once, `CELL_SHINGLES` how much they hold.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(t, words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([set_number(s) if len(s) else None for s in sets], pa.int64())],
                                             names=["doc_id", "n_shingles", "node"])

    nodes = texts.mapInArrow(numbered, "doc_id long, n_shingles long, node long").checkpoint()
    index = texts.select("text").mapInArrow(lambda batches: index_entries(batches, words, percent), "key long, node long")
    met = (index.repartition("key").sortWithinPartitions("key", "node")
           .mapInArrow(_meetings, "node long, leader long, key long"))
    band = F.shiftrightunsigned("key", 64 - GROUP_BITS).cast("int")
    bands = segments(percent)
    least = F.element_at(F.array(*(F.lit(bands.shared(b)) for b in range(len(bands.starts) - 1))), F.col("band") + 1)
    counted = met.groupBy("node", "leader", band.alias("band")).agg(F.count("*").alias("n")).checkpoint()
    # Two similar sets share `least` segments. If each gives up its loosest meetings, less than half of that, one is left.
    own = Window.partitionBy("node", "band")
    loosest = F.sum("n").over(own.orderBy("n", "leader").rowsBetween(Window.unboundedPreceding, 0))
    members = (counted.withColumns({"all": F.sum("n").over(own), "upto": loosest}).where((F.col("all") >= least) & (2 * F.col("upto") >= least))
               .groupBy("node", "leader").agg(F.max("band").alias("band")))
    # A set has fewer shingles than the band after the next one begins with.
    most = F.element_at(F.array(*(F.lit(float(n)) for n in bands.starts[2:])), F.least(F.col("band") + 1, F.lit(len(bands.starts) - 2)))
    sizes = (members.groupBy("leader").agg(F.count("*").alias("sets"), F.sum(most).alias("shingles")).where("sets > 1")
             .select("leader", F.greatest("sets", F.ceil(F.col("shingles") * cell / CELL_SHINGLES)).alias("size")))
    groups = members.drop("band").join(sizes, "leader").checkpoint()

    chosen = nodes.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    return _with_components(texts, nodes, groups, chosen, words, percent, cell)


def filter_bits(nodes: DataFrame, size: int = FILTER_BITS):
    """A Bloom filter of fixed size in bits, broadcast: the bit of every node is set. It saves a shuffle of rows that no one asks for."""
    place = F.pmod("node", F.lit(size)) + 1
    rows = nodes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = bytearray(size // 8)
    for r in rows:
        start = (r.part - 1) * len(r.bits)
        bits[start:start + len(r.bits)] = r.bits
    return nodes.sparkSession.sparkContext.broadcast(bytes(bits))


def _with_components(texts: DataFrame, nodes: DataFrame, groups: DataFrame, chosen: DataFrame, words: int, percent: int,
                     cell: int) -> DataFrame:
    wanted = chosen.join(groups.select("node").distinct(), "node", "left_semi").select("node")
    bitmap = filter_bits(wanted)

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [(set_number(s), s) for s in (shingle_set(t, words) for t in batch.column(1).to_pylist()) if len(s)]
            passed = [(n, s.tobytes()) for n, s in found if bitmap.value[(n % FILTER_BITS) >> 3] >> (n % 8) & 1]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in passed], pa.int64()), pa.array([s for _, s in passed], pa.binary())],
                                             names=["node", "shingles"])

    sets = texts.mapInArrow(shingled, "node long, shingles binary").join(wanted, "node").dropDuplicates(["node"])
    # Groups above the bound are compared block by block: each block meets every other one in a cell of its own.
    blocks = F.ceil(F.col("size") * 2 / cell).cast("int")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = (groups.withColumn("blocks", F.when(F.col("size") > cell, blocks).otherwise(1)).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "leader", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))

    def linked(table: pa.Table) -> pa.Table:
        own = table.column("node").to_pylist()
        found = links_within([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], percent)
        return pa.table({"a": pa.array([own[i] for i, _ in found], pa.int64()), "b": pa.array([own[j] for _, j in found], pa.int64())})

    links = cells.join(sets, "node").groupBy("leader", "x", "y").applyInArrow(linked, "a long, b long")
    labels = connected_components(links).withColumnRenamed("node", "n")
    first = chosen.join(labels, F.col("node") == F.col("n"), "left").select("node", F.coalesce("label", "node").alias("label"), "doc_id")
    least = first.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (nodes.join(first.join(least, "label").select("node", "component_id"), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
