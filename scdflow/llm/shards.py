"""Split documents into shards of nearly equal bytes that keep similar documents together.

The documents' metadata spans a space, one dimension per column. A k-d tree halves it again and again: each
part is cut along its widest dimension at the weighted median of the documents' sizes, or at the fitting
quantile when it is to become an odd number of shards. All parts of a level are cut at once. Medians come
from histograms that Spark sums up, narrowed down to a few rows around each cut, so nothing is sorted as a
whole and the rows looked at on the driver are few for a corpus of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import NumericType

BINS = 1024
#: Rows around a cut that are looked at one by one.
FEW = 2_000


@dataclass
class Part:
    """A part of the space that becomes `shards` shards, the first of them numbered `first`; once cut, it has halves."""

    first: int
    shards: int
    axis: str = ""
    cut: int = 0
    halves: tuple[Part, ...] = ()

    def leaves(self) -> list[Part]:
        return [leaf for half in self.halves for leaf in half.leaves()] or [self]

    def column(self, number: dict[int, int]) -> Column:
        """For each row, the number given to the leaf that it lies in, by the leaf's first shard."""
        if not self.halves:
            return F.lit(number[self.first])
        below, beyond = (half.column(number) for half in self.halves)
        return F.when(F.col(self.axis) < self.cut, below).otherwise(beyond)


def coordinate(docs: DataFrame, column: str) -> Column:
    """A column's place on its axis: 31 bits of its value, numbers by rank and others by checksum, and 32 bits that part equal values."""
    tie = F.xxhash64("doc_id", F.lit(column)).bitwiseAND(F.lit((1 << 32) - 1))
    if isinstance(docs.schema[column].dataType, NumericType):
        low, high = docs.agg(F.min(F.col(column).cast("double")), F.max(F.col(column).cast("double"))).first()
        scale = ((1 << 31) - 1) / (high - low) if low is not None and high > low else 0.0
        value = F.floor((F.col(column).cast("double") - F.lit(low or 0.0)) * scale)
    else:
        value = F.shiftright(F.crc32(F.col(column).cast("string")), 1)
    return F.shiftleft(F.coalesce(value.cast("long"), F.lit(0)), 32) + tie


def _of_part(values: list) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), F.col("part") + 1)


def _cuts(placed: DataFrame, axes: list[str], parts: list[Part]) -> tuple[list[int], list[int]]:
    """For each part the axis and the coordinate at which it is cut; rows at or above it go to the second half."""
    extents = {r.part: r for r in placed.groupBy("part").agg(
        F.sum("size").alias("size"), *(f(a).alias(f"{n}_{a}") for a in axes for n, f in (("low", F.min), ("high", F.max)))).collect()}
    axis, low, high, wanted, settled = [], [], [], [], []
    for i, part in enumerate(parts):
        e = extents.get(i)
        widest = max(range(len(axes)), key=lambda k: e[f"high_{axes[k]}"] - e[f"low_{axes[k]}"]) if e else 0
        axis.append(widest)
        low.append(e[f"low_{axes[widest]}"] if e else 0)
        high.append(e[f"high_{axes[widest]}"] + 1 if e else 1)
        wanted.append(e["size"] * (part.shards // 2) / part.shards if e else 0)
        settled.append(not e or part.shards == 1)
    at = F.element_at(F.array(*axes), _of_part([a + 1 for a in axis]))
    while not all(settled):
        step = [max(1, -(-(h - l) // BINS)) for l, h in zip(low, high)]
        inside = (at >= _of_part(low)) & (at < _of_part(high)) & ~_of_part(settled)
        bins = placed.where(inside).groupBy("part", F.floor((at - _of_part(low)) / _of_part(step)).alias("bin"))
        sums: dict[int, list] = {}
        for r in bins.agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("part", "bin").collect():
            sums.setdefault(r.part, []).append(r)
        few = []
        for i, rows in sums.items():
            for r in rows:
                if r.size >= wanted[i] or r is rows[-1]:
                    break
                wanted[i] -= r.size
            low[i], high[i] = low[i] + r.bin * step[i], low[i] + (r.bin + 1) * step[i]
            if r.n <= FEW or step[i] == 1:
                few.append(i)
        if few:
            near = (at >= _of_part(low)) & (at < _of_part(high)) & F.col("part").isin(few)
            around: dict[int, list] = {}
            rows = placed.where(near).groupBy("part", at.alias("at")).agg(F.sum("size").alias("size"))
            for r in rows.orderBy("part", "at").collect():
                around.setdefault(r.part, []).append(r)
            for i in few:
                low[i] = next((r.at for r in _beyond(around[i], wanted[i])), high[i])
                settled[i] = True
    return axis, low


def _beyond(rows: list, wanted: float):
    """The rows that lie beyond `wanted` bytes; a row across the border belongs to the side that holds more of it."""
    for k, r in enumerate(rows):
        if r.size / 2 > wanted:
            return rows[k:]
        wanted -= r.size
    return []


def shard_documents(docs: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Give every row of `docs` (`doc_id`, `size` and the `dimensions`) a `shard` and a gapless `slot` in it.

    Rows of equal size, source or text are told apart by their id, so a frequent value is cut like any other
    and shards differ by little more than a document. Null dimensions lie at the start of their axis, a null
    size counts as 0, repeated rows stay side by side, and fewer rows than shards leave shards empty. Other
    columns stay, except ones named `shard` or `slot`. The rows are checkpointed first, as each level reads
    them a few times.
    """
    axes = [f"axis_{i}__" for i in range(len(dimensions))]
    inputs = docs.drop("shard", "slot")
    placed = (inputs.withColumn("size", F.coalesce("size", F.lit(0)))
              .withColumns({a: coordinate(inputs, d) for a, d in zip(axes, dimensions)}).checkpoint())
    n_rows = placed.count()
    whole = Part(0, shards)
    while len(parts := whole.leaves()) < shards:
        here = placed.select("size", *axes).withColumn("part", whole.column({p.first: i for i, p in enumerate(parts)}))
        for part, axis, cut in zip(parts, *_cuts(here, axes, parts)):
            if part.shards > 1:
                left = part.shards // 2
                part.axis, part.cut = axes[axis], cut
                part.halves = (Part(part.first, left), Part(part.first + left, part.shards - left))
    sharded = placed.withColumn("shard", whole.column({p.first: p.first for p in parts})).drop(*axes)
    return with_slots(sharded, max(16, n_rows // (4_096 * shards)))


def with_slots(sharded: DataFrame, stretches: int) -> DataFrame:
    """Number the rows of each shard without gaps, in stretches that tasks count on their own."""
    parted = sharded.withColumn("stretch__", F.pmod(F.xxhash64("doc_id"), F.lit(stretches)))
    before = Window.partitionBy("shard").orderBy("stretch__").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parted.groupBy("shard", "stretch__").agg(F.count("*").alias("n"))
              .select("shard", "stretch__", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start__")))
    inside = F.row_number().over(Window.partitionBy("shard", "stretch__").orderBy("doc_id", "size"))
    return (parted.withColumn("inside__", inside).join(starts, ["shard", "stretch__"])
            .withColumn("slot", F.col("start__") + F.col("inside__") - 1).drop("stretch__", "start__", "inside__"))


def balanced_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shards of nearly equal bytes, cut by source, language, length and id; a document's size is its text and 16 bytes more."""
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (shard_documents(sized.withColumn("length", F.log("size")), ["source", "lang", "length", "doc_id"], shards)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
