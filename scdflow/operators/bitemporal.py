"""What was known when: every version of a history by business date, with the days on which it was part of what was known.

Rows that arrive late, or correct earlier ones, rewrite the past. Instead of keeping a copy of the history for each day, each
version carries the span of days on which the rows that had arrived by then implied it.

The feed is first reduced to one row per key, business date and day of arrival, so an account with very many rows shrinks
before the shuffle. The rows of a key then pass by in order of arrival. One more row changes at most three versions: the one
it stands in, the one that it opens and the one after it. So the work grows with the number of rows, not with the number of days times
the length of the history, and a task holds one entry per business date of a single key.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from scdflow.functions import utc_date
from scdflow.operators.backfill import kept_per_business_date
from scdflow.spec import CUSTOMER, OPEN_EXPIRY, EntitySpec

SPAN = ("effective_date", "expiry_date", "known_from", "known_to")
_OPEN = OPEN_EXPIRY.toordinal() - 719163  # days since 1970-01-01


class _KnownHistory:
    """The versions of one key as known so far. Days are numbers; ``values`` are those whose change opens a version."""

    def __init__(self) -> None:
        self.today = 0
        self.values: dict[int, tuple] = {}
        self.days: list[int] = []    # business dates with a row
        self.opens: list[int] = []   # those of them that open a version
        self.held: dict[int, tuple] = {}  # opening date -> values, expiry date, known since
        self.touched: set[int] = set()

    def learn(self, today: int, day: int, values: tuple) -> Iterator[tuple]:
        """Take in a row; gives the versions that ended with an earlier day of arrival."""
        if today != self.today:
            yield from self.settle()
            self.today = today
        at = bisect_left(self.days, day)
        if day not in self.values:
            self.days.insert(at, day)
        self.values[day] = values
        for i in range(at, min(at + 2, len(self.days))):
            self._mark(self.days[i], i == 0 or self.values[self.days[i]] != self.values[self.days[i - 1]])
        before = bisect_left(self.opens, day)
        self.touched.update(self.days[at:at + 2], self.opens[max(before - 1, 0):before])

    def _mark(self, day: int, opens: bool) -> None:
        at = bisect_left(self.opens, day)
        marked = at < len(self.opens) and self.opens[at] == day
        if opens and not marked:
            self.opens.insert(at, day)
        elif marked and not opens:
            del self.opens[at]

    def _version(self, day: int) -> tuple | None:
        after = bisect_right(self.opens, day)
        if after == 0 or self.opens[after - 1] != day:
            return None
        return self.values[day], self.opens[after] if after < len(self.opens) else _OPEN

    def settle(self) -> Iterator[tuple]:
        """Compare what the last day of arrival touched with what was known before; gives the versions that it ended."""
        for day in self.touched:
            now, before = self._version(day), self.held.get(day)
            if before and before[:2] == now:
                continue
            if before:
                yield (*before[0], day, before[1], before[2], self.today)
                del self.held[day]
            if now:
                self.held[day] = (*now, self.today)
        self.touched.clear()

    def finish(self) -> Iterator[tuple]:
        yield from self.settle()
        for day, (values, expiry, since) in self.held.items():
            yield (*values, day, expiry, since, _OPEN)


def _walk(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows are key, day of arrival, business date and values, in this order."""
    key, known, schema = None, _KnownHistory(), None

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        fields = zip(*rows) if rows else [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(fields, schema)], schema=schema)

    for rows in batches:
        types = [rows.schema.field(0), *[rows.schema.field(i) for i in range(3, rows.num_columns)]]
        schema = pa.schema([pa.field(c, t.type) for c, t in zip(columns, types)] + [pa.field(c, pa.int32()) for c in SPAN])
        out: list[tuple] = []
        for row_key, today, day, *values in zip(*(c.to_pylist() for c in rows.columns)):
            if row_key != key:
                out += [(key, *v) for v in known.finish()]
                key, known = row_key, _KnownHistory()
            out += [(key, *v) for v in known.learn(today, day, tuple(values))]
        yield batch(out)
    if schema:
        yield batch([(key, *v) for v in known.finish()])


def known_versions(landing: DataFrame, spec: EntitySpec = CUSTOMER) -> DataFrame:
    """One row per version (key, tracked values, interval) and unbroken run of days on which it was known.

    ``known_from`` is the UTC date of the arrival that brought it, ``known_to`` that of the one that took it away, or 9999-12-31.
    The history as known on a day is ``as_known_on(versions, day)``. Rejected rows and those without a valid business
    date count for nothing.
    """
    kept = kept_per_business_date(landing.withColumn("known__", utc_date("arrived_at")), spec, within=("known__",))
    rows = kept.select(spec.key, F.unix_date("known__").alias("known__"), F.unix_date("_date").alias("_date"), *spec.tracked)
    columns = [spec.key, *spec.tracked]
    schema = StructType([StructField(c, rows.schema[c].dataType) for c in columns] + [StructField(c, IntegerType()) for c in SPAN])
    in_order = rows.repartition(spec.key).sortWithinPartitions(spec.key, "known__", "_date")
    found = in_order.mapInArrow(partial(_walk, columns=columns), schema)
    return found.select(*columns, *[F.date_from_unix_date(c).alias(c) for c in SPAN])


def as_known_on(versions: DataFrame, day) -> DataFrame:
    """The history as the rows that had arrived by the end of ``day`` (UTC) gave it."""
    return versions.filter((F.col("known_from") <= F.lit(day)) & (F.lit(day) < F.col("known_to"))).drop("known_from", "known_to")
