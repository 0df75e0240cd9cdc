"""Accepted and rejected feed rows per business date in a stream, dropping late rows.

The watermark of a file is the greatest event date of all earlier files minus
seven days; rows dated before it are late and dropped.  So once the watermark
has passed a date, its counts are final: they are appended to the layer of
final counts, once, and leave the small table of open dates.  A micro-batch may hold
many files: each file's rows are counted by date first, and the files' greatest
dates in order of arrival give every file its own watermark.  Open counts and
the running maximum are published per micro-batch with its epoch; a
replayed micro-batch is recognised by it, or writes the same final counts again
in their own slice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scdflow.functions import strict_iso_date
from scdflow.operators.profiling import cleanse_feed
from scdflow.sources.layers import Layer
from scdflow.streaming.files import landing_stream, run_to_end

LATENESS = dt.timedelta(days=7)
COUNTS = "event_date date, outcome string, rows bigint"


@dataclass(frozen=True)
class RejectCounts:
    """Counts that can't change any more, and those of dates that the watermark hasn't passed."""

    final: Layer
    open: Layer

    def read(self) -> DataFrame:
        """Both kinds together: each date's counts as far as the stream has come."""
        layers = [layer.read().select("event_date", "outcome", "rows") for layer in (self.final, self.open) if layer.exists()]
        return layers[0].unionByName(layers[1]) if len(layers) == 2 else layers[0]


def _in_time(per_file: DataFrame, high: str | None) -> DataFrame:
    """The counts of dates that the watermark of their file hadn't passed; ``high`` is the greatest date of earlier micro-batches."""
    earlier = Window.orderBy("arrived_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = per_file.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"), F.max("event_date").alias("last"))
    marks = files.select("file_name", F.greatest(F.max("last").over(earlier), F.lit(high).cast("date")).alias("high"))
    late = F.col("event_date") < F.date_sub("high", LATENESS.days)
    return per_file.join(marks, "file_name").filter(~F.coalesce(late, F.lit(False)))


def _count_batch(counts: RejectCounts):
    def handle(batch: DataFrame, epoch: int) -> None:
        m = counts.open.current_manifest()
        if m is not None and m.get("epoch", -1) >= epoch:
            return
        high = m.get("max_event") if m else None
        judged = cleanse_feed(batch).select("file_name", "arrived_at", strict_iso_date("load_date").alias("event_date"),
                                            F.coalesce("reject_reason", F.lit("ACCEPTED")).alias("outcome"))
        per_file = (judged.filter("event_date IS NOT NULL").groupBy("file_name", "event_date", "outcome")
                    .agg(F.count(F.lit(1)).alias("rows"), F.min("arrived_at").alias("arrived_at")).persist())
        new_high = per_file.agg(F.max("event_date")).first()[0]
        top = max([d for d in (dt.date.fromisoformat(high) if high else None, new_high) if d], default=None)
        prev = counts.open.read() if m is not None else batch.sparkSession.createDataFrame([], COUNTS)
        merged = (prev.unionByName(_in_time(per_file, high).select("event_date", "outcome", "rows"))
                  .groupBy("event_date", "outcome").agg(F.sum("rows").cast("long").alias("rows"))).coalesce(1).persist()
        passed = F.col("event_date") < F.lit(top - LATENESS if top else None).cast("date")
        closed = merged.filter(passed)
        if not closed.isEmpty():
            counts.final.replace_slice(closed, "epoch", str(epoch))
        counts.open.publish(merged.filter(~F.coalesce(passed, F.lit(False))), {"epoch": epoch, "max_event": top.isoformat() if top else high})
        merged.unpersist()
        per_file.unpersist()
    return handle


def reject_count_stream(spark: SparkSession, landing_dir: str, counts_dir: str, checkpoint: str) -> RejectCounts:
    counts = RejectCounts(Layer(spark, f"{counts_dir}/final"), Layer(spark, f"{counts_dir}/open"))
    run_to_end(landing_stream(spark, landing_dir).writeStream.foreachBatch(_count_batch(counts)), checkpoint)
    return counts
