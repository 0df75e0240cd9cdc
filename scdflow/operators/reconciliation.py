"""Account for every row of every landing file when daily feeds are merged into a history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scdflow.operators.backfill import judged_feeds, kept_per_file_date
from scdflow.operators.profiling import cleanse_feed
from scdflow.spec import CUSTOMER, EntitySpec


def feed_reconciliation(landing: DataFrame, history: DataFrame, spec: EntitySpec = CUSTOMER) -> DataFrame:
    """Per file: its rows, and how many were repeats, rejected, superseded, without effect, or opened a version.

    A row is superseded if another row of its key and day was kept instead, or if its file has no date and is never
    merged. The fates of kept rows come from the same pass that builds the history, so they add up to its versions.
    """
    distinct = cleanse_feed(landing, spec).groupBy(*spec.columns, "file_name", "reject_reason").agg(F.count("*").alias("copies"))
    files = distinct.groupBy("file_name").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("distinct"), F.count("reject_reason").alias("rejected"))
    kept = judged_feeds(history, kept_per_file_date(landing, spec), spec).groupBy(F.col("_row.source_file").alias("file_name")).agg(
        F.count("*").alias("kept"), F.count_if(~F.col("_opens")).alias("no_change"),
        F.count_if(F.col("_opens") & ~F.col("_known")).alias("opened_new"), F.count_if(F.col("_opens") & F.col("_known")).alias("opened_changed"))
    fate = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return files.join(kept, "file_name", "left").select(
        "file_name", "rows", (F.col("rows") - F.col("distinct")).alias("repeats"), "rejected",
        (F.col("distinct") - F.col("rejected") - fate("kept")).alias("superseded"), *[fate(c).alias(c) for c in ("no_change", "opened_new", "opened_changed")])
