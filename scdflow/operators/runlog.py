"""Reports over the run log (one row per stage run).

The log is read as a set: exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAGES = ("customer_bronze", "customer_hub", "customer_scd2", "customer_mart")


def _seconds(start: str, end: str):
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def reject_alert(log: DataFrame) -> DataFrame:
    """Stage runs that rejected rows, with the rejected share of their input."""
    return (log.distinct().filter(F.col("rejected_count") > 0)
            .select("job_name", "batch_id", "start_time", "input_count", "rejected_count",
                    F.when(F.col("input_count") != 0,
                           F.col("rejected_count") / F.col("input_count").cast("double"))
                    .alias("reject_share")))


def run_duration_stats(log: DataFrame) -> DataFrame:
    secs = _seconds("start_time", "end_time")
    # whole microseconds add up to the same sum in any order
    total = F.sum(F.unix_micros("end_time") - F.unix_micros("start_time"))
    return log.distinct().groupBy("job_name", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        (total / F.lit(1e6)).alias("total_seconds"), (total / (F.count(F.lit(1)) * F.lit(1e6))).alias("avg_seconds"),
        F.max(secs).alias("max_seconds"),
        F.sum("input_count").cast("long").alias("input_rows"),
        F.sum("accepted_count").cast("long").alias("accepted_rows"),
        F.sum("rejected_count").cast("long").alias("rejected_rows"))


def stale_stage_runs(log: DataFrame) -> DataFrame:
    """Failed bronze runs whose batch still ran later stages successfully."""
    d = log.distinct()
    failed = d.filter((F.col("job_name") == "customer_bronze") & (F.col("status") == "FAILED")) \
        .select("batch_id", F.col("start_time").alias("failed_at"), F.col("end_time").alias("_fend"))
    later = d.filter((F.col("job_name") != "customer_bronze") & (F.col("status") == "SUCCESS")) \
        .select(F.col("batch_id").alias("_b"), F.col("start_time").alias("_s"))
    j = failed.join(later, (failed["batch_id"] == later["_b"]) & (later["_s"] >= failed["_fend"]))
    return j.groupBy("batch_id", "failed_at").agg(F.count(F.lit(1)).alias("later_stages"))


def duplicate_batch_ids(log: DataFrame) -> DataFrame:
    return (log.distinct().groupBy("batch_id", "job_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("start_time").alias("first_start"),
                 F.max("start_time").alias("last_start"))
            .filter(F.col("rows") > 1))


def audit_consistency_check(log: DataFrame) -> DataFrame:
    """One row per log row and broken rule."""
    job, status = F.col("job_name"), F.col("status")
    i, a, r = F.col("input_count"), F.col("accepted_count"), F.col("rejected_count")
    rules = F.array(
        F.when(F.col("end_time") < F.col("start_time"), F.lit("END_BEFORE_START")),
        F.when((i < 0) | (a < 0) | (r < 0), F.lit("NEGATIVE_COUNT")),
        F.when((job == "customer_bronze") & (status == "SUCCESS") & ((a != i) | (r != 0)),
               F.lit("BRONZE_MISMATCH")),
        F.when((job == "customer_hub") & (a + r > i), F.lit("HUB_OVERFLOW")),
        F.when((job == "customer_mart") & (a > i), F.lit("MART_OVERFLOW")),
        F.when((status == "FAILED") & ((i != 0) | (a != 0) | (r != 0)), F.lit("FAILED_WITH_COUNTS")))
    return log.distinct().select("job_name", "batch_id", "start_time",
                                 F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("rule"))


def batch_outcomes(log: DataFrame) -> DataFrame:
    d = log.distinct()
    per_job = d.groupBy("batch_id", "job_name").agg(
        F.min("start_time").alias("_first"), F.max("end_time").alias("_last"),
        F.max(F.when(F.col("status") == "FAILED", 1).otherwise(0)).alias("_failed"),
        F.max(F.when(F.col("status") == "SUCCESS", 1).otherwise(0)).alias("_ok"))
    ok_stages = F.array(*[F.lit(s) for s in STAGES])
    per_batch = per_job.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(F.struct("_first", "job_name"))).alias("_jobs"),
        F.min("_first").alias("started"), F.max("_last").alias("ended"),
        (F.max("_failed") == 1).alias("any_failed"),
        F.collect_set(F.when(F.col("_ok") == 1, F.col("job_name"))).alias("_ok"))
    return per_batch.select(
        "batch_id", F.transform("_jobs", lambda s: s["job_name"]).alias("stages"), "started", "ended",
        "any_failed", (F.size(F.array_intersect(ok_stages, F.col("_ok"))) == len(STAGES)).alias("complete"))
