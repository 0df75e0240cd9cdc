"""Operational jobs: atomic publish, restart after a stop, incremental mart, batch slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.functions import file_date
from scdflow.jobs.params import MERGE_DATE, RUN, SPLIT_DATE
from scdflow.operators.ingest import bronze_from_landing
from scdflow.operators.mart import build_mart
from scdflow.operators.quality import split_safe
from scdflow.operators.scd2 import merge_safe
from scdflow.plans import mart_refresh as M
from scdflow.plans.pipeline import Warehouse, full_run, split_by_file_date
from scdflow.sources import Layer, load_table, workspace
from scdflow.spec import CUSTOMER, SAFE, RunContext


class RunStopped(RuntimeError):
    """Raised to stop a run part way."""


def _safe_feed(spark, tables_dir):
    landing = load_table(spark, tables_dir, "customer_landing")
    return split_safe(bronze_from_landing(landing, CUSTOMER, RUN), CUSTOMER).accepted


def staged_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the published hub with its safe merge; readers see the old or the new table."""
    hub = Layer(spark, workspace(spark, "staged_publish") + "/hub/customer")
    hub.publish(load_table(spark, tables_dir, "customer_history"))
    hub.publish(merge_safe(hub.read(), _safe_feed(spark, tables_dir), CUSTOMER, RUN))
    return hub.read()


def rerun_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A safe full run stopped after its merge committed, then started again to completion."""
    initial, incremental = split_by_file_date(load_table(spark, tables_dir, "customer_landing"), SPLIT_DATE)
    root = workspace(spark, "rerun_after_stop")

    def stop(stage):
        if stage == "merge":
            raise RunStopped("stopped after the merge committed")
    try:
        full_run(Warehouse(spark, root, after_commit=stop), initial, incremental, RUN,
                 SPLIT_DATE, MERGE_DATE, SAFE)
    except RunStopped:
        pass
    return full_run(Warehouse(spark, root), initial, incremental, RUN, SPLIT_DATE, MERGE_DATE, SAFE)


def mart_refresh_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart of the history, then refreshed after a safe merge by rewriting only changed keys' buckets."""
    hist = load_table(spark, tables_dir, "customer_history")
    mart = Layer(spark, workspace(spark, "mart_refresh") + "/mart/customer")
    M.publish_bucketed(mart, build_mart(hist))
    after = merge_safe(hist, _safe_feed(spark, tables_dir), CUSTOMER, RUN)
    hub = Layer(spark, mart.path.replace("/mart/", "/hub/"))
    hub.publish(after)
    after = hub.read()
    M.refresh(mart, after, M.opened_keys(after, RUN))
    return mart.read()


def bronze_batch_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze stored one folder per batch; re-ingesting a batch replaces only its folder.

    A row's batch is its file date.  Spark's dynamic partition overwrite
    replaces exactly the batch folders present in the written rows and
    commits them only when the write job succeeds.
    """
    landing = load_table(spark, tables_dir, "customer_landing")
    path = workspace(spark, "bronze_batch_replace") + "/bronze/customer"
    write_batches(by_file_date(landing), path)
    last = landing.agg(F.max(file_date("file_name"))).first()[0]
    write_batches(by_file_date(landing.filter(file_date("file_name") == F.lit(last))), path)
    return read_batches(spark, path)


BRONZE_COLUMNS = CUSTOMER.columns + ("source_file", "load_timestamp", "batch_id")


def by_file_date(landing: DataFrame) -> DataFrame:
    """Bronze rows whose batch is their file date: RUN_<yyyyMMdd>_000000 at 00:00 UTC."""
    d = file_date("file_name")
    return landing.select(*CUSTOMER.columns, F.col("file_name").alias("source_file"),
                          F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(86_400_000_000))
                          .alias("load_timestamp"),
                          F.concat(F.lit("RUN_"), F.date_format(d, "yyyyMMdd"), F.lit("_000000")).alias("batch_id"))


def write_batches(bronze: DataFrame, path: str) -> None:
    """Replace the folders of the batches that these rows belong to."""
    # brought together by batch, else every task would sort all that it reads and write a file for every batch
    (bronze.hint("rebalance", F.col("batch_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*BRONZE_COLUMNS)
