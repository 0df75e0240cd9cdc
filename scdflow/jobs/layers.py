"""Jobs of the layered pipeline: bronze, hub, rejects, merges, mart and full runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.jobs.params import MERGE_DATE, RUN, SPLIT_DATE
from scdflow.plans.pipeline import (
    Warehouse,
    bronze_stage,
    full_run as run_pipeline,
    hub_stage,
    merge_stage,
    mart_stage,
    split_by_file_date,
)
from scdflow.sources import load_table, workspace
from scdflow.spec import CUSTOMER, PARITY, SAFE


def _landing(spark, tables_dir):
    return load_table(spark, tables_dir, "customer_landing")


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(spark, workspace(spark, job))


def seeded(spark, tables_dir, job: str, day=None) -> Warehouse:
    """A warehouse whose hub starts as the stored customer history, a version of the given day."""
    wh = _warehouse(spark, job)
    dated = {"version_date": day.isoformat()} if day else {}
    wh.hub.adopt(f"{tables_dir.rstrip('/')}/customer_history.parquet", {"stage": "seed", **dated})
    return wh


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every feed row in bronze with lineage, audited; returns the bronze layer."""
    wh = _warehouse(spark, "bronze_ingest")
    bronze_stage(wh, _landing(spark, tables_dir), CUSTOMER, RUN)
    return wh.bronze.read()


def hub_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classic hub load of every feed row; returns the hub layer."""
    wh = _warehouse(spark, "hub_load")
    bronze_stage(wh, _landing(spark, tables_dir), CUSTOMER, RUN)
    hub_stage(wh, CUSTOMER, RUN, PARITY)
    return wh.hub.read()


def reject_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the classic hub load rejects, with reasons; returns the reject layer."""
    wh = _warehouse(spark, "reject_rows")
    bronze_stage(wh, _landing(spark, tables_dir), CUSTOMER, RUN)
    hub_stage(wh, CUSTOMER, RUN, PARITY)
    return wh.reject.read().drop("reject_slice")


def hub_load_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe hub load: one open version per business key; returns the hub layer."""
    wh = _warehouse(spark, "hub_load_safe")
    bronze_stage(wh, _landing(spark, tables_dir), CUSTOMER, RUN)
    hub_stage(wh, CUSTOMER, RUN, SAFE)
    return wh.hub.read()


def scd2_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classic merge of the raw feed into the stored history; returns the new hub."""
    wh = seeded(spark, tables_dir, "scd2_merge")
    merge_stage(wh, _landing(spark, tables_dir), CUSTOMER, RUN, PARITY)
    return wh.hub.read()


def scd2_merge_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe merge of the cleansed, key-unique feed into the stored history."""
    wh = seeded(spark, tables_dir, "scd2_merge_safe")
    merge_stage(wh, _landing(spark, tables_dir), CUSTOMER, RUN, SAFE)
    return wh.hub.read()


def mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting mart of the stored history's current rows, published through staging."""
    wh = seeded(spark, tables_dir, "mart_build")
    mart_stage(wh, CUSTOMER, RUN)
    return wh.mart.read()


def full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classic full run: rebuild the hub from the early files, merge the rest, publish the mart."""
    initial, incremental = split_by_file_date(_landing(spark, tables_dir), SPLIT_DATE)
    wh = _warehouse(spark, "full_run")
    return run_pipeline(wh, initial, incremental, RUN, SPLIT_DATE, MERGE_DATE, PARITY)


def full_run_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe full run: first load only without a hub, then merge and mart."""
    initial, incremental = split_by_file_date(_landing(spark, tables_dir), SPLIT_DATE)
    wh = _warehouse(spark, "full_run_safe")
    return run_pipeline(wh, initial, incremental, RUN, SPLIT_DATE, MERGE_DATE, SAFE)


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows appended by one safe full run from an empty warehouse."""
    initial, incremental = split_by_file_date(_landing(spark, tables_dir), SPLIT_DATE)
    wh = _warehouse(spark, "run_audit")
    run_pipeline(wh, initial, incremental, RUN, SPLIT_DATE, MERGE_DATE, SAFE)
    return wh.audit.read()


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the bronze and classic hub stages, observed while writing."""
    wh = _warehouse(spark, "stage_counts")
    b = bronze_stage(wh, _landing(spark, tables_dir), CUSTOMER, RUN)
    h = hub_stage(wh, CUSTOMER, RUN, PARITY)
    by = h["reasons"]
    distinct = h["accepted"] + h["rejected"]
    rows = [
        ("landing_rows", b["input"]), ("bronze_rows", b["accepted"]),
        ("distinct_rows", distinct), ("accepted_rows", h["accepted"]),
        ("rejected_rows", h["rejected"]), ("name_missing", by["NAME_MISSING"]),
        ("email_missing", by["EMAIL_MISSING"]), ("key_only_missing", h["rejected"] - sum(by.values())),
        ("dropped_repeats", h["input"] - distinct),
    ]
    return spark.createDataFrame(rows, "metric string, value bigint")
