"""Estimating jobs for very large feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.functions import file_date, month_text, strict_iso_date, utc_midnight
from scdflow.jobs.params import SAMPLE_FRACTION, SAMPLE_SEED
from scdflow.operators import approx as A
from scdflow.operators.profiling import judged_months
from scdflow.sources import load_table
from scdflow.spec import CUSTOMER


def _landing(spark, d):
    return load_table(spark, d, "customer_landing")


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values per feed column."""
    return A.approx_distinct(_landing(spark, tables_dir), CUSTOMER.columns)


def approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding a large share of feed rows, found without counting every key."""
    return A.heavy_keys(_landing(spark, tables_dir), "customer_id")


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of the file date, quantiles of the hours from business date to arrival."""
    land = _landing(spark, tables_dir)
    ld = strict_iso_date(F.trim("load_date"))
    lag = (F.unix_micros("arrived_at") - F.unix_micros(utc_midnight(ld))) / F.lit(3_600_000_000.0)
    rows = land.filter(ld.isNotNull()).select(month_text(file_date("file_name")).alias("month"),
                                              lag.alias("lag_hours"))
    return A.quantiles(rows, "month", "lag_hours")


def sampled_reject_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the reject rate estimated from a seeded one-percent sample."""
    sample = judged_months(_landing(spark, tables_dir)).sample(False, SAMPLE_FRACTION, SAMPLE_SEED)
    return (sample.groupBy("month").agg(F.count(F.lit(1)).alias("sampled_rows"),
                                        F.count_if("is_rejected").alias("sampled_rejected"))
            .withColumn("est_reject_rate", F.col("sampled_rejected") / F.col("sampled_rows")))
