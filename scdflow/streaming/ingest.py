"""Streaming bronze ingest: append lineage-stamped rows as files arrive.

The Parquet file sink records each micro-batch in its own metadata log, so a
restarted query neither loses nor repeats a file, and rows already written
are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scdflow.operators.ingest import bronze_by_arrival
from scdflow.spec import CUSTOMER
from scdflow.streaming.files import landing_stream, run_to_end


def ingest_stream(spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint: str) -> None:
    rows = bronze_by_arrival(landing_stream(spark, landing_dir), CUSTOMER)
    run_to_end(rows.writeStream.format("parquet").option("path", bronze_dir).outputMode("append"),
               checkpoint)


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return spark.read.parquet(bronze_dir)
