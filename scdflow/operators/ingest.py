"""Bronze ingest: land feed rows unchanged and stamp lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scdflow.functions import utc_batch_id
from scdflow.spec import EntitySpec, RunContext

BRONZE_LINEAGE = ("source_file", "load_timestamp", "batch_id")


def with_lineage(df: DataFrame, spec: EntitySpec, ctx: RunContext,
                 source: Column | None = None) -> DataFrame:
    """Business columns unchanged plus source file, load time and batch id.

    ``source`` defaults to the file each row was read from.
    """
    if source is None:
        source = F.col("_metadata.file_path")
    return df.select(
        *[F.col(c) for c in spec.columns],
        source.alias("source_file"),
        F.lit(ctx.run_ts).cast("timestamp").alias("load_timestamp"),
        F.lit(ctx.batch_id).alias("batch_id"),
    )


def bronze_from_landing(landing: DataFrame, spec: EntitySpec, ctx: RunContext) -> DataFrame:
    """Bronze rows of parsed landing rows: source_file is the landing file's path."""
    return with_lineage(landing, spec, ctx, F.col("file_name"))


def bronze_by_arrival(landing: DataFrame, spec: EntitySpec) -> DataFrame:
    """Bronze rows stamped per file: load time = arrival, batch id from the arrival time."""
    return landing.select(
        *[F.col(c) for c in spec.columns],
        F.col("file_name").alias("source_file"),
        F.col("arrived_at").alias("load_timestamp"),
        utc_batch_id("arrived_at").alias("batch_id"),
    )
