"""Refresh the reporting mart by rewriting only the buckets of keys that changed.

The mart is stored as one folder per hash bucket of the business key.  After
a merge, the keys whose open version changed are exactly the keys of the rows
the merge opened; only their buckets are rebuilt (kept rows of unchanged keys
plus the new rows of changed keys) and swapped in with one commit, so readers
see the old or the new mart, never a mix.  The set of touched buckets is at
most the bucket count, so collecting it is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scdflow.operators.mart import build_mart
from scdflow.sources.layers import Layer
from scdflow.spec import RunContext

BUCKETS = 64


def bucket_of(key: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def publish_bucketed(layer: Layer, mart: DataFrame, key: str = "customer_id", buckets: int = BUCKETS) -> None:
    layer.publish_partitioned(mart.withColumn("bucket", bucket_of(key, buckets)), "bucket")


def opened_keys(hub_after: DataFrame, ctx: RunContext, key: str = "customer_id") -> DataFrame:
    """Keys that got a new open version from the merge of batch ``ctx``."""
    return (hub_after.filter((F.col("batch_id") == ctx.batch_id) & (F.col("effective_date") == F.lit(ctx.run_date))
                             & (F.col("is_current") == "Y") & F.col(key).isNotNull())
            .select(key).distinct())


def refresh(layer: Layer, hub_after: DataFrame, changed: DataFrame, key: str = "customer_id",
            buckets: int = BUCKETS) -> list[int]:
    """Rewrite the buckets holding ``changed`` keys; returns the buckets rewritten."""
    touched = sorted(r[0] for r in changed.select(bucket_of(key, buckets)).distinct().collect())
    if not touched:
        return []
    old = layer.read_partitions(touched)
    kept = old.join(changed, key, "left_anti")
    fresh = build_mart(hub_after.join(changed, key, "left_semi"))
    rows = kept.unionByName(fresh).withColumn("bucket", bucket_of(key, buckets))
    layer.replace_partitions(rows, "bucket", touched)
    return touched
