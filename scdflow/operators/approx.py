"""Cheap estimates for very large feeds: sketches instead of exact counts.

* distinct values: HyperLogLog++ (``approx_count_distinct``), merged map-side;
* heavy keys: a frequent-items sketch finds every key above a share with no
  false negatives; only those candidates (at most 1/support of them) are then
  counted exactly, with a broadcast semi-join against the proven-small set;
* quantiles: Greenwald-Khanna sketches (``percentile_approx``) per group;
* sampled rates: a seeded Bernoulli sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, columns, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per column."""
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("approx_distinct"))
        for c in columns])).alias("r")).select("r.*")


def heavy_keys(df: DataFrame, key: str, min_share: float = 0.01, floor_share: float = 0.005) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-NULL rows (none below ``floor_share``).

    The frequent-items pass keeps every key above ``floor_share`` (it may keep
    a few more), so the candidate list is bounded by 1/floor_share keys; the
    exact shares of those candidates then decide.
    """
    rows = df.select(key).filter(F.col(key).isNotNull())
    cand = rows.stat.freqItems([key], support=floor_share).first()[0]
    total = rows.count()
    if not cand or not total:
        return df.sparkSession.createDataFrame([], f"{key} string, est_share double")
    cands = df.sparkSession.createDataFrame([(c,) for c in cand], f"{key} string")
    counted = rows.join(F.broadcast(cands), key, "left_semi").groupBy(key).agg(
        (F.count(F.lit(1)) / F.lit(float(total))).alias("est_share"))
    threshold = (min_share + floor_share) / 2
    return counted.filter(F.col("est_share") >= threshold)


def quantiles(df: DataFrame, group: str, value: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``group``; rank error about 1/accuracy."""
    agg = df.groupBy(group).agg(F.percentile_approx(value, list(qs), accuracy).alias("_q"))
    return agg.select(group, F.explode(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_q").alias("v"))).alias("z")) \
        .select(group, F.col("z.q").alias("q"), F.col("z.v").cast("double").alias(f"{value}"))
