"""Estimates stay within their stated error of the exact values."""

import math

from pyspark.sql import functions as F

from scdflow.jobs import approx, feed_reports
from scdflow.operators.profiling import judged_months
from scdflow.sources import load_table


def test_approx_distinct_within_five_percent(spark, tables_root):
    d = f"{tables_root}/sf0.01"
    exact = {r["column_name"]: r["distinct_values"] for r in feed_reports.column_profile(spark, d).collect()}
    for r in approx.approx_distinct_profile(spark, d).collect():
        assert abs(r["approx_distinct"] - exact[r["column_name"]]) <= 0.05 * exact[r["column_name"]]


def test_heavy_keys_rules(spark, tables_root):
    d = f"{tables_root}/sf0.01"
    land = load_table(spark, d, "customer_landing").filter(F.col("customer_id").isNotNull())
    total = land.count()
    exact = {r["customer_id"]: r["count"] / total for r in land.groupBy("customer_id").count().collect()}
    got = {r["customer_id"]: r["est_share"] for r in approx.approx_heavy_keys(spark, d).collect()}
    assert all(k in got for k, s in exact.items() if s >= 0.01)
    assert all(exact[k] >= 0.005 and abs(v - exact[k]) <= 0.002 for k, v in got.items())


def test_quantiles_rank_error(spark, tables_root):
    d = f"{tables_root}/sf0.01"
    got = approx.arrival_lag_quantiles(spark, d).collect()
    land = load_table(spark, d, "customer_landing")
    from scdflow.functions import file_date, month_text, strict_iso_date, utc_midnight
    ld = strict_iso_date(F.trim("load_date"))
    lags = land.filter(ld.isNotNull()).select(
        month_text(file_date("file_name")).alias("m"),
        ((F.unix_micros("arrived_at") - F.unix_micros(utc_midnight(ld))) / 3.6e9).alias("v")).collect()
    by = {}
    for r in lags:
        by.setdefault(r["m"], []).append(r["v"])
    for r in got:
        vals = sorted(by[r["month"]])
        n = len(vals)
        target = math.ceil(r["q"] * n)
        lo = sum(1 for v in vals if v < r["lag_hours"]) + 1
        hi = sum(1 for v in vals if v <= r["lag_hours"])
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sampled_rate_within_bound(spark, tables_root):
    d = f"{tables_root}/sf0.1"
    exact = {r["month"]: r["p"] for r in judged_months(load_table(spark, d, "customer_landing"))
             .groupBy("month").agg(F.avg(F.col("is_rejected").cast("double")).alias("p")).collect()}
    first = approx.sampled_reject_rate(spark, d).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, approx.sampled_reject_rate(spark, d).collect()))
    for r in first:
        p, n = exact[r["month"]], r["sampled_rows"]
        assert abs(r["est_reject_rate"] - p) <= 3 * math.sqrt(p * (1 - p) / n) + 1 / n
