"""Reports and repairs over a type-2 history table.

Per-key sequential logic (previous row, running maximum, islands) runs in
windows over a key's rows of one effective date.  What crosses dates is carried
by at most two rows per key and date, so a key that holds a large share of the
history never meets in one task.  Everything that can be an aggregation is one,
so hot keys are reduced map-side.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scdflow.operators.quality import latest_per_key
from scdflow.operators.temporal import binary_null_last, valid_at
from scdflow.spec import OPEN_EXPIRY

TRACKED = ("first_name", "last_name", "email", "phone")


def point_in_time(hist: DataFrame, day: dt.date) -> DataFrame:
    """Stored rows valid on ``day``, whatever their flag says."""
    return hist.filter(valid_at(F.lit(day)))


def current_per_key(hist: DataFrame, key: str = "customer_id") -> DataFrame:
    """One open row per key: latest effective date, then latest load time, then least values."""
    open_rows = hist.filter((F.col("is_current") == "Y") & F.col(key).isNotNull())
    return latest_per_key(open_rows, key, "effective_date", "load_timestamp")


def change_counts_by_day(hist: DataFrame) -> DataFrame:
    """Versions opened and closed per day."""
    opened = hist.select(F.col("effective_date").alias("day"), F.lit(1).alias("o"), F.lit(0).alias("c"))
    closed = hist.filter(F.col("is_current") == "N").select(
        F.col("expiry_date").alias("day"), F.lit(0).alias("o"), F.lit(1).alias("c"))
    return (opened.unionByName(closed).groupBy("day")
            .agg(F.sum("o").cast("long").alias("opened"), F.sum("c").cast("long").alias("closed")))


def top_changed(hist: DataFrame, k: int, key: str = "customer_id") -> DataFrame:
    """The k keys with most versions (ties by key); a top-k report, so the limit is the feature."""
    per_key = (hist.filter(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count(F.lit(1)).alias("versions"),
                    F.min("effective_date").alias("first_effective"),
                    F.max("effective_date").alias("last_effective")))
    order = [F.col("versions").desc(), F.col(key).asc()]
    top = per_key.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      key, "versions", "first_effective", "last_effective")


def _sequence_order(hist: DataFrame, first: list[str], key: str) -> list[Column]:
    others = [c for c in hist.columns if c not in (key, *first)]
    return [F.col(c).asc() for c in first] + binary_null_last(others)


def _dated(hist: DataFrame, key: str) -> DataFrame:
    """Rows with a key, and `_day` to split them by; rows without an effective date come first."""
    return hist.filter(F.col(key).isNotNull()).withColumn(
        "_day", F.coalesce("effective_date", F.lit("0001-01-01").cast("date")))


def _with_previous(rows: DataFrame, key: str, order: list[Column], columns) -> DataFrame:
    """Add `_pos`, a row's position in its day, and `_prev`, `columns` of the key's row before it.

    Only the first and last row of each day take part in the window over the whole key.
    """
    own = Window.partitionBy(key, "_day").orderBy(*order)
    value = F.struct(*columns)
    numbered = rows.withColumns({"_pos": F.row_number().over(own), "_prev": F.lag(value).over(own),
                                 "_last": F.lead(F.lit(1)).over(own).isNull()})
    borders = numbered.filter((F.col("_pos") == 1) | F.col("_last")).withColumn(
        "_prev", F.lag(value).over(Window.partitionBy(key).orderBy("_day", "_pos")))
    return numbered.filter("_pos > 1").unionByName(borders.filter("_pos = 1")).drop("_last")


def _with_carry(rows: DataFrame, key: str, aggregate, column: str) -> DataFrame:
    """Add `_carry`: `aggregate` (a maximum or sum) of `column` over all earlier days of the key."""
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "_day").agg(aggregate(column).alias("_total"))
    return rows.join(days.select(key, "_day", aggregate("_total").over(earlier).alias("_carry")), [key, "_day"])


def _with_reach(rows: DataFrame, key: str) -> DataFrame:
    """Add `_reach`, the latest expiry of the key's rows before this one by effective and expiry date."""
    own = Window.partitionBy(key, "_day").orderBy("expiry_date").rowsBetween(Window.unboundedPreceding, -1)
    return _with_carry(rows, key, F.max, "expiry_date").withColumn(
        "_reach", F.greatest("_carry", F.max("expiry_date").over(own)))


def column_change_breakdown(hist: DataFrame, key: str = "customer_id",
                            tracked=TRACKED) -> DataFrame:
    """Per month of the later row, consecutive-version pairs and which tracked columns changed."""
    rows = _dated(hist, key)
    order = _sequence_order(hist, ["effective_date", "expiry_date", "load_timestamp"], key)
    flagged = _with_previous(rows, key, order, tracked).filter(F.col("_prev").isNotNull()).select(
        F.date_format("effective_date", "yyyy-MM").alias("month"),
        *[(~F.col(c).eqNullSafe(F.col("_prev")[c])).alias(f"_{c}") for c in tracked])
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("pairs"),
        *[F.count_if(F.col(f"_{c}")).alias(f"{c}_changes") for c in tracked])


def collapse_redundant_versions(hist: DataFrame, key: str = "customer_id",
                                tracked=TRACKED) -> DataFrame:
    """Merge back-to-back versions with equal tracked values into one version."""
    order = _sequence_order(hist, ["effective_date", "expiry_date"], key)
    rows = _with_previous(_dated(hist, key), key, order, [*tracked, "expiry_date"])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_prev")[c]) for c in tracked])
    joins = same & (F.col("_prev")["expiry_date"] == F.col("effective_date"))
    own = Window.partitionBy(key, "_day").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    seq = _with_carry(rows.withColumn("_start", F.when(joins, 0).otherwise(1)), key, F.sum, "_start").withColumn(
        "_grp", F.coalesce("_carry", F.lit(0)) + F.sum("_start").over(own))
    cols = [c for c in hist.columns]
    place = F.struct("_day", "_pos")
    first = F.min_by(F.struct(*cols), place)
    last = F.max_by(F.struct("expiry_date", "is_current"), place)
    merged = seq.groupBy(key, "_grp").agg(first.alias("_f"), last.alias("_l"))
    out = merged.select(*[F.col(f"_l.{c}").alias(c) if c in ("expiry_date", "is_current")
                          else F.col(f"_f.{c}").alias(c) for c in cols])
    return out.unionByName(hist.filter(F.col(key).isNull()))


def integrity_report(hist: DataFrame, key: str = "customer_id") -> DataFrame:
    """Row findings (OVERLAP, GAP, EMPTY, INVERTED, FLAG_MISMATCH), key findings
    (MULTI_OPEN, NO_OPEN) and one NULL_KEY row."""
    rows = hist.filter(F.col(key).isNotNull())
    eff, exp, cur = F.col("effective_date"), F.col("expiry_date"), F.col("is_current")
    findings = F.array(
        F.when(eff < F.col("_reach"), F.lit("OVERLAP")),
        F.when(eff > F.col("_reach"), F.lit("GAP")),
        F.when(eff == exp, F.lit("EMPTY")),
        F.when(exp < eff, F.lit("INVERTED")),
        F.when(((cur == "Y") & (exp != F.lit(OPEN_EXPIRY))) | ((cur == "N") & (exp == F.lit(OPEN_EXPIRY))),
               F.lit("FLAG_MISMATCH")))
    row_level = (_with_reach(_dated(hist, key), key)
                 .select(key, F.explode(F.filter(findings, lambda f: f.isNotNull())).alias("finding"),
                         "effective_date", F.lit(1).cast("long").alias("rows")))
    per_key = rows.groupBy(key).agg(F.count_if(cur == "Y").alias("_open"),
                                    F.count(F.lit(1)).alias("_rows"))
    key_level = per_key.select(
        key, F.explode(F.filter(F.array(
            F.when(F.col("_open") > 1, F.struct(F.lit("MULTI_OPEN").alias("f"), F.col("_open").alias("n"))),
            F.when(F.col("_open") == 0, F.struct(F.lit("NO_OPEN").alias("f"), F.col("_rows").alias("n")))),
            lambda s: s.isNotNull())).alias("_k"))
    key_level = key_level.select(key, F.col("_k.f").alias("finding"),
                                 F.lit(None).cast("date").alias("effective_date"),
                                 F.col("_k.n").cast("long").alias("rows"))
    null_key = (hist.filter(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("rows"))
                .filter(F.col("rows") > 0)
                .select(F.lit(None).cast("string").alias(key), F.lit("NULL_KEY").alias("finding"),
                        F.lit(None).cast("date").alias("effective_date"), F.col("rows").cast("long")))
    return row_level.unionByName(key_level).unionByName(null_key)


def active_by_day(hist: DataFrame, key: str = "customer_id") -> DataFrame:
    """Distinct keys with a valid row on each day from the least to the greatest effective date.

    Each key's valid intervals are first united (islands of overlapping or
    touching intervals), so a key counts once per day; the islands become +1/-1
    events whose per-day sums are accumulated over the calendar.
    """
    rows = _dated(hist.filter(F.col("effective_date") < F.col("expiry_date")), key)
    # an island begins where nothing before reaches, and ends where the key's rows before the next one reach
    opening = F.col("_reach").isNull() | (F.col("effective_date") > F.col("_reach"))
    starts = _with_reach(rows, key).filter(opening).select(key, F.col("effective_date").alias("s"), "_reach")
    ends = rows.groupBy(key).agg(F.max("expiry_date").alias("e"))
    span = hist.agg(F.min("effective_date").alias("lo"), F.max("effective_date").alias("hi"))
    events = (starts.select(F.col("s").alias("day"), F.lit(1).alias("d"))
              .unionByName(starts.filter("_reach IS NOT NULL").select(F.col("_reach").alias("day"), F.lit(-1).alias("d")))
              .unionByName(ends.select(F.col("e").alias("day"), F.lit(-1).alias("d")))
              .groupBy("day").agg(F.sum("d").alias("d")))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # islands start on or after the first day, so no event precedes the calendar;
    # the running sum runs over calendar days (a few thousand rows), not over data rows
    daily = days.join(events, "day", "left")
    running = F.sum(F.coalesce(F.col("d"), F.lit(0))).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("day", running.cast("long").alias("active_customers"))


def snapshot_diff(hist: DataFrame, d1: dt.date, d2: dt.date, key: str = "customer_id",
                  tracked=TRACKED) -> DataFrame:
    """Per key valid at d1 or d2: ADDED, REMOVED, CHANGED or SAME by the sets of tracked tuples."""
    v1, v2 = valid_at(F.lit(d1)), valid_at(F.lit(d2))
    # per tuple first, so a key with very many rows is reduced before its tuples meet
    tuples = (hist.filter(F.col(key).isNotNull() & (v1 | v2)).groupBy(key, *tracked)
              .agg(F.count_if(v1).alias("_n1"), F.count_if(v2).alias("_n2")))
    per_key = tuples.groupBy(key).agg(
        F.sum("_n1").alias("rows_before"), F.sum("_n2").alias("rows_after"),
        F.bool_and((F.col("_n1") > 0) == (F.col("_n2") > 0)).alias("_same"))
    kind = (F.when(F.col("rows_before") == 0, "ADDED")
            .when(F.col("rows_after") == 0, "REMOVED")
            .when(F.col("_same"), "SAME")
            .otherwise("CHANGED"))
    return per_key.select(key, kind.alias("change_type"), "rows_before", "rows_after")


def classify_feed(feed: DataFrame, hist: DataFrame, key: str = "customer_id",
                  tracked=TRACKED) -> DataFrame:
    """Dry run of a safe merge: NEW, REOPEN, UNCHANGED or CHANGED per feed key (one row per key).

    The history is first reduced to one summary row per key (an aggregation,
    so a long chain of versions is reduced map-side); only open rows, a few
    per key, are joined with the feed to find the differing columns.
    """
    summary = hist.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count_if(F.col("is_current") == "Y").alias("_open"))
    open_rows = hist.filter((F.col("is_current") == "Y") & F.col(key).isNotNull()).select(
        key, *[F.col(c).alias(f"_h_{c}") for c in tracked])
    diffs = (feed.select(key, *tracked).join(open_rows, key)
             .groupBy(key).agg(*[F.max((~F.col(c).eqNullSafe(F.col(f"_h_{c}"))).cast("int"))
                                 .alias(f"_d_{c}") for c in tracked]))
    j = feed.select(key).join(summary, key, "left").join(diffs, key, "left")
    any_diff = reduce(lambda a, b: a | b, [F.col(f"_d_{c}") == 1 for c in tracked])
    cls = (F.when(F.col("_open").isNull(), "NEW").when(F.col("_open") == 0, "REOPEN")
           .when(any_diff, "CHANGED").otherwise("UNCHANGED"))
    cols = F.filter(F.array(*[F.when(F.col(f"_d_{c}") == 1, F.lit(c)) for c in tracked]),
                    lambda x: x.isNotNull())
    return j.select(key, cls.alias("change_class"),
                    F.when(cls == "CHANGED", cols).otherwise(F.array().cast("array<string>"))
                    .alias("changed_columns"))


def cohorts(hist: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per starting month and later month: how many of the cohort's keys are valid on the month's last day.

    A key's versions become ranges of months, and overlapping ranges one. Only where a range begins or ends does a
    cohort's number change, so running sums over the months of a cohort give it, without a row per key and month.
    """
    month = lambda c: (F.year(c) * 12 + F.month(c) - 1)
    rows = hist.filter(F.col(key).isNotNull())
    last = rows.agg(F.max(month("effective_date")).alias("m")).first()["m"]
    started = rows.groupBy(key).agg(F.min(month("effective_date")).alias("cohort"))
    # the last day of a month is valid from the month of the effective date up to the month before the expiry date
    ranges = (rows.select(key, month("effective_date").alias("low"), F.least(month("expiry_date") - 1, F.lit(last)).alias("high"))
              .filter("low <= high").distinct())
    in_order = Window.partitionBy(key).orderBy("low", "high")
    reached = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = ranges.select(key, F.greatest("low", F.coalesce(reached + 1, F.col("low"))).alias("low"), "high").filter("low <= high")
    steps = fresh.join(started, key).select("cohort", F.explode(F.array(
        F.struct(F.col("low").alias("month"), F.lit(1).alias("change")), F.struct((F.col("high") + 1).alias("month"), F.lit(-1).alias("change")))).alias("s"))
    sizes = started.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    grid = sizes.withColumn("month", F.explode(F.sequence("cohort", F.lit(last)))) if last is not None else sizes.withColumn("month", F.col("cohort"))
    changes = steps.groupBy("cohort", "s.month").agg(F.sum("s.change").alias("change"))
    active = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("cohort").orderBy("month"))
    text = lambda c: F.format_string("%04d-%02d", F.floor(F.col(c) / 12), F.col(c) % 12 + 1)
    return grid.join(changes, ["cohort", "month"], "left").withColumn("active", active).select(
        text("cohort").alias("cohort"), text("month").alias("month"), "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("active_share"))
