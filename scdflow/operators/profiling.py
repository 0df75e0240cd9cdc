"""Feed profiling and data-quality reports over the parsed landing rows.

Counting distinct values is done as two aggregations (first by value, then
by group) rather than with several COUNT(DISTINCT) at once, so hot values are
reduced map-side and the plan needs no row-multiplying Expand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scdflow.functions import (
    cleanse,
    file_date,
    month_text,
    reject_reason,
    strict_iso_date,
    utc_midnight,
)
from scdflow.operators.quality import latest_per_key, split_safe
from scdflow.spec import CUSTOMER, SAFE, EntitySpec

BUSINESS = CUSTOMER.columns

# Unicode space separators (category Zs) other than U+0020 and U+00A0
OTHER_SPACES = ("\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                "\u202f\u205f\u3000")


def cleanse_feed(landing: DataFrame, spec: EntitySpec = CUSTOMER) -> DataFrame:
    """Every feed row cleansed (trim U+0020, empty -> NULL) with the reason it would be rejected."""
    cleansed = landing.select(*[cleanse(c).alias(c) for c in spec.columns], "file_name", "arrived_at")
    return cleansed.withColumn("reject_reason", reject_reason(spec, SAFE))


def unique_business_key(landing: DataFrame, spec: EntitySpec = CUSTOMER) -> DataFrame:
    """The latest accepted row per key and how many other accepted rows it replaces."""
    ok = cleanse_feed(landing, spec).filter(F.col("reject_reason").isNull()).select(
        *spec.columns, "file_name")
    best = latest_per_key(ok, spec.key, spec.order_column, "file_name", count_name="_n")
    return best.select(*spec.columns, "file_name", (F.col("_n") - 1).alias("duplicates"))


def dedup_rows(landing: DataFrame) -> DataFrame:
    """One row per distinct row with its number of copies."""
    # few rows repeat, so they are spread first: counting them where they are read would hold a whole read split in memory
    return landing.repartition(*landing.columns).groupBy(*landing.columns).agg(F.count(F.lit(1)).alias("copies"))


def late_arrivals(landing: DataFrame) -> DataFrame:
    """Rows whose business date precedes the date of the file that delivered them."""
    ld = strict_iso_date(F.trim("load_date"))
    fd = file_date("file_name")
    return (landing.select("customer_id", "file_name", ld.alias("load_date"), fd.alias("file_date"))
            .filter(F.col("load_date") < F.col("file_date"))
            .withColumn("lag_days", F.datediff("file_date", "load_date")))


def late_files(landing: DataFrame) -> DataFrame:
    """Files that arrived more than a day after their file date."""
    per_file = landing.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"),
                                                F.count(F.lit(1)).alias("rows"))
    fd = file_date("file_name")
    start = utc_midnight(fd)
    delay = (F.unix_micros("arrived_at") - F.unix_micros(start)) / F.lit(3_600_000_000.0)
    return (per_file.select("file_name", fd.alias("file_date"), "arrived_at",
                            delay.alias("delay_hours"), "rows")
            .filter(F.col("arrived_at") > utc_midnight(F.date_add("file_date", 1))))


def feed_volume_anomalies(landing: DataFrame, history_days: int = 28, min_days: int = 7) -> DataFrame:
    """Days whose volume is more than three standard deviations from the preceding weeks.

    Volumes are aggregated per file date first; the rolling statistics then run
    over the calendar (one row per day), which is small whatever the data size.
    """
    fd = file_date("file_name")
    vol = landing.select(fd.alias("file_date")).filter(F.col("file_date").isNotNull()) \
        .groupBy("file_date").agg(F.count(F.lit(1)).alias("rows"))
    days = vol.agg(F.min("file_date").alias("lo"), F.max("file_date").alias("hi")) \
        .select(F.explode(F.sequence("lo", "hi")).alias("file_date"))
    daily = days.join(vol, "file_date", "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    w = Window.orderBy("file_date")
    prev = w.rowsBetween(-history_days, -1)
    out = daily.select(
        "file_date", "rows",
        F.avg("rows").over(prev).alias("mean_prev"),
        F.stddev_pop("rows").over(prev).alias("std_prev"),
        (F.row_number().over(w) - 1).alias("_earlier"))
    return (out.filter(F.col("_earlier") >= min_days)
            .withColumn("is_anomaly", F.abs(F.col("rows") - F.col("mean_prev")) > 3 * F.col("std_prev"))
            .drop("_earlier"))


def top_feed_keys(landing: DataFrame, k: int) -> DataFrame:
    """The k raw keys with the most rows (NULL is one value), and their share of all rows."""
    total = landing.count()
    per_key = landing.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("customer_id").asc_nulls_last()]
    top = per_key.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "customer_id",
                      "rows", (F.col("rows") / F.lit(float(total) if total else None)).alias("share"))


def _unpivot(df: DataFrame, columns) -> DataFrame:
    """(column_name, value) rows, one per input row and column."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("_u")).select("_u.column_name", "_u.value")


def column_profile(landing: DataFrame, columns=BUSINESS) -> DataFrame:
    """NULLs, blanks, padding, distinct values, longest value and non-ASCII values per column."""
    per_value = _unpivot(landing, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    n = F.col("n")
    return per_value.groupBy("column_name").agg(
        F.sum(n).cast("long").alias("rows"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(F.trim(v) == "", n).otherwise(0)).cast("long").alias("blanks"),
        F.sum(F.when(v != F.trim(v), n).otherwise(0)).cast("long").alias("padded"),
        F.count(v).cast("long").alias("distinct_values"),
        F.max(F.length(v)).cast("int").alias("max_length"),
        F.sum(F.when(v.rlike("[^\\x00-\\x7F]"), n).otherwise(0)).cast("long").alias("non_ascii"))


def residual_whitespace(landing: DataFrame, columns=BUSINESS) -> DataFrame:
    """Values holding whitespace that trimming spaces leaves: tabs, no-break, line breaks, others."""
    kinds = [("TAB", "\t"), ("NBSP", "\u00a0"), ("LINE_BREAK", "\n\r"), ("OTHER_SPACE", OTHER_SPACES)]
    v = F.col("value")
    found = F.array(*[F.when(v.rlike("[" + "".join(f"\\x{{{ord(ch):04X}}}" for ch in chars) + "]"),
                             F.lit(name)) for name, chars in kinds])
    per_value = _unpivot(landing, columns).filter(v.isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_value.select("column_name", "value", "n",
                             F.explode(F.filter(found, lambda k: k.isNotNull())).alias("kind"))
            .groupBy("column_name", "kind").agg(F.sum("n").cast("long").alias("rows"),
                                                F.min("value").alias("example")))


def normal_key(key: Column) -> Column:
    """Trimmed key; an all-digit key loses its leading zeros ('000' becomes '0')."""
    t = F.trim(key)
    stripped = F.regexp_replace(t, "^0+", "")
    return F.when(t.rlike(r"^[0-9]+\z"), F.when(stripped == "", F.lit("0")).otherwise(stripped)).otherwise(t)


def key_variant_collisions(landing: DataFrame) -> DataFrame:
    """Normal forms written as two or more distinct raw keys."""
    per_raw = landing.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_raw.groupBy(normal_key(F.col("customer_id")).alias("normal_key"))
            .agg(F.array_sort(F.collect_list("customer_id")).alias("variants"),
                 F.sum("n").cast("long").alias("rows"))
            .filter(F.size("variants") >= 2))


def invalid_email_report(landing: DataFrame) -> DataFrame:
    """Emails breaking the shape the mart's domain split relies on."""
    e = F.col("e")
    ats = F.length(e) - F.length(F.regexp_replace(e, "@", ""))
    issues = F.array(F.when(ats == 0, F.lit("NO_AT")), F.when(ats > 1, F.lit("MULTI_AT")),
                     F.when(e.startswith("@"), F.lit("EMPTY_LOCAL")),
                     F.when(e.endswith("@"), F.lit("EMPTY_DOMAIN")))
    per_value = (landing.select(F.trim("email").alias("e")).filter(e.isNotNull() & (e != ""))
                 .groupBy("e").agg(F.count(F.lit(1)).alias("n")))
    return (per_value.select("n", F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("issue"))
            .groupBy("issue").agg(F.sum("n").cast("long").alias("rows"),
                                  F.count(F.lit(1)).cast("long").alias("distinct_emails")))


def duplicate_rows_report(landing: DataFrame, columns=BUSINESS) -> DataFrame:
    """Per file: rows, distinct rows, exact repeats and distinct rows also found in other files."""
    # equal tuples of all files meet in one shuffle, which serves the count per file and the window
    per_tuple = landing.repartition(*columns).groupBy("file_name", *columns).agg(F.count(F.lit(1)).alias("n"))
    # files holding the tuple; a tuple has one row per file here, so the window is bounded by files
    files = F.count(F.lit(1)).over(Window.partitionBy(*columns))
    return (per_tuple.withColumn("_files", files).groupBy("file_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_if(F.col("_files") > 1).cast("long").alias("shared_rows"))
        .select("file_name", "rows", "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "shared_rows"))


def conflicting_feed_keys(landing: DataFrame, tracked=CUSTOMER.tracked) -> DataFrame:
    """Keys that one file gives several different tracked tuples for."""
    c = cleanse_feed(landing).filter(F.col("customer_id").isNotNull())
    per_tuple = c.groupBy("file_name", "customer_id", *tracked).agg(F.count(F.lit(1)).alias("n"))
    return (per_tuple.groupBy("file_name", "customer_id")
            .agg(F.count(F.lit(1)).cast("long").alias("variants"), F.sum("n").cast("long").alias("rows"))
            .filter(F.col("variants") > 1))


def _as_bronze(landing: DataFrame, spec: EntitySpec) -> DataFrame:
    return landing.select(*spec.columns, F.col("file_name").alias("source_file"))


def reject_summary(landing: DataFrame, spec: EntitySpec = CUSTOMER) -> DataFrame:
    """Rejected distinct rows per file date and reason, by the safe validation rules."""
    split = split_safe(_as_bronze(landing, spec), spec)
    return (split.rejects.select(file_date("source_file").alias("file_date"), "reject_reason")
            .groupBy("file_date", "reject_reason").agg(F.count(F.lit(1)).alias("rows")))


def reject_rate_by_file(landing: DataFrame) -> DataFrame:
    """Share of each file's rows that fail the row-level checks."""
    judged = cleanse_feed(landing)
    return (judged.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("reject_reason").isNotNull()).cast("long").alias("rejected"))
            .withColumn("reject_rate", F.col("rejected") / F.col("rows")))


def judged_months(landing: DataFrame) -> DataFrame:
    """Month of the file date and whether the row would be rejected."""
    return cleanse_feed(landing).select(month_text(file_date("file_name")).alias("month"),
                                        F.col("reject_reason").isNotNull().alias("is_rejected"))
