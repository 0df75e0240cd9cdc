"""Type-2 slowly changing dimension: opening versions and merging feeds.

Two merges:

* :func:`merge_parity` gives exactly the rows of the classic pipeline: current
  rows are paired with every feed row of their key, a pair whose tracked value
  differs closes the current row and opens the feed row (so m open rows and k
  differing feed rows give m*k of each), feed keys unknown to the whole hub
  open, and closed rows of earlier merges are dropped.
* :func:`merge_safe` expects at most one feed row per key.  It unions the open
  rows with the feed rows and decides per key in windows over the key: one
  hash exchange for the whole merge, no join.  Closed and NULL-key rows
  bypass the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scdflow.spec import OPEN_EXPIRY, EntitySpec, MergeOptions, RunContext

HUB_TAIL = ("source_file", "load_timestamp", "batch_id", "effective_date", "expiry_date", "is_current")


def open_versions(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Open every row: effective on the run date, expiring 9999-12-31, flag 'Y'."""
    return df.withColumns({
        "effective_date": F.lit(ctx.run_date),
        "expiry_date": F.lit(OPEN_EXPIRY),
        "is_current": F.lit("Y"),
    })


def current_rows(dim: DataFrame) -> DataFrame:
    """Rows flagged current, whatever their dates say."""
    return dim.filter(F.col("is_current") == "Y")


def _changed(old: list[Column], new: list[Column], null_safe: bool) -> Column:
    if null_safe:
        parts = [~o.eqNullSafe(n) for o, n in zip(old, new)]
    else:
        parts = [o != n for o, n in zip(old, new)]
    return reduce(lambda a, b: a | b, parts)


def _opened_values(cols: dict[str, Column], spec: EntitySpec, ctx: RunContext,
                   source: Column) -> dict[str, Column]:
    """Values of a newly opened version, by output column name."""
    values = {c: cols[c] for c in spec.columns}
    values.update({
        "source_file": source,
        "load_timestamp": F.lit(ctx.run_ts).cast("timestamp"),
        "batch_id": F.lit(ctx.batch_id),
        "effective_date": F.lit(ctx.run_date),
        "expiry_date": F.lit(OPEN_EXPIRY),
        "is_current": F.lit("Y"),
    })
    return values


def _opened(cols: dict[str, Column], spec: EntitySpec, ctx: RunContext, source: Column) -> list[Column]:
    return [v.alias(c) for c, v in _opened_values(cols, spec, ctx, source).items()]


def _keys_with_change(cur: DataFrame, feed: DataFrame, key: str, tracked: tuple[str, ...], null_safe: bool) -> DataFrame:
    """Keys of which some current row and some feed row differ, found without pairing them.

    Two rows of the two sides differ in a column when both sides have a value there and not all values of the key are equal.
    """
    rows = (cur.select(key, *tracked, F.lit(True).alias("_old"))
            .unionByName(feed.select(key, *tracked, F.lit(False).alias("_old"))).filter(F.col(key).isNotNull()))

    def differs(c: str) -> Column:
        counts = F.lit(True) if null_safe else F.col(c).isNotNull()
        mixed = F.min(c) != F.max(c)
        if null_safe:
            mixed = F.coalesce(mixed, F.lit(False)) | (F.bool_or(F.col(c).isNull()) & F.bool_or(F.col(c).isNotNull()))
        return F.bool_or(F.col("_old") & counts) & F.bool_or(~F.col("_old") & counts) & mixed

    changed = reduce(lambda a, b: a | b, [F.coalesce(differs(c), F.lit(False)) for c in tracked])
    return rows.groupBy(key).agg(changed.alias("_changed")).filter("_changed").select(key)


def merge_parity(hub: DataFrame, feed: DataFrame, spec: EntitySpec, ctx: RunContext,
                 options: MergeOptions) -> DataFrame:
    """Apply a raw feed to the hub by the classic rules (see module doc).

    ``feed`` has the business columns (and ``source_file`` unless the options
    give a fixed source label).  Open rows and feed rows are paired once; each
    pair gives the closed row and its successor.
    """
    key = spec.key
    tracked = spec.tracked_for(options)
    hub_cols = hub.columns
    cur = current_rows(hub)
    old = cur.select(*[F.col(c).alias(f"o_{c}") for c in hub_cols])
    new = feed.select(*[F.col(c).alias(f"n_{c}") for c in feed.columns])
    pairs = old.join(new, F.col(f"o_{key}") == F.col(f"n_{key}"), "inner").filter(
        _changed([F.col(f"o_{c}") for c in tracked], [F.col(f"n_{c}") for c in tracked],
                 options.null_safe))
    label = options.incremental_source_label
    source_new = F.lit(label) if label else F.col("n_source_file")
    expired = {c: F.col(f"o_{c}") for c in hub_cols} | {"expiry_date": F.lit(ctx.run_date), "is_current": F.lit("N")}
    successor = _opened_values({c: F.col(f"n_{c}") for c in spec.columns}, spec, ctx, source_new)
    both = pairs.select(F.inline(F.array(*[F.struct(*[v[c].alias(c) for c in hub_cols]) for v in (expired, successor)])))
    source_first = F.lit(label) if label else F.col("source_file")
    first = feed.join(hub.select(key), key, "left_anti").select(
        *_opened({c: F.col(c) for c in spec.columns}, spec, ctx, source_first))
    unchanged = cur.join(_keys_with_change(cur, feed, key, tracked, options.null_safe), key, "left_anti")
    parts = [unchanged, both, first]
    if options.keep_history:
        parts.append(hub.filter(~(F.col("is_current") == "Y")))
    return reduce(DataFrame.unionByName, [p.select(*hub_cols) for p in parts])


def merge_safe(hub: DataFrame, feed: DataFrame, spec: EntitySpec, ctx: RunContext,
               options: MergeOptions | None = None, tracked: tuple[str, ...] | None = None) -> DataFrame:
    """Merge a feed holding at most one row per non-NULL key into the hub.

    Per feed key: without an open row the feed row opens; when every open row
    equals it on the tracked columns (null-safe) nothing changes; otherwise
    every open row closes on the run date and the feed row opens.  Every other
    hub row is kept as it is.  ``feed`` carries the business columns plus
    ``source_file``; extra feed columns (schema evolution) are carried onto
    opened rows and are NULL on rows taken over from the hub.  Keys of several
    columns are equal when all parts are; one with a NULL part matches nothing.
    A run date earlier than the effective date of any open row raises an error.

    Plan: the open rows and the feed rows are tagged and unioned, and two
    window passes over the key (one hash exchange, shared) give every row its
    key's feed values and whether any open row differs.  Closed and NULL-key
    hub rows never enter the shuffle.
    """
    keys = spec.keys
    tracked = tracked or spec.tracked
    extra = [c for c in feed.columns if c not in spec.columns and c != "source_file"]
    hub_cols = list(hub.columns)
    feed_cols = list(feed.columns)
    out_cols = hub_cols + [c for c in extra if c not in hub_cols]
    keyed = reduce(and_, [F.col(k).isNotNull() for k in keys])
    is_open = F.col("is_current").eqNullSafe("Y") & keyed
    rest = hub.filter(~is_open)
    nulls_o = [F.lit(None).cast(hub.schema[c].dataType).alias(f"o_{c}") for c in hub_cols]
    nulls_n = [F.lit(None).cast(feed.schema[c].dataType).alias(f"n_{c}") for c in feed_cols]
    old = hub.filter(is_open).select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.lit(True).alias("_o"),
                                     *[F.col(c).alias(f"o_{c}") for c in hub_cols], *nulls_n)
    new = feed.filter(keyed).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.lit(False).alias("_o"), *nulls_o,
        *[F.col(c).alias(f"n_{c}") for c in feed_cols])
    w = Window.partitionBy(*[f"_k{i}" for i in range(len(keys))])
    u = old.unionByName(new).withColumns({
        "_nrow": F.max(F.when(~F.col("_o"), F.struct(*[F.col(f"n_{c}").alias(c) for c in tracked]))).over(w),
        "_has_o": F.max(F.col("_o").cast("int")).over(w)})
    differs = _changed([F.col(f"o_{c}") for c in tracked], [F.col("_nrow")[c] for c in tracked], True)
    u = u.withColumn("_chg", F.max(F.when(F.col("_o") & F.col("_nrow").isNotNull() & differs, 1)
                                   .otherwise(0)).over(w))
    closing = F.col("_o") & (F.col("_chg") == 1)
    early = F.lit(ctx.run_date) < F.col("o_effective_date")
    refused = F.raise_error(F.lit(f"run date {ctx.run_date} precedes an open version")).cast("date")
    opened = _opened_values({c: F.col(f"n_{c}") for c in spec.columns}, spec, ctx, F.col("n_source_file"))

    def value(c: str) -> Column:
        if c in hub_cols:
            kept = F.col(f"o_{c}")
            if c == "expiry_date":
                kept = F.when(early, refused).when(closing, F.lit(ctx.run_date)).otherwise(kept)
            elif c == "is_current":
                kept = F.when(closing, F.lit("N")).otherwise(kept)
        else:
            kept = F.lit(None).cast(feed.schema[c].dataType)
        fresh = opened[c] if c in opened else F.col(f"n_{c}")
        return F.when(F.col("_o"), kept).otherwise(fresh).alias(c)

    keep = F.col("_o") | (F.col("_has_o") == 0) | (F.col("_chg") == 1)
    merged = u.filter(keep).select(*[value(c) for c in out_cols])
    early = F.col("is_current").eqNullSafe("Y") & (F.lit(ctx.run_date) < F.col("effective_date"))
    rest = rest.withColumn("expiry_date", F.when(early, refused).otherwise(F.col("expiry_date")))
    rest = rest.select(*hub_cols, *[F.lit(None).cast(feed.schema[c].dataType).alias(c)
                                    for c in extra if c not in hub_cols])
    return merged.unionByName(rest)


def close_absent(hub: DataFrame, present: DataFrame, spec: EntitySpec, ctx: RunContext) -> DataFrame:
    """Close on the run date every open version whose key is not in ``present`` (distinct keys). Rows without a key stay."""
    keys = present.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(spec.keys)], F.lit(True).alias("_held"))
    same = reduce(and_, [F.col(k) == F.col(f"_k{i}") for i, k in enumerate(spec.keys)])
    keyed = reduce(and_, [F.col(k).isNotNull() for k in spec.keys])
    is_open = F.col("is_current").eqNullSafe("Y") & keyed
    open_rows = hub.filter(is_open).join(keys, same, "left")
    gone = F.col("_held").isNull()
    closed = open_rows.withColumns({"expiry_date": F.when(gone, F.lit(ctx.run_date)).otherwise(F.col("expiry_date")),
                                    "is_current": F.when(gone, F.lit("N")).otherwise(F.col("is_current"))})
    return closed.select(*hub.columns).unionByName(hub.filter(~is_open))
