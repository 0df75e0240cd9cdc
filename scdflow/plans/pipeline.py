"""The four stages (bronze, hub, merge, mart) run as one audited pipeline.

Each stage writes its layers with :class:`~scdflow.sources.layers.Layer`, so a
layer is replaced atomically for readers.  Row counts for the audit table are
taken with ``DataFrame.observe`` while the layer is written: no count-only
jobs.  The stage's last commit records the stage name, batch id and counts;
a restarted run with the same batch id skips every stage already committed,
writes any audit row the stop lost, and so never opens or closes a version
twice.  A failing stage appends a ``FAILED`` audit row and re-raises.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scdflow.functions import cleanse, file_date
from scdflow.operators.ingest import bronze_from_landing
from scdflow.operators.mart import build_mart
from scdflow.operators.quality import HubSplit, split_parity, split_safe
from scdflow.operators.scd2 import close_absent, merge_parity, merge_safe, open_versions
from scdflow.sources.landing_lines import csv_scan, malformed
from scdflow.sources.layers import Draft, Layer, together
from scdflow.spec import CUSTOMER, PARITY, SAFE, EntitySpec, MergeOptions, RunContext

log = logging.getLogger("scdflow")

AUDIT_SCHEMA = ("job_name string, batch_id string, input_count bigint, accepted_count bigint, "
                "rejected_count bigint, duplicate_count bigint, status string, "
                "start_time timestamp, end_time timestamp")

REJECT_SLICE = "reject_slice"


@dataclass(frozen=True)
class Warehouse:
    """The published layers of one entity under one root folder."""

    spark: SparkSession
    root: str
    entity: str = "customer"
    # called with the stage name after a stage committed, before its audit row
    # (lets an operator or a test stop a run at that point)
    after_commit: object = None

    def layer(self, name: str) -> Layer:
        return Layer(self.spark, f"{self.root.rstrip('/')}/{name}/{self.entity}")

    @property
    def bronze(self) -> Layer:
        return self.layer("bronze")

    @property
    def hub(self) -> Layer:
        return self.layer("hub")

    @property
    def reject(self) -> Layer:
        return self.layer("reject")

    @property
    def quarantine(self) -> Layer:
        return self.layer("quarantine")

    @property
    def mart(self) -> Layer:
        return self.layer("mart")

    @property
    def audit(self) -> Layer:
        return self.layer("audit")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class AuditRows:
    """Audit rows of many stages, appended in one write when the block ends, also when an error ends it.

    Rows that a stop lost can be made again from the stages' commits (:meth:`restore`).
    """

    def __init__(self, wh: Warehouse):
        self.wh, self.rows, self.known = wh, [], None

    def __enter__(self) -> AuditRows:
        return self

    def __exit__(self, *error) -> None:
        if self.rows:
            self.wh.audit.append(self.wh.spark.createDataFrame(self.rows, AUDIT_SCHEMA).coalesce(1))
            self.rows = []

    def add(self, job: str, batch_id: str, counts: dict, status: str, start: dt.datetime, end: dt.datetime) -> None:
        self.rows.append((job, batch_id, counts.get("input", 0), counts.get("accepted", 0),
                          counts.get("rejected", 0), counts.get("duplicates", 0), status, start, end))

    def has(self, job: str, batch_id: str) -> bool:
        if self.known is None:
            done = self.wh.audit.read().filter("status = 'SUCCESS'").select("job_name", "batch_id").distinct() if self.wh.audit.exists() else None
            self.known = {tuple(r) for r in done.collect()} if done else set()
        return (job, batch_id) in self.known

    def restore(self, job: str, stage: str, commit_layer: Layer, ctx: RunContext) -> None:
        """Add the row of a committed stage if the audit table lacks it."""
        done = None if self.has(job, ctx.batch_id) else commit_layer.tagged({"stage": stage, "batch_id": ctx.batch_id})
        if done:
            self.add(job, ctx.batch_id, done["counts"], "SUCCESS", dt.datetime.fromisoformat(done["start"]), dt.datetime.fromisoformat(done["end"]))


def _append_audit(wh: Warehouse, *row) -> None:
    with AuditRows(wh) as audit:
        audit.add(*row)


def _audit_has(wh: Warehouse, job: str, batch_id: str) -> bool:
    if not wh.audit.exists():
        return False
    return bool(wh.audit.read().filter((F.col("job_name") == job) & (F.col("batch_id") == batch_id)
                                       & (F.col("status") == "SUCCESS")).limit(1).count())


def run_stage(wh: Warehouse, job: str, stage: str, commit_layer: Layer, ctx: RunContext, body,
              run_key: str | None = None, audit: AuditRows | None = None, start: dt.datetime | None = None) -> dict:
    """Run ``body(tag)`` once per batch id, with an audit row.

    ``body`` publishes the stage's layers, the last one to ``commit_layer``
    with ``tag``, and returns the counts.  If a commit with this tag already
    exists the stage is not run again; its audit row is written if missing.
    With ``audit`` the row is appended with those of other stages; ``start`` is
    given if the stage's work began before this call.
    """
    add = audit.add if audit else lambda *row: _append_audit(wh, *row)
    known = audit.has if audit else lambda *run: _audit_has(wh, *run)
    tag = {"stage": stage, "batch_id": ctx.batch_id, "version_date": ctx.run_date.isoformat()}
    if run_key:
        tag["run_key"] = run_key
    done = commit_layer.tagged(tag) if commit_layer.exists() else None
    if done is not None:
        if not known(job, ctx.batch_id):
            add(job, ctx.batch_id, done["counts"], "SUCCESS",
                dt.datetime.fromisoformat(done["start"]), dt.datetime.fromisoformat(done["end"]))
        return done["counts"]
    start = start or _now()
    try:
        counts = body(dict(tag, start=start.isoformat()))
    except Exception:
        add(job, ctx.batch_id, {}, "FAILED", start, _now())
        raise
    if wh.after_commit is not None:
        wh.after_commit(stage)
    end = _now()
    add(job, ctx.batch_id, counts, "SUCCESS", start, end)
    if counts.get("rejected"):
        log.warning("%s rejected %d rows in batch %s", job, counts["rejected"], ctx.batch_id)
    return counts


def _commit_counts(obs: dict[str, Observation], extra: dict | None = None):
    """Commit callback: read the observed counts and stamp the end time."""
    def get():
        counts = {k: int(o.get.get("n", 0) or 0) for k, o in obs.items()}
        if extra:
            counts.update(extra)
        return {"counts": counts, "end": _now().isoformat()}
    return get


def _observed(df: DataFrame, name: str, obs: dict, agg=None) -> DataFrame:
    o = Observation(name)
    obs[name] = o
    return df.observe(o, (agg if agg is not None else F.count(F.lit(1))).alias("n"))


# ------------------------------------------------------------------ stages
def bronze_stage(wh: Warehouse, landing: DataFrame, spec: EntitySpec, ctx: RunContext,
                 stage: str = "bronze") -> dict:
    """Land feed rows unchanged with lineage; input = accepted = rows."""
    def body(tag):
        obs: dict = {}
        df = _observed(bronze_from_landing(landing, spec, ctx), "input", obs)
        meta = {}

        def commit():
            m = _commit_counts(obs)()
            m["counts"].update(accepted=m["counts"]["input"], rejected=0, duplicates=0)
            meta.update(m)
            return m
        wh.bronze.publish(df, tag, commit)
        return meta["counts"]
    return run_stage(wh, f"{spec.name}_bronze", stage, wh.bronze, ctx, body)


def lines_stage(wh: Warehouse, lines: DataFrame, spec: EntitySpec, ctx: RunContext) -> dict:
    """Bronze from raw landing lines; those that don't fit their file's header go to the quarantine layer instead."""
    def body(tag):
        obs: dict = {}
        with together() as drafts:
            drafts.append(wh.quarantine.write(_observed(malformed(lines, spec.columns), "rejected", obs)))
            bad = drafts[0].read().select("file_name", "line_no")
            good = csv_scan(lines, spec.columns).join(bad, ["file_name", "line_no"], "left_anti")
            drafts.append(wh.bronze.write(_observed(bronze_from_landing(good, spec, ctx), "accepted", obs), tag))
            meta = _commit_counts(obs, {"duplicates": 0})()
            c = meta["counts"]
            c["input"] = c["accepted"] + c["rejected"]
            drafts[-1].extra.update(meta)
        return c
    return run_stage(wh, f"{spec.name}_bronze", "bronze", wh.bronze, ctx, body)


def hub_stage(wh: Warehouse, spec: EntitySpec, ctx: RunContext, options: MergeOptions) -> dict:
    """Validate bronze and open a version per accepted row; rejects get their own layer."""
    def body(tag):
        obs: dict = {}
        bronze = _observed(wh.bronze.read(), "input", obs)
        split = split_safe(bronze, spec) if options.unique_keys else split_parity(bronze, spec)
        with cached(split, options), together() as drafts:
            rejects = _observed(split.rejects, "rejected", obs).withColumn(
                REJECT_SLICE, F.lit(f"hub/{ctx.batch_id}"))
            reasons = [reason for _, reason in spec.required]
            for reason in reasons:
                rejects = _observed(rejects, reason, obs, F.count_if(F.col("reject_reason") == reason))
            drafts.append(wh.reject.write_slice(rejects, REJECT_SLICE, f"hub/{ctx.batch_id}", reset=True))
            accepted = _observed(open_versions(split.accepted, ctx), "accepted", obs)
            drafts.append(wh.hub.write(accepted, tag))
            meta = _commit_counts(obs)()
            c = meta["counts"]
            c["reasons"] = {reason: c.pop(reason) for reason in reasons}
            if options.unique_keys:
                c["duplicates"] = c["input"] - _distinct_count(split)
            else:
                c["duplicates"] = c["input"] - c["accepted"] - c["rejected"]
            drafts[-1].extra.update(meta)
        return c
    return run_stage(wh, f"{spec.name}_hub", "hub", wh.hub, ctx, body)


@contextmanager
def cached(split: HubSplit, options: MergeOptions) -> Iterator[None]:
    """Keep what both the rejects and the hub are derived from, so neither is worked out twice."""
    shared = [split.distinct, split.accepted] if options.unique_keys else [split.distinct]
    for df in shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield
    finally:
        for df in shared:
            df.unpersist()


def _distinct_count(split) -> int:
    # the collapsed rows are cached by the stage; this reads the cache
    return int(split.distinct.agg(F.count(F.lit(1))).first()[0])


def merge_draft(wh: Warehouse, accepted: DataFrame, spec: EntitySpec, ctx: RunContext, tag: dict, obs: dict,
                present: DataFrame | None = None) -> Draft:
    """Write the hub merged with an accepted, key-unique feed; the draft holds the counts of all observed tables.

    With ``present``, open versions of all keys that it lacks close too.
    """
    closed = ~F.col("is_current").eqNullSafe("Y")
    before = wh.hub.current_manifest() if wh.hub.exists() else None
    hub = wh.hub.read_changing() if before else wh.spark.createDataFrame([], open_versions(accepted, ctx).schema)
    merged = merge_safe(hub, accepted, spec, ctx)
    if present is not None:
        merged = close_absent(merged, present, spec, ctx)
    merged = _observed(merged, "accepted", obs)
    merged = _observed(merged, "closed", obs, F.count_if(closed))
    closed_before = before.get("final_rows", 0) if before else 0
    draft = wh.hub.write_changing(merged, closed, tag)
    meta = _commit_counts(obs)()
    meta["counts"]["accepted"] += closed_before
    draft.extra.update(meta, final_rows=closed_before + meta["counts"].pop("closed"))
    return draft


def merge_stage(wh: Warehouse, feed: DataFrame, spec: EntitySpec, ctx: RunContext,
                options: MergeOptions, run_key: str | None = None, complete: bool = False) -> dict:
    """Merge one feed into the hub.

    Classic rules: the raw feed rows are merged as they are.  Safe rules: the
    feed is landed in bronze, cleansed and validated; its rejects are stored
    as this batch's slice of the reject layer; then it is merged.  Closed
    versions are final: their files stay, and only open rows are read and
    written again.  All three layers change together at the end.
    A ``complete`` feed (safe rules only) holds every key of its source, in
    rejected rows too: open versions of keys that it lacks close.
    """
    def body(tag):
        obs: dict = {}
        if not options.cleanse_feed:
            raw = _observed(feed, "input", obs)
            merged = _observed(merge_parity(wh.hub.read(), raw, spec, ctx, options), "accepted", obs)
            meta = {}

            def commit():
                m = _commit_counts(obs, {"rejected": 0, "duplicates": 0})()
                meta.update(m)
                return m
            wh.hub.publish(merged, tag, commit)
            return meta["counts"]
        with together() as drafts:
            bronze = _observed(bronze_from_landing(feed, spec, ctx), "input", obs)
            drafts.append(wh.bronze.write(bronze, {"stage": "bronze_incremental", "batch_id": ctx.batch_id}))
            split = split_safe(drafts[0].read(), spec)
            with cached(split, options):
                slice_name = f"merge/{run_key or ctx.batch_id}"
                rejects = _observed(split.rejects, "rejected", obs).withColumn(REJECT_SLICE, F.lit(slice_name))
                drafts.append(wh.reject.write_slice(rejects, REJECT_SLICE, slice_name))
                present = drafts[0].read().select(*[cleanse(k).alias(k) for k in spec.keys]).distinct() if complete else None
                drafts.append(merge_draft(wh, split.accepted, spec, ctx, tag, obs, present))
                c = drafts[-1].extra["counts"]
                c["duplicates"] = c["input"] - _distinct_count(split)
        return c
    return run_stage(wh, f"{spec.name}_scd2", "merge", wh.hub, ctx, body, run_key)


def mart_stage(wh: Warehouse, spec: EntitySpec, ctx: RunContext) -> dict:
    """Publish the current rows with reporting columns; input = hub rows."""
    def body(tag):
        obs: dict = {}
        hub = _observed(wh.hub.read(), "input", obs)
        mart = _observed(build_mart(hub), "accepted", obs)
        meta = {}

        def commit():
            m = _commit_counts(obs, {"rejected": 0, "duplicates": 0})()
            meta.update(m)
            return m
        wh.mart.publish(mart, tag, commit)
        return meta["counts"]
    return run_stage(wh, f"{spec.name}_mart", "mart", wh.mart, ctx, body)


# ------------------------------------------------------------------ runs
def split_by_file_date(landing: DataFrame, split_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Initial feed (files dated before ``split_date``) and incremental feed (the rest)."""
    d = file_date("file_name")
    return landing.filter(d < F.lit(split_date)), landing.filter(~(d < F.lit(split_date)))


def full_run(wh: Warehouse, initial: DataFrame, incremental: DataFrame, ctx: RunContext,
             load_date: dt.date, merge_date: dt.date, options: MergeOptions = SAFE,
             spec: EntitySpec = CUSTOMER) -> DataFrame:
    """Bronze, hub load, merge and mart with one batch id; returns the published mart.

    Classic rules rebuild the hub from the initial feed on every run.  Safe
    rules load the initial feed only when no hub exists yet.
    """
    loaded_here = wh.hub.exists() and wh.hub.tagged({"stage": "hub", "batch_id": ctx.batch_id})
    if options.rebuild_hub or not wh.hub.exists() or loaded_here:
        # a restart of the run that made the hub re-enters its stages: they are
        # skipped as committed, and any audit row the stop lost is written
        bronze_stage(wh, initial, spec, ctx.with_date(load_date))
        hub_stage(wh, spec, ctx.with_date(load_date), options)
    merge_stage(wh, incremental, spec, ctx.with_date(merge_date), options)
    mart_stage(wh, spec, ctx.with_date(merge_date))
    return wh.mart.read()
