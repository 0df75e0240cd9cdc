"""Take CSV files from a landing folder through bronze, hub and mart, day after day.

The folder holds files below one folder per day (``.../yyyy-MM-dd/...``). A run reads the files of all days that aren't
finished, sets lines aside that don't fit their file's header, and merges the days in date order. Each day is three
audited stages, and a day is finished once its mart is committed: a run that stops goes on from there, and a run
without new files changes nothing. A file that arrives for a finished day is named in a warning and not read, as
its day's merge is part of the history already.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scdflow.functions import file_date
from scdflow.plans.daily import DAY, DayFeeds, judged, merge_day, merged_days, slice_of
from scdflow.plans.pipeline import AuditRows, Warehouse, mart_stage, run_stage
from scdflow.sources import fs
from scdflow.sources.landing_files import STORED, number_lines, read_lines
from scdflow.sources.landing_lines import csv_scan, malformed
from scdflow.sources.layers import together
from scdflow.spec import CUSTOMER, EntitySpec, RunContext

log = logging.getLogger("scdflow")


def run_landing_folder(wh: Warehouse, folder: str, spec: EntitySpec = CUSTOMER) -> DataFrame:
    """Merge every unfinished day of the folder; returns the hub."""
    names = fs.list_files(wh.spark, folder)
    dated = {r["n"]: r["d"] for r in wh.spark.createDataFrame([(n,) for n in names], "n string").select("n", file_date(F.concat(F.lit("/"), "n")).alias("d")).collect()}
    finished = {d for d in set(dated.values()) if d and _finished(wh, d)}
    due = sorted(n for n, d in dated.items() if d and d not in finished)
    _warn_of_late_files(wh, finished, dated)
    with AuditRows(wh) as audit:  # a stop may have come before a day's audit rows
        for day in sorted(finished):
            _restore_audit(wh, audit, spec, day)
    merged = merged_days(wh, sorted({dated[n] for n in due}))
    for day in sorted(merged):  # a stop came between its merge and its mart
        with AuditRows(wh) as audit:
            _restore_audit(wh, audit, spec, day)
        mart_stage(wh, spec, RunContext.for_day(day))
    due = [n for n in due if dated[n] not in merged]
    if not due:
        return wh.hub.read()
    spooled = f"{wh.root.rstrip('/')}/spooled/{spec.name}-{RunContext.now().batch_id}"
    read_lines(wh.spark, folder, due).write.parquet(spooled)
    lines = number_lines(wh.spark.read.schema(STORED).parquet(spooled))

    bad = malformed(lines, spec.columns).withColumn(DAY, file_date("file_name"))
    leaves = wh.quarantine.write_leaves(bad, DAY)
    stored = wh.quarantine.scan(sorted(leaves.values()), bad.drop(DAY).schema)
    n_bad = {r[0]: r[1] for r in stored.groupBy(file_date("file_name")).count().collect()}
    good = csv_scan(lines, spec.columns).join(stored.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    days = sorted({dated[n] for n in due})
    with judged(wh, good, spec, days, mart=True) as feeds, AuditRows(wh) as audit:
        for day in days:
            files = [n for n in due if dated[n] == day]
            _land_day(wh, feeds, day, spec, leaves.get(str(day)), bad.drop(DAY).schema, n_bad.get(day, 0), files, audit)
            merge_day(wh, feeds, day, spec, audit, land=False)
            _publish_mart(wh, feeds, day, spec, audit)
    fs.delete(wh.spark, spooled)
    return wh.hub.read()


def _finished(wh: Warehouse, day) -> bool:
    return wh.mart.exists() and wh.mart.tagged({"stage": "mart", "batch_id": RunContext.for_day(day).batch_id}) is not None


def _land_day(wh: Warehouse, feeds: DayFeeds, day, spec: EntitySpec, quarantined: str | None, schema, n_bad: int, files: list[str], audit: AuditRows) -> None:
    """Commit the day's quarantined lines and bronze rows; the commit records the files they came from."""
    def body(tag: dict) -> dict:
        n = feeds.days[day].counts["input"]
        counts = {"input": n + n_bad, "accepted": n, "rejected": n_bad, "duplicates": 0}
        with together() as drafts:
            drafts.append(wh.quarantine.with_slices({slice_of(day): quarantined}, schema))
            drafts.append(wh.bronze.with_slices({slice_of(day): feeds.days[day].bronze}, feeds.bronze_schema,
                                                {**tag, "counts": counts, "files": files, "end": tag["start"]}))
            feeds.used.update(p for p in [feeds.days[day].bronze] if p)
        return counts

    run_stage(wh, f"{spec.name}_bronze", "bronze", wh.bronze, RunContext.for_day(day), body, audit=audit)


def _publish_mart(wh: Warehouse, feeds: DayFeeds, day, spec: EntitySpec, audit: AuditRows) -> None:
    """Make the day's mart the newest version."""
    def body(tag: dict) -> dict:
        feed, versions = feeds.days[day], wh.mart.versions()
        counts = {"input": feed.counts["accepted"], "accepted": feed.counts["accepted"] - feed.final_rows, "rejected": 0, "duplicates": 0}
        feeds.used.update(feed.mart)
        wh.mart.with_parts(feed.mart, feeds.mart_schema, versions[-1] if versions else None, {**tag, "counts": counts, "end": tag["start"]}).commit()
        return counts

    run_stage(wh, f"{spec.name}_mart", "mart", wh.mart, RunContext.for_day(day), body, audit=audit)


def _restore_audit(wh: Warehouse, audit: AuditRows, spec: EntitySpec, day) -> None:
    for job, stage, layer in (("bronze", "bronze", wh.bronze), ("scd2", "merge", wh.hub), ("mart", "mart", wh.mart)):
        audit.restore(f"{spec.name}_{job}", stage, layer, RunContext.for_day(day))


def _warn_of_late_files(wh: Warehouse, finished: set, dated: dict) -> None:
    for day in sorted(finished):
        landed = wh.bronze.tagged({"stage": "bronze", "batch_id": RunContext.for_day(day).batch_id})
        late = {n for n, d in dated.items() if d == day} - set(landed["files"] if landed else [])
        if late:
            log.warning("%s is finished; these files came too late: %s", day, ", ".join(sorted(late)))
