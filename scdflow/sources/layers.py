"""Published layers (bronze, hub, reject, mart, audit) with atomic replacement.

A layer lives in one folder.  Each publish writes a complete new version into
its own sub-folder and only then commits it by creating a small marker file
``_commits/<version>``; creating a file that must not yet exist is atomic on
HDFS and local disks, so readers see either the previous version or the new
one, never a partial or empty table.  A failed write leaves only an
uncommitted folder behind, which readers never look at, and the folder made
by the failed attempt is removed.  Two writers racing for one version number
cannot both commit: the loser's create fails.

``append`` adds a new part without touching earlier parts (used by the audit
table and streaming bronze).  ``replace_slice`` replaces one value of a slice
column (bronze batches) and keeps the other slices' files.

A job that changes several layers writes all of them first and commits them
together at its end (``write...`` and :func:`together`), so a failure leaves
every layer as it was.  Rows that can't change any more, such as the closed
versions of a history, can be put aside as final: later versions of the layer
keep their files and write only the rest.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scdflow.sources import fs

_COMMITS = "_commits"
_RUNS = "_runs"
_RETIRED = "_retired"


def workspace(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one job's layers under the session's checkpoint folder.

    The shared folder comes from ``spark.checkpoint.dir``.  Only when the
    session names none and runs in local mode is a private folder made and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = str(jdir.get()) if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="scdflow-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return "/".join([root.rstrip("/"), "scdflow", *parts, uuid.uuid4().hex[:12]])


def _all(groups: dict[object, list[str]]) -> list[str]:
    """The parts of all groups."""
    return sorted(p for parts in groups.values() for p in parts)


@dataclass
class Draft:
    """A version written in full that readers don't see before its commit."""

    layer: Layer
    part: str | None  # the folder written for this version, if any
    parts: list[str]
    schema: StructType
    base: int | None
    extra: dict = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self.layer.scan(self.parts, self.schema)

    def commit(self) -> int:
        return self.layer.commit(self.parts, self.schema, self.base, self.extra)

    def discard(self) -> None:
        if self.part:
            fs.delete(self.layer.spark, f"{self.layer.path}/{self.part}")


@contextmanager
def together() -> Iterator[list[Draft]]:
    """Drafts put in the list are committed in order at the end, or removed if anything failed before."""
    drafts: list[Draft] = []
    try:
        yield drafts
    except Exception:
        for d in drafts:
            d.discard()
        raise
    for d in drafts:
        d.commit()


@dataclass(frozen=True)
class Layer:
    """One published table addressed by a folder."""

    spark: SparkSession
    path: str

    # ---------------------------------------------------------------- reading
    def versions(self) -> list[int]:
        """The versions that can be read, in order; retired ones can't."""
        retired = set(fs.list_names(self.spark, f"{self.path}/{_RETIRED}"))
        return sorted(int(n) for n in fs.list_names(self.spark, f"{self.path}/{_COMMITS}")
                      if n.isdigit() and n not in retired)

    def exists(self) -> bool:
        return bool(self.versions())

    def manifest(self, version: int) -> dict:
        return json.loads(fs.read_text(self.spark, f"{self.path}/{_COMMITS}/{version:012d}"))

    def current_manifest(self) -> dict | None:
        v = self.versions()
        return self.manifest(v[-1]) if v else None

    def read(self) -> DataFrame:
        """The latest committed version."""
        manifest = self.current_manifest()
        if manifest is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return self.scan(manifest["parts"], StructType.fromJson(manifest["schema"]))

    def read_version(self, version: int) -> DataFrame:
        m = self.manifest(version)
        return self.scan(m["parts"], StructType.fromJson(m["schema"]))

    def read_changing(self) -> DataFrame:
        """The latest committed version without its final rows."""
        m = self.current_manifest()
        final = set(m.get("final", []))
        return self.scan([p for p in m["parts"] if p not in final], StructType.fromJson(m["schema"]))

    def scan(self, parts: list[str], schema: StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        # parts of adopted tables are full addresses
        return self.spark.read.schema(schema).parquet(*(p if ":/" in p else f"{self.path}/{p}" for p in parts))

    # ---------------------------------------------------------------- writing
    def _write_part(self, df: DataFrame, partition_by: str | None = None) -> str:
        part = f"part-{uuid.uuid4().hex}"
        fs.note_made(f"{self.path}/{part}")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        try:
            writer.parquet(f"{self.path}/{part}")
        except Exception:
            if fs.exists(self.spark, f"{self.path}/{part}"):
                fs.delete(self.spark, f"{self.path}/{part}")
            raise
        return part

    def commit(self, parts: list[str], schema: StructType, base: int | None, extra=None) -> int:
        version = (base or 0) + 1
        manifest = {"parts": parts, "schema": json.loads(schema.json())}
        if extra:
            manifest.update(extra)
        if base:  # a stop may have come between the last commit and its entry
            self._enter_run(self.manifest(base), base)
        ok = fs.create_exclusive(self.spark, f"{self.path}/{_COMMITS}/{version:012d}",
                                 json.dumps(manifest))
        if not ok:
            raise RuntimeError(f"concurrent publish to {self.path}: version {version} taken")
        self._enter_run(manifest, version)
        return version

    def _run_entry(self, tag: dict) -> str:
        run = json.dumps([tag.get(k) for k in ("stage", "batch_id", "run_key")])
        return f"{self.path}/{_RUNS}/{hashlib.sha256(run.encode()).hexdigest()}"

    def _enter_run(self, manifest: dict, version: int) -> None:
        """Note which version a run committed, so that looking it up doesn't read all commits."""
        if "batch_id" in manifest and not fs.exists(self.spark, self._run_entry(manifest)):
            fs.create_same(self.spark, self._run_entry(manifest), str(version))

    def manifests(self) -> list[dict]:
        return [self.manifest(v) for v in self.versions()]

    def tagged(self, tag: dict) -> dict | None:
        """The commit of the run that ``tag`` names by stage, batch id and run key."""
        entry = self._run_entry(tag)
        if fs.exists(self.spark, entry):
            return self.manifest(int(fs.read_text(self.spark, entry)))
        last = self.current_manifest()
        return last if last and self._run_entry(last) == entry else None

    def runs(self, tags: list[dict]) -> list[dict | None]:
        """For each tag the record of its run, if a commit holds it on its own or among the ``runs`` that it took together."""
        held = {}
        for n in fs.list_names(self.spark, f"{self.path}/{_COMMITS}"):
            if n.isdigit():
                m = self.manifest(int(n))
                held.update({self._run_entry(run): run for run in [m, *m.get("runs", [])] if "batch_id" in run})
        return [held.get(self._run_entry(tag)) for tag in tags]

    def publish(self, df: DataFrame, tag: dict | None = None, before_commit=None) -> int:
        """Replace the layer with ``df``; readers switch only after a complete write.

        ``before_commit`` runs after the write and may return items (such as
        counts observed during the write) stored with ``tag`` in the commit.
        """
        draft = self.write(df, tag)
        if before_commit is not None:
            draft.extra.update(before_commit() or {})
        return draft.commit()

    def write(self, df: DataFrame, tag: dict | None = None) -> Draft:
        """Write ``df`` as the next version, to be committed later."""
        base = self.versions()
        part = self._write_part(df)
        return Draft(self, part, [part], df.schema, base[-1] if base else None, dict(tag or {}))

    def write_changing(self, df: DataFrame, final: Column, tag: dict | None = None) -> Draft:
        """Write ``df`` in place of the rows of :meth:`read_changing`; rows where ``final`` holds join the final ones."""
        base = self.versions()
        before = self.manifest(base[-1]).get("final", []) if base else []
        part = self._write_part(df.withColumn("final__", final), "final__")
        leaves = self._leaves(part, "final__")
        kept = before + [leaves[v] for v in ("true",) if v in leaves]
        rest = [p for v, p in leaves.items() if v != "true"]
        return Draft(self, part, kept + rest, df.schema, base[-1] if base else None, {**(tag or {}), "final": kept})

    def adopt(self, table: str, tag: dict | None = None) -> int:
        """Make an existing Parquet table the layer's version, without a copy; it is only ever read."""
        base = self.versions()
        return self.commit([fs.full_address(self.spark, table)], self.spark.read.parquet(table).schema,
                           base[-1] if base else None, tag)

    def append(self, df: DataFrame) -> int:
        """Add ``df`` as a new part; earlier parts are never rewritten."""
        base = self.versions()
        prev = self.manifest(base[-1]) if base else {"parts": []}
        part = self._write_part(df)
        return self.commit(prev["parts"] + [part], df.schema, base[-1] if base else None)

    def publish_partitioned(self, df: DataFrame, column: str) -> int:
        """Publish ``df`` stored as one folder per value of ``column`` (not kept as a column)."""
        base = self.versions()
        part = self._write_part(df, partition_by=column)
        leaves = self._leaves(part, column)
        return self.commit(sorted(leaves.values()), df.drop(column).schema,
                            base[-1] if base else None, {"partitions": leaves, "partition_column": column})

    def replace_partitions(self, df: DataFrame, column: str, values: list) -> int:
        """Replace the folders of ``values`` with ``df``'s rows; other folders stay as they are."""
        base = self.versions()
        prev = self.manifest(base[-1])
        part = self._write_part(df, partition_by=column)
        leaves = {k: v for k, v in prev["partitions"].items() if k not in {str(x) for x in values}}
        leaves.update(self._leaves(part, column))
        return self.commit(sorted(leaves.values()), df.drop(column).schema, base[-1],
                            {"partitions": leaves, "partition_column": column})

    def read_partitions(self, values: list) -> DataFrame:
        m = self.current_manifest()
        schema = StructType.fromJson(m["schema"])
        paths = [f"{self.path}/{m['partitions'][str(v)]}" for v in values if str(v) in m["partitions"]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write_leaves(self, df: DataFrame, column: str) -> dict[str, str]:
        """Write ``df`` as one folder per value of ``column``, to be put in versions later; returns value and folder."""
        # without this every task would write a file for every value
        return self._leaves(self._write_part(df.hint("rebalance", F.col(column)), column), column)

    def read_leaves(self, leaves: dict[str, str], schema: StructType) -> DataFrame:
        """What one call of :meth:`write_leaves` wrote, with the schema that it was given."""
        if not leaves:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{next(iter(leaves.values())).split('/')[0]}")

    def with_parts(self, parts: list[str], schema: StructType, base: int | None, tag: dict | None = None) -> Draft:
        """A version that consists of folders written before, to follow the version ``base``."""
        return Draft(self, None, parts, schema, base, dict(tag or {}))

    def with_slices(self, slices: dict[str, str | None], schema: StructType, tag: dict | None = None) -> Draft:
        """A version in which the named slices are these folders, and those given as None are gone."""
        base = self.versions()
        held = {**self.slices(), **{k: [v] if v else [] for k, v in slices.items()}}
        held = {k: v for k, v in held.items() if v}
        return Draft(self, None, _all(held), schema, base[-1] if base else None, {"slices": held, **(tag or {})})

    def files(self, parts: list[str], schema: StructType) -> list[str]:
        """The data files of these parts, each as a part of its own."""
        if not parts:
            return []
        start = f"{fs.path_in_store(self.spark, self.path)}/"
        own = lambda f: f.split(start, 1)[1] if start in f else f
        return sorted(own(f) for f in self.scan(parts, schema).inputFiles())

    def _own_name(self, address: Column) -> Column:
        """The part that :meth:`files` gives for a file's address."""
        start = f"{fs.path_in_store(self.spark, self.path)}/"
        at = F.instr(address, start)
        return F.when(at > 0, F.substring(address, at + F.lit(len(start)), F.length(address))).otherwise(address)

    def files_with(self, parts: list[str], schema: StructType, pick: Callable[[DataFrame], DataFrame]) -> set[str]:
        """Those files of the parts of which ``pick`` takes a row."""
        if not parts:
            return set()
        rows = self.scan(parts, schema).withColumn("file__", self._own_name(F.input_file_name()))
        return {r[0] for r in pick(rows).select("file__").distinct().collect()}

    def replace_keys(self, keys: DataFrame, on: tuple[str, ...], rows: DataFrame, final: Column, keep: set[str],
                     tag: dict | None = None) -> Draft:
        """A version with ``rows`` in place of all rows of these keys, outside the parts ``keep``.

        Only files that hold such a row are written again; all others are taken over as they are.
        """
        version = self.versions()[-1]
        m = self.manifest(version)
        schema, was_final = StructType.fromJson(m["schema"]), set(m.get("final", []))
        kept: dict[bool, list[str]] = {True: [p for p in m["parts"] if p in keep], False: []}
        others: list[DataFrame] = []
        for settled in (True, False):
            parts = [p for p in m["parts"] if p not in keep and (p in was_final) == settled]
            touched = self.files_with(parts, schema, lambda rows: rows.join(keys, list(on), "left_semi"))
            kept[settled] += [f for f in self.files(parts, schema) if f not in touched]
            if touched:
                others.append(self.scan(sorted(touched), schema).join(keys, list(on), "left_anti"))
        fresh = reduce(DataFrame.unionByName, [rows, *others]).select(*schema.names)
        part = self._write_part(fresh.withColumn("final__", final), "final__")
        leaves = self._leaves(part, "final__")
        done = kept[True] + [p for v, p in leaves.items() if v == "true"]
        rest = kept[False] + [p for v, p in leaves.items() if v != "true"]
        return Draft(self, part, done + rest, schema, version, {**(tag or {}), "final": done})

    def slices(self) -> dict[str, list[str]]:
        """The parts of each slice of the current version."""
        m = self.current_manifest()
        return dict(m.get("slices", {})) if m else {}

    # ---------------------------------------------------------------- removal
    def retire(self, versions: list[int]) -> list[str]:
        """Make old versions unreadable, then remove the data that no other version uses; returns what :meth:`sweep` leaves.

        What a retired version consisted of stays on record, so after a stop the removal can be run again.
        """
        for v in versions:
            fs.create_exclusive(self.spark, f"{self.path}/{_RETIRED}/{v:012d}", "")
        return self.sweep()

    def sweep(self) -> list[str]:
        """Remove data of retired versions alone, as far as this process wrote it; returns the paths of the rest, for an operator to remove."""
        readable, left = self.versions(), []
        live = {p for v in readable for p in self.manifest(v)["parts"]}
        gone = {p for n in fs.list_names(self.spark, f"{self.path}/{_RETIRED}") for p in self.manifest(int(n))["parts"] if ":/" not in p} - live
        for folder in sorted({p.split("/")[0] for p in gone}):
            used = {p for p in live if p.split("/")[0] == folder}
            stale = [folder] if not used else [f"{folder}/{f}" for f in fs.list_files(self.spark, f"{self.path}/{folder}")
                                               if not any(f"{folder}/{f}" == p or f"{folder}/{f}".startswith(p + "/") for p in used)]
            for path in (f"{self.path}/{p}" for p in stale):
                if fs.made_here(path):
                    fs.delete(self.spark, path)
                elif fs.exists(self.spark, path):
                    left.append(path)
        return left

    def erase(self, holds: Callable[[DataFrame, str], DataFrame], tag: dict | None = None) -> tuple[int, list[str]]:
        """Remove rows from every version; returns how many the current one lost, and what :meth:`sweep` leaves.

        ``holds(rows, how)`` joins rows with those to erase, ``how`` being ``left_semi`` or ``left_anti``. Only files that hold
        such a row are written again, without it. Older versions with such a file are retired.
        """
        *older, version = self.versions()
        m = self.manifest(version)
        schema, n = StructType.fromJson(m["schema"]), 0
        touched = self.files_with(m["parts"], schema, lambda rows: holds(rows, "left_semi"))
        if touched:
            n = holds(self.scan(sorted(touched), schema), "left_semi").count()
            groups = {("slice", k): v for k, v in m.get("slices", {}).items()} or {
                ("final", ""): [p for p in m["parts"] if p in set(m.get("final", []))], ("rest", ""): [p for p in m["parts"] if p not in set(m.get("final", []))]}
            files = {g: self.files(parts, schema) for g, parts in groups.items()}
            group_of = self.spark.createDataFrame([(f, i) for i, g in enumerate(files) for f in files[g] if f in touched], "file__ string, group__ int")
            rows = self.scan(sorted(touched), schema).withColumn("file__", self._own_name(F.input_file_name()))
            part = self._write_part(holds(rows, "left_anti").join(F.broadcast(group_of), "file__").select(*schema.names, "group__"), "group__")
            leaves = self._leaves(part, "group__")
            now = {g: [f for f in files[g] if f not in touched] + [leaves[str(i)] for i in range(len(files)) if i == k and str(i) in leaves]
                   for k, g in enumerate(files)}
            extra = {k: v for k, v in m.items() if k not in ("parts", "schema", "partitions", "stage", "batch_id", "run_key", "runs")} | (tag or {})
            if "slices" in m:
                extra["slices"] = {name: parts for (_, name), parts in now.items() if parts}
            elif "final" in m:
                extra["final"] = now["final", ""]
            self.commit(_all(now), schema, version, extra)
            older.append(version)
        held = lambda v: self.files_with(self.manifest(v)["parts"], StructType.fromJson(self.manifest(v)["schema"]), lambda rows: holds(rows, "left_semi"))
        return n, self.retire([v for v in older if held(v)])

    def _leaves(self, part: str, column: str) -> dict:
        names = fs.list_names(self.spark, f"{self.path}/{part}")
        return {n.split("=", 1)[1]: f"{part}/{n}" for n in names if n.startswith(column + "=")}

    def replace_slice(self, df: DataFrame, slice_column: str, slice_value: str,
                      reset: bool = False, tag: dict | None = None) -> int:
        return self.write_slice(df, slice_column, slice_value, reset, tag).commit()

    def write_slice(self, df: DataFrame, slice_column: str, slice_value: str,
                    reset: bool = False, tag: dict | None = None) -> Draft:
        """Replace the rows of one slice (one value of ``slice_column``), to be committed later.

        Each slice is stored in its own part, so replacing it swaps one part in
        the manifest and leaves every other slice's files untouched.
        """
        base = self.versions()
        slices = {} if reset else self.slices()
        part = self._write_part(df)
        slices[slice_value] = [part]
        extra = {"slices": slices, "slice_column": slice_column, **(tag or {})}
        return Draft(self, part, _all(slices), df.schema, base[-1] if base else None, extra)
