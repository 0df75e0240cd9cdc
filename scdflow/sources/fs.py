"""Small Hadoop FileSystem helpers, so layers work on any Hadoop-supported store."""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


@lru_cache(maxsize=32)
def _java(jvm, name: str):
    """A Java class; finding one by its name takes a call for each step of the name."""
    found = jvm
    for step in name.split("."):
        found = getattr(found, step)
    return found


def _path(spark: SparkSession, path: str):
    p = _java(_jvm(spark), "org.apache.hadoop.fs.Path")(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


# Java answers longer than its buffer of 8 KB come in two packets, of which the second waits some 40 ms for the first one's receipt
_TEXT_AT_ONCE, _PATHS_AT_ONCE = 2000, 30
_BETWEEN = "\n\n"


def _addresses(spark: SparkSession, paths) -> list[str]:
    """The text of each path of a Java array, fetched many at a time."""
    found, pieces = [], _java(_jvm(spark), "scala.runtime.ScalaRunTime").genericWrapArray(paths)
    for i in range(0, len(paths), _PATHS_AT_ONCE):
        found += str(pieces.slice(i, i + _PATHS_AT_ONCE).mkString(_BETWEEN)).split(_BETWEEN)
    return found


def _below(spark: SparkSession, fs, paths):
    """What lies in these folders, as a Java array of paths; a file stands for itself."""
    return _java(_jvm(spark), "org.apache.hadoop.fs.FileUtil").stat2Paths(fs.listStatus(paths))


def full_address(spark: SparkSession, path: str) -> str:
    """The path with its file system, which stays the same wherever it is read."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toString())


def path_in_store(spark: SparkSession, path: str) -> str:
    """The path without its file system."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toUri().getPath())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(a.rsplit("/", 1)[1] for a in _addresses(spark, _below(spark, fs, p)))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Every file below a folder, as its path from there; names that start with '_' or '.' are left out."""
    fs, root = _path(spark, path)
    if not fs.exists(root):
        return []
    start = len(str(fs.makeQualified(root).toString()).rstrip("/")) + 1
    level, found = _below(spark, fs, root), None
    while (names := _addresses(spark, level)) != found:  # one level of folders deeper each time, until only files are left
        found, level = names, _below(spark, fs, level)
    return sorted(n for n in (a[start:] for a in found) if not any(step[0] in "_." for step in n.split("/")))


def _draft(spark: SparkSession, path: str, text: str):
    """A small file written in full under another name, which readers skip; returns its path."""
    fs, draft = _path(spark, f"{path}.draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return draft


def create_exclusive(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file only if it does not exist yet; False if it does.

    The text is written under another name first and renamed without overwriting, so the file is never
    seen empty or half written. A stop in between leaves only the other name, which readers skip.
    """
    fs, p = _path(spark, path)
    draft = _draft(spark, path, text)
    rename = _java(_jvm(spark), "org.apache.hadoop.fs.Options.Rename")
    context = _java(_jvm(spark), "org.apache.hadoop.fs.FileContext").getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(draft, p, spark.sparkContext._gateway.new_array(rename, 0))
    except Exception:
        fs.delete(draft, False)
        if fs.exists(p):
            return False
        raise
    return True


def create_same(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file of which every writer gives the same text, so that it doesn't matter whose stays.

    It is never seen half written, and costs less than :func:`create_exclusive`.
    """
    fs, p = _path(spark, path)
    draft = _draft(spark, path, text)
    if not fs.rename(draft, p):
        fs.delete(draft, False)
        if not fs.exists(p):
            raise OSError(f"can't create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    written = _java(_jvm(spark), "java.io.StringWriter")()
    try:
        _java(_jvm(spark), "org.apache.commons.io.IOUtils").copy(stream, written, "UTF-8")
    finally:
        stream.close()
    text, start, pieces = written.getBuffer(), 0, []
    left = text.codePointCount(0, text.length())
    while left:
        end = text.offsetByCodePoints(start, min(left, _TEXT_AT_ONCE))
        pieces.append(str(text.substring(start, end)))
        start, left = end, left - min(left, _TEXT_AT_ONCE)
    return "".join(pieces)


_made: set[str] = set()


def note_made(path: str) -> None:
    """Remember a folder that this process wrote; only such folders are ever removed."""
    _made.add(path)


def made_here(path: str) -> bool:
    steps = path.split("/")
    return any("/".join(steps[:i]) in _made for i in range(1, len(steps) + 1))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a path this library created in the current run."""
    fs, p = _path(spark, path)
    fs.delete(p, True)
