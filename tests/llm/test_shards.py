"""Shards hold every row once, in gapless slots, with nearly equal bytes."""

import zlib
from collections import defaultdict

from scdflow.llm.shards import balanced_shards, shard_documents
from scdflow.sources import load_table


def _check(rows, shards, within):
    own = defaultdict(list)
    for r in rows:
        own[r.shard].append(r)
    for members in own.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    bytes_ = [sum(r.size for r in own[s]) for s in range(shards)]
    assert max(bytes_) - min(bytes_) <= within, sorted(bytes_)


def test_real_documents(spark, tables_root):
    docs = load_table(spark, f"{tables_root}/sf0.1", "documents")
    rows = balanced_shards(docs).collect()
    want = {r.doc_id: (len(r.text.encode()) + 16, zlib.crc32(r.text.encode())) for r in docs.collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == want and len(rows) == len(want)
    assert {r.shard for r in rows} == set(range(40))
    _check(rows, 40, 0.06 * sum(r.size for r in rows) / 40)


def test_columns_of_any_name_stay(spark):
    names = ["start", "part", "stretch", "inside", "n", "axis_0"]
    docs = spark.createDataFrame([(i, 10, *(f"{c}{i}" for c in names)) for i in range(50)], ", ".join(["doc_id long", "size long", *(f"{c} string" for c in names)]))
    got = shard_documents(docs, ["size", "part"], 4)
    assert all(r[c] == f"{c}{r.doc_id}" for r in got.collect() for c in names) and got.count() == 50


def test_equal_and_odd_rows(spark):
    # Rows are made up: one frequent value, nulls, repeats, and fewer rows than shards.
    rows = [(i, 100, "same" if i % 3 else None, 7) for i in range(3_000)] + [(5, 100, "same", 7), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string, shard int")
    got = shard_documents(docs, ["source", "size"], 7).collect()
    assert len(got) == len(rows)
    _check(got, 7, 300)
    few = shard_documents(docs.limit(3), ["source"], 7).collect()
    assert len(few) == 3 and all(0 <= r.shard < 7 for r in few)
    assert shard_documents(docs.limit(0), ["source"], 7).count() == 0
