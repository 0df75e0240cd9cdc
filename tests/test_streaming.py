"""Streams that stop and go on, on made-up landing files."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from scdflow.sources import workspace
from scdflow.spec import CUSTOMER
from scdflow.streaming.ingest import ingest_stream, read_bronze
from scdflow.streaming.reject_counts import reject_count_stream


def _arrive(folder, number, rows):
    """Put a file of (customer_id, first_name, phone, load_date) rows into the folder as the one that arrived ``number``-th."""
    at = dt.datetime(2024, 1, number, tzinfo=dt.timezone.utc)
    full = [{"customer_id": k, "first_name": fn, "last_name": "V", "email": "a@x.example", "phone": ph, "load_date": d,
             "file_name": f"landing/2024-01-{number:02d}/f.csv", "arrived_at": at} for k, fn, ph, d in rows]
    kinds = [(c, pa.string()) for c in (*CUSTOMER.columns, "file_name")] + [("arrived_at", pa.timestamp("us", "UTC"))]
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(full, pa.schema(kinds)), f"{folder}/{number}.parquet")
    os.utime(f"{folder}/{number}.parquet", (1_700_000_000 + number,) * 2)


def test_counts_are_final_once_the_watermark_passes(spark, tmp_path):
    landing, out = f"{tmp_path}/landing", workspace(spark, "counts")
    run = lambda: reject_count_stream(spark, landing, f"{out}/counts", f"{out}/checkpoint")
    rows = lambda df: {(r.event_date.isoformat()[5:], r.outcome): r.rows for r in df.collect()}
    _arrive(landing, 1, [("1", "A", "x", "2024-01-01"), ("2", None, "x", "2024-01-01"), ("3", "A", "x", " 2024-01-02 "), ("4", "A", "x", "01/02/2024")])
    counts = run()
    assert not counts.final.exists() and rows(counts.open.read()) == {("01-01", "ACCEPTED"): 1, ("01-01", "NAME_MISSING"): 1, ("01-02", "ACCEPTED"): 1}
    _arrive(landing, 2, [("1", "A", "x", "2024-01-09"), ("1", "A", "x", "2024-01-01")])
    assert rows(run().final.read()) == {("01-01", "ACCEPTED"): 2, ("01-01", "NAME_MISSING"): 1}
    _arrive(landing, 3, [("1", "A", "x", "2024-01-01"), ("1", "A", "x", "2024-01-02"), ("1", "A", "x", "2024-01-20")])  # the first is late
    counts = run()
    assert rows(counts.final.read()) == {("01-01", "ACCEPTED"): 2, ("01-01", "NAME_MISSING"): 1, ("01-02", "ACCEPTED"): 2, ("01-09", "ACCEPTED"): 1}
    assert rows(counts.open.read()) == {("01-20", "ACCEPTED"): 1}
    assert counts.read().count() == 5 == run().read().count()


def _micro_batches(checkpoint):
    return len([n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()])
