"""Runs over CSV files on disk: line numbers across blocks, quarantine, resuming after a stop, late files."""

from collections import Counter

import pytest

from scdflow.plans.landing_folder import run_landing_folder
from scdflow.plans.pipeline import Warehouse
from scdflow.sources import workspace
from scdflow.sources.landing_files import number_lines, read_lines

HEADER = "customer_id,first_name,last_name,email,phone,load_date\n"


def _put(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def _history(wh):
    return Counter((r["customer_id"], r["phone"], str(r["effective_date"]), r["is_current"], r["source_file"]) for r in wh.hub.read().collect())


@pytest.fixture
def folder(tmp_path):
    # Made-up customers: one changes phone, one line has a field too many, and one file holds nothing that fits.
    row = lambda k, phone, day: f"{k},Ira,Voss,i{k}@x.example,{phone},{day}\n"
    _put(tmp_path, "in/2024-01-01/a b+ü.csv", HEADER + row(1, "a", "2024-01-01") + row(2, "a", "2024-01-01") + row(3, "a,b", "2024-01-01"))
    _put(tmp_path, "in/2024-01-02/b.csv", HEADER + row(1, "b", "2024-01-02") + row(1, "b", "2024-01-02"))
    _put(tmp_path, "in/2024-01-03/c.csv", HEADER + "1,2\n")
    _put(tmp_path, "in/undated.csv", HEADER + row(9, "x", "2024-01-01"))
    return tmp_path


EXPECTED = Counter({("1", "a", "2024-01-01", "N", "in/2024-01-01/a b+ü.csv"): 1, ("2", "a", "2024-01-01", "Y", "in/2024-01-01/a b+ü.csv"): 1,
                    ("1", "b", "2024-01-02", "Y", "in/2024-01-02/b.csv"): 1})


def test_all_layers(spark, folder):
    wh = Warehouse(spark, workspace(spark, "folder"))
    run_landing_folder(wh, str(folder))
    assert _history(wh) == EXPECTED
    assert sorted((r["file_name"], r["line_no"], r["reason"]) for r in wh.quarantine.read().collect()) == [
        ("in/2024-01-01/a b+ü.csv", 4, "FIELD_COUNT"), ("in/2024-01-03/c.csv", 2, "FIELD_COUNT")]
    assert wh.bronze.read().count() == 4 and wh.mart.read().count() == 2
    audit = Counter((r["job_name"], r["batch_id"], r["input_count"], r["rejected_count"]) for r in wh.audit.read().collect())
    assert len(audit) == 9 and audit["customer_bronze", "RUN_20240101_000000", 3, 1] == audit["customer_scd2", "RUN_20240102_000000", 2, 0] == 1


@pytest.mark.parametrize("stage", ["bronze", "merge", "mart"])
def test_stopped_runs_resume(spark, folder, stage):
    root, stops = workspace(spark, "folder"), []

    def stop(name):
        if name == stage and len(stops) < 2:
            stops.append(name)
            raise RuntimeError("stopped (made up for the test)")
    for _ in range(2):
        with pytest.raises(RuntimeError):
            run_landing_folder(Warehouse(spark, root, after_commit=stop), str(folder))
    wh = Warehouse(spark, root)
    run_landing_folder(wh, str(folder))
    assert _history(wh) == EXPECTED
    assert wh.audit.read().where("status = 'SUCCESS'").count() == 9


def test_new_and_late_files(spark, folder, caplog):
    wh = Warehouse(spark, workspace(spark, "folder"))
    run_landing_folder(wh, str(folder))
    versions = wh.hub.versions()
    run_landing_folder(wh, str(folder))
    assert wh.hub.versions() == versions
    _put(folder, "in/2024-01-02/late.csv", HEADER + "7,A,B,a@x.example,z,2024-01-02\n")
    _put(folder, "in/2024-01-04/d.csv", HEADER + "8,A,B,a@x.example,z,2024-01-04\n")
    run_landing_folder(wh, str(folder))
    assert _history(wh) == EXPECTED + Counter({("8", "z", "2024-01-04", "Y", "in/2024-01-04/d.csv"): 1})
    assert "late.csv" in caplog.text


def test_line_numbers_across_blocks(spark, tmp_path):
    for name, n in (("a.txt", 3_000), ("b.txt", 1), ("c.txt", 700)):
        _put(tmp_path, f"in/{name}", "".join(f"{name} {i}\r\n" for i in range(1, n + 1)))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read_lines(spark, str(tmp_path), ["in/a.txt", "in/b.txt", "in/c.txt"]).write.parquet(f"{tmp_path}/stored")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    stored = spark.read.parquet(f"{tmp_path}/stored")
    assert stored.select("file_name", "block").distinct().count() > 10
    rows = number_lines(stored).collect()
    assert len(rows) == 3_701 and all(r.line == f"{r.file_name[3:]} {r.line_no}\r" for r in rows)
