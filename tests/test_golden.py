"""The golden scenario end to end through published layers, under both rule sets."""

import datetime as dt

import pytest

from scdflow.plans.pipeline import Warehouse, bronze_stage, hub_stage, merge_stage, mart_stage
from scdflow.sources import workspace
from scdflow.spec import CUSTOMER, PARITY, SAFE, RunContext
from tests.fixtures import DAY1, DAY2, INCREMENTAL, INITIAL, landing

OPEN = dt.date(9999, 12, 31)
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

EXPECTED_HUB = sorted([
    ("1", "555-0101", "2024-01-01", D1, D2, "N"),
    ("1", "555-0199", "2024-01-02", D2, OPEN, "Y"),
    ("2", "555-0102", "2024-01-01", D1, OPEN, "Y"),
    ("5", "555-0105", "2024-01-01", D1, OPEN, "Y"),
    ("6", "555-0106", "2024-01-02", D2, OPEN, "Y"),
])
EXPECTED_MART = sorted([
    ("1", "Ira Voss", "ira@north.example", "north.example", "555-0199", "AVAILABLE", D2),
    ("2", "Noor Haddad", "noor@south.example", "south.example", "555-0102", "AVAILABLE", D1),
    ("5", "Remy Blanc", "remy@west.example", "west.example", "555-0105", "AVAILABLE", D1),
    ("6", "Sol Reyes", "sol@north.example", "north.example", "555-0106", "AVAILABLE", D2),
])


def _run(spark, options):
    wh = Warehouse(spark, workspace(spark, "golden"))
    bronze_stage(wh, landing(spark, INITIAL, "landing/customer/2024-01-01/a.csv"), CUSTOMER, DAY1)
    hub_stage(wh, CUSTOMER, DAY1, options)
    merge_stage(wh, landing(spark, INCREMENTAL, "landing/customer/2024-01-02/b.csv"),
                CUSTOMER, DAY2, options)
    mart_stage(wh, CUSTOMER, DAY2)
    return wh


def _check(wh):
    hub = sorted(tuple(r) for r in wh.hub.read().select(
        "customer_id", "phone", "load_date", "effective_date", "expiry_date", "is_current").collect())
    assert hub == EXPECTED_HUB
    assert sorted(tuple(r) for r in wh.mart.read().collect()) == EXPECTED_MART


def test_golden_parity(spark):
    wh = _run(spark, PARITY)
    _check(wh)
    audit = {r["job_name"]: r for r in wh.audit.read().collect()}
    assert [(audit[j]["input_count"], audit[j]["accepted_count"], audit[j]["rejected_count"],
             audit[j]["status"]) for j in ("customer_bronze", "customer_hub", "customer_scd2",
                                            "customer_mart")] == [
        (6, 6, 0, "SUCCESS"), (6, 3, 2, "SUCCESS"), (4, 5, 0, "SUCCESS"), (5, 4, 0, "SUCCESS")]
    rejects = sorted((r["customer_id"], r["reject_reason"]) for r in wh.reject.read().collect())
    assert rejects == [("3", "NAME_MISSING"), ("4", "EMAIL_MISSING")]


def test_golden_safe(spark):
    wh = _run(spark, SAFE)
    _check(wh)


def _layers(wh):
    return [sorted(map(str, layer.read().collect())) for layer in (wh.bronze, wh.reject, wh.hub)]


def test_failed_merge_changes_no_layer(spark):
    wh = _run(spark, SAFE)
    before = _layers(wh)
    late = RunContext.for_day(dt.date(2023, 12, 31))  # earlier than the open versions, so it is refused
    with pytest.raises(Exception, match="precedes an open version"):
        merge_stage(wh, landing(spark, INITIAL, "landing/customer/2023-12-31/c.csv"), CUSTOMER, late, SAFE)
    assert _layers(wh) == before


def test_merges_keep_the_files_of_closed_versions(spark):
    wh = _run(spark, SAFE)
    closed = wh.hub.manifests()[-1]["final"]
    assert len(closed) == 1
    merge_stage(wh, landing(spark, INITIAL, "landing/customer/2024-01-03/c.csv"), CUSTOMER,
                RunContext.for_day(dt.date(2024, 1, 3)), SAFE)
    after = wh.hub.current_manifest()
    assert after["final"][:1] == closed and len(after["final"]) == 2
    rows = sorted((r["phone"], r["is_current"]) for r in wh.hub.read().where("customer_id = '1'").collect())
    assert rows == [("555-0101", "N"), ("555-0101", "Y"), ("555-0199", "N")]
    assert after["counts"]["accepted"] == wh.hub.read().count()
    assert wh.hub.read_changing().where("is_current = 'N'").count() == 0


def test_adopted_table_is_read_in_place(spark, small):
    hub = Warehouse(spark, workspace(spark, "adopt")).hub
    hub.adopt(f"{small}/customer_history.parquet")
    assert hub.read().count() == spark.read.parquet(f"{small}/customer_history.parquet").count()
