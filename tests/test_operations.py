"""Atomic publish, restart after a stop, incremental mart and batch slices."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from scdflow.jobs import layers, operations
from scdflow.jobs.params import RUN
from scdflow.operators.profiling import dedup_rows, duplicate_rows_report
from scdflow.operators.quality import split_parity, split_safe
from scdflow.operators.ingest import bronze_from_landing
from scdflow.operators.scd2 import merge_safe
from scdflow.plans.pipeline import Warehouse
from scdflow.sources import Layer, load_table, workspace
from scdflow.spec import CUSTOMER


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_rerun_equals_uninterrupted_run(spark, small):
    assert bag(operations.rerun_after_stop(spark, small)) == bag(layers.full_run_safe(spark, small))


def test_rerun_audit_has_one_success_per_stage(spark, small):
    from scdflow.jobs.params import MERGE_DATE, SPLIT_DATE
    from scdflow.plans.pipeline import full_run, split_by_file_date
    from scdflow.spec import SAFE
    initial, incremental = split_by_file_date(load_table(spark, small, "customer_landing"), SPLIT_DATE)
    root = workspace(spark, "rerun-test")

    def stop(stage):
        if stage in ("hub", "merge"):
            raise operations.RunStopped(stage)
    for _ in range(2):
        with pytest.raises(operations.RunStopped):
            full_run(Warehouse(spark, root, after_commit=stop), initial, incremental, RUN,
                     SPLIT_DATE, MERGE_DATE, SAFE)
    wh = Warehouse(spark, root)
    full_run(wh, initial, incremental, RUN, SPLIT_DATE, MERGE_DATE, SAFE)
    audit = Counter((r["job_name"], r["status"]) for r in wh.audit.read().collect())
    assert audit == Counter({(j, "SUCCESS"): 1 for j in
                             ("customer_bronze", "customer_hub", "customer_scd2", "customer_mart")})


def test_failed_publish_keeps_previous_table(spark, small):
    hub = Layer(spark, workspace(spark, "publish-test"))
    hist = load_table(spark, small, "customer_history")
    hub.publish(hist)
    broken = hist.withColumn("customer_id", F.raise_error(F.lit("disk full (made up for the test)")))
    with pytest.raises(Exception):
        hub.publish(broken)
    assert bag(hub.read()) == bag(hist)


def test_batch_replace_keeps_each_batch_once(spark, small):
    landing = load_table(spark, small, "customer_landing")
    assert bag(operations.bronze_batch_replace(spark, small)) == bag(operations.by_file_date(landing))


def test_staged_publish_is_the_merge(spark, small):
    hist = load_table(spark, small, "customer_history")
    landing = load_table(spark, small, "customer_landing")
    want = merge_safe(hist, split_safe(bronze_from_landing(landing, CUSTOMER, RUN), CUSTOMER).accepted,
                      CUSTOMER, RUN)
    assert bag(operations.staged_publish(spark, small)) == bag(want)


def test_marker_is_never_seen_unfinished(spark, tmp_path):
    from scdflow.sources import fs
    marker = f"{tmp_path}/commits/000000000001"
    assert fs.create_exclusive(spark, marker, '{"rows": 1}')
    assert not fs.create_exclusive(spark, marker, "other")
    assert fs.read_text(spark, marker) == '{"rows": 1}'
    assert fs.list_names(spark, f"{tmp_path}/commits") == ["000000000001"]


def test_stage_counts_match_the_layers(spark, small):
    got = {r["metric"]: r["value"] for r in layers.stage_counts(spark, small).collect()}
    rejects = Counter(r["reject_reason"] for r in layers.reject_rows(spark, small).collect())
    assert (got["name_missing"], got["email_missing"], got["key_only_missing"]) == (
        rejects["NAME_MISSING"], rejects["EMAIL_MISSING"], rejects[None])
    assert got["accepted_rows"] == layers.hub_load(spark, small).count()


def test_files_are_listed_and_read_in_few_calls(spark, tmp_path, monkeypatch):
    from scdflow.sources import fs
    names = [f"day-{i % 7}/файл {i:04d}.csv" for i in range(300)]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("")
    text = "é😀x" * 3000
    (tmp_path / "_long").write_text(text)
    client, answers = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *a, **k: answers.append(send(*a, **k)) or answers[-1])
    assert fs.list_files(spark, str(tmp_path)) == sorted(names)
    assert fs.list_names(spark, f"{tmp_path}/day-0") == sorted(n.split("/")[1] for n in names if n.startswith("day-0/"))
    assert fs.read_text(spark, f"{tmp_path}/_long") == text
    texts = [a for a in answers if isinstance(a, str)]
    assert len(texts) < 300 and max(len(a.encode()) for a in texts) < 8192


def test_validation_shuffles_whole_rows_twice(spark, small):
    """Once to collapse repeats and compare rows of one key and file, once to compare the files' rows."""
    bronze = bronze_from_landing(load_table(spark, small, "customer_landing"), CUSTOMER, RUN)
    plan = split_safe(bronze, CUSTOMER).accepted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_rows_are_spread_before_repeats_are_collapsed(spark, small):
    """So that no task holds all distinct rows of what it reads."""
    landing = load_table(spark, small, "customer_landing")
    for df in (dedup_rows(landing), split_parity(bronze_from_landing(landing, CUSTOMER, RUN), CUSTOMER).distinct, duplicate_rows_report(landing)):
        before_first_shuffle = _plan(df).rsplit("Exchange", 1)[1]
        assert "Scan parquet" in before_first_shuffle and "Aggregate" not in before_first_shuffle


def test_report_of_repeats_shuffles_whole_rows_once(spark, small):
    """The other shuffle carries counts per file."""
    report = duplicate_rows_report(load_table(spark, small, "customer_landing"))
    assert _plan(report).count("Exchange hashpartitioning") == 2


def test_a_batch_is_written_as_one_file(spark, tmp_path):
    # Made-up rows of two batches, which eight tasks read.
    rows = spark.range(0, 800, 1, 8).select("id", F.concat(F.lit("RUN_"), F.col("id") % 2).alias("batch_id"))
    operations.write_batches(rows, str(tmp_path / "bronze"))
    assert Counter(f.parent.name for f in tmp_path.glob("bronze/*/*.parquet")) == {"batch_id=RUN_0": 1, "batch_id=RUN_1": 1}
    operations.write_batches(rows.filter("id < 10 AND id % 2 = 1"), str(tmp_path / "bronze"))
    assert Counter(r["batch_id"] for r in spark.read.parquet(str(tmp_path / "bronze")).collect()) == {"RUN_0": 400, "RUN_1": 5}


def test_lost_rows_are_found_where_repeats_were_collapsed(spark, small):
    """Three shuffles bring equal rows together, one chooses a row per key, and one takes the chosen rows to the others of their file."""
    bronze = bronze_from_landing(load_table(spark, small, "customer_landing"), CUSTOMER, RUN)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _plan(split_safe(bronze, CUSTOMER).rejects).count("Exchange hashpartitioning") == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
