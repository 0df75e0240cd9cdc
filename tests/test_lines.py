"""Raw landing-line parsing against a plain Python parser written from the feed rules."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from scdflow.jobs import lines as jobs
from scdflow.jobs.params import RUN
from scdflow.plans.pipeline import Warehouse, lines_stage
from scdflow.sources import workspace
from scdflow.spec import CUSTOMER

STD = ["customer_id", "first_name", "last_name", "email", "phone", "load_date"]


def fields(text):
    out, i, n = [], 0, len(text)
    while True:
        if text.startswith('"', i):
            j = text.find('"', i + 1)
            if j != -1 and (j + 1 == n or text[j + 1] == ","):
                out.append((text[i:j + 1], True))
                i = j + 1
                if i == n:
                    return out
                i += 1
                continue
        j = text.find(",", i)
        if j == -1:
            out.append((text[i:], False))
            return out
        out.append((text[i:j], False))
        i = j + 1


def parse(table):
    by_file = defaultdict(list)
    for f, no, line in zip(table["file_name"], table["line_no"], table["line"]):
        by_file[f.as_py()].append((no.as_py(), line.as_py()))
    rows, bad, headers = [], [], {}
    for f, ls in by_file.items():
        ls.sort()
        header = None
        first = [v for v, _ in fields(ls[0][1][:-1] if ls[0][1].endswith("\r") else ls[0][1])]
        names = [(v[1:-1] if len(v) >= 2 and v[0] == v[-1] == '"' else v).lstrip("\ufeff").lower()
                 for v in first]
        if ls[0][0] == 1 and names and names[0] == "customer_id":
            header = names
        headers[f] = header
        for no, line in ls:
            if header is not None and no == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            fs = fields(text)
            vals = [v[1:-1] if q else v for v, q in fs]
            order = header or STD
            rec = {c: None for c in STD}
            for c in STD:
                if c in order and order.index(c) < len(vals):
                    rec[c] = vals[order.index(c)] or None
            rows.append((f, no, *[rec[c] for c in STD]))
            unbalanced = any('"' in v and not q for v, q in fs)
            expected = len(header) if header else 6
            reason = "UNBALANCED_QUOTE" if unbalanced else ("FIELD_COUNT" if len(vals) != expected else None)
            if reason:
                bad.append((f, no, line, len(vals), expected, reason))
    return rows, bad, headers


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, tables_root):
    d = f"{tables_root}/{request.param}"
    return d, parse(pq.read_table(f"{d}/landing_lines.parquet"))


def test_csv_scan(spark, scale):
    d, (rows, _, _) = scale
    assert Counter(tuple(r) for r in jobs.csv_scan(spark, d).collect()) == Counter(rows)


def test_malformed_rows(spark, scale):
    d, (_, bad, _) = scale
    assert Counter(tuple(r) for r in jobs.malformed_rows(spark, d).collect()) == Counter(bad)


def test_only_well_formed_lines_reach_bronze(spark, scale):
    d, (rows, bad, _) = scale
    wh = Warehouse(spark, workspace(spark, "screened"))
    counts = lines_stage(wh, spark.read.parquet(f"{d}/landing_lines.parquet"), CUSTOMER, RUN)
    refused = {b[:2] for b in bad}
    good = Counter((*r[2:], r[0]) for r in rows if r[:2] not in refused)
    assert Counter(tuple(r) for r in wh.bronze.read().select(*CUSTOMER.columns, "source_file").collect()) == good
    assert (counts["accepted"], counts["rejected"]) == (good.total(), len(bad))


def test_schema_validation_statuses(spark, scale):
    d, (_, _, headers) = scale
    got = {(r["file_name"], r["column_name"]): (r["position"], r["status"])
           for r in jobs.schema_validation(spark, d).collect()}
    for f, h in headers.items():
        for i, c in enumerate(STD):
            if h is None:
                assert got[(f, c)] == (None, "NO_HEADER")
            elif c in h:
                assert got[(f, c)] == (h.index(c) + 1, "OK" if h.index(c) == i else "MOVED")
            else:
                assert got[(f, c)] == (None, "MISSING")
        for i, c in enumerate(h or []):
            if c not in STD:
                assert got[(f, c)] == (i + 1, "UNEXPECTED")


def test_drift_keeps_shared_values(spark, scale):
    d, (rows, _, _) = scale
    drift = jobs.schema_drift_ingest(spark, d)
    assert drift.columns[-1] == "middle_name"
    got = Counter(tuple(r)[:-1] for r in drift.collect())
    assert got == Counter(rows)


def test_schema_evolution_without_new_column_equals_safe_merge(spark, scale):
    from pyspark.sql import functions as F
    from scdflow.jobs.params import RUN
    from scdflow.operators.ingest import with_lineage
    from scdflow.operators.quality import split_safe
    from scdflow.operators.scd2 import merge_safe
    from scdflow.sources import load_table
    from scdflow.spec import CUSTOMER
    d, _ = scale
    wide = jobs.scd2_merge_schema_evolution(spark, d)
    assert wide.columns[-1] == "middle_name"
    base = jobs.csv_scan(spark, d)
    split = split_safe(with_lineage(base, CUSTOMER, RUN, F.col("file_name")), CUSTOMER)
    plain = merge_safe(load_table(spark, d, "customer_history"), split.accepted, CUSTOMER, RUN)
    assert Counter(tuple(r) for r in wide.drop("middle_name").collect()) == \
        Counter(tuple(r) for r in plain.collect())
