"""Merges of complete extracts against a plain Python version, and against the laws they keep on real feeds."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from scdflow.functions import cleanse, file_date
from scdflow.jobs.layers import seeded
from scdflow.plans.extracts import apply_extracts
from scdflow.plans.pipeline import Warehouse, merge_stage
from scdflow.sources import load_table, workspace
from scdflow.spec import CUSTOMER, SAFE, RunContext

OPEN = dt.date(9999, 12, 31)


def test_customers_leave_and_return(spark):
    # Made-up extracts of five months, one of them without files; customers come and go, and some rows lack an email.
    chance, rows, want, now = random.Random(5), [], Counter(), {}
    for month in (1, 2, 4, 5, 6):
        end, seen = dt.date(2024, month, 20), set()
        for key in map(str, range(40)):
            if chance.random() < 0.3:
                continue
            phone, email = chance.choice("123"), chance.choice(["a@b.c", "a@b.c", "a@b.c", None])
            day = 20 if key == "0" else chance.randrange(1, 21)
            rows.append((f" {key} ", "Ann", "Lee", email, phone, f"2024-{month:02}-01", f"/in/2024-{month:02}-{day:02}/f.csv"))
            seen.add(key)
            if email and now.get(key, (None,))[0] != phone:
                if key in now:
                    want[(key, *now[key], end, "N")] += 1
                now[key] = (phone, end)
        rows.append((None, "No", "Key", "a@b.c", "1", "2024-01-01", f"/in/2024-{month:02}-20/f.csv"))
        for key in set(now) - seen:
            want[(key, *now.pop(key), end, "N")] += 1
    want.update((key, *version, OPEN, "Y") for key, version in now.items())
    landing = spark.createDataFrame(rows, "customer_id string, first_name string, last_name string, email string, phone string, "
                                          "load_date string, file_name string")
    got = apply_extracts(Warehouse(spark, workspace(spark, "extracts")), landing)
    assert Counter(map(tuple, got.select("customer_id", "phone", "effective_date", "expiry_date", "is_current").collect())) == want


def test_open_keys_are_in_the_last_extract(spark, small):
    landing = load_table(spark, small, "customer_landing")
    wh = seeded(spark, small, "extracts")
    hub = apply_extracts(wh, landing)
    end = landing.agg(F.max(file_date("file_name"))).first()[0]
    last = landing.filter(F.trunc(file_date("file_name"), "MM") == F.lit(end.replace(day=1)))
    current = hub.filter("is_current = 'Y' AND customer_id IS NOT NULL").select("customer_id")
    assert current.count() > 0
    assert current.join(last.select(cleanse("customer_id").alias("customer_id")), "customer_id", "left_anti").count() == 0
    before = Counter(map(tuple, hub.collect()))
    merge_stage(wh, last, CUSTOMER, RunContext("again", end, RunContext.for_day(end).run_ts), SAFE, complete=True)
    assert Counter(map(tuple, wh.hub.read().collect())) == before
    months = landing.select(F.trunc(file_date("file_name"), "MM").alias("m")).filter("m IS NOT NULL").distinct().count()
    assert wh.audit.read().count() == months + 1
