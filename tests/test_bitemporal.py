"""Every day's knowledge, looked up in the versions, equals the history built from what had arrived by then."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F
from scdflow.operators.bitemporal import known_versions
from tests.fixtures import LANDING_COLUMNS

COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone", "effective_date", "expiry_date"]
START = dt.datetime(2024, 2, 1, 23, 30, tzinfo=dt.timezone.utc)


def _bag(df):
    return Counter(map(tuple, df.select(*COLUMNS).collect()))


def _made_up_feed(spark, n):
    """Late, corrected, repeated and unusable rows of two customers, made up for the test."""
    chance = random.Random(11)
    rows = [(chance.choice("112"), chance.choice(["Ira", "Ira", " Ira", None]), "Voss", "i@x.example", chance.choice(["a", "b", None]),
             chance.choice([f"2024-01-{chance.randrange(1, 9):02d}"] * 9 + ["soon", None]),
             f"landing/{chance.randrange(3)}.csv", START + dt.timedelta(hours=12 * chance.randrange(16))) for _ in range(n)]
    return spark.createDataFrame(rows, LANDING_COLUMNS)


def test_later_arrivals_leave_settled_knowledge(spark):
    landing = _made_up_feed(spark, 60).cache()
    day = START.date() + dt.timedelta(4)
    settled = lambda df: Counter(map(tuple, df.where(F.col("known_to") <= F.lit(day)).collect()))
    early = landing.where(F.col("arrived_at") < F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(1)))
    assert settled(known_versions(early)) == settled(known_versions(landing.orderBy(F.rand(3)))) != Counter()


def test_no_rows(spark):
    assert known_versions(_made_up_feed(spark, 5).limit(0)).count() == 0
