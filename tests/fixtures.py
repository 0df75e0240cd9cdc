"""Hand-made feeds for the golden scenario and the edge cases (made up for the tests)."""

import datetime as dt

from scdflow.spec import RunContext

FEED_COLUMNS = "customer_id string, first_name string, last_name string, email string, phone string, load_date string"
LANDING_COLUMNS = FEED_COLUMNS + ", file_name string, arrived_at timestamp"

INITIAL = [
    ("1", "Ira", "Voss", "ira@north.example", "555-0101", "2024-01-01"),
    ("1", "Ira", "Voss", "ira@north.example", "555-0101", "2024-01-01"),
    ("2", "Noor ", "Haddad", "noor@south.example", "555-0102", "2024-01-01"),
    ("3", None, "Okafor", "ok@east.example", "555-0103", "2024-01-01"),
    ("4", "Mika", "Sato", None, "555-0104", "2024-01-01"),
    ("5", "Remy", "Blanc", "remy@west.example", "555-0105", "2024-01-01"),
]
INCREMENTAL = [
    ("1", "Ira", "Voss", "ira@north.example", "555-0199", "2024-01-02"),
    ("2", "Noor", "Haddad", "noor@south.example", "555-0102", "2024-01-02"),
    ("5", "Remy", "Blanc", "remy@west.example", "555-0105", "2024-01-02"),
    ("6", "Sol", "Reyes", "sol@north.example", "555-0106", "2024-01-02"),
]

DAY1 = RunContext("RUN_20240101_000000", dt.date(2024, 1, 1))
DAY2 = RunContext("RUN_20240101_000000", dt.date(2024, 1, 2))


def landing(spark, rows, file_name, arrived=None):
    arrived = arrived or dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([r + (file_name, arrived) for r in rows], LANDING_COLUMNS)
