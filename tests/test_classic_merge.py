"""The classic merge against its rules written out in plain Python."""

import datetime as dt
import itertools
from collections import Counter
from dataclasses import replace

import pytest

from scdflow.operators.scd2 import merge_parity
from scdflow.spec import CUSTOMER, OPEN_EXPIRY, PARITY, RunContext
from tests.fixtures import FEED_COLUMNS

HUB_COLUMNS = FEED_COLUMNS + ", source_file string, load_timestamp timestamp, batch_id string, effective_date date, expiry_date date, is_current string"
RUN = RunContext("RUN_20240301_000000", dt.date(2024, 3, 1))
BEFORE = dt.datetime(2024, 1, 1)


def _hub_row(key, name, phone, current="Y"):
    return (key, name, "Voss", "i@x.example", phone, "2024-01-01", "old.csv", BEFORE, "RUN_OLD", BEFORE.date(), OPEN_EXPIRY, current)


def _feed_row(key, name, phone):
    return (key, name, "Voss", "i@x.example", phone, "2024-03-01")


# Made-up rows: 1 has several open and feed rows, 2 only a closed one, 3 and 4 NULL phones, 5 the same phone under another name, 6 is new,
# 7 is in no feed, and some rows have no key.
HUB = [_hub_row("1", "Ira", "a"), _hub_row("1", "Ira", "b"), _hub_row("1", "Ira", "a"), _hub_row("2", "Noor", "a", "N"), _hub_row("3", "Mika", None),
       _hub_row("4", "Remy", "a"), _hub_row("5", "Sol", "a"), _hub_row("7", "Kim", "a"), _hub_row(None, "Lee", "a")]
FEED = [_feed_row("1", "Ira", "b"), _feed_row("1", "Ira", "c"), _feed_row("2", "Noor", "b"), _feed_row("3", "Mika", "a"), _feed_row("4", "Remy", None),
        _feed_row("5", "Sola", "a"), _feed_row("6", "Ana", "a"), _feed_row("6", "Ana", "a"), _feed_row(None, "Lee", "b")]


def _merged(options):
    """Phone is column 4; with all columns tracked, the name (1) counts too."""
    places = (1, 2, 3, 4) if options.tracked_all else (4,)
    known = lambda v: options.null_safe or v is not None
    differ = lambda o, n: any(o[i] != n[i] and known(o[i]) and known(n[i]) for i in places)
    opened = lambda n: (*n, PARITY.incremental_source_label, dt.datetime(2024, 3, 1), RUN.batch_id, RUN.run_date, OPEN_EXPIRY, "Y")
    current = [o for o in HUB if o[-1] == "Y"]
    pairs = [(o, n) for o, n in itertools.product(current, FEED) if o[0] is not None and o[0] == n[0] and differ(o, n)]
    out = Counter((*o[:-2], RUN.run_date, "N") for o, _ in pairs) + Counter(opened(n) for _, n in pairs)
    out.update(o for o in current if o[0] not in {p[0] for p, _ in pairs})
    out.update(opened(n) for n in FEED if n[0] is None or n[0] not in {o[0] for o in HUB})
    out.update(o for o in HUB if options.keep_history and o[-1] != "Y")
    return out


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("tracked_all", [False, True])
def test_merge(spark, null_safe, tracked_all):
    options = replace(PARITY, null_safe=null_safe, tracked_all=tracked_all, keep_history=tracked_all)
    got = merge_parity(spark.createDataFrame(HUB, HUB_COLUMNS), spark.createDataFrame(FEED, FEED_COLUMNS), CUSTOMER, RUN, options)
    assert Counter(map(tuple, got.collect())) == _merged(options)


def test_rows_are_paired_once(spark):
    got = merge_parity(spark.createDataFrame(HUB, HUB_COLUMNS), spark.createDataFrame(FEED, FEED_COLUMNS), CUSTOMER, RUN, PARITY)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("Join Inner"), plan.count("Join LeftAnti")) == (1, 2)
