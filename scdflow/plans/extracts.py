"""Merge complete extracts: each holds every customer of its source, so one that is missing has left.

All files of a calendar month are one extract. It is merged on the month's last file date, and the same merge closes the
open versions of all keys that the extract lacks. A key that returns later opens a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scdflow.functions import file_date
from scdflow.plans.pipeline import Warehouse, merge_stage
from scdflow.spec import CUSTOMER, SAFE, EntitySpec, RunContext


def apply_extracts(wh: Warehouse, landing: DataFrame, spec: EntitySpec = CUSTOMER) -> DataFrame:
    """Merge the extract of every month in ``landing`` that isn't merged yet, in order; returns the hub.

    Months without files close nothing; files without a date belong to no extract.
    """
    month = F.trunc(file_date("file_name"), "MM")
    ends = landing.groupBy(month.alias("month")).agg(F.max(file_date("file_name")).alias("end")).filter("month IS NOT NULL").collect()
    for r in sorted(ends, key=lambda r: r["month"]):
        merge_stage(wh, landing.filter(month == F.lit(r["month"])), spec, RunContext.for_day(r["end"]), SAFE, complete=True)
    return wh.hub.read()
