"""Date and time rules.

Every expression here is independent of the session time zone: UTC dates and
clock times are computed from epoch microseconds, not from the session's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_FOLDER_DATE = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def strict_iso_date(c: str | Column) -> Column:
    """The value as a date when it is a valid date written exactly yyyy-MM-dd, else NULL."""
    c = _c(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def file_date(file_name: str | Column) -> Column:
    """Date of the yyyy-MM-dd folder in a landing file path."""
    return strict_iso_date(F.regexp_extract(_c(file_name), _FOLDER_DATE, 1))


def utc_midnight(day: str | Column) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_c(day)).cast("long") * F.lit(_DAY_MICROS))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_DAY_MICROS)).cast("int"))


def utc_batch_id(ts: str | Column) -> Column:
    """Run id ``RUN_yyyyMMdd_HHmmss`` of a timestamp, in UTC."""
    ts = _c(ts)
    secs = F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86_400))
    return F.format_string(
        "RUN_%s_%02d%02d%02d",
        F.date_format(utc_date(ts), "yyyyMMdd"),
        (secs / 3600).cast("int"),
        ((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    )


def month_text(day: str | Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_c(day), "yyyy-MM")
