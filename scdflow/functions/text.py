"""Text rules of the customer feed.

All of them are built from Spark's own expressions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from scdflow.spec import EntitySpec, MergeOptions


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip U+0020 at both ends only; tabs and no-break spaces stay, '  ' gives ''."""
    return F.trim(_c(c))


def cleanse(c: str | Column) -> Column:
    """Trim spaces, then turn a value left empty into NULL."""
    return F.nullif(F.trim(_c(c)), F.lit(""))


def email_domain(email: str | Column) -> Column:
    """Text after the first '@' up to the next '@' or the end.

    ``'a@b@c'`` gives ``'b'``, ``'a@'`` gives ``''``; NULL without an '@'.
    """
    return F.get(F.split(_c(email), "@", -1), 1)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space, skipping NULLs but not ''."""
    return F.concat_ws(" ", _c(first), _c(last))


def phone_status(phone: str | Column) -> Column:
    return F.when(_c(phone).isNull(), F.lit("MISSING")).otherwise(F.lit("AVAILABLE"))


def rejected(spec: EntitySpec) -> Column:
    """A row lacks its key or one of the required columns."""
    cols = [*spec.keys] + [c for c, _ in spec.required]
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def reject_reason(spec: EntitySpec, options: MergeOptions) -> Column:
    """First missing required column names the reason; a missing key comes last.

    Without ``key_missing_reason`` a row that lacks only its key gets NULL,
    as the classic pipeline did.
    """
    rules = list(spec.required)
    if options.key_missing_reason:
        rules += [(key, spec.key_reason) for key in spec.keys]
    expr = None
    for column, reason in rules:
        expr = (F.when(F.col(column).isNull(), F.lit(reason)) if expr is None
                else expr.when(F.col(column).isNull(), F.lit(reason)))
    return expr if expr is not None else F.lit(None).cast("string")


def null_safe_differs(left: Column, right: Column) -> Column:
    """TRUE when the values differ, NULL counting as a value."""
    return ~left.eqNullSafe(right)
