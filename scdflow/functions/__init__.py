"""Column expressions shared by the operators: text cleansing, dates, reasons."""

from scdflow.functions.dates import (
    file_date,
    month_text,
    strict_iso_date,
    utc_batch_id,
    utc_date,
    utc_midnight,
)
from scdflow.functions.text import (
    cleanse,
    email_domain,
    full_name,
    null_safe_differs,
    phone_status,
    reject_reason,
    rejected,
    trim_spaces,
)

__all__ = [
    "cleanse", "email_domain", "file_date", "full_name", "month_text", "null_safe_differs",
    "phone_status", "reject_reason", "rejected", "strict_iso_date", "trim_spaces",
    "utc_batch_id", "utc_date", "utc_midnight",
]
