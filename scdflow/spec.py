"""Entity specifications, run contexts and the two rule presets.

``EntitySpec`` says what an entity looks like (business key, business columns,
tracked columns, required-field rules).  ``RunContext`` pins the values that
would otherwise come from the wall clock, so one run is reproducible.
``MergeOptions`` selects between the two rule sets:

* ``PARITY`` reproduces the classic single-table pipeline exactly, including
  its lossy behaviour (phone-only change test, fan-out on repeated keys, closed
  versions dropped on every merge, untrimmed incremental feed).
* ``SAFE`` is the default: null-safe change test on every tracked column, one
  version per key, closed history kept, feeds cleansed and validated first.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

OPEN_EXPIRY = dt.date(9999, 12, 31)


@dataclass(frozen=True)
class MergeOptions:
    """Switches that separate the classic rules from the safe ones."""

    tracked_all: bool = True          # compare every tracked column, not just the first
    null_safe: bool = True            # a change to or from NULL is a change
    keep_history: bool = True         # closed versions survive later merges
    cleanse_feed: bool = True         # trim, blank->NULL, validate and dedup the incremental feed
    blank_as_null: bool = True        # an all-blank required value counts as missing
    key_missing_reason: bool = True   # a missing key gets its own reason code
    unique_keys: bool = True          # one row per business key before opening versions
    rebuild_hub: bool = False         # the initial load replaces an existing hub
    incremental_source_label: str | None = None  # fixed source_file for merged rows


PARITY = MergeOptions(
    tracked_all=False,
    null_safe=False,
    keep_history=False,
    cleanse_feed=False,
    blank_as_null=False,
    key_missing_reason=False,
    unique_keys=False,
    rebuild_hub=True,
    incremental_source_label="customer_incremental.csv",
)
SAFE = MergeOptions()


@dataclass(frozen=True)
class EntitySpec:
    """Shape of one entity.

    ``required`` lists (column, reason) in priority order: the first missing
    column names the reject reason.  ``key_reason`` is used for a missing key
    when the options ask for it.  ``key`` is one column or several that identify
    the entity together; a row that lacks any of them has no key.  ``order_column`` is the business date used to
    choose the latest row of a key; ``file_column`` breaks its ties.
    """

    name: str
    key: str | tuple[str, ...]
    columns: tuple[str, ...]
    tracked: tuple[str, ...]
    required: tuple[tuple[str, str], ...] = ()
    key_reason: str = "KEY_MISSING"
    order_column: str | None = None
    parity_tracked: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.key,) if isinstance(self.key, str) else tuple(self.key)

    def tracked_for(self, options: MergeOptions) -> tuple[str, ...]:
        if options.tracked_all or not self.parity_tracked:
            return self.tracked
        return self.parity_tracked

    def with_name(self, name: str) -> "EntitySpec":
        return replace(self, name=name)


CUSTOMER = EntitySpec(
    name="customer",
    key="customer_id",
    columns=("customer_id", "first_name", "last_name", "email", "phone", "load_date"),
    tracked=("first_name", "last_name", "email", "phone"),
    required=(("first_name", "NAME_MISSING"), ("email", "EMAIL_MISSING")),
    order_column="load_date",
    parity_tracked=("phone",),
)

# every email address of a customer as an entity of its own
CONTACT = EntitySpec(
    name="contact",
    key=("customer_id", "email"),
    columns=CUSTOMER.columns,
    tracked=("first_name", "last_name", "phone"),
    required=CUSTOMER.required,
    order_column="load_date",
)

LINEAGE_COLUMNS = ("source_file", "load_timestamp", "batch_id")
VERSION_COLUMNS = ("effective_date", "expiry_date", "is_current")


@dataclass(frozen=True)
class RunContext:
    """Batch id, run date and load timestamp shared by every stage of one run."""

    batch_id: str
    run_date: dt.date
    run_ts: dt.datetime = field(default=None)  # type: ignore[assignment]

    def __post_init__(self):
        if self.run_ts is None:
            object.__setattr__(
                self, "run_ts",
                dt.datetime.combine(self.run_date, dt.time(), tzinfo=dt.timezone.utc))
        elif self.run_ts.tzinfo is None:
            object.__setattr__(self, "run_ts", self.run_ts.replace(tzinfo=dt.timezone.utc))

    @staticmethod
    def batch_id_for(ts: dt.datetime) -> str:
        """Run id in the ``RUN_yyyyMMdd_HHmmss`` form, from a UTC time."""
        if ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc)
        return "RUN_" + ts.strftime("%Y%m%d_%H%M%S")

    @classmethod
    def now(cls) -> "RunContext":
        ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        return cls(cls.batch_id_for(ts), ts.date(), ts)

    @classmethod
    def for_day(cls, day: dt.date) -> "RunContext":
        """Context of a daily batch: midnight UTC of ``day``."""
        ts = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
        return cls(cls.batch_id_for(ts), day, ts)

    def with_date(self, run_date: dt.date) -> "RunContext":
        return replace(self, run_date=run_date)
