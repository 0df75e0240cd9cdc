"""Cleansing, exact-repeat collapse, validation and one-row-per-key selection.

Hot keys (a shared walk-in account can hold a large share of all rows) are
handled without windows: the latest row of a key is chosen by two partial
aggregations, so each map task reduces its share of a hot key before the
shuffle, and losing rows are found where the first of them left the rows,
spread by key, business date and file instead of by key alone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scdflow.functions import cleanse, reject_reason, rejected, trim_spaces
from scdflow.spec import EntitySpec, MergeOptions, RunContext
from scdflow.operators.scd2 import open_versions

DUPLICATE_KEY = "DUPLICATE_KEY"


def _text_columns(df: DataFrame, columns) -> set[str]:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return {c for c in columns if isinstance(types.get(c), StringType)}


def trim_columns(df: DataFrame, spec: EntitySpec, keep=("source_file", "load_timestamp", "batch_id")) -> DataFrame:
    """Trim spaces off the business text columns; keep ``keep`` columns, drop the rest."""
    text = _text_columns(df, spec.columns)
    return df.select(*[trim_spaces(c).alias(c) if c in text else F.col(c) for c in spec.columns],
                     *[F.col(c) for c in keep if c in df.columns])


def cleanse_columns(df: DataFrame, spec: EntitySpec, blank_as_null: bool = True) -> DataFrame:
    """Trim the business text columns; with ``blank_as_null`` a value left empty is NULL."""
    text = _text_columns(df, spec.columns)
    fn = cleanse if blank_as_null else trim_spaces
    return df.withColumns({c: fn(c) for c in spec.columns if c in text})


def with_reject_reason(df: DataFrame, spec: EntitySpec, options: MergeOptions,
                       name: str = "reject_reason") -> DataFrame:
    return df.withColumn(name, reject_reason(spec, options))


def collapse_repeats(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with how often it occurred."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def null_last(c: str) -> list[Column]:
    return [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]


def latest_per_key(df: DataFrame, key: str | list[str], order_column: str | None,
                   file_column: str | None, count_name: str | None = None,
                   weight: str | None = None) -> DataFrame:
    """One row per non-NULL key: greatest ``order_column`` (NULL lowest), then greatest
    ``file_column``, then the least remaining columns in binary order with NULL last.

    Two partial aggregations: per (key, order, file) the least remaining tuple,
    then per key the greatest (order, file).  ``count_name`` adds the number of
    rows of the key (``weight`` column summed instead of counting rows).
    """
    keys = [key] if isinstance(key, str) else list(key)
    head = [c for c in (order_column, file_column) if c]
    rest = [c for c in df.columns if c not in (*keys, *head) and c != weight]
    tie = F.struct(*[x for c in rest for x in null_last(c)])
    n = F.sum(weight) if weight else F.count(F.lit(1))
    g1 = df.groupBy(*keys, *head).agg(F.min(tie).alias("_tie"), n.alias("_n"))
    g2 = g1.groupBy(*keys).agg(F.max(F.struct(*head, "_tie")).alias("_w"), F.sum("_n").alias("_n"))
    cols = [F.col(k) for k in keys] + [F.col(f"_w.{c}").alias(c) for c in head] + \
           [F.col(f"_w._tie.{c}").alias(c) for c in rest]
    if count_name:
        cols.append(F.col("_n").cast("long").alias(count_name))
    return g2.select(*cols).select(*[c for c in df.columns if c != weight],
                                   *([count_name] if count_name else []))


class HubSplit:
    """Outcome of validating one batch of bronze rows."""

    def __init__(self, accepted: DataFrame, rejects: DataFrame, duplicates: Column | None,
                 distinct: DataFrame):
        self.accepted = accepted        # rows to open as versions (no version columns yet)
        self.rejects = rejects          # bronze columns + reject_reason
        self.duplicates = duplicates    # aggregate: collapsed exact repeats
        self.distinct = distinct        # the collapsed rows with their copies


def split_parity(bronze: DataFrame, spec: EntitySpec) -> HubSplit:
    """Classic rules: trim, whole-row dedup, then accept rows with key and required fields.

    Blank values trim to '' and count as present; a row lacking only its key
    gets a NULL reason; keys are not made unique.
    """
    trimmed = trim_columns(bronze, spec)
    # few rows repeat, so they are spread first: collapsing them where they are read would hold a whole read split in memory
    distinct = trimmed.repartition(*trimmed.columns).dropDuplicates()
    bad = rejected(spec)
    accepted = distinct.filter(~bad)
    rejects = distinct.filter(bad).withColumn("reject_reason", reject_reason(spec, _PARITY_REASONS))
    return HubSplit(accepted, rejects, None, distinct)


def split_safe(bronze: DataFrame, spec: EntitySpec, file_column: str = "source_file",
               persist: bool = False, within: tuple[str, ...] = ()) -> HubSplit:
    """Safe rules: cleanse, collapse exact repeats (counted), reject missing fields,
    then keep the latest row per key and reject the others as DUPLICATE_KEY.

    ``within`` names columns, never NULL, that part the rows into feeds of their own."""
    cleansed = cleanse_columns(bronze, spec, True).withColumn("reject_reason", reject_reason(spec, _SAFE_REASONS))
    ids, head = [*within, *spec.keys], [c for c in (spec.order_column, file_column) if c]
    rest = [c for c in bronze.columns if c not in (*ids, *head)]
    plain = [F.col("_place")[c].alias(c) if c in head else F.col(c) for c in bronze.columns]
    # equal rows meet, and so do those that `latest_per_key` compares first: one shuffle serves both. It serves the search for
    # the other rows of a key too, as a struct equals one with the same NULLs
    placed = cleansed.select(*ids, *rest, F.struct(*head).alias("_place"), "reject_reason")
    collapsed = collapse_repeats(placed.repartition(*ids, "_place"), "_copies")
    if persist:
        collapsed = collapsed.persist(StorageLevel.MEMORY_AND_DISK)
    valid = collapsed.filter(F.col("reject_reason").isNull()).drop("reject_reason", "_copies")
    winners = latest_per_key(valid, ids, "_place", None).select(*plain)
    # `valid` has no repeats, so exactly one of its rows equals its key's winner
    values = F.struct(*[x for c in rest for x in null_last(c)])
    won = winners.select(*ids, F.struct(*head).alias("_place"), values.alias("_won"))
    lost = F.col("_won").isNull() | (values != F.col("_won"))
    losers = valid.join(won, [*ids, "_place"], "left").filter(lost).select(*plain, F.lit(DUPLICATE_KEY).alias("reject_reason"))
    invalid = collapsed.filter(F.col("reject_reason").isNotNull()).select(*plain, "reject_reason")
    rejects = invalid.unionByName(losers)
    return HubSplit(winners, rejects, F.sum(F.col("_copies") - 1), collapsed)


_PARITY_REASONS = MergeOptions(key_missing_reason=False)
_SAFE_REASONS = MergeOptions(key_missing_reason=True)


def hub_load(bronze: DataFrame, spec: EntitySpec, ctx: RunContext, options: MergeOptions) -> HubSplit:
    """Split bronze rows and open one version per accepted row."""
    split = split_parity(bronze, spec) if not options.unique_keys else split_safe(bronze, spec)
    split.accepted = open_versions(split.accepted, ctx)
    return split
