"""Jobs over raw landing lines: parsing, quarantine, header checks and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scdflow.jobs.params import RUN
from scdflow.operators.ingest import with_lineage
from scdflow.operators.quality import split_safe
from scdflow.operators.scd2 import merge_safe
from scdflow.plans.pipeline import Warehouse, lines_stage
from scdflow.sources import landing_lines as L
from scdflow.sources import load_table, workspace
from scdflow.spec import CUSTOMER


def _lines(spark, d):
    return load_table(spark, d, "landing_lines")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows parsed from raw landing lines by each file's header."""
    return L.csv_scan(_lines(spark, tables_dir))


def malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines that do not fit their file's header, with a reason; all others are landed in bronze."""
    wh = Warehouse(spark, workspace(spark, "malformed_rows"))
    lines_stage(wh, _lines(spark, tables_dir), CUSTOMER, RUN)
    return wh.quarantine.read()


def schema_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing file's header against the expected feed schema."""
    return L.schema_check(_lines(spark, tables_dir))


def schema_drift_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines aligned by header name, widened with columns that appear."""
    return L.drift_scan(_lines(spark, tables_dir))


def scd2_merge_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe merge of feed rows that carry a new column; the history widens to hold it."""
    rows = L.drift_scan(_lines(spark, tables_dir))
    extra = [c for c in rows.columns if c not in CUSTOMER.columns and c not in ("file_name", "line_no")]
    spec = CUSTOMER
    wide_spec = _with_extra(spec, extra)
    bronze = with_lineage(rows, wide_spec, RUN, F.col("file_name"))
    wide = split_safe(bronze, wide_spec)
    feed = wide.accepted.select(*spec.columns, "source_file", *extra)
    hist = load_table(spark, tables_dir, "customer_history")
    return merge_safe(hist, feed, spec, RUN)


def _with_extra(spec, extra):
    from dataclasses import replace
    return replace(spec, columns=tuple(spec.columns) + tuple(extra))
