"""Identity resolution jobs over the feed and the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scdflow.operators import identity as I
from scdflow.sources import load_table, workspace


def _inputs(spark, d):
    return load_table(spark, d, "customer_landing"), load_table(spark, d, "customer_history")


def _ensure_checkpoint_dir(spark):
    workspace(spark, "identity")


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys grouped into clusters of one probable person by shared emails."""
    _ensure_checkpoint_dir(spark)
    return I.clusters(*_inputs(spark, tables_dir))


def duplicate_customer_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of business keys sharing an email address."""
    return I.candidate_pairs(*_inputs(spark, tables_dir))


def golden_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One surviving record per identity cluster, from the most recent values of its keys."""
    _ensure_checkpoint_dir(spark)
    landing, history = _inputs(spark, tables_dir)
    return I.golden_records(landing, history, I.clusters(landing, history))
