"""Scans and sinks: Parquet tables, CSV feeds, raw landing lines, published layers."""

from scdflow.sources.layers import Layer, workspace
from scdflow.sources.tables import load_table, read_feed_csv

__all__ = ["Layer", "load_table", "read_feed_csv", "workspace"]
