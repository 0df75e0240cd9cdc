"""Plain table scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_feed_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Header-driven, permissive CSV read with every column as text.

    Empty fields become NULL, blanks are kept, short rows are NULL-padded and
    surplus fields dropped; no types are inferred.
    """
    return (spark.read
            .option("header", True)
            .option("inferSchema", False)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))
