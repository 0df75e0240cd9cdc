"""Lines of text files below a landing folder, with each line's file and number.

Spark reads large files in several blocks at once, so no task sees how many lines come before its own. Lines are
stored as they are read, with their block and their place in it; the number of lines in each block, a table as small
as the list of files, then gives every line its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scdflow.sources import fs

STORED = "file_name string, block long, place long, line string"


def read_lines(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Lines of these files, parted by line feeds alone, with the file's path below the folder; to be stored before numbering."""
    root = fs.full_address(spark, folder).rstrip("/")
    # addresses are percent-encoded, with a literal plus sign; they may name a host between the second and third slash
    path = F.regexp_replace(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "^[a-zA-Z0-9.+-]+:(?://[^/]*)?", "")
    below = len(str(fs.path_in_store(spark, root)).rstrip("/")) + 2
    return (spark.read.option("lineSep", "\n").text([f"{root}/{n}" for n in names])
            .select(F.substring(path, F.lit(below), F.length(path)).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))


def number_lines(stored: DataFrame) -> DataFrame:
    """`file_name`, `line_no` (from 1) and `line` of stored lines."""
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (stored.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    number = F.col("place") - F.col("first") + F.col("before") + 1
    return stored.join(blocks, ["file_name", "block"]).select("file_name", number.cast("int").alias("line_no"), "line")
