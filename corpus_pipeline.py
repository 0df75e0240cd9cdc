"""From raw documents to training sequences: five stages, each working on all that the one before kept.

Every stage takes `(spark, docs, tables_dir)` and returns a DataFrame. All but the last return the columns of
`documents`; `run` writes each result as Parquet in the session's checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from scdflow.llm import decontamination, languages, packing, personal_data, similar_documents
from scdflow.llm.jobs import vocabulary
from scdflow.sources import load_table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter; a missing `lang` gets the predicted one."""
    found = languages.with_language(docs, languages.train_languages(docs))
    known = found.where(F.col("lang_pred").isNull() | (F.col("lang_pred") != languages.UNDETERMINED))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones: that of least id, or one without an id if none has any.

    Rows are told apart by id and text together, so different documents that share an id all stay.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = similar_documents.similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    members = (keyed.select("row_key", "doc_id").distinct()
               .join(groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct(), "row_key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of `benchmark`."""
    found = decontamination.with_benchmark_matches(docs, load_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("benchmark_matches") == 0).select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; `n_chars` follows the new text."""
    found = personal_data.with_private_spans(docs, personal_data.train_spans(docs))
    masked = found.withColumn("text", personal_data.masked(F.col("text"), F.col("private_spans")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("language identification", identify_languages),
    ("similar documents", drop_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the last one's result."""
    docs = load_table(spark, tables_dir, "documents")
    folder = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
