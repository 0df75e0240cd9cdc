"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``. Jobs that need a tokenizer vocabulary read it from the
folder in the environment variable TOKENIZER_DIR unless a file is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scdflow.llm import (decontamination, filter_audit, languages, packing, personal_data, quality_rules, repeated_passages,
                         secret_scan, shards, similar_documents, token_alignment, token_counts)
from scdflow.sources import load_table


def vocabulary(file: str | None = None) -> str:
    return file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of at most 1024 tokens."""
    return packing.packed_pieces(load_table(spark, tables_dir, "documents"), vocabulary(vocabulary_file))


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_report(load_table(spark, tables_dir, "documents"), vocabulary(vocabulary_file))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, whole or reordered."""
    return decontamination.contaminated_documents(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a model trained on three quarters of the labelled ones."""
    return languages.predicted_languages(load_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether fixed limits and rules learned from `labels` keep it."""
    return quality_rules.quality_report(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes that keep similar documents together."""
    return shards.balanced_shards(load_table(spark, tables_dir, "documents"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or through others."""
    return similar_documents.similar_documents(load_table(spark, tables_dir, "documents"), words=4, percent=85)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur more than once."""
    return repeated_passages.repeats_report(load_table(spark, tables_dir, "documents"))


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.private_data_report(load_table(spark, tables_dir, "documents"))


def document_alignment(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a sentencepiece model align in every document."""
    model = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.alignment_report(load_table(spark, tables_dir, "documents"), vocabulary(vocabulary_file), model)


def filter_audit_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language in every order, and each one's fair share."""
    return filter_audit.corpus_filter_audit(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets."""
    return secret_scan.secrets_report(load_table(spark, tables_dir, "documents"))
