"""Corpus preparation from raw documents to a training mix.

The stages run in order: keep documents whose language is clear, drop exact
duplicates, keep one of each group of near-duplicates, drop documents that
contain benchmark questions, and mix the sources by weight.  Each stage is
written as Parquet and read again by the next one, so a run can be inspected
stage by stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import decontaminate, exact_dedup, language_id, mixing, near_duplicates
from carelake.session import checkpoint_dir


def keep_clear_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject texts without letters and those that no language dominates."""
    return language_id.keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose texts differ in white space at most."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group connected by a shingle similarity of 0.8 or more."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the mix needs it; ``copy`` numbers the repeats."""
    return mixing.take_mix(docs)


STAGES = [
    ("language identification", keep_clear_languages),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table and return the mix."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
