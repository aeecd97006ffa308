"""Prepares a corpus for training: from raw documents to a deduplicated, clean and balanced sample.

Each stage takes the documents that the one before it kept. Its result is
written to the shared folder and read again, so that a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.llm.decontamination import clean_documents
from barflow.llm.language_id import documents_in_known_languages
from barflow.llm.mixing import sampled_documents
from barflow.llm.ngram_join import one_of_each_group
from barflow.llm.substring_dedup import documents_without_repeats
from barflow.session import new_work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return documents_in_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document."""
    return documents_without_repeats(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def balanced_sample(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that small sources, languages and topics gain weight."""
    return sampled_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("mixture", balanced_sample),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sampled documents after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
