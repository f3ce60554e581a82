"""Prepares documents for training: from a table of texts to shuffled shards.

Each stage takes what the one before it kept and hands on rows with the columns of
``documents``; the last adds each row's place in its shard.  Stages are written as
Parquet and read again, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailledger.llm import decontamination, language, mixing, sharding, simhash
from mailledger.session import staged_table, use_job_settings
from mailledger.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without a language; texts in several stay.  Without any label to learn from, all stay."""
    model = language.learn_languages(docs)
    if model is None:
        return docs
    rows = docs.select(F.struct("*").alias("row"), "text")
    return language.with_language(rows, model).where("lang_pred <> 'und'").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, words=4, distance=4)


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"), words=5, coverage=0.8)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents as often as their source's share of the mix asks for."""
    return mixing.mixed(docs, weights=(5, 2, 1), most=3)


def shuffled(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deals the documents to 16 shards in random order: adds ``shard`` and ``slot``."""
    return sharding.shuffled_shards(docs, 16)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_test_items", without_test_items),
    ("mixed_sources", mixed_sources),
    ("shuffled", shuffled),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(use_job_settings(spark), folder, "documents")
    for name, stage in STAGES:
        docs = staged_table(spark, stage(spark, docs, folder), name)
    return docs
