"""The operators applied to the tables of a data folder.

Each function takes a session and the folder, works on whole tables and returns
one row per document or vector: ids, digests and counts rather than texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailledger.llm import decontamination, divergence, embeddings, language, line_templates, mixing, personal_data, secret_scan, sharding, simhash, toxicity
from mailledger.session import use_job_settings
from mailledger.sources.tables import read_table


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_table(use_job_settings(spark), folder, table)


def _span_digests(spans: Column, base: list[str], order: str) -> list[Column]:
    """Counts of the ``base`` kinds, the SHA-256 of their spans, and all spans as text."""
    kinds = F.array(*map(F.lit, base))
    place = F.transform(
        spans,
        lambda s: F.struct(
            *[F.when(F.array_position(kinds, s["kind"]) > 0, F.array_position(kinds, s["kind"])).otherwise(99).alias("k") if x == "kind" else s[x].alias(x) for x in order.split()],
            s["kind"].alias("name"),
            F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("said"),
        ),
    )
    place = F.array_sort(place)
    known = F.filter(place, lambda s: F.array_contains(kinds, s["name"]))
    said = lambda x: F.array_join(F.transform(x, lambda s: s["said"]), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return [*map(count, base), F.sha2(said(known), 256).alias("base_sha256"), said(place).alias("spans")]


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_read(spark, folder, "documents"), words=4, distance=4)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    found = personal_data.with_personal_data(_read(spark, folder, "documents"))
    return found.select("doc_id", *_span_digests(F.col("personal_data"), ["email", "ip", "card", "phone"], "kind start"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 16 shuffled shards, and its shard if there were 17."""
    dealt = sharding.shuffled_shards(_read(spark, folder, "documents"), 16)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of("doc_id", 17).alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix weighted 5, 2, 1 by source takes of every document."""
    taken = mixing.with_copies(_read(spark, folder, "documents"), weights=(5, 2, 1), most=3)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.benchmark_passages(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), words=5, coverage=0.8)


def line_template_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(_read(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return embeddings.near_duplicate_vectors(_read(spark, folder, "embeddings"), least=0.9)


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    return language.with_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of the toxic label for every document, learned from four fifths of the labelled ones."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = _read(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.learn_toxicity_by_id(docs.where(~held_out), labels)
    scored = toxicity.with_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.with_secrets(docs, secret_scan.learn_secrets(docs))
    return found.select("doc_id", *_span_digests(F.col("secrets"), list(secret_scan.KINDS), "start kind"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each apart."""
    return divergence.source_divergence(_read(spark, folder, "documents"))
