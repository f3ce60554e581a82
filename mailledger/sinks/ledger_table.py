"""The submission ledger as a season-partitioned Parquet table, and idempotent merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailledger.operators.ledger import LEDGER_COLUMNS

# Stored column order: data columns, then the partition column.
TABLE_SCHEMA = (
    "message_id string, received_at timestamp, sent_date date, report_date date, "
    "sent_time string, company string, status string, season string"
)
MERGE_KEY = ("message_id", "company", "report_date")


def write_ledger_table(ledger: DataFrame, path: str) -> None:
    """Write ledger rows partitioned by season, replacing only the seasons present.

    Dynamic partition overwrite: rewriting one season's rows leaves the
    other seasons' partitions as they are.  The data is not repartitioned by
    season (a run tags all its rows with one season, which would funnel the
    whole write into one task); each task writes its own files per season.
    """
    (
        ledger.select(*LEDGER_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("season")
        .parquet(path)
    )


def read_ledger_table(spark: SparkSession, path: str, season: str | None = None) -> DataFrame:
    """Read the table back (season restored from the folder, as text); one season is pruned to its folder."""
    df = spark.read.schema(TABLE_SCHEMA).parquet(path)
    if season is not None:
        df = df.filter(F.col("season") == season)
    return df.select(*LEDGER_COLUMNS)


def merge_ledger(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` on (message_id, company, report_date).

    Incoming rows replace existing rows with the same key (NULL report dates
    match each other), new keys are inserted and nothing is deleted, so
    applying the same rows again changes nothing.
    """
    key = [existing[k].eqNullSafe(incoming[k]) for k in MERGE_KEY]
    cond = key[0] & key[1] & key[2]
    kept = existing.join(incoming.select(*MERGE_KEY), cond, "left_anti")
    fresh = incoming.dropDuplicates(list(MERGE_KEY))
    return kept.select(*LEDGER_COLUMNS).unionByName(fresh.select(*LEDGER_COLUMNS))


def merge_into_table(spark: SparkSession, incoming: DataFrame, table_root: str, version: int) -> str:
    """Merge into the table version ``version - 1`` and write version ``version``; returns its path.

    Each version is a complete snapshot written to its own folder, so a
    failed merge never leaves a half-written table behind.
    """
    target = f"{table_root}/v{version}"
    if version == 0:
        current = spark.createDataFrame([], TABLE_SCHEMA).select(*LEDGER_COLUMNS)
    else:
        current = read_ledger_table(spark, f"{table_root}/v{version - 1}")
    write_ledger_table(merge_ledger(current, incoming), target)
    return target
