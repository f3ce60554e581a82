"""Jobs that write the ledger and the object store out, then read back what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailledger import config
from mailledger.functions.keys import ledger_line_sql, object_key_sql
from mailledger.operators.ledger import LEDGER_COLUMNS
from mailledger.plans.mailbox import MailboxPlan
from mailledger.session import scratch_path
from mailledger.sinks import files
from mailledger.sinks.ledger_table import merge_into_table, read_ledger_table, write_ledger_table
from mailledger.sinks.quarantine import read_lines, store_lines
from mailledger.sources.ledger_files import STORED_COLUMNS, ledger_lines, read_ledger_files


def ledger_partitioned_write(spark: SparkSession, base: str) -> DataFrame:
    """Write the ledger as a season-partitioned table and read the whole table back."""
    path = scratch_path(spark, "ledger-table")
    write_ledger_table(MailboxPlan(spark, base).ledger, path)
    return read_ledger_table(spark, path)


def ledger_merge_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge all selected messages' ledger rows, twice, into a table holding the processed ones.

    The starting table holds the ledger rows of messages earlier runs
    processed; merging the full ledger into it twice must leave exactly
    one row per key.
    """
    plan = MailboxPlan(spark, base)
    ledger = plan.ledger
    processed = plan.tables.processed.select("message_id").distinct()
    root = scratch_path(spark, "ledger-merge")
    merge_into_table(spark, ledger.join(processed, "message_id", "left_semi"), root, 0)
    merge_into_table(spark, ledger, root, 1)
    final = merge_into_table(spark, ledger, root, 2)
    return read_ledger_table(spark, final)


def export_ledger_csv(ledger: DataFrame, root: str, staging: str, partitions: int) -> DataFrame:
    """One headerless CSV file per (season, company) at ``.../{company}/ledger.csv``.

    Lines are range-partitioned and sorted on (key, report date NULL first,
    received_at, message_id), so a busy company is spread over many tasks;
    each task stages its slice per key, and one task per key then streams
    the slices, in order, into the final file.  Returns
    ``(object_key, lines, content)``.
    """
    key = object_key_sql("season", "company", f"'{config.LEDGER_EXPORT_NAME}'")
    line = ledger_line_sql("sent_date", "report_date", "sent_time", "company", "status")
    order = ["object_key", "report_date", "received_at", "message_id"]
    lines = (
        ledger.selectExpr(f"{key} AS object_key", "report_date", "received_at", "message_id", f"{line} AS line")
        .withColumn("folder", F.sha2("object_key", 256))
        .repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
    )
    files.stage_sorted_lines(lines, staging)
    counts = ledger.selectExpr(f"{key} AS object_key").groupBy("object_key").agg(F.count(F.lit(1)).alias("lines"))
    chunks = counts.select("object_key", F.sha2("object_key", 256).alias("folder"))
    written = files.concat_chunks(chunks, staging, root)
    return counts.join(written, "object_key").select("object_key", "lines", "content")


def ledger_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Export each company's season ledger as a CSV file and return the files written."""
    ledger = MailboxPlan(spark, base).ledger.select(*LEDGER_COLUMNS)
    root = scratch_path(spark, "ledger-export")
    staging = scratch_path(spark, "ledger-staging")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    result = export_ledger_csv(ledger, root, staging, partitions)
    report = scratch_path(spark, "ledger-export-report")
    result.write.parquet(report)
    return spark.read.parquet(report)


def object_file_export(spark: SparkSession, base: str) -> DataFrame:
    """Write every stored object to a file at its exact key; report what was written or refused."""
    objects = MailboxPlan(spark, base).tables.objects
    return files.run_export(objects, scratch_path(spark, "objects-export"), scratch_path(spark, "objects-report"))


def load_stored_ledgers(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Reads the ledger files below ``root`` into a table at ``path`` and returns the lines that fit.

    The others stay in the table's quarantine, with object key and line number.
    """
    lines = ledger_lines(read_ledger_files(spark, root))
    store_lines(lines, path)
    return read_lines(lines, path).select(*STORED_COLUMNS)
