"""Jobs over the catch reports that companies attach, each ``(spark, base) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailledger.functions.encoding import decode_base64url
from mailledger.operators.attachments import blob_facts, check_parts, report_parts, with_contents
from mailledger.operators.catches import CATCH_COLUMNS, catch_lines, file_findings, is_catch_report, latest_catches
from mailledger.operators.common import attach
from mailledger.operators.directory import known_senders
from mailledger.operators.seasons import season_windows
from mailledger.plans.mailbox import MailboxPlan
from mailledger.session import scratch_path, staged_table
from mailledger.sinks.quarantine import read_lines, store_lines


def load_catches(plan: MailboxPlan, path: str) -> DataFrame:
    """Parses the reports' lines into a table at ``path`` and returns those that fit.

    Unreadable lines stay in the table's quarantine, with message, part and line number.
    """
    files = with_contents(plan.checked_parts.filter("ok AND size > 0"), plan.tables.attachments)
    lines = catch_lines(files)
    store_lines(lines, path)
    return read_lines(lines, path).select(*CATCH_COLUMNS)


def catch_report_load(spark: SparkSession, base: str) -> DataFrame:
    """One row per vessel line of the catch reports attached to matched reports."""
    return load_catches(MailboxPlan(spark, base, stage=False), scratch_path(spark, "catches"))


def season_catch_totals(spark: SparkSession, base: str) -> DataFrame:
    """Catch, vessels and days per season, company and species; a later report replaces an earlier one."""
    plan = MailboxPlan(spark, base)
    senders = plan.matched.select("message_id", "received_at", "company")
    catches = latest_catches(load_catches(plan, scratch_path(spark, "catches")).join(senders, "message_id"))
    # The calendar has a few rows a year: it travels as one array, not as a join.
    windows = season_windows(plan.tables.seasons).agg(F.collect_list(F.struct("*")).alias("windows"))
    day = F.col("sail_date")
    holding = F.filter("windows", lambda w: (w.start_date <= day) & (w.end_date.isNull() | (day <= w.end_date)))
    return (
        attach(catches, windows)
        .withColumn("window", F.explode(holding))
        .groupBy("window.season", "company", "species")
        .agg(
            F.sum("catch_t").alias("catch_t"),
            F.countDistinct("registration").alias("vessels"),
            F.countDistinct("sail_date").alias("days"),
        )
    )


def report_file_check(spark: SparkSession, base: str) -> DataFrame:
    """Which files attached to matched reports are usable catch reports, and what is wrong with the others.

    Whether a file is a catch report is found where its blob is scanned; only the reports' contents
    are then fetched.
    """
    plan = MailboxPlan(spark, base, stage=False)
    blobs = plan.tables.attachments
    facts = blob_facts(blobs, is_report=is_catch_report(decode_base64url(F.col("data"))))
    parts = report_parts(known_senders(plan.selected, plan.pairs), "sent_date")
    files = staged_table(spark, check_parts(parts, facts).filter("ok AND size > 0"), "report-files")
    lines = catch_lines(with_contents(files.filter("is_report"), blobs))
    return file_findings(files, lines).select(
        "message_id", "part_index", "filename", "lines", "bad_lines", "catch_t", "problems"
    )
