"""Audits of the mailbox export, attachments, stored objects and job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailledger import config
from mailledger.functions.encoding import decode_base64url
from mailledger.functions.mime import attachment_parts_sql
from mailledger.operators.attachments import BLOB_KEY, blob_facts
from mailledger.operators.common import attach
from mailledger.operators.directory import match_senders
from mailledger.operators.messages import first_rows, message_facts
from mailledger.plans.mailbox import MailboxPlan
from mailledger.session import staged_table

_DAY_MICROS = 86_400_000_000


def _whole_days(start, end):
    """Whole days (floor) from ``start`` to ``end``."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(_DAY_MICROS)).cast("int")


def pending_messages(plan: MailboxPlan) -> DataFrame:
    """Selected messages not committed by an earlier run."""
    done = plan.tables.processed.select("message_id").distinct()
    return plan.selected.join(done, "message_id", "left_anti")


def mailbox_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Age profile of pending messages, against the latest export time."""
    plan = MailboxPlan(spark, base)
    reference = plan.messages.agg(F.max("exported_at").alias("_ref"))
    age = _whole_days(F.col("received_at"), F.col("_ref"))
    bucket = (
        F.when(age < 2, "0-1")
        .when(age <= 7, "2-7")
        .when(age <= 30, "8-30")
        .when(age <= 365, "31-365")
        .otherwise(">365")
    )
    return (
        attach(pending_messages(plan).select("message_id", "received_at"), reference)
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("messages"), F.min("received_at").alias("oldest_received"))
    )


def skipped_mail_audit(spark: SparkSession, base: str) -> DataFrame:
    """Reports and notices no run picked up, as they were read or moved first, per company of their sender.

    ``covered`` tells whether the company's ledger has the send date all the same.
    """
    plan = MailboxPlan(spark, base)
    keyword_mail = message_facts(plan.messages, required_labels=()).filter("selected").drop("body", "parts")
    found = staged_table(spark, keyword_mail, "keyword-mail")
    inbox, unread = [F.coalesce(F.array_contains("labels", x), F.lit(False)) for x in config.REQUIRED_LABELS]
    ledger = MailboxPlan(spark, base, facts=found.filter(inbox & unread)).ledger
    days = ledger.select("company", F.col("report_date").alias("sent_date")).distinct().withColumn("_day", F.lit(True))
    done = plan.tables.processed.select("message_id").distinct()
    reason = F.when(inbox, "read").when(unread, "moved").otherwise("both")
    skipped = found.filter(~(inbox & unread)).withColumn("reason", reason).join(done, "message_id", "left_anti")
    return match_senders(skipped, plan.pairs).join(days, ["company", "sent_date"], "left").select(
        "message_id", "company", "received_at", "sent_date", "status", "reason",
        F.col("_day").isNotNull().alias("covered"),
    )


def export_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """Messages exported more than once and what changed between exports."""
    m = MailboxPlan(spark, base).messages
    label_set = F.array_sort(F.array_distinct("labels"))
    grouped = m.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("export_rows"),
        F.countDistinct("exported_at").alias("exports"),
        F.min(label_set).alias("_lo"),
        F.max(label_set).alias("_hi"),
        F.count(F.when(F.col("labels").isNull(), 1)).alias("_nulls"),
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
        F.min_by("received_at", "exported_at").alias("_received"),
    )
    changed = (F.col("_lo") != F.col("_hi")) | (
        (F.col("_nulls") > 0) & (F.col("_nulls") < F.col("export_rows"))
    )
    return grouped.filter(F.col("export_rows") >= 2).select(
        "message_id",
        "export_rows",
        "exports",
        F.coalesce(changed, F.lit(False)).alias("labels_changed"),
        "first_export",
        "last_export",
        _whole_days(F.col("_received"), F.col("last_export")).alias("delay_days"),
    )


def attachment_blob_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Attachment parts without a fetched blob, and fetched blobs without a part."""
    plan = MailboxPlan(spark, base)
    parts = (
        first_rows(plan.messages.select("message_id", "exported_at", F.expr(attachment_parts_sql()).alias("p")))
        .select("message_id", F.explode("p").alias("p"))
        .select("message_id", "p.attachment_id")
        .distinct()
        .withColumn("_part", F.lit(True))
    )
    blobs = plan.tables.attachments.groupBy("message_id", "attachment_id").agg(
        F.count(F.lit(1)).alias("blob_rows")
    )
    joined = parts.join(blobs, ["message_id", "attachment_id"], "full_outer")
    return joined.filter(F.col("_part").isNull() | F.col("blob_rows").isNull()).select(
        "message_id",
        "attachment_id",
        F.when(F.col("_part").isNull(), F.lit("orphan_blob")).otherwise(F.lit("missing_blob")).alias("problem"),
        F.coalesce("blob_rows", F.lit(0)).cast("bigint").alias("blob_rows"),
    )


def object_prefix_listing(spark: SparkSession, base: str) -> DataFrame:
    """Stored objects per season and company folder, as a folder listing shows them."""
    objects = MailboxPlan(spark, base).tables.objects
    seg = F.split("object_key", "/", -1)
    inside = (F.size(seg) == 5) & (seg[0] == config.ROOT_PREFIX) & (seg[2] == config.FOLDER)
    return (
        objects.filter(inside)
        .groupBy(seg[1].alias("season"), seg[3].alias("company"))
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("size").cast("bigint").alias("bytes"),
            F.max(seg[4] == config.LEDGER_OBJECT_NAME).alias("has_ledger"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def _extension(filename):
    return F.when(filename.contains("."), F.lower(F.substring_index(filename, ".", -1))).otherwise(F.lit(""))


def attachment_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Filed attachments per season, company and file type."""
    filed = MailboxPlan(spark, base).filed
    return filed.groupBy("season", "company", _extension(F.col("filename")).alias("extension")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.countDistinct("filename").alias("names"),
        F.countDistinct("message_id").alias("messages"),
    )


def duplicate_attachments(spark: SparkSession, base: str) -> DataFrame:
    """Identical non-empty file contents seen in two or more parts."""
    plan = MailboxPlan(spark, base, stage=False)
    facts = blob_facts(plan.tables.attachments, digest=F.sha2(decode_base64url(F.col("data")), 256))
    files = plan.parts.join(facts.filter(F.col("ok") & (F.col("size") > 0)), BLOB_KEY)
    grouped = files.groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("message_id").alias("messages"),
        F.max("size").alias("bytes"),
        F.array_sort(F.collect_set("filename")).alias("names"),
    )
    return grouped.filter(F.col("copies") >= 2)


def attachment_audit_sample(spark: SparkSession, base: str, per_company: int = 5) -> DataFrame:
    """A reproducible sample of filed attachments per company: the smallest hash ranks.

    The rank hashes (message, part, company), so a company's sample does not
    depend on other companies.  ``row_number() <= k`` lets Spark keep only
    the top k per company in each task before the shuffle.
    """
    filed = MailboxPlan(spark, base).filed
    rank = F.sha2(F.concat_ws("/", "message_id", F.col("part_index").cast("string"), "company"), 256)
    ranked = filed.select("company", "message_id", "part_index", "filename", rank.alias("rank"))
    w = Window.partitionBy("company").orderBy("rank")
    return ranked.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= per_company).drop("_n")


def consistency_problems(selected: DataFrame, ledger: DataFrame, rejects: DataFrame) -> DataFrame:
    """Selected messages neither in the ledger nor rejected, and outputs of unselected messages."""
    message_reasons = [config.REJECT_UNKNOWN_SENDER, config.REJECT_EMPTY_BODY, config.REJECT_RANGE_TOO_LONG]
    accounted = ledger.select("message_id").unionByName(
        rejects.filter(F.col("reason").isin(message_reasons)).select("message_id")
    ).distinct()
    sel = selected.select("message_id")
    unaccounted = sel.join(accounted, "message_id", "left_anti").select(
        "message_id", F.lit("unaccounted").alias("problem")
    )
    outputs = ledger.select("message_id").unionByName(rejects.select("message_id")).distinct()
    stray = outputs.join(sel, "message_id", "left_anti").select("message_id", F.lit("not_selected").alias("problem"))
    return unaccounted.unionByName(stray)


def ledger_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """Every selected message is accounted for by ledger rows or a reject (zero rows when sound)."""
    plan = MailboxPlan(spark, base)
    return consistency_problems(plan.selected, plan.ledger, plan.rejects)


def assert_consistent(problems: DataFrame) -> None:
    """Fail the run when any message is unaccounted for or stray."""
    found = problems.limit(5).collect()
    if found:
        raise RuntimeError(f"ledger consistency check failed, e.g. {[tuple(r) for r in found]}")
