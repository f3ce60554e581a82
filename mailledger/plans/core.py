"""Jobs of the ingestion flow, one per step, each ``(spark, base) -> DataFrame``.

``base`` is the folder holding the exported mailbox tables.  Each job builds
a :class:`~mailledger.plans.mailbox.MailboxPlan` and returns one of its
lazy DataFrames with the step's public columns.  Jobs that read the selected
messages in one branch only build it with ``stage=False``: staging would
add a write and save nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailledger import config
from mailledger.functions import dates as D
from mailledger.functions.encoding import utf8_text
from mailledger.operators import messages as Msg
from mailledger.operators import objects as O
from mailledger.operators.attachments import with_contents
from mailledger.operators.common import attach
from mailledger.operators.ledger import LEDGER_COLUMNS
from mailledger.operators.seasons import season_windows
from mailledger.plans.mailbox import MailboxPlan
from mailledger.session import staged_table


def message_first_rows(spark: SparkSession, base: str) -> DataFrame:
    """One record per message (its earliest export) and how many export rows it had."""
    return Msg.message_first_rows(MailboxPlan(spark, base).messages)


def header_lookup(spark: SparkSession, base: str) -> DataFrame:
    """First exact-case From, Subject and Date header values of each message."""
    return MailboxPlan(spark, base).facts.select("message_id", "from_value", "subject", "date_value")


def sender_address(spark: SparkSession, base: str) -> DataFrame:
    """Sender address of each message, derived from its From header."""
    return MailboxPlan(spark, base).facts.select("message_id", "sender")


def local_send_time(spark: SparkSession, base: str) -> DataFrame:
    """Send date and time of each message in Lima local time (NULL when unreadable)."""
    return MailboxPlan(spark, base).facts.select("message_id", "sent_date", "sent_time")


def message_body(spark: SparkSession, base: str) -> DataFrame:
    """Decoded text body of each message."""
    return MailboxPlan(spark, base).facts.select("message_id", "body")


def body_dates(spark: SparkSession, base: str) -> DataFrame:
    """Calendar dates named in each body, in text order."""
    return MailboxPlan(spark, base).facts.select("message_id", "dates")


def covered_day_expansion(spark: SparkSession, base: str) -> DataFrame:
    """One row per message and day its body covers (the send date when it names none)."""
    facts = MailboxPlan(spark, base).facts
    days = F.expr(D.covered_days_sql("dates", "sent_date"))
    return facts.select("message_id", F.explode(days).alias("report_date"))


def unread_selection(spark: SparkSession, base: str) -> DataFrame:
    """Unread inbox messages carrying the report keyword."""
    return MailboxPlan(spark, base, stage=False).selected.select("message_id", "received_at", "subject")


def report_classification(spark: SparkSession, base: str) -> DataFrame:
    """Report or nothing-to-report notice, for each selected message."""
    return MailboxPlan(spark, base, stage=False).selected.select("message_id", "status")


def current_season(spark: SparkSession, base: str) -> DataFrame:
    """The current fishing season that tags every output of a run."""
    return MailboxPlan(spark, base).season


def sender_company_match(spark: SparkSession, base: str) -> DataFrame:
    """Every directory company of each selected message's sender."""
    return MailboxPlan(spark, base, stage=False).matched.select("message_id", "sender", "company")


def unknown_senders(spark: SparkSession, base: str) -> DataFrame:
    """Selected messages whose sender is in no directory row."""
    return MailboxPlan(spark, base, stage=False).unknown.select("message_id", "sender", "received_at")


def no_report_rows(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows of nothing-to-report notices."""
    return MailboxPlan(spark, base, stage=False).ledger.filter(F.col("status") == config.STATUS_NO_REPORT)


def report_rows(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows of reports."""
    return MailboxPlan(spark, base, stage=False).ledger.filter(F.col("status") == config.STATUS_REPORT)


def submission_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The per-company submission ledger over all selected messages."""
    return MailboxPlan(spark, base, stage=False).ledger.select(*LEDGER_COLUMNS)


def attachment_parts(spark: SparkSession, base: str) -> DataFrame:
    """Attachment parts of matched reports."""
    return MailboxPlan(spark, base, stage=False).parts.select("message_id", "part_index", "filename", "attachment_id")


def attachment_decode(spark: SparkSession, base: str) -> DataFrame:
    """Decoded content of each attachment part, flagging missing or malformed blobs."""
    return MailboxPlan(spark, base, stage=False).decoded.select("message_id", "part_index", "filename", "ok", "content")


def attachment_filing(spark: SparkSession, base: str) -> DataFrame:
    """Report attachments filed by season and company."""
    plan = MailboxPlan(spark, base)
    return with_contents(plan.filed, plan.tables.attachments).select(
        "message_id", "received_at", "season", "company", "part_index", "filename", "content"
    )


def ledger_text(spark: SparkSession, base: str) -> DataFrame:
    """The ledger text file of each message-company pair."""
    return MailboxPlan(spark, base, stage=False).texts.select("message_id", "company", "season", "content")


def latest_objects(spark: SparkSession, base: str) -> DataFrame:
    """Object keys of a run with their winning (last) write."""
    return MailboxPlan(spark, base).latest.select("object_key", "season", "company", "message_id", "content")


def overwritten_objects(spark: SparkSession, base: str) -> DataFrame:
    """Writes of a run lost to a later write of the same key."""
    return O.overwritten_writes(MailboxPlan(spark, base).writes)


def object_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The object store after a run's objects are stored."""
    plan = MailboxPlan(spark, base)
    return O.upsert_objects(plan.tables.objects, plan.winners, plan.latest)


def object_delete(spark: SparkSession, base: str) -> DataFrame:
    """The object store after the requested keys are deleted."""
    plan = MailboxPlan(spark, base)
    return O.delete_objects(plan.tables.objects, plan.tables.delete_requests).select(
        "object_key", "content", "size", "last_modified", "etag"
    )


def object_store_after(plan: MailboxPlan, deletes: DataFrame) -> DataFrame:
    """The object store under the mailbox's writes and ``deletes`` (object_key, requested_at) over time.

    A delete also removes what ingestion wrote before it, and a later write restores the key.
    """
    store = plan.tables.objects
    last = staged_table(plan.spark, O.last_events(store, plan.writes, deletes), "last-events")
    return O.objects_after(last, store, plan.tables.attachments).select(
        "object_key", "content", F.octet_length("content").cast("bigint").alias("size"), "written_at"
    )


def object_store_at_season_ends(plan: MailboxPlan, deletes: DataFrame, zone: str = config.LOCAL_ZONE) -> DataFrame:
    """The whole object store as it stood when each season closed, at the end of its last local day.

    Every event of a key holds from its time up to the key's next event.  Each is compared with the closing
    times, which are one short array, and contents are fetched for the events that some season shows.
    """
    store = plan.tables.objects
    ended = season_windows(plan.tables.seasons).filter("end_date IS NOT NULL")
    midnight = F.to_timestamp_ntz(F.date_add("end_date", 1).cast("string"))
    closing = F.convert_timezone(F.lit(zone), F.lit("UTC"), midnight).cast("timestamp")
    closings = ended.agg(F.collect_list(F.struct("season", closing.alias("at"))).alias("closings"))
    events = attach(O.with_validity(O.object_events(store, plan.writes, deletes)), closings)
    holds = lambda c: (F.col("received_at") < c["at"]) & (F.col("valid_until").isNull() | (F.col("valid_until") >= c["at"]))
    shown = events.filter("kind < 2").withColumn("season", F.explode(F.transform(F.filter("closings", holds), lambda c: c["season"]))).drop("closings")
    shown = staged_table(plan.spark, shown, "season-end-events")
    return O.objects_after(shown, store, plan.tables.attachments, ("season", "valid_until")).select(
        "season", "object_key", "content", F.octet_length("content").cast("bigint").alias("size"), "written_at", "valid_until"
    )


def text_object_read(spark: SparkSession, base: str) -> DataFrame:
    """Stored objects read as text, invalid UTF-8 replaced."""
    objects = MailboxPlan(spark, base).tables.objects
    return objects.select("object_key", F.coalesce(utf8_text(F.col("content")), F.lit("")).alias("text"))


def rejects_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Why selected messages or attachment parts produced no output."""
    return MailboxPlan(spark, base).rejects


def mark_read_update(spark: SparkSession, base: str) -> DataFrame:
    """Labels of every message after a run (UNREAD removed from selected ones)."""
    return MailboxPlan(spark, base).labels_after_run()


def processed_id_log(spark: SparkSession, base: str) -> DataFrame:
    """Message ids processed so far, after this run; ``is_new`` marks this run's."""
    plan = MailboxPlan(spark, base, stage=False)
    previous = plan.tables.processed.select("message_id").distinct().withColumn("_old", F.lit(True))
    current = plan.selected.select("message_id")
    return (
        previous.join(current, "message_id", "full_outer")
        .select("message_id", F.col("_old").isNull().alias("is_new"))
    )
