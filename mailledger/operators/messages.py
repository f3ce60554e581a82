"""Message-level facts: one row per message, derived from its first export.

A mailbox export can hold a message several times (identical copies, or a
later export with changed labels).  Every job sees a message through its
*first row*: the row with the least ``exported_at`` (rows tied there are
identical).

The per-row derivations (header lookup, address and date parsing, body
decoding, attachment listing) are pure functions of the row, so they are
computed before de-duplication.  The de-duplicating shuffle therefore moves
only compact derived columns, never the raw MIME payload; Catalyst prunes
whatever a query does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailledger import config
from mailledger.functions import dates as D
from mailledger.functions import headers as H
from mailledger.functions import mime as M
from mailledger.functions import send_time as S


def java_quote(term: str) -> str:
    """Quote ``term`` literally for a Java regular expression."""
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def word_pattern(term: str) -> str:
    """Case-insensitive whole-word pattern: not touching a letter, digit or underscore."""
    return r"(?iu)(?<![\p{L}\p{N}_])" + java_quote(term) + r"(?![\p{L}\p{N}_])"


def _sql_string(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def has_word_sql(text: str, term: str) -> str:
    return f"coalesce({text} RLIKE {_sql_string(word_pattern(term))}, false)"


def dealt_rows(messages: DataFrame) -> DataFrame:
    """The exported rows dealt over all tasks.

    Files of a stream are often read by one task each.  Parsing costs far more than moving
    the rows, so it should not wait for that task.  Exports of one message may go to several.
    """
    return messages.repartition("message_id", "exported_at")


def first_rows(messages: DataFrame) -> DataFrame:
    """Each message's first row (least ``exported_at``), all columns unchanged.

    ``row_number() = 1`` lets Spark insert a partial per-group limit before
    the shuffle, so repeated exports are dropped map-side where possible.
    """
    w = Window.partitionBy("message_id").orderBy("exported_at")
    return messages.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def selection_sql(
    labels: str = "labels",
    subject: str = "subject",
    body: str = "body",
    subject_terms: Sequence[str] = config.SUBJECT_TERMS,
    subject_or_body_terms: Sequence[str] = config.SUBJECT_OR_BODY_TERMS,
    required_labels: Sequence[str] = config.REQUIRED_LABELS,
) -> str:
    """The job's mailbox search: unread inbox mail whose subject (and body) carry the keyword."""
    conds = [f"{subject} IS NOT NULL"]
    conds += [f"coalesce(array_contains({labels}, {_sql_string(x)}), false)" for x in required_labels]
    conds += [has_word_sql(subject, t) for t in subject_terms]
    conds += [f"({has_word_sql(subject, t)} OR {has_word_sql(body, t)})" for t in subject_or_body_terms]
    return " AND ".join(conds)


def status_sql(subject: str = "subject", marker: str = config.NO_REPORT_MARKER) -> str:
    """``sin_reporte`` when the subject contains ``marker`` exactly (case and spacing matter)."""
    return (
        f"CASE WHEN coalesce(contains({subject}, {_sql_string(marker)}), false) "
        f"THEN '{config.STATUS_NO_REPORT}' ELSE '{config.STATUS_REPORT}' END"
    )


def with_message_columns(messages: DataFrame, zone: str = config.LOCAL_ZONE, **selection) -> DataFrame:
    """Add the derived per-message columns to every exported row.

    A few chained projections; each intermediate (the MIME node list, the
    cleaned date text) is computed once per row.
    """
    df = messages.selectExpr(
        "message_id",
        "received_at",
        "exported_at",
        "labels",
        f"{H.header_value_sql('From')} AS from_value",
        f"{H.header_value_sql('Subject')} AS subject",
        f"{H.header_value_sql('Date')} AS date_value",
        f"{M.attachment_parts_sql()} AS parts",
        "payload",
    )
    df = M.with_body(df).drop("payload")
    df = S.with_send_time(df, "date_value", zone)
    return df.selectExpr(
        "*",
        f"{H.sender_address_sql('from_value')} AS sender",
        f"{D.body_dates_sql('body')} AS dates",
        "coalesce(body != '', false) AS has_body",
        f"{selection_sql(**selection)} AS selected",
        f"{status_sql()} AS status",
    )


def message_facts(messages: DataFrame, zone: str = config.LOCAL_ZONE, **selection) -> DataFrame:
    """One row per message with its derived columns, taken from its first row.

    Columns: message_id, received_at, exported_at, labels, from_value,
    subject, date_value, body, parts, sender, sent_date, sent_time, dates,
    has_body, selected, status.  ``has_body`` lets ledger jobs drop the body
    text before the de-duplicating shuffle.
    """
    return first_rows(with_message_columns(messages, zone, **selection))


def selected_messages(facts: DataFrame) -> DataFrame:
    """Messages the job's mailbox search picks up."""
    return facts.filter(F.col("selected"))


def message_first_rows(messages: DataFrame) -> DataFrame:
    """One row per message_id: its first row's dates and labels, and how many rows it had."""
    return messages.groupBy("message_id").agg(
        F.min_by(F.struct("received_at", "exported_at", "labels"), "exported_at").alias("first"),
        F.count(F.lit(1)).alias("exports"),
    ).select("message_id", "first.received_at", "first.exported_at", "first.labels", "exports")
