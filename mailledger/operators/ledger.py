"""The submission ledger: one row per message, matched company and covered day.

Reports cover their send date.  Notices cover the days their body names
(or the send date when it names none); empty-bodied notices and notices
whose dates span more than a year produce no rows and are rejected.

The days of a message are computed as an array on the message row, so the
ledger is one ``explode`` after the (broadcast) directory join, with no
shuffle of its own; the ledger text of a message-company pair is rendered
from the same array without grouping rows back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailledger import config
from mailledger.functions import dates as D
from mailledger.functions import keys as K
from mailledger.operators.directory import match_senders
from mailledger.operators.seasons import tag_with_season

LEDGER_COLUMNS = [
    "message_id",
    "received_at",
    "season",
    "sent_date",
    "report_date",
    "sent_time",
    "company",
    "status",
]


def has_body() -> Column:
    return F.col("has_body")


def is_notice() -> Column:
    return F.col("status") == config.STATUS_NO_REPORT


def days_of_message(max_days: int = config.MAX_SPAN_DAYS) -> Column:
    """Days a selected message contributes to the ledger, as an array."""
    return F.expr(
        f"CASE WHEN status != '{config.STATUS_NO_REPORT}' THEN array(sent_date) "
        "WHEN NOT has_body THEN cast(array() AS array<date>) "
        f"ELSE {D.covered_days_sql('dates', 'sent_date', max_days)} END"
    )


def matched_messages(selected: DataFrame, pairs: DataFrame, max_days: int = config.MAX_SPAN_DAYS) -> DataFrame:
    """Selected messages joined to every company of their sender, with their ledger days."""
    cols = ["message_id", "received_at", "sender", "sent_date", "sent_time", "status", "has_body", "body", "dates",
            "parts"]
    present = [c for c in cols if c in selected.columns]
    return match_senders(selected.select(*present), pairs).withColumn("days", days_of_message(max_days))


def ledger_rows(matched: DataFrame, season: DataFrame) -> DataFrame:
    """Explode matched messages into ledger rows tagged with the run's season."""
    rows = matched.select(
        "message_id",
        "received_at",
        "sent_date",
        F.explode("days").alias("report_date"),
        "sent_time",
        "company",
        "status",
    )
    return tag_with_season(rows, season).select(*LEDGER_COLUMNS)


def submission_ledger(selected: DataFrame, pairs: DataFrame, season: DataFrame) -> DataFrame:
    return ledger_rows(matched_messages(selected, pairs), season)


def ledger_texts(matched: DataFrame, season: DataFrame) -> DataFrame:
    """Per message and company, the headerless ledger file the job stores.

    One line per ledger row, ordered by report date (the days array is
    already ascending), each ending in LF, encoded as UTF-8.
    """
    with_rows = matched.filter(F.size("days") > 0)
    lines = F.expr(f"transform(days, d -> {K.ledger_line_sql('sent_date', 'd', 'sent_time', 'company', 'status')})")
    texts = with_rows.select(
        "message_id",
        "received_at",
        "company",
        F.array_join(lines, "").cast("binary").alias("content"),
    )
    return tag_with_season(texts, season)
