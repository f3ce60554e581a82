"""Why selected messages or parts produced no output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailledger import config
from mailledger.functions.dates import span_too_long_sql
from mailledger.operators.ledger import has_body, is_notice

REJECT_COLUMNS = ["message_id", "part_index", "reason"]


def reject_rows(selected: DataFrame, pairs: DataFrame, parts: DataFrame,
                max_days: int = config.MAX_SPAN_DAYS) -> DataFrame:
    """One row per reason, never repeated per company.

    ``unknown_sender`` for messages whose sender is in no directory pair;
    ``empty_body`` and ``range_too_long`` for matched notices without a
    body or with dates spanning more than ``max_days``; ``bad_attachment``
    for each missing or malformed blob of a matched report, with its part
    index.  The message-level reasons come from one pass over the selected
    messages, joined to the (broadcast) set of directory addresses.
    """
    emails = pairs.select(F.col("email").alias("_email")).distinct().withColumn("_known", F.lit(True))
    flagged = selected.select("message_id", "sender", "status", "has_body", "dates").join(
        emails, F.col("sender") == F.col("_email"), "left"
    )
    known = F.coalesce(F.col("_known"), F.lit(False))
    reason = (
        F.when(~known, F.lit(config.REJECT_UNKNOWN_SENDER))
        .when(is_notice() & ~has_body(), F.lit(config.REJECT_EMPTY_BODY))
        .when(is_notice() & F.expr(span_too_long_sql("dates", max_days)), F.lit(config.REJECT_RANGE_TOO_LONG))
    )
    messages = flagged.select(
        "message_id", F.lit(None).cast("int").alias("part_index"), reason.alias("reason")
    ).filter(F.col("reason").isNotNull())
    bad = parts.filter(~F.col("ok")).select(
        "message_id", "part_index", F.lit(config.REJECT_BAD_ATTACHMENT).alias("reason")
    )
    return messages.unionByName(bad)
