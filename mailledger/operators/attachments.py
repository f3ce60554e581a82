"""Report attachments: parts, blob checks, filing by season and company, and contents.

Blob contents are by far the largest data of a mailbox.  Validity and size are worked
out where a blob is scanned, so only a few bytes per blob are shuffled; a job that
returns contents fetches them last, for just the rows it returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailledger import config
from mailledger.functions.encoding import decode_base64url, decoded_size, is_valid_base64url
from mailledger.operators.seasons import tag_with_season

BLOB_KEY = ["message_id", "attachment_id"]
# Neighbouring rows of the blob table that are kept or left out together.
BLOCK_ROWS = 1024


def report_parts(reports: DataFrame, *extra: str) -> DataFrame:
    """Top-level attachment parts of the reports among ``reports``, one row per part and input row."""
    return (
        reports.filter(F.col("status") == config.STATUS_REPORT)
        .select("message_id", "received_at", *extra, F.explode("parts").alias("p"))
        .select("message_id", "received_at", *extra, "p.part_index", "p.filename", "p.attachment_id")
    )


def blob_facts(blobs: DataFrame, **of_content: Column) -> DataFrame:
    """Each blob's latest copy: its place ``blob_row``, whether it is well formed, its decoded size.

    ``of_content`` adds columns worked out from the well-formed ``data`` of that copy.
    """
    data = F.col("data")
    ok = F.coalesce(is_valid_base64url(data), F.lit(False))
    facts = {"size": decoded_size(data), **of_content}
    copy = F.struct("fetched_at", "blob_row", ok.alias("ok"), *[F.when(ok, c).alias(n) for n, c in facts.items()])
    latest = blobs.groupBy(*BLOB_KEY).agg(F.max(copy).alias("b"))
    return latest.select(*BLOB_KEY, "b.blob_row", "b.ok", *[f"b.{n}" for n in facts])


def check_parts(parts: DataFrame, facts: DataFrame) -> DataFrame:
    """Parts with the facts of their blob; ``ok`` is false for a missing or malformed one."""
    return parts.join(facts, BLOB_KEY, "left").withColumn("ok", F.coalesce("ok", F.lit(False)))


def with_contents(rows: DataFrame, blobs: DataFrame) -> DataFrame:
    """Adds the decoded ``content`` of the blob at each row's ``blob_row``, which must be well formed.

    ``blob_row`` names one row of the blob table, so copies need no further grouping.  When
    the rows are few enough to broadcast, contents are not shuffled at all.  Spark may test a
    caller's condition on ``content`` before the join, so malformed blobs must not fail here.
    """
    found = rows.join(blobs.select(*BLOB_KEY, "blob_row", "data"), [*BLOB_KEY, "blob_row"])
    content = F.when(is_valid_base64url(F.col("data")), decode_base64url(F.col("data")))
    return found.select(*rows.columns, content.alias("content"))


def neighbouring_blobs(rows: DataFrame, blobs: DataFrame) -> DataFrame:
    """The blobs in those blocks of the table's rows that hold a ``blob_row`` of ``rows``.

    Blobs fetched together stand together, so a batch of messages names few blocks.  Leaving
    out the others where they are scanned spares :func:`with_contents` from shuffling all
    contents for every batch.  The broadcast list has one row for a thousand blobs at most.
    """
    block = [F.col("blob_row.file_path").alias("_file"), F.floor(F.col("blob_row.row_index") / BLOCK_ROWS).alias("_block")]
    named = rows.filter(F.col("blob_row").isNotNull()).select(*block).distinct()
    return blobs.select("*", *block).join(F.broadcast(named), ["_file", "_block"], "left_semi").drop("_file", "_block")


def decode_parts(checked: DataFrame, blobs: DataFrame) -> DataFrame:
    """Checked parts with their content; NULL where ``ok`` is false, zero bytes are kept."""
    bad = checked.filter(~F.col("ok")).withColumn("content", F.lit(None).cast("binary"))
    return with_contents(checked.filter("ok"), blobs).unionByName(bad)


def file_attachments(matched: DataFrame, facts: DataFrame, season: DataFrame) -> DataFrame:
    """Non-empty well-formed files of reports, one row per matched company, tagged with the season."""
    good = facts.filter(F.col("ok") & (F.col("size") > 0))
    filed = report_parts(matched, "company").join(good, BLOB_KEY)
    return tag_with_season(filed, season).select(
        "message_id", "received_at", "season", "company", "part_index", "filename", "size", "attachment_id", "blob_row"
    )
