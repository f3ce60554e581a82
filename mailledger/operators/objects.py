"""The object store as a table: routing writes to keys, upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailledger import config
from mailledger.functions.keys import object_key_sql
from mailledger.operators.attachments import with_contents

# Write order: later received, then greater message id, then greater part index.
ORDER = ["received_at", "message_id", "part_index"]


def object_writes(texts: DataFrame, files: DataFrame) -> DataFrame:
    """Every write of a run: ledger texts (part_index -1) and filed attachments.

    A ledger text carries its ``content``; a file only the place of its blob.
    """
    ledger = texts.withColumn("part_index", F.lit(-1)).withColumn("name", F.lit(config.LEDGER_OBJECT_NAME))
    attached = files.withColumnRenamed("filename", "name").drop("size")
    writes = ledger.unionByName(attached, allowMissingColumns=True)
    return writes.withColumn("object_key", F.expr(object_key_sql("season", "company", "name"))).drop("name")


def winning_writes(writes: DataFrame) -> DataFrame:
    """One row per key: the write with the greatest (received_at, message_id, part_index).

    The ledger text of a message gets part_index -1, so a later file of the
    same message named like the ledger replaces it.
    """
    carried = ["season", "company", "content", "attachment_id", "blob_row"]
    best = writes.groupBy("object_key").agg(F.max(F.struct(*ORDER, *carried)).alias("w"))
    return best.select("object_key", "w.*")


def written_objects(writes: DataFrame, blobs: DataFrame) -> DataFrame:
    """Writes with the contents of their files fetched from the blobs."""
    texts = writes.filter(F.col("blob_row").isNull())
    files = with_contents(writes.filter(F.col("blob_row").isNotNull()).drop("content"), blobs)
    return texts.unionByName(files).drop("attachment_id", "blob_row")


def overwritten_writes(writes: DataFrame) -> DataFrame:
    """Writes lost because a later write hit the same key, with the winning message.

    A busy company's ledger file gets most of its writes at one key.  Winners are
    partially aggregated before their shuffle, and are dealt anew for the join: only a
    join of two shuffled sides lets adaptive execution split such a key over tasks.
    """
    order = F.struct(*ORDER)
    meta = writes.select("object_key", *ORDER)
    winners = meta.groupBy("object_key").agg(F.max(order).alias("_best")).repartition("object_key")
    return (
        meta.join(winners, "object_key")
        .filter(order != F.col("_best"))
        .select("object_key", "message_id", "part_index", F.col("_best.message_id").alias("winner_message_id"))
    )


def upsert_objects(store: DataFrame, keys: DataFrame, latest: DataFrame) -> DataFrame:
    """The store after a run that wrote ``latest`` at ``keys``: other keys keep their content."""
    kept = store.join(keys.select("object_key"), "object_key", "left_anti").select(
        "object_key", "content", F.lit(False).alias("changed")
    )
    written = latest.select("object_key", "content", F.lit(True).alias("changed"))
    return kept.unionByName(written).select(
        "object_key", "content", F.octet_length("content").cast("bigint").alias("size"), "changed"
    )


def delete_objects(store: DataFrame, requests: DataFrame) -> DataFrame:
    """The store without the requested keys; exact key comparison, absent keys are no-ops."""
    return store.join(requests.select("object_key").distinct(), "object_key", "left_anti")


def object_events(store: DataFrame, writes: DataFrame, deletes: DataFrame) -> DataFrame:
    """All events of the store's keys: stored objects, a run's writes and delete requests.

    ``kind`` is 0 for a stored object, 1 for a write and 2 for a delete; events of one
    instant count in that order, writes among them by message and part.
    """
    stored = store.select("object_key", F.col("last_modified").alias("received_at"), F.lit(0).alias("kind"))
    deleted = deletes.select("object_key", F.col("requested_at").alias("received_at"), F.lit(2).alias("kind"))
    written = writes.select(
        "object_key", "received_at", F.lit(1).alias("kind"), "message_id", "part_index",
        "content", "attachment_id", "blob_row",
    )
    return written.unionByName(stored, True).unionByName(deleted, True)


EVENT_ORDER = ["received_at", "kind", "message_id", "part_index", "content", "attachment_id", "blob_row"]


def last_events(store: DataFrame, writes: DataFrame, deletes: DataFrame) -> DataFrame:
    """Per key, the last of its :func:`object_events`."""
    events = object_events(store, writes, deletes)
    return events.groupBy("object_key").agg(F.max(F.struct(*EVENT_ORDER)).alias("e")).select("object_key", "e.*")


def with_validity(events: DataFrame) -> DataFrame:
    """``events`` with ``valid_until``, the time of the same key's next event; NULL for its last."""
    order = Window.partitionBy("object_key").orderBy(*EVENT_ORDER)
    return events.withColumn("valid_until", F.lead("received_at").over(order))


def objects_after(last: DataFrame, store: DataFrame, blobs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """The objects that the events in ``last`` leave, with the content and time of their write.

    ``carried`` names further columns of ``last`` to keep.
    """
    columns = ["object_key", "content", F.col("received_at").alias("written_at"), *carried]
    kept = last.filter("kind = 0").select("object_key", "received_at", *carried).join(store, "object_key")
    written = written_objects(last.filter("kind = 1"), blobs)
    return kept.select(*columns).unionByName(written.select(*columns))
