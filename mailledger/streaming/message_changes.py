"""The mailbox as a stream of exports, for reports that stay current.

Each message counts through its earliest export.  A stream may bring that export late, after
a later one was already counted, and may bring an export again.  So Spark keeps a state of the
exports it has seen: one that comes again is dropped before it is parsed.

The new exports' facts, the few columns the reports need, are appended to a table by Spark's own
file sink, each exactly once, so a batch costs what it brings, however many came before.
:func:`counted_messages` takes each message's earliest export from that table, and the reports of
the batch jobs apply to the selected ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailledger.operators.messages import dealt_rows, first_rows, selected_messages, with_message_columns
from mailledger.session import use_job_settings

#: What a report needs of a message.
_FACTS = "message_id string, exported_at timestamp, received_at timestamp, selected boolean, sender string, " \
         "status string, has_body boolean, sent_date date, sent_time string, dates array<date>"
_NAMES = [column.split()[0] for column in _FACTS.split(", ")]


def follow_messages(messages: DataFrame, table: str, checkpoint: str, partitions: int | None = None) -> None:
    """Append the exports that the stream ``messages`` newly holds to ``table``; a restart goes on where it ended.

    ``partitions`` (by default one for each core there is) is over how many tasks the state is
    spread.  It is set when a checkpoint is new and stays as it is afterwards.
    """
    spark = use_job_settings(messages.sparkSession)
    new = dealt_rows(messages).dropDuplicates(["message_id", "exported_at"])
    facts = with_message_columns(new).select(*_NAMES)
    stream = facts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions or spark.sparkContext.defaultParallelism)
    try:
        query = stream.trigger(availableNow=True).start(table)  # the stream keeps the settings it starts with
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    query.awaitTermination()


def counted_messages(spark: SparkSession, table: str) -> DataFrame:
    """The selected messages by their earliest export in ``table``, one row each, as facts of a ``MailboxPlan``."""
    return selected_messages(first_rows(spark.read.schema(_FACTS).parquet(table)))
