"""A word index of the mailbox that is kept current while messages arrive.

The index is a table of postings: one row per word and message that has it.  A search reads
the postings of its words alone; it never decodes a body again.

Every batch adds its postings as files sorted by word, so Parquet's statistics lead a search
to the few row groups that can hold a word.  Sorting goes by word *and* message: the postings of
a word that every message has are spread over many tasks and files.  Batches are committed
through :class:`~mailledger.sinks.batches.BatchStore`, so a batch that was interrupted is written
again and one that is committed is skipped; many small batches are merged into one snapshot.

A message counts as its first row (least ``exported_at``) has it.  Later exports change
nothing; if an earlier one arrives late, its postings replace those of the message so far.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailledger.functions.words import folded, words_in
from mailledger.operators.messages import dealt_rows, first_rows, with_message_columns
from mailledger.session import use_job_settings
from mailledger.sinks.batches import BatchStore
from mailledger.streaming.ingest import drain

POSTINGS = "word string, message_id string, in_subject boolean, body_count bigint"
_INDEXED = "message_id string, exported_at timestamp, replaces boolean"


def message_words(messages: DataFrame) -> DataFrame:
    """One row per word and message: whether the subject has it, and how often the body does.

    ``messages`` has ``message_id``, ``subject`` and ``body``, one row per message.
    """

    def tagged(text: str):
        return F.transform(words_in(F.col(text)), lambda w: F.struct(w.alias("word"), F.lit(text == "subject").alias("subject")))

    words = messages.select("message_id", F.explode(F.concat(tagged("subject"), tagged("body"))).alias("w")).select("message_id", "w.*")
    return words.groupBy("message_id", "word").agg(
        F.bool_or("subject").alias("in_subject"), F.count_if(~F.col("subject")).alias("body_count")
    ).select("word", "message_id", "in_subject", "body_count")


class WordIndex:
    """The word index stored under ``root``.  Jobs that add to one index must take turns."""

    def __init__(self, spark: SparkSession, root: str, merge_every: int = 20):
        self.spark = use_job_settings(spark)
        self.store = BatchStore(spark, root)
        self.merge_every = merge_every

    def add(self, rows: DataFrame, source_batch: int, source: str) -> None:
        """Index the exported message rows of one batch, the one that ``source`` numbers ``source_batch``."""
        if self.store.is_committed(source, source_batch):
            return
        batch_id = self.store.next_batch_id()
        seen = self.store.read("indexed", _INDEXED).groupBy("message_id").agg(F.min("exported_at").alias("before"))
        arrived = rows.groupBy("message_id").agg(F.min("exported_at").alias("exported_at")).join(seen, "message_id", "left")
        new = arrived.filter("before IS NULL OR exported_at < before")
        self.store.write("indexed", new.select("message_id", "exported_at", F.col("before").isNotNull().alias("replaces")), batch_id)

        # Only rows that count have their bodies decoded and moved.
        written = self.spark.read.schema(_INDEXED).parquet(f"{self.store.root}/indexed/batch_id={batch_id}")
        counted = rows.join(written.select("message_id", "exported_at"), ["message_id", "exported_at"], "left_semi")
        texts = with_message_columns(dealt_rows(counted)).select("message_id", "exported_at", "subject", "body")
        self.store.write("postings", self._sorted(message_words(first_rows(texts))), batch_id)
        self.store.commit(batch_id, pending=written.count(), ledger_rows=0, rejects=0, season=None,
                          source=source, source_batch=source_batch)
        if self.store.unmerged() >= self.merge_every:
            self.merge()

    def add_stream(self, source: DataFrame, checkpoint: str) -> None:
        """Index everything that a stream of exported message rows holds now; a restart goes on where it stopped."""
        drain(source, checkpoint, self.add)

    def _sorted(self, postings: DataFrame) -> DataFrame:
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return postings.repartitionByRange(tasks, "word", "message_id").sortWithinPartitions("word", "message_id")

    def _current(self) -> DataFrame:
        """Postings without those that an earlier export of their message replaced."""
        replaced = self.store.read("indexed", _INDEXED).filter("replaces").select(
            F.col("message_id").alias("_message"), F.col("batch_id").alias("_batch")
        )
        postings = self.store.read("postings", POSTINGS)
        older = (F.col("message_id") == F.col("_message")) & (F.col("batch_id") < F.col("_batch"))
        return postings.join(replaced, older, "left_anti")

    def postings(self) -> DataFrame:
        """The whole index: ``word``, ``message_id``, ``in_subject``, ``body_count``."""
        return self._current().drop("batch_id")

    def search(self, in_subject: Sequence[str] = (), anywhere: Sequence[str] = ()) -> DataFrame:
        """Ids of the messages that have all of these words, in the subject or in either text."""
        word = F.col("word")
        asked = [folded(F.lit(w)) for w in (*in_subject, *anywhere)]
        if not asked:
            raise ValueError("name at least one word to search for")
        has = [F.bool_or((word == folded(F.lit(w))) & F.col("in_subject")) for w in in_subject]
        has += [F.bool_or(word == folded(F.lit(w))) for w in anywhere]
        found = self.postings().filter(word.isin(*asked)).groupBy("message_id")
        return found.agg(reduce(lambda a, b: a & b, has).alias("all_words")).filter("all_words").select("message_id")

    def merge(self) -> None:
        """Put all batches into one sorted snapshot; searches find the same as before."""
        indexed = self.store.read("indexed", _INDEXED).groupBy("message_id").agg(
            F.min("exported_at").alias("exported_at"), F.lit(False).alias("replaces"), F.max("batch_id").alias("batch_id")
        )
        self.store.merge({"indexed": indexed, "postings": self._sorted(self._current())})
