"""The ingestion job's logical plan over one exported mailbox.

:class:`MailboxPlan` wires the operators into the job's data flow::

    messages -> message facts (first rows) -> selection, classification
                        |
      directory, seasons -> sender match (broadcast), current season
                        |                       |
                 ledger rows, texts        attachment parts -> blobs -> files
                        \\_______________________/
                             object writes -> latest per key

Every attribute is a lazy DataFrame; nothing runs until a job acts on one,
except the staged selection: by default the selected messages' derived
columns (no payload, no body text) are written once as a Parquet table
under the session's checkpoint folder and read back.  A job reads the
selection in several branches (ledger rows, ledger texts, attachment
parts, rejects, unknown senders), and without the staged table each branch
would scan and parse the MIME payload again, because the branches prune
different columns and Spark cannot reuse one shuffle for all of them.  The
staged table also cuts the lineage, so a lost executor re-reads it instead
of re-parsing the mailbox.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailledger import config
from mailledger.operators import attachments as A
from mailledger.operators import directory as Dir
from mailledger.operators import ledger as L
from mailledger.operators import messages as Msg
from mailledger.operators import objects as O
from mailledger.operators import rejects as R
from mailledger.operators import seasons as S
from mailledger.session import staged_table, use_job_settings
from mailledger.sources.tables import MailTables


class MailboxPlan:
    """Lazy DataFrames of one ingestion over the tables of ``base``.

    ``messages`` may be given to run the plan over part of the mailbox (a
    streaming micro-batch), ``facts`` to reuse already derived (e.g.
    staged) message facts, ``blobs`` likewise for the facts of attached files,
    and ``done`` to leave out message ids that earlier runs already processed.  ``stage`` writes the selected messages
    once as a table (see the module notes); it is skipped when ``facts``
    are given.  The staged table leaves out the body text unless
    ``staged_body`` is set, for jobs that read the body of selected mail.
    """

    def __init__(self, spark: SparkSession, base: str, messages: DataFrame | None = None,
                 directory: DataFrame | None = None, max_days: int = config.MAX_SPAN_DAYS,
                 done: DataFrame | None = None, facts: DataFrame | None = None, stage: bool = True,
                 staged_body: bool = False, blobs: DataFrame | None = None):
        use_job_settings(spark)
        self.spark = spark
        self.tables = MailTables(spark, base)
        self._messages = messages
        self._directory = directory
        self.max_days = max_days
        self._done = done
        self._facts = facts
        self._blobs = blobs
        self.stage = stage and facts is None
        self.staged_body = staged_body

    # Inputs -----------------------------------------------------------------
    @cached_property
    def messages(self) -> DataFrame:
        return self._messages if self._messages is not None else self.tables.messages

    @cached_property
    def facts(self) -> DataFrame:
        return self._facts if self._facts is not None else Msg.message_facts(self.messages)

    @cached_property
    def selected(self) -> DataFrame:
        """Selected messages, minus those in ``done`` (ids committed by earlier runs) when given."""
        selected = Msg.selected_messages(self.facts)
        if self.stage:
            kept = selected if self.staged_body else selected.drop("body")
            selected = staged_table(self.spark, kept, "selected-messages")
        if self._done is not None:
            selected = selected.join(self._done.select("message_id").distinct(), "message_id", "left_anti")
        return selected

    @cached_property
    def pairs(self) -> DataFrame:
        directory = self._directory if self._directory is not None else self.tables.directory
        return Dir.directory_pairs(directory)

    @cached_property
    def season(self) -> DataFrame:
        return S.current_season(self.tables.seasons)

    # Ledger -----------------------------------------------------------------
    @cached_property
    def matched(self) -> DataFrame:
        return L.matched_messages(self.selected, self.pairs, self.max_days)

    @cached_property
    def unknown(self) -> DataFrame:
        return Dir.unmatched_senders(self.selected, self.pairs)

    @cached_property
    def ledger(self) -> DataFrame:
        return L.ledger_rows(self.matched, self.season)

    @cached_property
    def texts(self) -> DataFrame:
        return L.ledger_texts(self.matched, self.season)

    # Attachments ------------------------------------------------------------
    @cached_property
    def parts(self) -> DataFrame:
        return A.report_parts(Dir.known_senders(self.selected, self.pairs))

    @cached_property
    def blobs(self) -> DataFrame:
        return self._blobs if self._blobs is not None else A.blob_facts(self.tables.attachments)

    @cached_property
    def checked_parts(self) -> DataFrame:
        return A.check_parts(self.parts, self.blobs)

    @cached_property
    def decoded(self) -> DataFrame:
        return A.decode_parts(self.checked_parts, self.tables.attachments)

    @cached_property
    def filed(self) -> DataFrame:
        """Filed attachments without their contents."""
        return A.file_attachments(self.matched, self.blobs, self.season)

    # Objects and bookkeeping -----------------------------------------------
    @cached_property
    def writes(self) -> DataFrame:
        """Every object write; files without their contents."""
        return O.object_writes(self.texts, self.filed)

    @cached_property
    def winners(self) -> DataFrame:
        return O.winning_writes(self.writes)

    @cached_property
    def latest(self) -> DataFrame:
        return O.written_objects(self.winners, self.tables.attachments)

    @cached_property
    def rejects(self) -> DataFrame:
        return R.reject_rows(self.selected, self.pairs, self.checked_parts, self.max_days)

    def labels_after_run(self) -> DataFrame:
        """Every message's first-row labels, with UNREAD removed from selected messages."""
        return self.facts.select(
            "message_id",
            F.when(F.col("selected"), F.array_remove("labels", config.UNREAD_LABEL))
            .otherwise(F.col("labels"))
            .alias("labels"),
        )
