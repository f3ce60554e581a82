"""Past seasons' company folders, rebuilt from the whole mailbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailledger import config
from mailledger.operators.messages import message_facts, selected_messages
from mailledger.operators.objects import object_writes, winning_writes, written_objects
from mailledger.operators.rejects import reject_rows
from mailledger.operators.seasons import with_season_at_arrival
from mailledger.plans.mailbox import MailboxPlan
from mailledger.session import scratch_path, staged_table, use_job_settings
from mailledger.sinks.files import run_export
from mailledger.sources.tables import MailTables


def rebuild_archive(spark: SparkSession, base: str, root: str) -> DataFrame:
    """File all report mail ever received, read or not, each in the season that was current when it came.

    Below ``root``, ``files`` gets the objects at their keys and ``export`` the report of writing them;
    ``objects`` is the same as a table, which is returned, and ``rejects`` says why other mail stored nothing.
    """
    tables = MailTables(use_job_settings(spark), base)
    mail = selected_messages(message_facts(tables.messages, required_labels=())).drop("body")
    mail = staged_table(spark, with_season_at_arrival(mail, tables.seasons), "archive-mail")
    plan = MailboxPlan(spark, base, facts=mail.filter("season IS NOT NULL").drop("season"))

    texts, files = (with_season_at_arrival(rows, tables.seasons) for rows in (plan.texts, plan.filed))
    objects = written_objects(winning_writes(object_writes(texts, files)), tables.attachments)
    objects.select("object_key", "season", "company", "message_id", "content").write.parquet(f"{root}/objects")
    early = mail.filter("season IS NULL").select(
        "message_id", F.lit(None).cast("int").alias("part_index"), F.lit(config.REJECT_NO_SEASON).alias("reason")
    )
    reject_rows(plan.selected, plan.pairs, plan.checked_parts).unionByName(early).write.parquet(f"{root}/rejects")
    stored = spark.read.parquet(f"{root}/objects")
    run_export(stored, f"{root}/files", f"{root}/export")
    return stored


def season_archive_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Every object of the rebuilt archive with its season, company, message and bytes."""
    return rebuild_archive(spark, base, scratch_path(spark, "season-archive"))
