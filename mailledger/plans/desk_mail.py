"""Jobs on desk mail: mail from unlisted senders that clerks read and filed by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailledger import config
from mailledger.functions.dates import body_dates_sql, covered_days_sql
from mailledger.functions.worded_dates import worded_dates as worded_dates_in
from mailledger.operators.company_clues import company_clues, suggested_companies
from mailledger.operators.messages import selection_sql, status_sql
from mailledger.plans.mailbox import MailboxPlan
from mailledger.session import use_job_settings
from mailledger.sources.tables import read_table


def _desk_mail(spark: SparkSession, base: str) -> DataFrame:
    """Desk mail with ``sent_date``, the local day it came, and ``worded``, the dates its body names in words."""
    mail = read_table(use_job_settings(spark), base, config.DESK_MAIL)
    local = F.convert_timezone(F.lit("UTC"), F.lit(config.LOCAL_ZONE), F.col("received_at").cast("timestamp_ntz"))
    mail = mail.withColumn("sent_date", F.to_date(local))
    return mail.withColumn("worded", worded_dates_in(F.col("body"), F.col("sent_date")))


def worded_dates(spark: SparkSession, base: str) -> DataFrame:
    """Dates that each mail names in words."""
    return _desk_mail(spark, base).select("mail_id", F.col("worded").alias("dates"))


def desk_mail_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Company days that the hand-filed mail covers, and whether the ledger has them anyway.

    The clerk's company stands in for the directory's.  Notices cover the days that they name in
    numbers or in words; otherwise the rules are those of the submission ledger.
    """
    filed = _desk_mail(spark, base).filter("label_empresa != ''").filter(selection_sql(required_labels=()))
    filed = filed.withColumn("dates", F.concat(F.expr(body_dates_sql("body")), F.col("worded")))
    notice = F.expr(f"{status_sql()} = '{config.STATUS_NO_REPORT}'")
    days = (
        F.when(~notice, F.array("sent_date"))
        .when(F.coalesce(F.col("body"), F.lit("")) == "", F.array().cast("array<date>"))
        .otherwise(F.expr(covered_days_sql("dates", "sent_date")))
    )
    rows = filed.select(
        "mail_id", F.col("label_empresa").alias("company"), "sent_date", F.explode(days).alias("report_date"), F.expr(status_sql()).alias("status")
    )
    ledger = MailboxPlan(spark, base, stage=False).ledger.select("company", "report_date", F.lit(True).alias("known")).distinct()
    return rows.join(ledger, ["company", "report_date"], "left").select(
        "mail_id", "company", "sent_date", "report_date", "status", F.coalesce("known", F.lit(False)).alias("in_ledger")
    )


def desk_mail_companies(spark: SparkSession, base: str, sure: float = 0.95) -> DataFrame:
    """The company that all other hand-filed mail suggests for each mail.

    ``finding`` is ``undecided`` where the clerk chose none, ``contradicted`` where the clerk's choice differs
    from a suggestion of at least ``sure`` probability, and ``accepted`` otherwise.  Mail that nothing
    speaks for has no suggestion.
    """
    mail = read_table(use_job_settings(spark), base, config.DESK_MAIL).select(
        F.col("mail_id").alias("id"), F.nullif("label_empresa", F.lit("")).alias("company"), company_clues("from_value", "body").alias("clues")
    )
    suggested = suggested_companies(mail).select(F.col("id").alias("_id"), "suggested", "score")
    finding = (
        F.when(F.col("company").isNull(), "undecided")
        .when((F.col("suggested") != F.col("company")) & (F.col("score") >= sure), "contradicted")
        .otherwise("accepted")
    )
    return mail.join(suggested, F.col("id") == F.col("_id"), "left").select(
        F.col("id").alias("mail_id"), "company", "suggested", "score", finding.alias("finding")
    )
