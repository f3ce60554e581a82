"""Reports over the submission ledger: conflicts, duplicates, lags, runs, seasons.

Every report groups ledger rows by company (and day or status); Spark's
partial aggregation combines rows map-side before the shuffle, so a company
that sends a third of all mail does not overload one task.  Window
functions run only over per-company *distinct days*, whose number is
bounded by the calendar rather than by mail volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailledger import config
from mailledger.operators.common import attach
from mailledger.operators.seasons import season_windows
from mailledger.plans.mailbox import MailboxPlan
from mailledger.plans.status import resolved_windows


def _ledger(spark: SparkSession, base: str, stage: bool = False) -> DataFrame:
    """The ledger; jobs that read it in more than one branch stage the selection."""
    return MailboxPlan(spark, base, stage=stage).ledger


def _is(status: str):
    return F.col("status") == status


def conflicting_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Company-days both reported and declared as nothing to report."""
    ledger = _ledger(spark, base).filter(F.col("report_date").isNotNull())
    grouped = ledger.groupBy("company", "report_date").agg(
        F.countDistinct(F.when(_is(config.STATUS_REPORT), F.col("message_id"))).alias("report_messages"),
        F.countDistinct(F.when(_is(config.STATUS_NO_REPORT), F.col("message_id"))).alias("notice_messages"),
        F.max_by("status", F.struct("received_at", "message_id")).alias("last_status"),
    )
    return grouped.filter((F.col("report_messages") > 0) & (F.col("notice_messages") > 0))


def duplicate_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Company-days submitted by two or more messages with the same status."""
    grouped = _ledger(spark, base).groupBy("company", "report_date", "status").agg(
        F.countDistinct("message_id").alias("messages"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return grouped.filter(F.col("messages") >= 2).select(
        "company", "report_date", "status", "messages", "first_received", "last_received"
    )


def _lags(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("sent_date").isNotNull() & F.col("report_date").isNotNull()).withColumn(
        "lag", F.datediff("sent_date", "report_date")
    )


def submission_lag(spark: SparkSession, base: str) -> DataFrame:
    """Days between covered day and send date, per company and status."""
    return _lags(_ledger(spark, base)).groupBy("company", "status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("lag").cast("double").alias("mean_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.count(F.when(F.col("lag") > 1, 1)).alias("late_rows"),
    )


def approx_lag_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of submission lag per company (rank error n/accuracy)."""
    return _lags(_ledger(spark, base)).groupBy("company").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("lag", 0.9, accuracy).cast("int").alias("p90"),
    )


def first_last_submission(spark: SparkSession, base: str) -> DataFrame:
    """Each company's first and last covered day and submission time, and its latest status."""
    return _ledger(spark, base).groupBy("company").agg(
        F.min("report_date").alias("first_day"),
        F.max("report_date").alias("last_day"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.max_by("status", F.struct("received_at", "message_id", "report_date")).alias("last_status"),
    )


def _islands(days: DataFrame, keys: list[str]) -> DataFrame:
    """Tag distinct days with their run: consecutive days share ``day - rank``."""
    w = Window.partitionBy(*keys).orderBy("day")
    return days.withColumn("_run", F.date_sub(F.col("day"), F.row_number().over(w)))


def submission_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Each company's longest run of consecutive covered days (earliest on ties)."""
    days = (
        _ledger(spark, base).filter(F.col("report_date").isNotNull())
        .select("company", F.col("report_date").alias("day")).distinct()
    )
    runs = _islands(days, ["company"]).groupBy("company", "_run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).alias("_n")
    )
    best = runs.groupBy("company").agg(
        F.max_by(F.struct("start_day", "end_day", "_n"), F.struct(F.col("_n"), F.negative(F.unix_date("start_day")))).alias("b")
    )
    return best.select("company", "b.start_day", "b.end_day", F.col("b._n").cast("int").alias("days"))


def covered_span_runs(spark: SparkSession, base: str) -> DataFrame:
    """Maximal runs of consecutive covered days per company and status, with their messages."""
    ledger = _ledger(spark, base, stage=True).filter(F.col("report_date").isNotNull())
    days = ledger.select("company", "status", F.col("report_date").alias("day")).distinct()
    runs = _islands(days, ["company", "status"])
    rows = ledger.select("company", "status", F.col("report_date").alias("day"), "message_id").join(
        runs, ["company", "status", "day"]
    )
    return rows.groupBy("company", "status", "_run").agg(
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
        F.countDistinct("message_id").alias("messages"),
    ).select(
        "company", "status", "start_day", "end_day",
        (F.datediff("end_day", "start_day") + 1).cast("int").alias("days"), "messages",
    )


def _season_array(windows: DataFrame) -> DataFrame:
    """All season windows as one sorted array (a fixed, small calendar)."""
    return windows.agg(
        F.array_sort(F.collect_list(F.struct("start_date", "season", "end_date"))).alias("_seasons")
    )


def _season_of(day, seasons_col: str = "_seasons"):
    """The season with the greatest start not after ``day`` whose window still holds it."""
    candidates = F.filter(F.col(seasons_col), lambda s: s["start_date"] <= day)
    best = F.try_element_at(candidates, F.lit(-1))
    inside = (best["end_date"].isNull() | (day <= best["end_date"]))
    return F.when(day.isNotNull() & (F.size(candidates) > 0) & inside, best["season"])


def company_season_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per company and season: reported days, no-report days, messages, filed files and bytes."""
    plan = MailboxPlan(spark, base)
    ledger = plan.ledger
    windows = resolved_windows(plan.tables.seasons, ledger)
    tagged = attach(ledger, _season_array(windows)).withColumn(
        "_season", _season_of(F.col("report_date"))
    ).filter(F.col("_season").isNotNull())
    per_group = tagged.groupBy("company", F.col("_season").alias("season")).agg(
        F.countDistinct(F.when(_is(config.STATUS_REPORT), F.col("report_date"))).alias("report_days"),
        F.countDistinct(F.when(_is(config.STATUS_NO_REPORT), F.col("report_date"))).alias("no_report_days"),
        F.countDistinct("message_id").alias("messages"),
    )
    files = plan.filed.groupBy("message_id", "company").agg(
        F.count(F.lit(1)).alias("_files"), F.sum("size").alias("_bytes")
    )
    members = tagged.select("company", F.col("_season").alias("season"), "message_id").distinct()
    file_totals = members.join(files, ["message_id", "company"]).groupBy("company", "season").agg(
        F.sum("_files").alias("files"), F.sum("_bytes").alias("bytes")
    )
    return per_group.join(file_totals, ["company", "season"], "left").select(
        "company", "season", "report_days", "no_report_days", "messages",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )


def ledger_asof_season(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows re-tagged with the season in force on their covered day.

    The published windows form a small fixed calendar, broadcast as one
    sorted array; each row picks its season with an array filter, so the
    range lookup needs no shuffle.
    """
    plan = MailboxPlan(spark, base, stage=False)
    tagged = attach(plan.ledger, _season_array(season_windows(plan.tables.seasons)))
    return tagged.select(
        "message_id", "company", "report_date", "status", "season",
        _season_of(F.col("report_date")).alias("asof_season"),
    )
