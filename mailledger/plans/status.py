"""Company-by-day submission status and the reports built on it.

A *season day* is a day of a NORTE_CENTRO fishing season (its last
published window; an open season runs to the latest covered day in the
ledger).  Companies are the directory's companies.  The company-by-day grid
is generated from two dimension tables whose sizes are bounded by the
number of companies and calendar days, never by mail volume; ledger facts
are first reduced to one row per (company, day) with partial aggregation,
so a company holding a third of all mail is pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailledger import config
from mailledger.operators.common import attach
from mailledger.operators.seasons import season_windows
from mailledger.plans.mailbox import MailboxPlan


def directory_companies(directory: DataFrame) -> DataFrame:
    """Distinct non-empty company labels of rows with a non-empty address."""
    filled = (
        F.col("correo").isNotNull() & (F.col("correo") != "")
        & F.col("label_empresa").isNotNull() & (F.col("label_empresa") != "")
    )
    return directory.filter(filled).select(F.col("label_empresa").alias("company")).distinct()


def resolved_windows(seasons: DataFrame, rows: DataFrame, day: str = "report_date") -> DataFrame:
    """Season windows with open ends closed at the latest non-NULL covered ``day`` of ``rows``."""
    latest = rows.agg(F.max(day).alias("_latest"))
    return (
        attach(season_windows(seasons), latest)
        .select("season", "start_date", F.coalesce("end_date", "_latest").alias("end_date"))
    )


def season_days(windows: DataFrame) -> DataFrame:
    """One row per input row and day of its window (none when the window is empty).

    Windows are cut into years first, so one that ends in a far year makes no long array.
    """
    years = windows.filter(F.col("end_date") >= F.col("start_date")).withColumn(
        "_year", F.explode(F.sequence(F.year("start_date"), F.year("end_date")))
    )
    first = F.greatest("start_date", F.make_date("_year", F.lit(1), F.lit(1)))
    last = F.least("end_date", F.make_date("_year", F.lit(12), F.lit(31)))
    return years.withColumn("day", F.explode(F.sequence(first, last))).drop("start_date", "end_date", "_year")


def day_facts(ledger: DataFrame) -> DataFrame:
    """Per company and covered day: which statuses occur and how many messages."""
    return (
        ledger.filter(F.col("report_date").isNotNull())
        .groupBy("company", F.col("report_date").alias("day"))
        .agg(
            F.max(F.col("status") == config.STATUS_REPORT).alias("_report"),
            F.max(F.col("status") == config.STATUS_NO_REPORT).alias("_notice"),
            F.countDistinct("message_id").alias("messages"),
        )
    )


def company_seasons(companies: DataFrame, windows: DataFrame) -> DataFrame:
    """Every company with every season's window (a handful a year, attached as one array)."""
    seasons = windows.agg(F.collect_list(F.struct("season", "start_date", "end_date")).alias("_seasons"))
    return attach(companies, seasons).select("company", F.inline("_seasons"))


def daily_status(companies: DataFrame, windows: DataFrame, facts: DataFrame) -> DataFrame:
    """Per company and season day: what the company sent for it, and in how many messages.

    ``facts`` are those of :func:`day_facts`.
    """
    grid = season_days(company_seasons(companies, windows))
    joined = grid.join(facts, ["company", "day"], "left")
    state = (
        F.when(F.col("_report") & F.col("_notice"), F.lit("both"))
        .when(F.col("_report"), F.lit(config.STATUS_REPORT))
        .when(F.col("_notice"), F.lit(config.STATUS_NO_REPORT))
        .otherwise(F.lit("none"))
    )
    return joined.select(
        "company", "season", "day", state.alias("state"),
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
    )


class StatusPlan:
    """The company-by-day status grid of one mailbox."""

    def __init__(self, spark: SparkSession, base: str, plan: MailboxPlan | None = None):
        self.plan = plan or MailboxPlan(spark, base)
        self.ledger = self.plan.ledger
        self.windows = resolved_windows(self.plan.tables.seasons, self.ledger)
        self.companies = directory_companies(self.plan.tables.directory)

    def status(self) -> DataFrame:
        return daily_status(self.companies, self.windows, day_facts(self.ledger))


def daily_submission_status(spark: SparkSession, base: str) -> DataFrame:
    """Per company, season and season day: reported, declared nothing, both, or none."""
    return StatusPlan(spark, base).status()


def missing_submission_days(spark: SparkSession, base: str) -> DataFrame:
    """Season days a company was silent, with days since its previous covered day.

    Per company, the silent days and the distinct covered days are merged
    into one date-ordered list; a running ``max`` gives the latest covered
    day before each silent day.  Both sets are bounded by the calendar.
    """
    sp = StatusPlan(spark, base)
    silent = sp.status().filter(F.col("state") == "none").select("company", "season", "day")
    covered = (
        sp.ledger.filter(F.col("report_date").isNotNull())
        .select("company", F.col("report_date").alias("day"))
        .distinct()
        .select("company", F.lit(None).cast("string").alias("season"), "day")
    )
    events = silent.withColumn("_silent", F.lit(True)).unionByName(covered.withColumn("_silent", F.lit(False)))
    w = Window.partitionBy("company").orderBy("day", "_silent").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(~F.col("_silent"), F.col("day"))).over(w)
    return (
        events.withColumn("_last", last)
        .filter("_silent")
        .select("company", "season", "day", F.datediff("day", "_last").alias("days_since_last"))
    )


def season_coverage_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Share of each season's days every directory company accounted for."""
    sp = StatusPlan(spark, base)
    covered = (
        sp.status()
        .groupBy("company", "season")
        .agg(F.sum(F.when(F.col("state") != "none", 1).otherwise(0)).alias("covered_days"))
    )
    days = F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(0))
    grid = company_seasons(sp.companies, sp.windows).withColumn("season_days", days)
    out = grid.join(covered, ["company", "season"], "left").select(
        "company",
        "season",
        F.coalesce("season_days", F.lit(0)).cast("bigint").alias("season_days"),
        F.coalesce("covered_days", F.lit(0)).cast("bigint").alias("covered_days"),
    )
    return out.withColumn(
        "ratio",
        F.when(F.col("season_days") > 0, F.col("covered_days") / F.col("season_days")).cast("double"),
    )
