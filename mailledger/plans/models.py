"""Learned and heuristic helpers for the mailbox team, all trained and applied with Spark.

* notice kinds: tell notices from reports by body text and files (for
  messages whose subject marker is misspelled);
* unknown senders: suggest a company from address, domain and display names;
* notice wording: group notice bodies that say the same in nearly the same words;
* missing reports: forecast which companies will be silent on the next day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailledger import config
from mailledger.functions.dates import DATE_TOKEN
from mailledger.operators.common import attach
from mailledger.operators.company_clues import company_clues, suggested_companies
from mailledger.operators.directory import match_senders
from mailledger.operators.seasons import season_windows
from mailledger.operators.wordings import near_wordings
from mailledger.plans.mailbox import MailboxPlan
from mailledger.plans.status import daily_status, day_facts, directory_companies
from mailledger.session import staged_table


def _holdout() -> Column:
    """A message is held out when the first hex digit of SHA-256(message_id) is 0-3."""
    return F.substring(F.sha2("message_id", 256), 1, 1).isin("0", "1", "2", "3")


def notice_examples(plan: MailboxPlan) -> DataFrame:
    """One example per matched message: body text, file count and its subject-derived label."""
    matched = plan.matched.select("message_id", "body", "parts", "status").dropDuplicates(["message_id"])
    return matched.select(
        "message_id",
        "status",
        F.coalesce("body", F.lit("")).alias("text"),
        F.size("parts").cast("double").alias("files"),
        F.when(F.size(F.expr(f"regexp_extract_all(coalesce(body, ''), r'{DATE_TOKEN}', 1)")) > 0, 1.0)
        .otherwise(0.0)
        .alias("has_date"),
        (F.col("status") == config.STATUS_NO_REPORT).cast("double").alias("label"),
        _holdout().alias("holdout"),
    )


def notice_kind_model(spark: SparkSession, base: str) -> DataFrame:
    """Predicted kind of each held-out message from its body words and files alone.

    TF-IDF of body words plus file count and date presence, fed to a
    logistic regression trained (distributed, Spark ML) on the other
    messages.
    """
    examples = notice_examples(MailboxPlan(spark, base, staged_body=True)).cache()
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="tfidf"),
        VectorAssembler(inputCols=["tfidf", "files", "has_date"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(examples.filter(~F.col("holdout")))
    scored = model.transform(examples.filter(F.col("holdout")))
    return scored.select(
        "message_id",
        "status",
        F.when(F.col("prediction") == 1.0, F.lit(config.STATUS_NO_REPORT))
        .otherwise(F.lit(config.STATUS_REPORT))
        .alias("predicted"),
    )


def unknown_sender_company_model(spark: SparkSession, base: str) -> DataFrame:
    """The likeliest company of each unknown sender, judged by listed addresses and matched mail.

    Address, domain and display names count as far as they tell companies apart (see
    :mod:`mailledger.operators.company_clues`), so a public mail domain suggests nobody by itself.
    One row per sender that something speaks for, with the suggestion's probability as ``score``.
    """
    plan = MailboxPlan(spark, base)
    listed = plan.pairs.select("company", company_clues("email").alias("clues"))
    matched = match_senders(plan.selected, plan.pairs).select("company", company_clues("from_value").alias("clues"))
    unknown = plan.unknown.filter(F.col("sender").contains("@")).groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"), F.array_distinct(F.flatten(F.collect_set(company_clues("from_value")))).alias("clues")
    )
    known = listed.unionAll(matched).select(F.lit(None).cast("string").alias("id"), "company", "clues")
    asked = unknown.select(F.col("sender").alias("id"), F.lit(None).cast("string").alias("company"), "clues")
    suggested = suggested_companies(known.unionAll(asked)).filter(F.col("company").isNull())
    return unknown.join(suggested, F.col("sender") == F.col("id")).select(
        "sender", F.rtrim(F.lower(F.substring_index("sender", "@", -1)), F.lit(">")).alias("domain"), F.col("suggested").alias("company"), "score", "messages"
    )


def notice_text_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Notice bodies grouped by wording.

    A template is the lower-cased body with every date token, other digit run and white space
    made alike.  Templates that share most of their words form one cluster (see
    :func:`~mailledger.operators.wordings.near_wordings`).  One row per cluster, with its commonest
    template, how many templates, messages and senders it has, and its first message's id.
    """
    plan = MailboxPlan(spark, base, staged_body=True)
    notices = plan.selected.filter(F.col("status") == config.STATUS_NO_REPORT).filter(
        F.col("body").isNotNull() & (F.col("body") != "")
    )
    template = F.expr(
        f"trim(regexp_replace(regexp_replace(regexp_replace(lower(body), r'{DATE_TOKEN}', '<fecha>'), "
        "r'[0-9]+', '<n>'), r'(?U)\\s+', ' '))"
    )
    # A common template stands on much of the mail, so its rows are counted before any join.
    counted = staged_table(spark, notices.withColumn("text", template).groupBy("text", "sender").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.size("dates")).alias("dates"), F.min("message_id").alias("first_message_id")
    ), "notice-templates")
    templates = counted.groupBy("text").agg(F.sum("messages").alias("_used")).join(near_wordings(counted.select("text")), "text")
    clusters = templates.groupBy("wording").agg(
        F.min(F.struct(F.negative("_used").alias("minus"), "text"))["text"].alias("template"), F.count(F.lit(1)).alias("templates")
    )
    totals = counted.join(templates.select("text", "wording"), "text").groupBy("wording").agg(
        F.sum("messages").alias("messages"), F.countDistinct("sender").alias("senders"),
        (F.sum("dates") / F.sum("messages")).alias("mean_dates"), F.min("first_message_id").alias("first_message_id"),
    )
    return clusters.join(totals, "wording").select(
        F.xxhash64("wording").alias("cluster"), "template", "templates", "messages", "senders", "mean_dates", "first_message_id"
    )


def missing_report_forecast(spark: SparkSession, base: str, lookback: int = 14) -> DataFrame:
    """Companies likely to be silent on the next day of the running season.

    The next day follows the local day on which the last message arrived; without a
    season that holds it there are no rows.  Silence is predicted where the company was
    silent on more than half of its last ``lookback`` season days.  ``backtest_accuracy``
    is how often this rule, applied to each earlier day, was right about the day after
    it; ``always_silent_accuracy`` is how often predicting silence would have been.
    """
    plan = MailboxPlan(spark, base)
    arrived = F.to_date(F.from_utc_timestamp("received_at", config.LOCAL_ZONE))
    today = plan.messages.agg(F.max(arrived).alias("_today"))
    next_day = F.date_add("_today", 1)
    running = attach(season_windows(plan.tables.seasons), today).filter(
        (F.col("start_date") <= next_day) & (F.col("end_date").isNull() | (F.col("end_date") >= next_day))
    )
    past = running.select("season", "start_date", F.col("_today").alias("end_date"))
    status = daily_status(directory_companies(plan.tables.directory), past, day_facts(plan.ledger)).select(
        "company", "season", "day", (F.col("state") == "none").cast("int").alias("silent")
    )
    w = Window.partitionBy("company", "season").orderBy("day")
    share = F.avg("silent").over(w.rowsBetween(-(lookback - 1), 0))
    rule = status.withColumn("_share", share).withColumn("_next", F.lead("silent").over(w))
    right = ((F.col("_share") > 0.5).cast("int") == F.col("_next")).cast("int")
    return (
        rule.groupBy("company", "season")
        .agg(
            F.date_add(F.max("day"), 1).alias("forecast_day"),
            F.max_by("_share", "day").alias("silent_share"),
            F.avg(right).alias("backtest_accuracy"),
            F.avg("_next").alias("always_silent_accuracy"),
        )
        .withColumn("predicted_missing", F.col("silent_share") > 0.5)
    )
