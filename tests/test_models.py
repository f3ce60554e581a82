"""Learned helpers: held-out accuracy and output shape."""

from __future__ import annotations

import hashlib

from mailledger.plans import models


def test_notice_kind_model_holdout_accuracy(spark, folder):
    rows = models.notice_kind_model(spark, folder).collect()
    assert rows, "no held-out messages"
    assert all(hashlib.sha256(r["message_id"].encode()).hexdigest()[0] in "0123" for r in rows)
    accuracy = sum(r["status"] == r["predicted"] for r in rows) / len(rows)
    assert accuracy >= 0.85, accuracy


def test_unknown_sender_suggestions_are_directory_companies(spark, folder):
    suggestions = models.unknown_sender_company_model(spark, folder).collect()
    from mailledger.plans.mailbox import MailboxPlan

    companies = {r["company"] for r in MailboxPlan(spark, folder).pairs.collect()}
    assert all(r["company"] in companies and 0 < r["score"] <= 1 for r in suggestions)
    assert len({r["sender"] for r in suggestions}) == len(suggestions)


def test_notice_clusters_cover_every_notice(spark, folder):
    from pyspark.sql import functions as F

    from mailledger.plans.mailbox import MailboxPlan

    clusters = models.notice_text_clusters(spark, folder)
    total = clusters.agg(F.sum("messages")).first()[0] or 0
    plan = MailboxPlan(spark, folder)
    notices = plan.selected.filter((F.col("status") == "sin_reporte") & F.col("has_body")).count()
    assert total == notices
