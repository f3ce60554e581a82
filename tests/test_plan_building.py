"""Plan building blocks: the staged selection and one-row attachment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailledger.operators.common import attach
from mailledger.plans.mailbox import MailboxPlan


def _key(r):
    return tuple((v is None, str(v)) for v in r)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


@pytest.mark.parametrize("step", ["ledger", "rejects", "latest", "unknown", "filed"])
def test_staged_selection_changes_no_result(spark, folder, step):
    staged = getattr(MailboxPlan(spark, folder), step)
    direct = getattr(MailboxPlan(spark, folder, stage=False), step)
    # The staged table leaves out the body text; everything else must agree.
    assert staged.columns == [c for c in direct.columns if c != "body"]
    assert _rows(staged) == _rows(direct.select(*staged.columns))


def test_staged_plan_reads_the_mailbox_once(spark, folder):
    plan = MailboxPlan(spark, folder).latest._jdf.queryExecution().executedPlan().toString()
    assert "mail_messages" not in plan


def test_attach_appends_one_row_to_every_row(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, name string")
    one = spark.range(5).agg(F.max("id").alias("top"), F.collect_list("id").alias("all"))
    out = attach(rows, one)
    assert out.columns == ["id", "name", "top", "all"]
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "a", 4, [0, 1, 2, 3, 4]),
        (2, None, 4, [0, 1, 2, 3, 4]),
        (3, "c", 4, [0, 1, 2, 3, 4]),
    ]


def test_attach_to_empty_input_gives_no_rows(spark):
    rows = spark.createDataFrame([], "id int")
    one = spark.range(3).agg(F.count(F.lit(1)).alias("n"))
    assert attach(rows, one).collect() == []


def test_attach_refuses_more_than_one_row(spark):
    rows = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(Exception):
        attach(rows, spark.range(2)).collect()
