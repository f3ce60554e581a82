"""The word index against a plain scan of every message, in any order of arrival."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailledger.functions.words import words_in
from mailledger.plans.core import unread_selection
from mailledger.session import scratch_path
from mailledger.sources.tables import MailTables
from mailledger.streaming import word_index
from mailledger.streaming.word_index import WordIndex, message_words


def plain_words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if len(c.lower()) == 1 else "i" for c in text or "")
    return re.findall(r"\w+", lower)


def test_words_in(spark):
    texts = ["", None, "  ¡Hola, año_2! ", "İSTANBUL ΟΔΟΣ", "a-b  A.b\n\tÑ9", "x" * 100_000, "…—!"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", words_in(F.col("text")).alias("words")).collect()
    assert [r.words for r in rows] == [plain_words(r.text) for r in rows]


def test_repeated_words_are_counted(spark):
    mail = spark.createDataFrame([("m", "Uno dos", "dos DOS tres"), ("empty", None, "")], "message_id string, subject string, body string")
    assert {tuple(r) for r in message_words(mail).collect()} == {
        ("uno", "m", True, 0), ("dos", "m", True, 2), ("tres", "m", False, 1)
    }


@pytest.mark.parametrize("latest_first", [False, True])
def test_index_equals_a_scan_and_finds_the_selection(spark, folder, world, latest_first):
    messages = MailTables(spark, folder).messages
    index = WordIndex(spark, scratch_path(spark, "words"), merge_every=2)
    years = [r.y for r in messages.select(F.year("exported_at").alias("y")).distinct().orderBy("y").collect()]
    for k, year in enumerate(reversed(years) if latest_first else years):
        rows = messages.filter(F.year("exported_at") == year)
        index.add(rows, k, "years")
        index.add(rows, k, "years")  # committed: nothing happens

    want = set()
    for message, fact in world["facts"].items():
        subject, body = set(plain_words(fact["subject"])), Counter(plain_words(fact["body"]))
        want |= {(w, message, w in subject, body[w]) for w in subject | set(body)}
    got = [tuple(r) for r in index.postings().collect()]
    assert len(got) == len(want) and set(got) == want

    pending = messages.groupBy("message_id").agg(F.min_by("labels", "exported_at").alias("labels")).filter(
        "array_contains(labels, 'INBOX') AND array_contains(labels, 'UNREAD')"
    )
    found = index.search(["SITRAPESCA"], ["CN"]).join(pending, "message_id", "left_semi")
    assert {r.message_id for r in found.collect()} == {r.message_id for r in unread_selection(spark, folder).collect()}


def test_a_stopped_batch_is_written_again(spark, small, monkeypatch):
    messages = MailTables(spark, small).messages
    index = WordIndex(spark, scratch_path(spark, "words"))

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(index.store, "commit", stop)
        with pytest.raises(RuntimeError):
            index.add(messages, 0, "all")
    assert index.postings().isEmpty()
    index.add(messages, 0, "all")
    whole = WordIndex(spark, scratch_path(spark, "words"))
    whole.add(messages, 0, "all")
    assert index.postings().exceptAll(whole.postings()).isEmpty() and index.postings().count() == whole.postings().count()


def test_rows_of_one_file_are_parsed_by_several_tasks(spark, small, monkeypatch):
    parse, parsed = word_index.with_message_columns, []
    monkeypatch.setattr(word_index, "with_message_columns", lambda rows: parsed.append(rows) or parse(rows))
    WordIndex(spark, scratch_path(spark, "words")).add(MailTables(spark, small).messages, 0, "one-file")
    assert "RepartitionByExpression" in parsed[0]._jdf.queryExecution().analyzed().toString()
