"""Per-message derivations checked against the plain-Python restatement."""

from __future__ import annotations

import pytest

from mailledger.plans import core
from tests import bruteforce as bf


@pytest.fixture(scope="module")
def expected(folder):
    return {m: bf.derive(r) for m, r in bf.first_rows(bf.load(folder, "mail_messages")).items()}


def _by_id(df):
    return {r["message_id"]: r.asDict() for r in df.collect()}


def test_header_lookup(spark, folder, expected):
    got = _by_id(core.header_lookup(spark, folder))
    assert got.keys() == expected.keys()
    for mid, row in got.items():
        e = expected[mid]
        assert (row["from_value"], row["subject"], row["date_value"]) == (
            e["from_value"], e["subject"], e["date_value"]), mid


def test_sender_address(spark, folder, expected):
    got = _by_id(core.sender_address(spark, folder))
    assert {m: r["sender"] for m, r in got.items()} == {m: e["sender"] for m, e in expected.items()}


def test_local_send_time(spark, folder, expected):
    got = _by_id(core.local_send_time(spark, folder))
    for mid, row in got.items():
        assert (row["sent_date"], row["sent_time"]) == (expected[mid]["sent_date"], expected[mid]["sent_time"]), (
            mid, expected[mid]["date_value"])


def test_message_body(spark, folder, expected):
    got = _by_id(core.message_body(spark, folder))
    for mid, row in got.items():
        assert row["body"] == expected[mid]["body"], mid


def test_body_dates(spark, folder, expected):
    got = _by_id(core.body_dates(spark, folder))
    for mid, row in got.items():
        assert row["dates"] == expected[mid]["dates"], mid


def test_unread_selection_and_status(spark, folder, expected):
    got = _by_id(core.report_classification(spark, folder))
    want = {m: e["status"] for m, e in expected.items() if e["selected"]}
    assert {m: r["status"] for m, r in got.items()} == want


def test_submission_ledger(spark, folder):
    got = sorted(
        tuple(r) for r in core.submission_ledger(spark, folder).collect()
    )
    want = sorted(bf.ledger(folder), key=lambda r: tuple((x is None, x) for x in r))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(got, key=key) == sorted(want, key=key)
