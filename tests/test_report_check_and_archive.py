"""The check of attached catch reports and the rebuilt season archive, by brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from mailledger.operators.catches import catch_lines, file_findings, is_catch_report
from mailledger.operators.seasons import with_season_at_arrival
from mailledger.plans.archive import rebuild_archive
from mailledger.plans.catches import load_catches, report_file_check
from mailledger.plans.core import attachment_decode
from mailledger.plans.mailbox import MailboxPlan
from mailledger.session import scratch_path
from mailledger.sinks.quarantine import read_lines

HEADER = "embarcacion,matricula,fecha_zarpe,zona,captura_t,especie"


def test_findings(spark):
    # Reports made up for the test, each with its own fault.
    day, other = "01/02/2024", "02/02/2024"
    line = f"V,M1,{day},Z,1.5,ANCHOVETA"
    contents = {
        0: (f"{HEADER}\n{line}\nV,M2,{day},Z,2,x\n", 2, 0, 3.5, []),
        1: (f"{HEADER}\n", 0, 0, 0.0, ["no_catches"]),
        2: ("a,b\n1,2\n", 0, 0, 0.0, ["not_a_report"]),
        3: (f"{HEADER}\r\n{line}\r\nU,M1,{day},Y,3,anchoveta\r\nbad\r\n", 2, 1, 4.5, ["bad_lines", "repeated_line"]),
        4: (f"{HEADER}\n{line}\nV,M1,{other},Z,1,x", 2, 0, 2.5, ["other_day"]),
        5: (f"{HEADER}\nbad\nbad\n", 0, 2, 0.0, ["bad_lines", "no_catches"]),
        6: ('"broken', 0, 0, 0.0, ["not_a_report"]),
    }
    rows = [("m", k, bytearray(c[0].encode()), dt.date(2024, 2, 1)) for k, c in contents.items()]
    rows.append(("undated", 4, bytearray(contents[4][0].encode()), None))
    files = spark.createDataFrame(rows, "message_id string, part_index int, content binary, sent_date date")
    files = files.withColumn("is_report", is_catch_report(files.content))
    found = {(r.message_id, r.part_index): (r.lines, r.bad_lines, r.catch_t, r.problems)
             for r in file_findings(files.drop("content"), catch_lines(files)).collect()}
    assert found == {("m", k): c[1:] for k, c in contents.items()} | {("undated", 4): (2, 0, 2.5, [])}


def test_report_file_check(spark, folder, world):
    path = scratch_path(spark, "loaded")
    plan = MailboxPlan(spark, folder)
    fits = load_catches(plan, path)
    lines = defaultdict(list)
    for r in fits.collect():
        lines[r.message_id, r.part_index].append(r)
    schema = catch_lines(spark.createDataFrame([], "message_id string, part_index int, content binary"))
    bad = Counter((r.message_id, r.part_index) for r in read_lines(schema, path, quarantined=True).collect())
    got = {(r.message_id, r.part_index): r for r in report_file_check(spark, folder).collect()}
    parts = [r for r in attachment_decode(spark, folder).collect() if r.ok and r.content]
    assert len(got) == len(parts) > 0
    for part in parts:
        key = part.message_id, part.part_index
        row, good = got[key], lines[key]
        sent = world["facts"][part.message_id]["sent_date"]
        report = sorted(bytes(part.content).split(b"\n")[0].decode("utf-8", "replace").strip("\r﻿").split(",")) == sorted(HEADER.split(","))
        trips = Counter((r.registration, r.sail_date, r.species) for r in good)
        want = {
            "bad_lines": bad[key] > 0, "no_catches": report and not good, "not_a_report": not report and not good and not bad[key],
            "other_day": sent is not None and any(r.sail_date != sent for r in good), "repeated_line": any(n > 1 for n in trips.values()),
        }
        assert (row.filename, row.lines, row.bad_lines) == (part.filename, len(good), bad[key])
        assert row.catch_t == pytest.approx(sum(r.catch_t for r in good))
        assert row.problems == [name for name, wrong in want.items() if wrong]


def test_season_at_arrival(spark):
    def at(day):
        return dt.datetime(2024, 1, day)

    seasons = spark.createDataFrame(
        [("A", "NORTE_CENTRO", dt.date(2024, 3, 1), at(5)), ("A", "NORTE_CENTRO", dt.date(2024, 3, 1), at(9)),
         ("B", "NORTE_CENTRO", dt.date(2024, 3, 1), at(7)), ("0", "NORTE_CENTRO", dt.date(2024, 2, 1), at(8)), ("S", "SUR", dt.date(2025, 1, 1), at(1))],
        "temporada string, zona string, start_date date, published_at timestamp",
    )
    mail = spark.createDataFrame([(d, at(d)) for d in (4, 5, 6, 7, 20)], "id int, received_at timestamp")
    found = {r.id: r.season for r in with_season_at_arrival(mail, seasons).collect()}
    assert found == {4: None, 5: "A", 6: "A", 7: "B", 20: "B"}
    assert {r.season for r in with_season_at_arrival(mail, seasons.limit(0)).collect()} == {None}


def test_archive(spark, folder, world):
    from tests import bruteforce as bf

    root = scratch_path(spark, "archive")
    got = {r.object_key: (r.season, r.company, r.message_id, bytes(r.content)) for r in rebuild_archive(spark, folder, root).collect()}
    facts = {m: bf.derive({**r, "labels": ["INBOX", "UNREAD"]}) for m, r in bf.first_rows(world["messages"]).items()}
    published = [s for s in world["seasons"] if s["zona"] == "NORTE_CENTRO"]

    def season_at(time):
        return max(((s["start_date"], s["temporada"]) for s in published if s["published_at"] <= time), default=(None, None))[1]

    mailbox = {**world, "facts": facts, "ledger": bf.ledger_of(list(facts.values()), world["pairs"], None)}
    want = {}
    for key, writes in bf.object_writes(mailbox, season_at).items():
        at, message, _, company, content = writes[-1]
        want[key] = (season_at(at), company, message, content)
    assert got == want and len({v[0] for v in got.values()}) > 1

    early = {m for m, f in facts.items() if f["selected"] and season_at(f["received_at"]) is None}
    rejects = spark.read.parquet(f"{root}/rejects").collect()
    assert {r.message_id for r in rejects if r.reason == "no_season"} == early
    assert not early & {r.message_id for r in rejects if r.reason != "no_season"}
    written = spark.read.parquet(f"{root}/export")
    assert written.count() == len(got) and written.filter("NOT written").isEmpty()
