"""Catch reports, skipped mail, the object store over time and stored ledger files, by brute force."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mailledger.operators.catches import catch_lines
from mailledger.plans.audits import skipped_mail_audit
from mailledger.plans.catches import catch_report_load, season_catch_totals
from mailledger.plans.core import object_store_after
from mailledger.plans.exports import load_stored_ledgers
from mailledger.plans.mailbox import MailboxPlan
from mailledger.sinks.quarantine import read_lines
from mailledger.sources.ledger_files import ledger_lines, read_ledger_files
from tests import bruteforce as bf

HEADER = {"embarcacion", "matricula", "fecha_zarpe", "zona", "captura_t", "especie"}


def catch_rows(world: dict) -> dict[tuple, tuple]:
    """The catch lines of filed attachments, keyed by message, part and line."""
    rows = {}
    for message, _, _, part, _, content in bf.filed(world):
        lines = content.decode("utf-8", "replace").removeprefix("﻿").replace("\r\n", "\n").split("\n")
        if "embarcacion" not in lines[0]:  # spreadsheets and the like, which a CSV reader refuses
            continue
        header = next(csv.reader([lines[0]]), [])
        if any(header.count(name) != 1 for name in HEADER):
            continue
        for number, line in enumerate(lines[1:], 1):
            fields = next(csv.reader([line]), [])
            r = dict(zip(header, fields))
            try:
                day = dt.datetime.strptime(r["fecha_zarpe"], "%d/%m/%Y").date()
            except (KeyError, ValueError):
                continue
            if len(fields) == len(header) and re.fullmatch(r"[0-9]+(\.[0-9]+)?", r["captura_t"]):
                rows[message, part, number] = (r["embarcacion"], r["matricula"], day, r["zona"],
                                               float(r["captura_t"]), r["especie"].lower())
    return rows


def test_catch_report_load(spark, folder, world):
    found = {tuple(r[:3]): tuple(r[3:]) for r in catch_report_load(spark, folder).collect()}
    assert found and found == catch_rows(world)


def test_season_catch_totals(spark, folder, world):
    trips = defaultdict(list)
    for (message, _, _), (_, registration, day, _, catch, species) in catch_rows(world).items():
        fact = world["facts"][message]
        for email, company in world["pairs"]:
            if email == fact["sender"]:
                trips[company, registration, day].append(((fact["received_at"], message), species, catch))
    want = defaultdict(lambda: [0.0, set(), set()])
    calendar = bf.windows(world["seasons"], [(None,) * 4 + (dt.date.max,)])
    for (company, registration, day), lines in trips.items():
        last = max(lines)[0]
        for season, (start, end) in calendar.items():
            for at, species, catch in lines:
                if at == last and start <= day <= end:
                    total = want[season, company, species]
                    total[0] += catch
                    total[1].add(registration)
                    total[2].add(day)
    found = {tuple(r[:3]): tuple(r[3:]) for r in season_catch_totals(spark, folder).collect()}
    assert found and found.keys() == want.keys()
    for key, (catch, vessels, days) in want.items():
        assert found[key] == (pytest.approx(catch), len(vessels), len(days))


def test_catch_lines_set_aside(spark):
    # A catch report made up for the test, with one column more and in another order.
    text = ('﻿especie,captura_t,nota,zona,fecha_zarpe,matricula,embarcacion\r\n'
            'JUREL,10.5,,SUR,01/02/2024,,"LA ""MAR"", 2"\r\n\r\n'
            'JUREL,10.5,"x,SUR,01/02/2024,M,V\nJUREL,10.5,SUR,01/02/2024,M,V\n'
            'JUREL,10.5,,SUR,31/02/2024,M,V\nJUREL,1e3,,SUR,01/02/2024,M,V\nJurel,7,a,,29/02/2024,M,')
    other = text.replace("nota", "zona")
    files = [("a", 1, text.encode()), ("b", 1, other.encode()), ("c", 1, b""), ("d", 1, None), ("e", 1, b"\xff\n\xff")]
    rows = catch_lines(spark.createDataFrame(files, "message_id string, part_index int, content binary")).collect()
    assert {(r.message_id, r.line_no): r.problem for r in rows} == {
        ("a", 1): None, ("a", 3): "quotes", ("a", 4): "fields", ("a", 5): "date", ("a", 6): "catch", ("a", 7): None}
    first, last = [next(r for r in rows if r.line_no == n) for n in (1, 7)]
    assert tuple(first[3:9]) == ('LA "MAR", 2', "", dt.date(2024, 2, 1), "SUR", 10.5, "jurel")
    assert tuple(last[3:9]) == ("", "M", dt.date(2024, 2, 29), "", 7.0, "jurel")


def test_skipped_mail_audit(spark, folder, world):
    labels = {m: r["labels"] or [] for m, r in bf.first_rows(world["messages"]).items()}
    done = {r["message_id"] for r in bf.load(folder, "processed_messages")}
    covered = {(r[6], r[4]) for r in world["ledger"] if r[4] is not None}
    want = []
    for m, f in world["facts"].items():
        missing = {"INBOX", "UNREAD"} - set(labels[m])
        words = bf.has_word(f["subject"], "SITRAPESCA") and (
            bf.has_word(f["subject"], "CN") or bf.has_word(f["body"], "CN"))
        if not missing or m in done or not words:
            continue
        reason = "both" if len(missing) == 2 else {"UNREAD": "read", "INBOX": "moved"}[missing.pop()]
        want += [(m, c, f["received_at"], f["sent_date"], f["status"], reason, (c, f["sent_date"]) in covered)
                 for email, c in world["pairs"] if email == f["sender"]]
    assert want and bf.sorted_rows(skipped_mail_audit(spark, folder).collect()) == bf.sorted_rows(want)


def test_object_store_over_time(spark, folder, world):
    plan = MailboxPlan(spark, folder)
    # Delete requests made up for the test: some written keys, at the very instant of a write.
    written = bf.object_writes(world)
    extra = [(key, writes[0][0]) for key, writes in written.items() if len(key) % 3 == 0]
    listed = [(r["object_key"], r["requested_at"]) for r in bf.load(folder, "delete_requests")]
    events = defaultdict(list)
    for r in bf.load(folder, "bucket_objects"):
        events[r["object_key"]].append((r["last_modified"], 0, "", 0, r["content"]))
    for key, writes in written.items():
        events[key] += [(at, 1, message, part, content) for at, message, part, _, content in writes]
    for key, at in extra + listed:
        events[key].append((at, 2, "", 0, b""))
    last = {key: max(found, key=lambda e: e[:4]) for key, found in events.items()}
    want = {key: (e[4], len(e[4]), e[0]) for key, e in last.items() if e[1] < 2}
    requests = spark.createDataFrame(extra + listed, "object_key string, requested_at timestamp")
    found = object_store_after(plan, requests).collect()
    assert len(found) == len(want)
    assert {r.object_key: (bytes(r.content), r.size, r.written_at) for r in found} == want


def test_stored_ledger_files(spark, tmp_path):
    # Ledger files made up for the test.
    files = {
        "2024-I/DescargaCorreos/_A/fechas_envio.txt":
            "﻿2024-05-01,2024-05-02,10:00:00,_A,reporte\r\n\r\nNone,,,\"B \"\"x\"\", C\",sin_reporte\n",
        "2024-I/DescargaCorreos/.B/deep/er/fechas_envio.txt": "2024-02-30,,,B,reporte\n,,24:00:00,B,reporte\n,,,,reporte",
        "2024-I/DescargaCorreos/fechas_envio.txt": ",,,D, Inc.,reporte\n,,,D,otro\n,,D,reporte\n",
        "2024-I/DescargaCorreos/C/fechas_envio.txt.bak": ",,,C,reporte\n",
        "2024-I/Otros/C/fechas_envio.txt": ",,,C,reporte\n",
        "2023-I/DescargaCorreos/E/fechas_envio.txt": "",
    }
    for name, text in files.items():
        path = tmp_path / "store" / "regionNorteCentro" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    root, table = str(tmp_path / "store"), str(tmp_path / "table")
    rows = load_stored_ledgers(spark, root, table).collect()
    may = dt.date(2024, 5, 1)
    assert sorted((r.object_key.split("/", 3)[3], *r[1:]) for r in rows) == [
        ("_A/fechas_envio.txt", 1, "2024-I", may, may + dt.timedelta(days=1), "10:00:00", "_A", "reporte"),
        ("_A/fechas_envio.txt", 3, "2024-I", None, None, None, 'B "x", C', "sin_reporte"),
        ("fechas_envio.txt", 1, "2024-I", None, None, None, "D, Inc.", "reporte"),
    ]
    misfits = read_lines(ledger_lines(read_ledger_files(spark, root)), table, quarantined=True)
    assert sorted((r.line_no, r.problem) for r in misfits.select(F.col("line_no"), "problem").collect()) == [
        (1, "sent_date"), (2, "sent_time"), (2, "status"), (3, "company"), (3, "fields")]
    assert load_stored_ledgers(spark, str(tmp_path / "nothing"), str(tmp_path / "empty")).count() == 0
