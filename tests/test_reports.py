"""Ledger reports, attachments and objects against brute-force Python over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib

from mailledger.plans import audits, core, status, submissions
from tests import bruteforce as bf


def test_unknown_senders(spark, folder, world):
    emails = {e for e, _ in world["pairs"]}
    want = [(f["message_id"], f["sender"], f["received_at"]) for f in world["facts"].values()
            if f["selected"] and f["sender"] not in emails]
    assert bf.sorted_rows(core.unknown_senders(spark, folder).collect()) == bf.sorted_rows(want)


def test_conflicts_and_duplicates(spark, folder, world):
    by_day = collections.defaultdict(list)
    for r in world["ledger"]:
        by_day[(r[6], r[4])].append(r)
    conflicts, dups = [], []
    for (company, day), rows in by_day.items():
        statuses = collections.defaultdict(set)
        for r in rows:
            statuses[r[7]].add(r[0])
        if day is not None and statuses["reporte"] and statuses["sin_reporte"]:
            last = max(rows, key=lambda r: (r[1], r[0]))[7]
            conflicts.append((company, day, len(statuses["reporte"]), len(statuses["sin_reporte"]), last))
        for st, ids in statuses.items():
            if len(ids) >= 2:
                got = [r[1] for r in rows if r[7] == st]
                dups.append((company, day, st, len(ids), min(got), max(got)))
    assert bf.sorted_rows(submissions.conflicting_submissions(spark, folder).collect()) == bf.sorted_rows(conflicts)
    assert bf.sorted_rows(submissions.duplicate_submissions(spark, folder).collect()) == bf.sorted_rows(dups)


def test_lag_and_first_last(spark, folder, world):
    lags = collections.defaultdict(list)
    per_company = collections.defaultdict(list)
    for r in world["ledger"]:
        per_company[r[6]].append(r)
        if r[3] is not None and r[4] is not None:
            lags[(r[6], r[7])].append((r[3] - r[4]).days)
    want = [(c, s, len(v), sum(v) / len(v), max(v), sum(1 for x in v if x > 1)) for (c, s), v in lags.items()]
    got = [(r[0], r[1], r[2], round(r[3], 9), r[4], r[5]) for r in submissions.submission_lag(spark, folder).collect()]
    assert bf.sorted_rows(got) == bf.sorted_rows([(a, b, c, round(d, 9), e, f) for a, b, c, d, e, f in want])

    fl = []
    for c, rows in per_company.items():
        days = [r[4] for r in rows if r[4] is not None]
        last = max(rows, key=lambda r: (r[1], r[0], r[4] is not None, r[4] or dt.date.min))[7]
        fl.append((c, min(days) if days else None, max(days) if days else None,
                   min(r[1] for r in rows), max(r[1] for r in rows), last))
    assert bf.sorted_rows(submissions.first_last_submission(spark, folder).collect()) == bf.sorted_rows(fl)


def _runs(days):
    runs, start, prev = [], None, None
    for d in sorted(days):
        if prev is not None and (d - prev).days == 1:
            prev = d
            continue
        if start is not None:
            runs.append((start, prev))
        start = prev = d
    if start is not None:
        runs.append((start, prev))
    return runs


def test_streaks_and_spans(spark, folder, world):
    by_company = collections.defaultdict(set)
    by_status = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in world["ledger"]:
        if r[4] is not None:
            by_company[r[6]].add(r[4])
            by_status[(r[6], r[7])][r[4]].add(r[0])
    streaks = []
    for c, days in by_company.items():
        best = max(_runs(days), key=lambda se: ((se[1] - se[0]).days, -se[0].toordinal()))
        streaks.append((c, best[0], best[1], (best[1] - best[0]).days + 1))
    assert bf.sorted_rows(submissions.submission_streaks(spark, folder).collect()) == bf.sorted_rows(streaks)

    spans = []
    for (c, s), days in by_status.items():
        for a, b in _runs(days):
            ids = set().union(*(days[d] for d in days if a <= d <= b))
            spans.append((c, s, a, b, (b - a).days + 1, len(ids)))
    assert bf.sorted_rows(submissions.covered_span_runs(spark, folder).collect()) == bf.sorted_rows(spans)


def test_daily_status(spark, folder, world):
    companies = {r["label_empresa"] for r in world["directory"] if r["correo"] and r["label_empresa"]}
    facts = collections.defaultdict(lambda: [set(), set()])
    for r in world["ledger"]:
        if r[4] is not None:
            facts[(r[6], r[4])][0].add(r[7])
            facts[(r[6], r[4])][1].add(r[0])
    want = []
    for season, (start, end) in bf.windows(world["seasons"], world["ledger"]).items():
        d = start
        while end is not None and d <= end:
            for c in companies:
                sts, ids = facts.get((c, d), [set(), set()])
                state = ("both" if len(sts) == 2 else next(iter(sts)) if sts else "none")
                want.append((c, season, d, state, len(ids)))
            d += dt.timedelta(days=1)
    assert bf.sorted_rows(status.daily_submission_status(spark, folder).collect()) == bf.sorted_rows(want)


def test_attachment_decode_and_rejects(spark, folder, world):
    emails = {e for e, _ in world["pairs"]}
    blobs = {}
    for b in world["blobs"]:
        cur = blobs.get((b["message_id"], b["attachment_id"]))
        if cur is None or (b["fetched_at"], b["data"]) > (cur["fetched_at"], cur["data"]):
            blobs[(b["message_id"], b["attachment_id"])] = b
    want, rejects = [], []
    for f in world["facts"].values():
        if not f["selected"]:
            continue
        if f["sender"] not in emails:
            rejects.append((f["message_id"], None, "unknown_sender"))
            continue
        if f["status"] == "sin_reporte":
            if not f["body"]:
                rejects.append((f["message_id"], None, "empty_body"))
            elif f["dates"] and (max(f["dates"]) - min(f["dates"])).days > 366:
                rejects.append((f["message_id"], None, "range_too_long"))
            continue
        for idx, name, aid in f["parts"]:
            blob = blobs.get((f["message_id"], aid))
            content = bf.decode(blob["data"]) if blob else None
            want.append((f["message_id"], idx, name, content is not None, content))
            if content is None:
                rejects.append((f["message_id"], idx, "bad_attachment"))
    got = [(r[0], r[1], r[2], r[3], None if r[4] is None else bytes(r[4]))
           for r in core.attachment_decode(spark, folder).collect()]
    assert bf.sorted_rows(got) == bf.sorted_rows(want)
    assert bf.sorted_rows(core.rejects_quarantine(spark, folder).collect()) == bf.sorted_rows(rejects)


def test_ledger_texts(spark, folder, world):
    texts = {(r["message_id"], r["company"]): bytes(r["content"]) for r in core.ledger_text(spark, folder).collect()}
    assert texts == bf.ledger_texts(world)


def test_audit_sample_is_smallest_hashes(spark, folder):
    filed = core.attachment_filing(spark, folder).collect()
    ranks = collections.defaultdict(list)
    for r in filed:
        h = hashlib.sha256(f"{r['message_id']}/{r['part_index']}/{r['company']}".encode()).hexdigest()
        ranks[r["company"]].append((h, r["message_id"], r["part_index"]))
    want = [(c, m, p, h) for c, v in ranks.items() for h, m, p in sorted(v)[:5]]
    got = [(r["company"], r["message_id"], r["part_index"], r["rank"])
           for r in audits.attachment_audit_sample(spark, folder).collect()]
    assert bf.sorted_rows(got) == bf.sorted_rows(want)


def test_consistency_check_is_empty(spark, folder):
    assert audits.ledger_consistency_check(spark, folder).count() == 0
