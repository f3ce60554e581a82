"""Worded dates, misspelled addresses and season-end snapshots against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from zoneinfo import ZoneInfo

import numpy as np
from pyspark.sql import functions as F

from mailledger.functions.worded_dates import MONTHS, worded_dates
from mailledger.operators.objects import EVENT_ORDER, object_events
from mailledger.plans import desk_mail
from mailledger.plans.core import object_store_at_season_ends
from mailledger.plans.mailbox import MailboxPlan
from tests import bruteforce as bf

DAY = r"(?:1ro|[0-9]{1,2})"
GROUP = re.compile(
    rf"(?<!\w)({DAY}(?:(?:\s*,\s*|\s+y\s+|\s+al\s+){DAY})*)\s+de\s+({'|'.join(MONTHS)}|setiembre)(?!\w)(?:\s+del?\s+([0-9]{{4}})(?!\w))?", re.I
)


def plain_dates(text: str | None, near: dt.date) -> list[dt.date]:
    def real(year: int, month: int, day: int) -> dt.date | None:
        try:
            return dt.date(year, month, day)
        except ValueError:
            return None

    found = []
    for days, name, year in GROUP.findall(text or ""):
        month = MONTHS.index(name.lower().replace("setiembre", "septiembre")) + 1
        for day in re.findall("[0-9]+", days):
            years = [int(year)] if year else range(near.year - 9, near.year + 10)
            dates = [d for y in years if (d := real(y, month, int(day)))]
            found += [min(dates, key=lambda d: (abs(d - near), d))] if dates else []
    return found


def test_worded_dates(spark):
    # All made up for the test.
    texts = [
        "del 3 al 5 de mayo", "3, 4 y 5 de MAYO de 2023", "1ro de setiembre del 2024.", "31 de abril, 29 de febrero", "30 de diciembre al 2 de enero",
        "5 de mayo de 20245", "15 de mayos", "a5 de mayo", "(5 de mayo)", "3, y 5 de mayo", "5. de mayo", "12 3,4 de junio", None, "", "2023, 5 de julio",
        "1, 2, " * 3000 + "3 de marzo", "1, " * 3000,
    ]
    rng = np.random.default_rng(3)
    parts = ["3", "28", "1ro", ",", " ", " ", " y ", " al ", " de ", " del ", "mayo", "Setiembre", "febrero", "2024", "x", "\n", "."]
    texts += ["".join(rng.choice(parts, 14)) for _ in range(1500)]
    texts += ["".join(rng.choice(["3", "30", " y ", ", ", " al ", " de mayo", " de febrero de 2023", " de enero", " "], 9)) for _ in range(500)]
    near = dt.date(2024, 1, 2)
    table = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    found = {r.k: r.dates for r in table.select("k", worded_dates(F.col("text"), F.lit(near)).alias("dates")).collect()}
    assert {texts[k]: found[k] for k in found if found[k] != plain_dates(texts[k], near)} == {}
    assert found[0] == [dt.date(2024, 5, 3), dt.date(2024, 5, 5)] and found[3] == [dt.date(2024, 2, 29)] and len(found[15]) == 6001


def test_desk_mail_ledger(spark, small):
    known = {(r[6], r[4]) for r in bf.ledger(small)}
    want = []
    for mail in bf.load(small, "desk_mail"):
        subject, body = mail["subject"], mail["body"]
        words = subject is not None and bf.has_word(subject, "SITRAPESCA") and (bf.has_word(subject, "CN") or bf.has_word(body, "CN"))
        if not mail["label_empresa"] or not words:
            continue
        sent = mail["received_at"].replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("America/Lima")).date()
        status, days = "reporte", [sent]
        if "SIN REPORTE" in subject:
            dates = [*bf.body_dates(body), *plain_dates(body, sent)]
            low, high = min(dates, default=sent), max(dates, default=sent)
            status, days = "sin_reporte", [low + dt.timedelta(k) for k in range((high - low).days + 1)] if body and (high - low).days <= 366 else []
        want += [(mail["mail_id"], mail["label_empresa"], sent, day, status) for day in days]
    found = [tuple(r) for r in desk_mail.desk_mail_ledger(spark, small).collect()]
    assert sorted(r[:5] for r in found) == sorted(want) and want
    assert {r[5] for r in found} <= {True, False} and all(((r[1], r[3]) in known) == r[5] for r in found)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_store_at_season_ends(spark, small):
    plan = MailboxPlan(spark, small)
    deletes = plan.tables.delete_requests.select("object_key", "requested_at")
    events = defaultdict(list)
    for e in object_events(plan.tables.objects, plan.writes, deletes).drop("content", "attachment_id", "blob_row").collect():
        events[e.object_key].append(e)
    closing, published = {}, {}
    for s in bf.load(small, "fishing_seasons"):
        if s["zona"] == "NORTE_CENTRO" and s["published_at"] >= published.get(s["temporada"], s["published_at"]):
            published[s["temporada"]], closing[s["temporada"]] = s["published_at"], s["end_date"]
    want = []
    for season, end in closing.items():
        for key, own in events.items() if end else ():
            at = dt.datetime.combine(end + dt.timedelta(1), dt.time(5))  # midnight in Lima, in UTC
            own = sorted(own, key=lambda e: [(e[c] is not None, e[c]) for c in EVENT_ORDER[:4]])
            before = [k for k, e in enumerate(own) if e.received_at < at]
            if before and own[before[-1]].kind < 2:
                want.append((season, key, own[before[-1]].received_at, own[before[-1] + 1].received_at if before[-1] + 1 < len(own) else None))
    found = object_store_at_season_ends(plan, deletes).collect()
    order = lambda r: tuple(map(str, r))
    assert sorted(((r.season, r.object_key, r.written_at, r.valid_until) for r in found), key=order) == sorted(want, key=order) and want
    assert all(r.size == len(r.content) for r in found)
