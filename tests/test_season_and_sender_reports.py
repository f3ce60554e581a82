"""Season and sender reports against brute-force Python over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import statistics

import pytest

from mailledger.plans import models, status, submissions
from tests import bruteforce as bf

DAY = dt.timedelta(days=1)


def _selected(world):
    return [f for f in world["facts"].values() if f["selected"]]


def _companies(world):
    return {c for _, c in world["pairs"]}


def _covered(world):
    days = collections.defaultdict(set)
    for r in world["ledger"]:
        if r[4] is not None:
            days[r[6]].add(r[4])
    return days


def _days(start, end):
    return [start + k * DAY for k in range((end - start).days + 1)] if end else []


def test_silent_days_and_coverage(spark, folder, world):
    covered, silent, ratio = _covered(world), [], []
    for season, (start, end) in bf.windows(world["seasons"], world["ledger"]).items():
        days = _days(start, end)
        for c in _companies(world):
            done = sum(d in covered[c] for d in days)
            ratio.append((c, season, len(days), done, done / len(days) if days else None))
            for d in days:
                if d not in covered[c]:
                    last = max((x for x in covered[c] if x < d), default=None)
                    silent.append((c, season, d, last and (d - last).days))
    assert bf.sorted_rows(status.missing_submission_days(spark, folder).collect()) == bf.sorted_rows(silent)
    assert bf.sorted_rows(status.season_coverage_ratio(spark, folder).collect()) == bf.sorted_rows(ratio)


def test_season_days_of_a_far_year(spark):
    rows = [("a", dt.date(2023, 12, 30), dt.date(9999, 12, 31)), ("b", dt.date(2024, 1, 2), dt.date(2024, 1, 1)),
            ("c", dt.date(2024, 1, 2), None)]
    days = status.season_days(spark.createDataFrame(rows, "season string, start_date date, end_date date"))
    got = days.selectExpr("count(*)", "count(distinct season, day)", "min(day)", "max(day)", "max(season)").first()
    n = (rows[0][2] - rows[0][1]).days + 1
    assert tuple(got) == (n, n, rows[0][1], rows[0][2], "a")


def _season_of(windows, day):
    held = [(start, name, end) for name, (start, end) in windows.items() if day and start <= day]
    start, name, end = max(held, default=(None, None, None))
    return name if name and (end is None or day <= end) else None


def test_seasons_of_ledger_rows(spark, folder, world):
    published = {}
    for s in sorted((s for s in world["seasons"] if s["zona"] == "NORTE_CENTRO"), key=lambda s: s["published_at"]):
        published[s["temporada"]] = (s["start_date"], s["end_date"])
    want = [(r[0], r[6], r[4], r[7], r[2], _season_of(published, r[4])) for r in world["ledger"]]
    assert bf.sorted_rows(submissions.ledger_asof_season(spark, folder).collect()) == bf.sorted_rows(want)

    groups = collections.defaultdict(list)
    for r in world["ledger"]:
        season = _season_of(bf.windows(world["seasons"], world["ledger"]), r[4])
        if season:
            groups[r[6], season].append(r)
    files = collections.defaultdict(list)
    for m, _, company, _, _, content in bf.filed(world):
        files[m, company].append(len(content))
    want = []
    for (c, season), rows in groups.items():
        messages = {r[0] for r in rows}
        sizes = [n for m in messages for n in files[m, c]]
        days = [len({r[4] for r in rows if r[7] == kind}) for kind in ("reporte", "sin_reporte")]
        want.append((c, season, *days, len(messages), len(sizes), sum(sizes)))
    assert bf.sorted_rows(submissions.company_season_summary(spark, folder).collect()) == bf.sorted_rows(want)


def test_lag_quantiles(spark, folder, world):
    lags = collections.defaultdict(list)
    for r in world["ledger"]:
        if r[3] and r[4]:
            lags[r[6]].append((r[3] - r[4]).days)
    got = {r["company"]: r for r in submissions.approx_lag_quantiles(spark, folder).collect()}
    assert {c: r["n"] for c, r in got.items()} == {c: len(v) for c, v in lags.items()}
    for c, v in lags.items():
        for q, value in ((0.5, got[c]["p50"]), (0.9, got[c]["p90"])):
            room = max(1, len(v) / 100)
            assert value in v
            assert sum(x < value for x in v) - room <= q * len(v) <= sum(x <= value for x in v) + room


def test_forecast(spark, folder, world):
    today = (max(m["received_at"] for m in world["messages"]) - dt.timedelta(hours=5)).date()
    seasons, covered, want = {}, _covered(world), []
    for s in sorted((s for s in world["seasons"] if s["zona"] == "NORTE_CENTRO"), key=lambda s: s["published_at"]):
        seasons[s["temporada"]] = (s["start_date"], s["end_date"])
    for name, (start, end) in seasons.items():
        if start <= today and (end is None or end > today):
            for c in _companies(world):
                silent = [d not in covered[c] for d in _days(start, today)]
                share = [statistics.fmean(silent[max(0, i - 13):i + 1]) for i in range(len(silent))]
                right = [(p > 0.5) == s for p, s in zip(share, silent[1:])]
                want.append((c, name, today + DAY, share[-1], statistics.fmean(right), statistics.fmean(silent[1:]),
                             share[-1] > 0.5))
    got = bf.sorted_rows(models.missing_report_forecast(spark, folder).collect())
    assert [r[:3] + r[6:] for r in got] == [r[:3] + r[6:] for r in bf.sorted_rows(want)]
    for g, w in zip(got, bf.sorted_rows(want)):
        assert g[3:6] == pytest.approx(w[3:6])
