"""Plain-Python restatement of the job's rules, used as a brute-force check.

It reads the Parquet tables with pyarrow and evaluates every rule message by
message, with no Spark involved, so the Spark jobs can be compared row by
row against an independent implementation.
"""

from __future__ import annotations

import base64
import datetime as dt
import re
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

LIMA = ZoneInfo("America/Lima")
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
ZONES = {"UT": 0, "GMT": 0, "Z": 0, "EST": -300, "EDT": -240, "CST": -360, "CDT": -300,
         "MST": -420, "MDT": -360, "PST": -480, "PDT": -420}


def _naive_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def load(folder: str, name: str) -> list[dict]:
    """Rows of a table, with instants as naive UTC datetimes (as Spark returns them)."""
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [{k: _naive_utc(v) for k, v in r.items()} for r in rows]


def first_rows(messages: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for m in messages:
        cur = best.get(m["message_id"])
        if cur is None or m["exported_at"] < cur["exported_at"]:
            best[m["message_id"]] = m
    return best


def header(msg: dict, name: str):
    for h in msg["payload"]["headers"] or []:
        if h["name"] == name:
            return h["value"]
    return None


def sender(from_value):
    if from_value is None:
        return ""
    return from_value.split("<")[-1].strip(">").strip()


def parse_date(value):
    """(sent_date, sent_time) in Lima, or (None, None)."""
    if value is None:
        return None, None
    s = re.sub(r"^\s*[A-Za-z]{3},", "", value)
    s = re.sub(r"\([^)]*\)", "", s)
    s = re.sub(r"\s+", " ", s).strip()
    m = re.fullmatch(r"(\d{1,2}) ([A-Za-z]{3}) (\d{4}|\d{2}) (\d{1,2}):(\d{2})(?::(\d{2}))?(?: ([+-]\d{4}|[A-Za-z]+))?", s, re.A)
    try:
        if m:
            d, mon, y, hh, mi, ss, zone = m.groups()
            if mon.lower() not in MONTHS:
                return None, None
            year = int(y) + (2000 if len(y) == 2 else 0)
            if zone is None:
                off = 0
            elif zone[0] in "+-":
                if int(zone[3:]) >= 60:
                    return None, None
                off = (1 if zone[0] == "+" else -1) * (int(zone[1:3]) * 60 + int(zone[3:]))
            elif zone in ZONES:
                off = ZONES[zone]
            else:
                return None, None
            wall = dt.datetime(year, MONTHS.index(mon.lower()) + 1, int(d), int(hh), int(mi), int(ss or 0))
        else:
            m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})([+-])(\d{2}):(\d{2})", s, re.A)
            if not m:
                return None, None
            y, mo, d, hh, mi, ss, sign, oh, om = m.groups()
            if int(om) >= 60:
                return None, None
            off = (1 if sign == "+" else -1) * (int(oh) * 60 + int(om))
            wall = dt.datetime(int(y), int(mo), int(d), int(hh), int(mi), int(ss))
    except ValueError:
        return None, None
    utc = (wall - dt.timedelta(minutes=off)).replace(tzinfo=dt.timezone.utc)
    local = utc.astimezone(LIMA)
    return local.date(), local.strftime("%H:%M:%S")


def b64url(data: str) -> bytes:
    return base64.urlsafe_b64decode(data + "=" * (-len(data) % 4))


def body(payload: dict):
    levels = [[payload]]
    for _ in range(3):
        nxt = []
        for n in levels[-1]:
            nxt.extend(n.get("parts") or [])
        levels.append(nxt)
    nodes = [n for lvl in levels for n in lvl]

    def decoded(n):
        data = (n.get("body") or {}).get("data")
        return "" if data is None else b64url(data).decode("utf-8", "replace")

    for mime in ("text/plain", "text/html"):
        for n in nodes:
            if n.get("mimeType") == mime and not n.get("filename"):
                text = decoded(n)
                return text if mime == "text/plain" else re.sub(r"<[^>]*>", " ", text)
    return None


_TOKEN = re.compile(r"\b([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4})\b")


def body_dates(text):
    out = []
    for tok in _TOKEN.findall(text or ""):
        if re.match(r"[0-9]{4}-", tok):
            y, m, d = tok.split("-")
        else:
            d, m, y = re.split(r"[/-]", tok)
        try:
            out.append(dt.date(int(y), int(m), int(d)))
        except ValueError:
            pass
    return out


def has_word(text, term):
    if text is None:
        return False
    return re.search(r"(?<!\w)" + re.escape(term) + r"(?!\w)", text, re.I) is not None


def derive(msg: dict) -> dict:
    subject = header(msg, "Subject")
    text = body(msg["payload"])
    labels = msg["labels"]
    selected = (
        labels is not None and "INBOX" in labels and "UNREAD" in labels and subject is not None
        and has_word(subject, "SITRAPESCA") and (has_word(subject, "CN") or has_word(text, "CN"))
    )
    sent_date, sent_time = parse_date(header(msg, "Date"))
    parts = []
    for i, p in enumerate(msg["payload"].get("parts") or []):
        aid = (p.get("body") or {}).get("attachmentId")
        if p.get("filename") and aid:
            parts.append((i, p["filename"], aid))
    return {
        "message_id": msg["message_id"],
        "received_at": msg["received_at"],
        "from_value": header(msg, "From"),
        "subject": subject,
        "date_value": header(msg, "Date"),
        "sender": sender(header(msg, "From")),
        "sent_date": sent_date,
        "sent_time": sent_time,
        "body": text,
        "dates": body_dates(text),
        "selected": selected,
        "status": "sin_reporte" if subject is not None and "SIN REPORTE" in subject else "reporte",
        "parts": parts,
    }


def directory_pairs(rows: list[dict]) -> set[tuple[str, str]]:
    return {(r["correo"], r["label_empresa"]) for r in rows if r["correo"] and r["label_empresa"]}


def current_season(seasons: list[dict]) -> str:
    rows = [s for s in seasons if s["zona"] == "NORTE_CENTRO"]
    return max(rows, key=lambda s: (s["start_date"], s["temporada"]))["temporada"]


def covered(facts: dict, max_days: int = 366):
    ds = facts["dates"]
    if not ds:
        return [facts["sent_date"]]
    lo, hi = min(ds), max(ds)
    if (hi - lo).days > max_days:
        return []
    return [lo + dt.timedelta(days=k) for k in range((hi - lo).days + 1)]


def ledger(folder: str) -> list[tuple]:
    facts = [derive(m) for m in first_rows(load(folder, "mail_messages")).values()]
    pairs = directory_pairs(load(folder, "sender_directory"))
    return ledger_of(facts, pairs, current_season(load(folder, "fishing_seasons")))


def ledger_of(facts: list[dict], pairs: set[tuple[str, str]], season: str | None) -> list[tuple]:
    rows = []
    for f in facts:
        if not f["selected"]:
            continue
        for email, company in pairs:
            if email != f["sender"]:
                continue
            if f["status"] == "reporte":
                days = [f["sent_date"]]
            elif not f["body"]:
                days = []
            else:
                days = covered(f)
            for d in days:
                rows.append((f["message_id"], f["received_at"], season, f["sent_date"], d,
                             f["sent_time"], company, f["status"]))
    return rows


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def windows(seasons, ledger):
    latest = {}
    for s in seasons:
        if s["zona"] == "NORTE_CENTRO":
            cur = latest.get(s["temporada"])
            if cur is None or s["published_at"] > cur["published_at"]:
                latest[s["temporada"]] = s
    top = max((r[4] for r in ledger if r[4] is not None), default=None)
    return {k: (v["start_date"], v["end_date"] or top) for k, v in latest.items()}


def decode(data):
    if data is None or not re.fullmatch(r"[A-Za-z0-9_-]*={0,2}", data):
        return None
    core_len = len(data.rstrip("="))
    if core_len % 4 == 1 or (len(data) != core_len and len(data) % 4 != 0):
        return None
    return b64url(data.rstrip("="))


def _csv(v):
    text = "" if v is None else str(v)
    return '"' + text.replace('"', '""') + '"' if any(ch in text for ch in ',"\r\n') else text


def ledger_texts(world: dict) -> dict[tuple[str, str], bytes]:
    """The ledger file of each (message, company)."""
    texts: dict[tuple[str, str], str] = {}
    for r in sorted(world["ledger"], key=lambda r: (r[4] is not None, r[4] or dt.date.min)):
        line = ",".join(_csv(v) for v in (r[3], r[4], r[5], r[6], r[7])) + "\n"
        texts[r[0], r[6]] = texts.get((r[0], r[6]), "") + line
    return {pair: text.encode() for pair, text in texts.items()}


def filed(world: dict) -> list[tuple]:
    """(message_id, received_at, company, part_index, filename, content) of every filed attachment."""
    blobs: dict[tuple[str, str], dict] = {}
    for b in sorted(world["blobs"], key=lambda b: b["fetched_at"]):
        blobs[b["message_id"], b["attachment_id"]] = b
    rows = []
    for f in world["facts"].values():
        for email, company in world["pairs"]:
            if not f["selected"] or f["status"] != "reporte" or email != f["sender"]:
                continue
            for index, name, attachment in f["parts"]:
                content = decode(blobs.get((f["message_id"], attachment), {"data": None})["data"])
                if content:
                    rows.append((f["message_id"], f["received_at"], company, index, name, content))
    return rows


def _segment(text: str) -> str:
    if text in (".", ".."):
        return text.replace(".", "%2E")
    return re.sub(r"[%/\\\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def object_writes(world: dict, season_at=None) -> dict[str, list[tuple]]:
    """Per key its writes (received_at, message_id, part_index, company, content), the winner last.

    ``season_at`` gives the season of an arrival time, None for writes to leave out; without it all are of the current one.
    """
    received = {r[0]: r[1] for r in world["ledger"]}
    writes = [(received[m], m, -1, c, "fechas_envio.txt", text) for (m, c), text in ledger_texts(world).items()]
    writes += [(at, m, index, c, name, content) for m, at, c, index, name, content in filed(world)]
    current, keys = current_season(world["seasons"]), {}
    for at, m, index, company, name, content in sorted(writes, key=lambda w: w[:3]):
        season = season_at(at) if season_at else current
        if season is None:
            continue
        key = "/".join(["regionNorteCentro", _segment(season), "DescargaCorreos", _segment(company), _segment(name)])
        keys.setdefault(key, []).append((at, m, index, company, content))
    return keys
