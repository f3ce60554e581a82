"""Column expressions on small hand-built rows, odd cases included."""

from __future__ import annotations

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailledger.functions import dates as D
from mailledger.functions import headers as H
from mailledger.functions import keys as K
from mailledger.functions import send_time as S
from mailledger.functions.encoding import decode_base64url, is_valid_base64url, utf8_text
from mailledger.functions.mime import decode_sql, with_body
from mailledger.schemas import PAYLOAD


def _one(spark, expr_sql, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).selectExpr(f"{expr_sql} AS out").first()["out"]


@pytest.mark.parametrize(
    "raw, want",
    [
        ('"A <b>" <a@x.example>', "a@x.example"),
        ("A <a@x.example>, B <b@x.example>", "b@x.example"),
        ("Ops <a@x.example> ", "a@x.example>"),
        ("a@x.example (Ops)", "a@x.example (Ops)"),
        ("  bare@x.example ", "bare@x.example"),
        ("=?UTF-8?Q?Jefe?= <Jefe@x.example>", "Jefe@x.example"),
        (None, ""),
    ],
)
def test_sender_address(spark, raw, want):
    assert _one(spark, H.sender_address_sql("v"), raw) == want


def test_header_lookup_first_exact_match(spark):
    rows = [([("from", "lower@x"), ("From", "first@x"), ("From", "second@x")],)]
    df = spark.createDataFrame(rows, "h array<struct<name:string,value:string>>")
    got = df.selectExpr(f"{H.header_value_sql('From', 'h')} AS f", f"{H.header_value_sql('Date', 'h')} AS d").first()
    assert (got["f"], got["d"]) == ("first@x", None)


@pytest.mark.parametrize(
    "raw, want",
    [
        ("Mon, 1 Jan 2024 04:59:59 +0000", (dt.date(2023, 12, 31), "23:59:59")),
        ("Tue, 16 Jan 2024 05:00:00 +0000 (UTC)", (dt.date(2024, 1, 16), "00:00:00")),
        ("16 Jan 2024 10:00 +0530", (dt.date(2024, 1, 15), "23:30:00")),
        ("16 Jan 2024 10:00:00 GMT", (dt.date(2024, 1, 16), "05:00:00")),
        ("16 Jan 2024 10:00:00", (dt.date(2024, 1, 16), "05:00:00")),
        ("15 Feb 1994 12:00:00 +0000", (dt.date(1994, 2, 15), "08:00:00")),
        ("Sat, 2 Mar 2024 09:00:00 -0500", (dt.date(2024, 3, 2), "09:00:00")),
        ("Tue, 11 Jan 2022 10:18:49 EST", (dt.date(2022, 1, 11), "10:18:49")),
        ("5 Jul 24 10:00 PDT", (dt.date(2024, 7, 5), "12:00:00")),
        ("2022-01-05T11:37:45-05:00", (dt.date(2022, 1, 5), "11:37:45")),
        ("Wed,   12  Jan 2022   13:27:27 +0000", (dt.date(2022, 1, 12), "08:27:27")),
        ("31 Feb 2024 10:00:00 +0000", (None, None)),
        ("16 Jan 2024 24:00:00 +0000", (None, None)),
        ("16 Jan 2024 10:00:60 +0000", (None, None)),
        ("16 Jan 2024 10:00:00 PET", (None, None)),
        ("mañana temprano", (None, None)),
        ("  ", (None, None)),
        ("", (None, None)),
        (None, (None, None)),
    ],
)
def test_send_time(spark, raw, want):
    df = S.with_send_time(spark.createDataFrame([(raw,)], "date_value string"))
    row = df.first()
    assert (row["sent_date"], row["sent_time"]) == want


@pytest.mark.parametrize(
    "body, want",
    [
        ("2024-01-12 y 10-01-2024", [dt.date(2024, 1, 12), dt.date(2024, 1, 10)]),
        ("del 5/1/2024", [dt.date(2024, 1, 5)]),
        ("31/02/2024 y 13/13/2024", []),
        ("x2024-01-12 y 2024-01-12b 1/1/2024", [dt.date(2024, 1, 1)]),
        ("el 05/03/2024, el 05/03/2024", [dt.date(2024, 3, 5), dt.date(2024, 3, 5)]),
        ("0000-01-01", []),
        (None, []),
    ],
)
def test_body_dates(spark, body, want):
    assert _one(spark, D.body_dates_sql("v"), body) == want


def test_covered_days(spark):
    rows = [
        ([dt.date(2024, 1, 12), dt.date(2024, 1, 10), dt.date(2024, 1, 12)], dt.date(2024, 2, 1)),
        ([], dt.date(2024, 2, 1)),
        ([], None),
        ([dt.date(2020, 1, 1), dt.date(2024, 1, 1)], dt.date(2024, 2, 1)),
    ]
    df = spark.createDataFrame(rows, "dates array<date>, sent_date date")
    got = [r["d"] for r in df.selectExpr(f"{D.covered_days_sql('dates', 'sent_date')} AS d").collect()]
    assert got == [
        [dt.date(2024, 1, 10), dt.date(2024, 1, 11), dt.date(2024, 1, 12)],
        [dt.date(2024, 2, 1)],
        [None],
        [],
    ]


def _b64url(raw: bytes) -> str:
    return base64.urlsafe_b64encode(raw).decode().rstrip("=")


def _node(mime, filename, data, parts=None):
    return {"partId": "", "mimeType": mime, "filename": filename, "headers": [],
            "body": {"attachmentId": None, "size": 0, "data": data}, "parts": parts}


def test_body_breadth_first_and_html(spark):
    rows = [
        # A named text/plain part is a file, not the body.
        _node("multipart/mixed", "", None, [_node("text/plain", "a.txt", _b64url(b"file")),
                                           _node("text/plain", None, _b64url(b"hola\r\n"))]),
        _node("text/html", "", _b64url(b"<p>Sin <i>reporte</i></p>")),
        _node("text/plain", "", None),
        _node("multipart/mixed", "", None, [_node("application/pdf", "r.pdf", "AAAA")]),
        _node("text/plain", "", _b64url(b"a\xffb")),
        # Level 1 has only html; the plain text sits one level deeper and wins.
        _node("multipart/mixed", "", None, [
            _node("text/html", "", _b64url(b"<b>x</b>")),
            _node("multipart/alternative", "", None, [_node("text/plain", "", _b64url("día".encode()))]),
        ]),
    ]
    df = spark.createDataFrame([(r,) for r in rows], f"payload struct<{PAYLOAD}>")
    got = [r["body"] for r in with_body(df).collect()]
    assert got == ["hola\r\n", " Sin  reporte  ", "", None, "a\ufffdb", "día"]


@pytest.mark.parametrize(
    "data, ok",
    [("aG9sYQ==", True), ("aG9sYQ", True), ("-_8=", True), ("", True), ("A", False),
     ("aG9sYQ=", False), ("aG9s!A==", False), ("aGk===", False), ("aG9sYQ===", False)],
)
def test_base64url_validity(spark, data, ok):
    got = spark.createDataFrame([(data,)], "d string").select(is_valid_base64url(F.col("d")).alias("ok")).first()
    assert got["ok"] is ok


def test_utf8_repair(spark):
    df = spark.createDataFrame([(bytes([0x61, 0xFF, 0x62]),), (b"\xef\xbb\xbfA",), (b"",)], "b binary")
    got = [r["t"] for r in df.select(utf8_text(F.col("b")).alias("t")).collect()]
    assert got == ["a\ufffdb", "\ufeffA", ""]


@pytest.mark.parametrize(
    "segment, want",
    [
        ("PESQ_A", "PESQ_A"),
        ("Sur, \"S.A.\"", "Sur, \"S.A.\""),
        ("a/b", "a%2Fb"),
        ("100%", "100%25"),
        ("..", "%2E%2E"),
        (".", "%2E"),
        ("x..y", "x..y"),
        ("back\\slash", "back%5Cslash"),
        ("tab\there\x7f", "tab%09here%7F"),
        ("Ñandú  S.A.C.", "Ñandú  S.A.C."),
    ],
)
def test_key_segment_escape(spark, segment, want):
    assert _one(spark, K.escape_segment_sql("v"), segment) == want


def test_ledger_line_quoting(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 2), None, None, 'Sur, "S.A."', "reporte")],
        "a date, b date, c string, d string, e string",
    )
    line = df.selectExpr(f"{K.ledger_line_sql('a', 'b', 'c', 'd', 'e')} AS l").first()["l"]
    assert line == '2024-01-02,,,"Sur, ""S.A.""",reporte\n'


def test_well_formed_text_is_not_searched_for_stray_characters(spark):
    """Stray characters are skipped wherever they stand, but only texts that have some are searched for them."""
    text = "¿Zarpó? ÿþ~~ " * 9
    plain = base64.urlsafe_b64encode(text.encode()).decode()
    broken = "\r\n".join(plain[k : k + 20] for k in range(0, len(plain), 20)) + "\n"
    rows = spark.createDataFrame([(plain,), (plain.rstrip("="),), (broken,), ("=" + plain,), (plain + "\n",)], "v string")
    assert {r.out for r in rows.selectExpr(f"{decode_sql('v')} AS out").collect()} == {text}
    well_formed = spark.createDataFrame([(plain,), (plain.rstrip("="),)], "v string")
    assert {bytes(r.out) for r in well_formed.select(decode_base64url(F.col("v")).alias("out")).collect()} == {text.encode()}
    plan = rows.selectExpr(decode_sql("v"))._jdf.queryExecution().analyzed().toString()
    assert plan.index("RLIKE") < plan.index("regexp_replace") and "translate" not in plan
