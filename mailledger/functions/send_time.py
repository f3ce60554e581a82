"""Parsing of RFC 5322 / ISO 8601 ``Date`` headers into local send date and time.

The parse is a short chain of SQL projections (clean the text, pull out the
fields, build the instant, convert it), applied with
:func:`with_send_time`.  Unparseable or impossible values become NULL
instead of failing a job, and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mailledger import config

# English month abbreviations, in calendar order.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Named zones accepted in Date headers, with their fixed RFC 5322 offsets in minutes.
ZONE_OFFSETS = {
    "UT": 0,
    "GMT": 0,
    "Z": 0,
    "EST": -300,
    "EDT": -240,
    "CST": -360,
    "CDT": -300,
    "MST": -420,
    "MDT": -360,
    "PST": -480,
    "PDT": -420,
}

# 'd MMM yyyy H:mm[:ss] [ZONE]' once the weekday and comments are removed.
RFC_PATTERN = (
    r"^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2})"
    r"(?::([0-9]{2}))?(?: ([+-][0-9]{4}|[A-Za-z]+))?$"
)
# 'yyyy-MM-ddTHH:mm:ss+hh:mm'
ISO_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"([+-])([0-9]{2}):([0-9]{2})$"
)


def _lit(text: str) -> str:
    """A raw SQL string literal."""
    assert "'" not in text
    return f"r'{text}'"


def clean_sql(col: str) -> str:
    """Drop a leading weekday and its comma and any (comments); collapse and trim spaces."""
    no_weekday = f"regexp_replace({col}, {_lit(r'^\s*[A-Za-z]{3},')}, '')"
    no_comment = f"regexp_replace({no_weekday}, {_lit(r'\([^)]*\)')}, '')"
    collapsed = f"regexp_replace({no_comment}, {_lit(r'(?U)\s+')}, ' ')"
    return f"regexp_replace({collapsed}, {_lit('^ | $')}, '')"


def _zone_sql(zone: str) -> str:
    named = " ".join(f"WHEN '{k}' THEN {v}" for k, v in ZONE_OFFSETS.items())
    numeric = (
        f"CASE WHEN try_cast(substring({zone}, 4, 2) AS INT) < 60 THEN "
        f"(CASE WHEN substring({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(try_cast(substring({zone}, 2, 2) AS INT) * 60 + try_cast(substring({zone}, 4, 2) AS INT)) END"
    )
    return (
        f"CASE WHEN {zone} = '' THEN 0 "
        f"WHEN {zone} RLIKE {_lit('^[+-][0-9]{4}$')} THEN {numeric} "
        f"ELSE CASE {zone} {named} END END"
    )


def with_send_time(df: DataFrame, date_col: str = "date_value", zone: str = config.LOCAL_ZONE,
                   date_out: str = "sent_date", time_out: str = "sent_time") -> DataFrame:
    """Add the local send date and ``HH:mm:ss`` time of a raw ``Date`` header column.

    Accepts ``d MMM yyyy H:mm[:ss] [ZONE]`` (two-digit years mean 20yy) and
    ``yyyy-MM-ddTHH:mm:ss+hh:mm``; ZONE is ``+hhmm``/``-hhmm`` or one of
    :data:`ZONE_OFFSETS`, and no zone means UTC.  The instant is converted
    to ``zone`` with its historical rules.  Anything else gives NULLs.
    """
    rfc, iso = _lit(RFC_PATTERN), _lit(ISO_PATTERN)
    months = ", ".join(f"'{m}'" for m in MONTHS)

    # Once a value matches a pattern its fields sit at fixed places: RFC
    # values are 'd MMM yyyy H:mm[:ss] [ZONE]' (space separated, the time
    # colon separated) and ISO values have a fixed width.  So the fields are
    # split or cut out instead of re-running the pattern once per field.
    def r(i: int) -> str:
        return f"coalesce(get(_tok, {i}), '')"

    def t(i: int) -> str:
        return f"coalesce(get(_hms, {i}), '')"

    def s(start: int, length: int) -> str:
        return f"substring(_dt, {start}, {length})"

    def n(x: str) -> str:
        return f"try_cast({x} AS INT)"

    def pick(rfc_expr: str, iso_expr: str) -> str:
        return f"CASE WHEN _rfc THEN {rfc_expr} WHEN _iso THEN {iso_expr} END"

    year = pick(f"CASE WHEN length({r(2)}) = 2 THEN 2000 + {n(r(2))} ELSE {n(r(2))} END", n(s(1, 4)))
    iso_off = (
        f"CASE WHEN {n(s(24, 2))} < 60 THEN (CASE WHEN {s(20, 1)} = '-' THEN -1 ELSE 1 END) * "
        f"({n(s(21, 2))} * 60 + {n(s(24, 2))}) END"
    )
    fields = [
        f"{year} AS _y",
        pick(f"array_position(array({months}), lower({r(1)}))", n(s(6, 2))) + " AS _mo",
        pick(n(r(0)), n(s(9, 2))) + " AS _d",
        pick(n(t(0)), n(s(12, 2))) + " AS _h",
        pick(n(t(1)), n(s(15, 2))) + " AS _mi",
        pick(f"coalesce({n(t(2))}, 0)", n(s(18, 2))) + " AS _s",
        pick(_zone_sql(r(4)), iso_off) + " AS _off",
    ]
    utc = (
        "CASE WHEN _mo >= 1 AND _s < 60 AND _off IS NOT NULL THEN "
        "timestampadd(MINUTE, -_off, try_make_timestamp_ntz(_y, _mo, _d, _h, _mi, _s)) END"
    )
    return (
        df.selectExpr("*", f"{clean_sql(date_col)} AS _dt")
        .selectExpr("*", f"_dt RLIKE {rfc} AS _rfc", f"_dt RLIKE {iso} AS _iso")
        .selectExpr("*", "split(_dt, ' ') AS _tok")
        .selectExpr("*", "split(get(_tok, 3), ':') AS _hms")
        .selectExpr("*", *fields)
        .selectExpr("*", f"convert_timezone('UTC', '{zone}', {utc}) AS _local")
        .selectExpr("*", f"to_date(_local) AS {date_out}", f"date_format(_local, 'HH:mm:ss') AS {time_out}")
        .drop("_dt", "_rfc", "_iso", "_tok", "_hms", "_y", "_mo", "_d", "_h", "_mi", "_s", "_off", "_local")
    )
