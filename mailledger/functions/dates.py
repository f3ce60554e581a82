"""Dates named in notice bodies and the days they cover, as SQL expressions."""

from __future__ import annotations

from mailledger import config

# Date tokens, tried in this order at each position: yyyy-MM-dd, d/M/yyyy, d-M-yyyy.
# ASCII digits only; the token must not touch a letter, digit or underscore.
DATE_TOKEN = (
    r"(?<![\p{L}\p{N}_])"
    r"([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4})"
    r"(?![\p{L}\p{N}_])"
)


def body_dates_sql(body: str) -> str:
    """Real calendar dates named in ``body``, in text order, repeats kept.

    An empty array when the body is NULL or names none; impossible dates
    (31/02/2024, month 13, year 0) are dropped.
    """
    tokens = f"regexp_extract_all(coalesce({body}, ''), r'{DATE_TOKEN}', 1)"
    as_date = (
        "t -> CASE WHEN t RLIKE '^[0-9]{4}-' "
        "THEN try_to_date(t, 'yyyy-MM-dd') "
        "ELSE try_to_date(format_string('%04d-%02d-%02d', "
        "int(split(t, '[/-]')[2]), int(split(t, '[/-]')[1]), int(split(t, '[/-]')[0])), 'yyyy-MM-dd') END"
    )
    real = f"filter(transform({tokens}, {as_date}), d -> d IS NOT NULL AND year(d) >= 1)"
    return real


def span_too_long_sql(dates: str, max_days: int = config.MAX_SPAN_DAYS) -> str:
    """True when the latest minus the earliest date exceeds ``max_days``."""
    return f"coalesce(datediff(array_max({dates}), array_min({dates})) > {int(max_days)}, false)"


def covered_days_sql(dates: str, sent_date: str, max_days: int = config.MAX_SPAN_DAYS) -> str:
    """Days a notice covers.

    No dates: the send date (a one-element array, NULL inside when unknown).
    A span over ``max_days``: an empty array.  Otherwise every calendar day
    from the earliest to the latest date, inclusive, each once.
    """
    return (
        f"CASE WHEN size({dates}) = 0 THEN array({sent_date}) "
        f"WHEN {span_too_long_sql(dates, max_days)} THEN cast(array() AS array<date>) "
        f"ELSE sequence(array_min({dates}), array_max({dates})) END"
    )
