"""Object keys and CSV ledger lines."""

from __future__ import annotations

from mailledger import config

# Characters escaped in a key segment, '%' first so escapes stay unambiguous:
# '%', '/', backslash, the C0 controls U+0000-U+001F and DEL.
ESCAPED_CHARS = ["%", "/", "\\"] + [chr(c) for c in range(0x20)] + [chr(0x7F)]


def _sql_char(ch: str) -> str:
    return f"char({ord(ch)})"


def escape_segment_sql(segment: str) -> str:
    """Percent-escape one key segment (season, company or file name).

    ``%``, ``/``, backslash and control characters become ``%XX``
    (upper-case hex); a whole segment ``.`` or ``..`` becomes ``%2E`` or
    ``%2E%2E``.  Everything else, case and spaces included, is kept.
    """
    escaped = segment
    for ch in ESCAPED_CHARS:
        escaped = f"replace({escaped}, {_sql_char(ch)}, '%{ord(ch):02X}')"
    needs = r"r'[%/\\\x00-\x1f\x7f]'"
    return (
        f"CASE WHEN {segment} = '.' THEN '%2E' WHEN {segment} = '..' THEN '%2E%2E' "
        f"WHEN {segment} RLIKE {needs} THEN {escaped} ELSE {segment} END"
    )


def object_key_sql(season: str, company: str, name: str) -> str:
    """``regionNorteCentro/{season}/DescargaCorreos/{company}/{name}``, segments escaped."""
    return (
        f"concat_ws('/', '{config.ROOT_PREFIX}', {escape_segment_sql(season)}, '{config.FOLDER}', "
        f"{escape_segment_sql(company)}, {escape_segment_sql(name)})"
    )


def csv_field_sql(value: str) -> str:
    """A CSV field: quoted (inner quotes doubled) when it holds , " CR or LF; NULL is empty."""
    text = f"cast({value} AS STRING)"
    quoted = f"concat('\"', replace({text}, '\"', '\"\"'), '\"')"
    return f"coalesce(CASE WHEN {text} RLIKE r'[,\"\\r\\n]' THEN {quoted} ELSE {text} END, '')"


def ledger_line_sql(sent_date: str, report_date: str, sent_time: str, company: str, status: str) -> str:
    """One ledger line, ``sent_date,report_date,sent_time,company,status`` plus LF."""
    fields = ", ".join(csv_field_sql(f) for f in (sent_date, report_date, sent_time, company, status))
    return f"concat(concat_ws(',', {fields}), char(10))"
