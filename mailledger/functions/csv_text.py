"""CSV text held in a column: its lines and the fields of a line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailledger.functions.encoding import utf8_text

# A field in double quotes (inner quotes doubled), or one without quotes and commas.  Possessive
# repeats keep matching iterative, so long lines cannot overflow the stack.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def text_lines(content: Column) -> Column:
    """Lines of UTF-8 bytes without a leading byte-order mark; they end in LF or CRLF."""
    return F.split(F.regexp_replace(utf8_text(content), "^﻿", ""), "\r?\n", -1)


def first_line(content: Column) -> Column:
    """The first of :func:`text_lines`, without splitting the rest."""
    start = F.concat(F.substring_index(content.cast("string"), "\n", 1), F.lit("\n"))
    return text_lines(start)[0]


def csv_fields(line: Column) -> Column:
    """Unquoted fields of one comma-separated line; NULL when its quotes are broken."""
    # With a comma in front, every field, an empty one too, is a match of at least one character.
    text = F.concat(F.lit(","), line)
    fields = F.regexp_extract_all(text, F.lit(f",({_FIELD})"), F.lit(1))
    return F.when(text.rlike(rf"^(?:,(?:{_FIELD}))++\z"), F.transform(fields, unquoted))


def unquoted(field: Column) -> Column:
    """A field without its enclosing quotes, inner doubled quotes made single; others unchanged."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def date_in(text: Column, shape: str, form: str) -> Column:
    """The calendar date that ``text`` writes exactly as ``form``; NULL for others and impossible ones."""
    return F.when(text.rlike(rf"^{shape}\z"), F.try_to_date(text, form))
