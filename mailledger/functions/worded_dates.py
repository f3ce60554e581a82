"""Dates named in words, such as ``del 3 al 5 de mayo``, as SQL expressions.

The text is cut into tokens: a month with its year (``de mayo de 2024``), words, and single signs.
Read from the last to the first, they pass a small automaton: a month opens a group of days, each
day may be joined to one before it by a comma, ``y`` or ``al``, and anything else closes the group.
One pass thus reads a text of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre"]
_IN_WORD = r"[\p{L}\p{N}_]"
_TOKEN = (
    rf"(?U)(de\s+(?:{'|'.join(MONTHS)}|setiembre)(?!{_IN_WORD})(?:\s+del?\s+[0-9]{{4}}(?!{_IN_WORD}))?"
    rf"|{_IN_WORD}++|[^\s\p{{L}}\p{{N}}_])"
)
_DAY = "^(1ro|[0-9]{1,2})$"
#: Years around the mail's own in which a day without a year is looked for; 29 February can be 8 years off.
_YEARS = 8


def _date(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL if there is none."""
    real = F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")
    return F.when(F.year(real) >= 1, real)


def _closest(month: Column, day: Column, to: Column) -> Column:
    """The date of that day and month that is closest to ``to``, the earlier of two."""
    dates = F.transform(F.sequence(F.lit(-_YEARS), F.lit(_YEARS)), lambda k: _date(F.year(to) + k, month, day))
    return F.array_min(F.transform(F.array_compact(dates), lambda d: F.struct(F.abs(F.datediff(d, to)).alias("off"), d.alias("date"))))["date"]


def worded_dates(text: Column, near: Column) -> Column:
    """Dates that ``text`` names in words, in text order, repeats kept; those without a year lie close to ``near``."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN), F.lit(1))

    def state(expects: str | None, month: Column, year: Column, days: Column) -> Column:
        return F.struct(F.lit(expects).cast("string").alias("expects"), month.alias("month"), year.alias("year"), days.alias("days"))

    def step(s: Column, token: Column) -> Column:
        name = F.regexp_replace(F.regexp_extract(token, r"(?U)^de\s+(\p{L}+)", 1), "^setiembre$", "septiembre")
        month = F.array_position(F.array(*map(F.lit, MONTHS)), name).cast("int")
        year = F.nullif(F.regexp_extract(token, "([0-9]{4})$", 1), F.lit("")).cast("int")
        day = F.regexp_extract(token, "^([0-9]{1,2})", 1)
        found = F.struct(F.when(token.rlike(_DAY), day).cast("int").alias("day"), s["month"].alias("month"), s["year"].alias("year"))
        return (
            F.when(token.rlike(r"(?U)^de\s"), state("day", month, year, s["days"]))
            .when((s["expects"] == "day") & token.rlike(_DAY), state("joiner", s["month"], s["year"], F.concat(F.array(found), s["days"])))
            .when((s["expects"] == "joiner") & token.isin(",", "y", "al"), state("day", s["month"], s["year"], s["days"]))
            .when(s["expects"].isNull(), s)
            .otherwise(state(None, s["month"], s["year"], s["days"]))
        )

    number = F.lit(None).cast("int")
    start = state(None, number, number, F.array().cast("array<struct<day:int,month:int,year:int>>"))
    days = F.aggregate(F.reverse(tokens), start, step, lambda s: s["days"])
    dated = F.transform(days, lambda d: F.when(d["year"].isNull(), _closest(d["month"], d["day"], near)).otherwise(_date(d["year"], d["month"], d["day"])))
    return F.array_compact(dated)
