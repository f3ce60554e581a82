"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts their score.

Kinds, in this order:

* ``email``, ``ip`` (parts at most 255), ``card`` (13 to 19 digits that pass the
  Luhn test) and ``phone`` (international, 9 to 15 digits) are always reported;
* ``iban`` (passes mod 97) and ``local_phone`` (a national number) are reported
  where their score, raised by words such as "phone" beside them, is high enough.

Everything is a column expression.  A null text counts as empty; kinds may overlap.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count.
CONTEXT = 40
#: Score from which the kinds that need it are reported.
LEAST_SCORE = 0.5
#: Matches whose places are added up together.
BLOCK = 128


@dataclass(frozen=True)
class Kind:
    """``pattern`` finds candidates; it starts only where a longer match can't, so long runs cost one pass."""

    name: str
    pattern: str
    context: str
    score: float
    always: bool = True


_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "e-?mail|contact|correo|courriel", 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "ip|host|server|address", 0.6),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", "card|visa|credit|karte|carte|tarjeta", 0.7),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "phone|tel|call|fax|mobile", 0.7),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", "iban|bank|konto|compte|cuenta", 0.8, always=False),
    Kind("local_phone", r"(?<![0-9+().-])(?<![0-9] )\(?0[0-9]{1,4}\)?[ /-][0-9]{2,4}(?:[ -]?[0-9]{2,4}){1,3}(?![ -]?[0-9])", "phone|tel|call|fax|mobile|téléphone|teléfono", 0.3, always=False),
)


def _mod97(iban: Column) -> Column:
    """Remainder modulo 97 of an IBAN with its first four characters moved to the end and letters as 10 to 35."""
    moved = F.concat(F.substring(iban, 5, 40), F.left(iban, F.lit(4)))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda total, c: (total * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda total, c: F.when(c == "", total).otherwise(step(total, c)))


def _confirmed(kind: str, found: Column) -> Column:
    plain = F.regexp_replace(found, "[^0-9A-Z]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
        return found.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return F.call_function("luhn_check", plain)
    if kind == "phone":
        return F.length(plain).between(9, 15)
    if kind == "iban":
        return _mod97(plain) == 1
    return F.lit(True)


SPAN = "struct<kind:string,start:int,end:int,found:string,score:double>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _totals_before(lengths: Column) -> Column:
    """For each element the sum of those before it.

    An array that grows is copied with each element, so totals are kept for a block at a time, and for the blocks.
    """

    def running(parts: Column, first: Column) -> Column:
        start = F.struct(first.alias("at"), F.array().cast("array<int>").alias("all"))
        step = lambda state, n: F.struct((state["at"] + n).alias("at"), F.array_append(state["all"], state["at"]).alias("all"))
        return F.aggregate(parts, start, step, lambda state: state["all"])

    def totals(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, n: total + n))
        return F.flatten(F.zip_with(blocks, running(sums, F.lit(0)), running))

    first = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(BLOCK))
    return _bound(F.transform(first, lambda k: F.slice(lengths, k, BLOCK)), totals)


def _spans(text: Column, kind: Kind) -> Column:
    """Array of :data:`SPAN`.  Splitting a text by a pattern gives what lies between the matches, and so their places."""
    matches = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found")
    )

    def placed(found: Column) -> Column:
        lengths = F.transform(found, lambda m: F.length(m["gap"]) + F.coalesce(F.length(m["found"]), F.lit(0)))
        return F.arrays_zip(
            found["gap"].alias("before"), found["found"].alias("found"),
            F.slice(found["gap"], F.lit(2), F.size(found)).alias("after"), _bound(lengths, _totals_before).alias("at"),
        )

    def span(m: Column) -> Column:
        near = F.concat(F.right(m["before"], F.lit(CONTEXT)), F.lit(" "), F.left(m["after"], F.lit(CONTEXT)))
        score = F.lit(kind.score) + F.when(near.rlike(rf"(?i)\b(?:{kind.context})"), (1 - kind.score) / 2).otherwise(0.0)
        start = m["at"] + F.length(m["before"])
        return F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(m["found"])).alias("end"),
            m["found"].alias("found"), score.alias("score"),
        )

    # What lies behind the last match comes without one.
    confirmed = F.filter(_bound(matches, placed), lambda m: m["found"].isNotNull() & _confirmed(kind.name, m["found"]))
    spans = F.transform(confirmed, span)
    if not kind.always:
        spans = F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)
    return F.when(text.rlike(kind.pattern), spans).otherwise(F.array()).cast(f"array<{SPAN}>")


def with_personal_data(docs: DataFrame, text: str = "text", to: str = "personal_data") -> DataFrame:
    """``docs`` with an array of spans (kind, start, end, found, score), by kind and start; places are in code points."""
    own = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(to, F.concat(*[_spans(own, kind) for kind in KINDS]))

