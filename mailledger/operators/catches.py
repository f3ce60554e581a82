"""Catch reports: the CSV files that companies attach, one line per vessel and trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailledger.functions.csv_text import csv_fields, date_in, first_line, text_lines

# Columns a catch report must name once each, in any order; it may have others.
REPORT_COLUMNS = ["embarcacion", "matricula", "fecha_zarpe", "zona", "captura_t", "especie"]
CATCH_COLUMNS = [
    "message_id", "part_index", "line_no", "vessel", "registration", "sail_date", "zone", "catch_t", "species"
]


def is_catch_report(content: Column) -> Column:
    """Whether a file's first line is the header of a catch report."""
    named = F.array_sort(F.filter(csv_fields(first_line(content)), lambda name: name.isin(REPORT_COLUMNS)))
    return F.coalesce(named == F.array(*[F.lit(name) for name in sorted(REPORT_COLUMNS)]), F.lit(False))


def catch_lines(files: DataFrame) -> DataFrame:
    """Every non-empty line below the header of the catch reports among ``files``.

    ``files`` has ``message_id``, ``part_index`` and ``content``.  Files with another header
    give no rows.  A line that cannot be read has its ``problem`` (``quotes``, ``fields``,
    ``date`` or ``catch``) and its text in ``line``; both are NULL for the others.
    """
    key = ["message_id", "part_index"]
    header = csv_fields(first_line(F.col("content")))
    reports = files.filter(is_catch_report(F.col("content")))
    headed = reports.select(*key, header.alias("header"), text_lines(F.col("content")).alias("lines"))
    rows = headed.select(*key, "header", F.posexplode("lines").alias("line_no", "line"))
    rows = rows.filter("line_no > 0 AND line != ''").withColumn("fields", csv_fields(F.col("line")))

    def field(name: str):
        return F.get("fields", F.array_position("header", name).cast("int") - 1)

    amount = field("captura_t")
    read = rows.select(
        *key, "line_no", "line", "header", "fields",
        field("embarcacion").alias("vessel"),
        field("matricula").alias("registration"),
        date_in(field("fecha_zarpe"), "[0-9]{2}/[0-9]{2}/[0-9]{4}", "dd/MM/yyyy").alias("sail_date"),
        field("zona").alias("zone"),
        F.when(amount.rlike(r"^[0-9]+(\.[0-9]+)?\z"), amount.cast("double")).alias("catch_t"),
        F.lower(field("especie")).alias("species"),
    )
    problem = (
        F.when(F.col("fields").isNull(), "quotes")
        .when(F.size("fields") != F.size("header"), "fields")
        .when(F.col("sail_date").isNull(), "date")
        .when(F.col("catch_t").isNull(), "catch")
    )
    return read.withColumn("problem", problem).select(
        *CATCH_COLUMNS, "problem", F.when(F.col("problem").isNotNull(), F.col("line")).alias("line")
    )


def latest_catches(catches: DataFrame) -> DataFrame:
    """Catches per company, vessel, day and species as the last message about that vessel and day states them.

    ``catches`` has a row per catch line and company, with the message's ``received_at``.
    Lines are summed per message first, so the window sees one row per message and species,
    and ``rank() = 1`` lets Spark drop older messages before the shuffle.
    """
    trip = ["company", "registration", "sail_date"]
    sums = catches.groupBy(*trip, "received_at", "message_id", "species").agg(F.sum("catch_t").alias("catch_t"))
    newest = Window.partitionBy(*trip).orderBy(F.desc("received_at"), F.desc("message_id"))
    return sums.withColumn("_rank", F.rank().over(newest)).filter("_rank = 1").select(*trip, "species", "catch_t")


def file_findings(files: DataFrame, lines: DataFrame) -> DataFrame:
    """What is wrong with each stored file: its readable and unreadable lines, its catch and its ``problems``.

    ``files`` has ``message_id``, ``part_index``, ``is_report`` and ``sent_date``, the day that the
    ledger takes a report for; ``lines`` are the :func:`catch_lines` of the reports among them.
    ``problems`` is empty for a usable file.  Lines are grouped by trip first, so that a long file
    is summed by many tasks.
    """
    key = ["message_id", "part_index"]
    readable = F.col("readable")
    trips = lines.withColumn("readable", F.col("problem").isNull()).groupBy(
        *key, "readable", *[F.when(readable, F.col(c)).alias(c) for c in ("registration", "sail_date", "species")]
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("catch_t").alias("catch_t"))
    sums = trips.groupBy(*key).agg(
        F.sum(F.when(readable, F.col("n"))).alias("lines"),
        F.sum(F.when(~readable, F.col("n"))).alias("bad_lines"),
        F.sum(F.when(readable, F.col("catch_t"))).alias("catch_t"),
        F.bool_or(readable & (F.col("n") > 1)).alias("repeated"),
        F.min("sail_date").alias("first_day"),
        F.max("sail_date").alias("last_day"),
    )
    found = files.join(sums, key, "left").fillna(0, ["lines", "bad_lines", "catch_t"])
    day = F.col("sent_date")
    problems = {
        "bad_lines": F.col("bad_lines") > 0,
        "no_catches": F.col("is_report") & (F.col("lines") == 0),
        "not_a_report": ~F.col("is_report"),
        "other_day": (F.col("first_day") != day) | (F.col("last_day") != day),
        "repeated_line": F.col("repeated"),
    }
    named = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in problems.items()]))
    return found.select(*files.columns, "lines", "bad_lines", "catch_t", named.alias("problems"))
