"""Drops lines whose template recurs across documents, by a log-template tree.

A line's leaf in the tree is its number of words and its first words, all of them in
a short line, where a word with a digit counts as a variable.  Within a leaf, a word
that enough documents have at its place is constant and any other variable; the line
with its variable words masked is its template.  Lines are dropped, in every document,
if enough documents have their template and it says enough:

* of its words without a digit, few vary, or prose that begins alike would go;
* numbers, dates and the like may be up to half of it.  Signs don't count here, so rows
  of numbers between bars stay.

Documents with the same text count as one, so copies don't make their lines recur.
Words stand between single blanks; blank lines stay.  A null text stays null; a text may become
empty.  Everything is DataFrame work; only lines of recurring leaves are looked at
word by word, and equal ones only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailledger.session import staged_table

VARIABLE = "<*>"
#: Share of a template's words and numbers that are constant words, at least.
WORDED = 0.5
_LETTER = r"[\p{L}\p{M}\p{N}]"


def _masked(line: Column) -> Column:
    """A line, or a part of it, with the words that hold a digit masked."""
    return F.regexp_replace(line, "(?<![^ ])[^0-9 ]*+[0-9][^ ]*+", VARIABLE)


def recurring_lines(docs: DataFrame, text: str, documents: int, constant: float, depth: int) -> DataFrame:
    """``(_text, _length, _line)``: hash and length of a text, and the number of a line to drop, from 0."""
    spark = docs.sparkSession
    # Hashes are worked out before the lines: beside an explode they would be, anew for each line.
    hashed = docs.select(F.xxhash64(text).alias("_text"), F.length(text).alias("_length"), F.split(text, "\n").alias("lines"))
    lines = (
        hashed.select("_text", "_length", F.posexplode("lines").alias("_line", "line"))
        .withColumn("line", F.trim("line"))
        .withColumn("blanks", F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))))
        .where("line <> ''")
        .withColumn("leaf", F.xxhash64("blanks", _masked(F.substring_index("line", " ", depth))))
    )
    # Merge joins at every size: all of these tables grow with the texts, so none is broadcast.
    leaves = lines.select("leaf", "_text").distinct().groupBy("leaf").count().where(F.col("count") >= documents).select("leaf")
    masked = lines.join(leaves.hint("merge"), "leaf", "left_semi").select("_text", "_length", "_line", "leaf", _masked(F.col("line")).alias("masked"))
    lines = staged_table(spark, masked.withColumn("key", F.xxhash64("masked")), "leaf-lines")

    # One copy of each masked line; all else is counted and joined by hashes.
    texts = lines.select("leaf", "key", "_text").distinct().groupBy("leaf", "key").agg(F.count("*").alias("n"))
    distinct = lines.groupBy("leaf", "key").agg(F.first("masked").alias("masked")).join(texts.hint("merge"), ["leaf", "key"])
    distinct = staged_table(spark, distinct, "leaf-distinct")
    words = distinct.select("leaf", "key", "n", F.posexplode(F.split("masked", " ")).alias("at", "word"))
    common = words.groupBy("leaf", "at", "word").agg(F.sum("n").alias("n")).where((F.col("n") >= documents) & (F.col("word") != VARIABLE))
    common = staged_table(spark, common.select("leaf", "at", "word", F.col("word").rlike(_LETTER).alias("spelled")), "leaf-words")
    templates = (
        words.drop("n")
        .join(common.hint("merge"), ["leaf", "at", "word"])
        .groupBy("leaf", "key")
        .agg(F.count("*").alias("constant"), F.count_if("spelled").alias("spelled"), F.xxhash64(F.array_sort(F.collect_list(F.struct("at", "word")))).alias("template"))
    )
    size, plain = F.size(F.split("masked", " ")), F.size(F.array_remove(F.split("masked", " "), VARIABLE))
    spelled = F.regexp_count("masked", F.lit(rf"(?<![^ ])(?:(?!{_LETTER})[^ ])*+{_LETTER}"))
    sized = distinct.select("leaf", "key", plain.alias("plain"), (spelled + size - plain).alias("said"))
    telling = (F.col("constant") >= constant * F.col("plain")) & (F.col("spelled") >= WORDED * F.col("said"))
    templates = templates.join(sized.hint("merge"), ["leaf", "key"]).where(telling).select("leaf", "key", "template")
    templates = staged_table(spark, templates, "line-templates")

    own = lines.drop("masked").join(templates.hint("merge"), ["leaf", "key"]).select("_text", "_length", "_line", "leaf", "template")
    own = staged_table(spark, own, "templated-lines")
    often = own.select("leaf", "template", "_text").distinct().groupBy("leaf", "template").count().where(F.col("count") >= documents)
    often = staged_table(spark, often.drop("count"), "recurring-templates")
    return own.join(often.hint("merge"), ["leaf", "template"], "left_semi").select("_text", "_length", "_line")


def drop_recurring_lines(docs: DataFrame, text: str = "text", documents: int = 3, constant: float = 0.8, depth: int = 2) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``dropped_lines``, their number.

    A template is one of at least ``documents`` distinct texts; ``constant`` is the least share of
    its words without a digit that don't vary, and ``depth`` the number of first words in the tree.
    """
    found = recurring_lines(docs, text, documents, constant, depth).groupBy("_text", "_length").agg(F.collect_set("_line").alias("_dropped"))
    found = staged_table(docs.sparkSession, found, "dropped-lines").withColumnsRenamed({"_text": "_of", "_length": "_size"})
    # A merge join at every size: the table of dropped lines grows with the texts, so it is never broadcast.
    marked = docs.drop("dropped_lines").join(found.hint("merge"), (F.xxhash64(text) == F.col("_of")) & (F.length(text) == F.col("_size")), "left")
    # Lines are split once, and those to keep looked up in a hash set: time is in proportion to the lines.
    marked = marked.withColumn("_lines", F.when(F.col("_dropped").isNotNull(), F.split(text, "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    left = F.array_join(F.transform(kept, lambda k: F.get("_lines", k)), "\n")
    return marked.withColumn(text, F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(left)).select(
        *[F.col(f"`{c}`") for c in docs.columns if c != "dropped_lines"],
        F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).alias("dropped_lines"),
    )
