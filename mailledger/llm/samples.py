"""Bounded samples of labelled texts, in which rare labels are present and copies count once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Range of the draws; fine enough for one text in a trillion.
DRAWS = 1 << 40


def draw(text: Column | str) -> Column:
    """A text's draw: the same for equal texts."""
    return F.pmod(F.xxhash64(text), F.lit(DRAWS))


def lowest_draws(drawn: DataFrame, each: int) -> DataFrame:
    """Rows of ``drawn`` (``label``, ``_draw``, ...) with the ``each`` lowest draws of every label, one per draw, in a fixed order."""
    sizes = drawn.groupBy("label").agg(F.approx_count_distinct("_draw").alias("n")).collect()
    if not sizes:
        return drawn.limit(0)
    # About twice as many as asked for pass; the lowest draws of them are taken.
    below = [x for row in sizes for x in (F.lit(row["label"]), F.lit(int(DRAWS * min(1.0, (2 * each + 20) / max(row["n"], 1)))))]
    few = drawn.where(F.col("_draw") < F.element_at(F.create_map(*below), F.col("label")).cast("long")).dropDuplicates(["label", "_draw"])
    rank = F.row_number().over(Window.partitionBy("label").orderBy("_draw"))
    return few.withColumn("_rank", rank).where(F.col("_rank") <= each).orderBy("label", "_draw").drop("_rank")


def distinct_texts(labelled: DataFrame, each: int) -> DataFrame:
    """``(text, label)``: up to ``each`` distinct texts of every ``label``, drawn by a hash of the text, in a fixed order."""
    return lowest_draws(labelled.select("text", "label", draw("text").alias("_draw")), each).select("text", "label")
