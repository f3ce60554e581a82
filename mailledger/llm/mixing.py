"""Mixes sources to target weights by systematic sampling.

Each source has a target number of words.  A document's expected copies are its
source's target over the source's size.  Documents of a source stand in a row;
their expected copies are summed from the first on, one random offset is added,
and a document is taken once for each whole number its stretch crosses.

The row runs from short to long texts, so that short and long ones are taken in
proportion and the words taken come near the target.  It is cut into pieces of
bounded size, each numbered in a task of its own: a source may hold most rows.

A null text has no words; a source without words has target 0, and its documents
are not taken.  Null is a source of its own.  Repeated rows stand side by side.
Columns that have the names of the added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailledger.llm.words import WORD

#: Documents of a source that are put in order together, about.
PIECE_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: its share of all words by weight.

    Weights go to the sources in code-point order, null last, over and over.  A
    target stops at ``most`` times the source's size; what is left over is shared
    by weight among the others until none is above.  There is a row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((rank - 1) % len(weights) + 1).cast("int"))
    weighted = sizes.withColumn("weight", weight).withColumn("full", most * F.col("source_size"))
    # Sources fill up in the order of size over weight.  The level that the others
    # reach rises with every source that does fill up and falls after the last one.
    filling = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.sum("full").over(filling.rowsBetween(Window.unboundedPreceding, 0)) + F.col("full")
    open_ = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", left / open_).withColumn("level", F.max("level").over(everything))
    return levels.select("source", "source_size", F.least("full", F.col("level") * F.col("weight")).alias("target"))


def with_copies(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 42,
) -> DataFrame:
    """``docs`` with ``size`` in words, ``source_size``, ``target`` and ``copies``, the times the mix takes the document."""
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*added)
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    light = docs.select(F.col(id).alias("id"), F.col(source).alias("source"), size.alias("size"))

    # Pieces: by size to the nearest eighth of a doubling, then by a hash of the id as often as the number of rows asks for.
    pieces = 1 + docs.count() // PIECE_ROWS

    def piece(id: Column, size: Column) -> dict[str, Column]:
        return {"_band": F.floor(8 * F.log2(size + 1)), "_piece": F.pmod(F.xxhash64(F.lit(seed), id), F.lit(pieces))}

    cells = light.withColumns(piece(F.col("id"), F.col("size"))).groupBy("source", "_band", "_piece")
    cells = cells.agg(F.count("*").alias("_rows"), F.sum("size").alias("_words"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, most)
    before = Window.partitionBy("source").orderBy("_band", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    cells = cells.join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
    cells = cells.select(F.col("source").alias("_source"), F.col("_band").alias("_b"), F.col("_piece").alias("_p"), "_before", "source_size", "target")

    own = docs.withColumn("size", size).withColumns(piece(F.col(id), F.col("size")))
    own = own.join(cells, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_band") == F.col("_b")) & (F.col("_piece") == F.col("_p")))
    order = Window.partitionBy("_source", "_b", "_p").orderBy("size", F.xxhash64(F.lit(seed + 1), F.col(id)), id)
    place = F.col("_before") + F.row_number().over(order)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # An offset of few binary digits keeps sums with whole rates exact.
    offset = (F.pmod(F.xxhash64(F.lit(seed + 2), F.col("_source")), F.lit(1024)) + 0.5) / 1024
    crossed = F.floor(offset + rate * F.col("_place")) - F.floor(offset + rate * (F.col("_place") - 1))
    return own.withColumn("_place", place).withColumn("copies", F.least(crossed, F.ceil(rate)).cast("long")).select(*[F.col(f"`{c}`") for c in docs.columns], *added)


def mixed(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **options: object) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as it is taken, with all of its columns."""
    rows = docs.select(F.struct("*").alias("_row"), id, text, source)
    taken = with_copies(rows, id=id, text=text, source=source, **options).where("copies > 0")
    return taken.select("_row", F.explode(F.expr("sequence(1, copies)"))).select("_row.*")
