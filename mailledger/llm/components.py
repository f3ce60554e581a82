"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailledger.session import staged_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of each node that has an edge: ``(node, root)``.

    ``edges`` has two columns of 64-bit node ids, in either direction, repeats
    allowed.  ``root`` is some node of the component, the same for all its nodes.

    Every round sends each node to the least node next to it, in an order given
    by a hash, and keeps the edges between the nodes arrived at.  Under a hashed
    order a chain shrinks by a constant share each round, so the number of rounds
    is logarithmic.  Each round's tables are written to the shared folder, which
    cuts the lineage; as both sides of the joins are then plain scans, adaptive
    execution can split a node that has a large share of the edges.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    left = staged_table(
        spark,
        edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct(),
        "component-edges",
    )
    moves = []
    while not left.isEmpty():
        both = left.union(left.select("v", "u"))
        place = lambda node: F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("node"))
        nearest = both.groupBy("u").agg(F.least(F.min(place("v")), place("u"))["node"].alias("root"))
        move = staged_table(spark, nearest.select(F.col("u").alias("node"), "root"), "component-moves")
        moves.append(move)
        left = staged_table(
            spark,
            left.join(move.toDF("u", "pu"), "u")
            .join(move.toDF("v", "pv"), "v")
            .where("pu <> pv")
            .select(F.least("pu", "pv").alias("u"), F.greatest("pu", "pv").alias("v"))
            .distinct(),
            "component-edges",
        )
    if not moves:
        return left.select(F.col("u").alias("node"), F.col("v").alias("root"))
    # A node's root is where its moves end; a node that a later round lacks has arrived.
    found = moves[0]
    for move in moves[1:]:
        found = found.join(move.toDF("root", "next"), "root", "left").select(
            "node", F.coalesce("next", "root").alias("root")
        )
    return found
