"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailledger.session import checkpoint_root


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row DataFrame to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row, a proven size
    bound).  It is packed into one struct and used as a scalar subquery:
    Spark runs it once, fails the job if it ever yields more than one row,
    and hands the value to every task as a constant, so no join takes part.
    """
    packed = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("_one")).scalar()
    return df.withColumn("_one", packed).select(*[F.col(c) for c in df.columns], "_one.*")


def linked_groups(edges: DataFrame) -> DataFrame:
    """The group of each ``member``: members that share a ``via`` belong together, transitively.

    Returns ``member`` and ``label``, the group's least member.  Label propagation: every round a
    ``via`` takes the least label of its members and a member the least label of its ``via``s, and
    then the label of the member so named, so that long chains close in few rounds, until no label
    changes.  The state is checkpointed to the shared checkpoint folder every round to keep the
    lineage short.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.cache()
    labels = edges.select("member").distinct().withColumn("label", F.col("member"))
    while True:
        by_via = edges.join(labels, "member").groupBy("via").agg(F.min("label").alias("label"))
        least = edges.join(by_via, "via").groupBy("member").agg(F.min("label").alias("label")).checkpoint()
        named = least.select(F.col("member").alias("label"), F.col("label").alias("_further"))
        nxt = least.join(named, "label").select("member", F.col("_further").alias("label")).checkpoint()
        changed = nxt.join(labels.withColumnRenamed("label", "_old"), "member").filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = nxt
        if changed == 0:
            edges.unpersist()
            return labels
