"""Parsed lines kept as a table, with those that do not fit set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_lines(lines: DataFrame, path: str) -> None:
    """Writes ``lines`` once; those with a ``problem`` lie in the part ``quarantined=true``."""
    lines.withColumn("quarantined", F.col("problem").isNotNull()).write.partitionBy("quarantined").parquet(path)


def read_lines(lines: DataFrame, path: str, quarantined: bool = False) -> DataFrame:
    """The stored lines that fit, or those set aside; ``lines`` gives the columns."""
    stored = lines.sparkSession.read.schema(lines.schema.add("quarantined", "boolean")).parquet(path)
    return stored.filter(F.col("quarantined") == quarantined).drop("quarantined")
