"""Sender directory: address-to-company pairs and sender matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _filled(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def directory_pairs(directory: DataFrame) -> DataFrame:
    """Distinct ``(email, company)`` pairs with both fields present and non-empty.

    Values are kept exactly (no trimming or case folding); the other
    directory columns are ignored.
    """
    return (
        directory.filter(_filled("correo") & _filled("label_empresa"))
        .select(F.col("correo").alias("email"), F.col("label_empresa").alias("company"))
        .distinct()
    )


def match_senders(messages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Inner, exact equi-join of ``sender`` to directory addresses.

    An address listed for several companies fans out to one row per company.
    The directory grows with the number of companies, not with mail, so Spark
    broadcasts it whenever its measured size is under the broadcast threshold
    (adaptive execution re-checks at run time) and falls back to a
    sort-merge join, with skew splitting for hot senders, beyond it.
    """
    return messages.join(pairs, messages["sender"] == pairs["email"], "inner").drop("email")


def known_senders(messages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Messages whose sender equals a directory address, each once."""
    return messages.join(pairs.select("email"), messages["sender"] == F.col("email"), "left_semi")


def unmatched_senders(messages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Messages whose sender equals no directory address."""
    return messages.join(pairs.select("email").distinct(), messages["sender"] == F.col("email"), "left_anti")
