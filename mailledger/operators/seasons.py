"""Fishing seasons: the run's current season and season windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailledger import config
from mailledger.operators.common import attach


def current_season(seasons: DataFrame, zone: str = config.SEASON_ZONE) -> DataFrame:
    """Exactly one row ``(season, start_date)``: the zone's season with the latest start.

    Ties go to the greatest season name.  A global aggregate always yields one
    row, so an empty table is caught here: evaluating the row raises instead
    of silently dropping every output row downstream.
    """
    best = seasons.filter(F.col("zona") == zone).agg(
        F.max_by(F.struct("start_date", "temporada"), F.struct("start_date", "temporada")).alias("best")
    )
    season = F.col("best.temporada")
    return best.select(
        F.when(season.isNull(), F.raise_error(F.lit(f"no current fishing season for zone {zone}")))
        .otherwise(season)
        .alias("season"),
        F.col("best.start_date").alias("start_date"),
    )


def tag_with_season(rows: DataFrame, season: DataFrame) -> DataFrame:
    """Attach the run's season to every row (a one-row broadcast, not a lookup by date)."""
    return attach(rows, season.select("season"))


def season_windows(seasons: DataFrame, zone: str = config.SEASON_ZONE) -> DataFrame:
    """Each season of ``zone`` as published last: ``(season, start_date, end_date)``.

    ``end_date`` is NULL while a season is open.
    """
    w = Window.partitionBy("temporada").orderBy(F.col("published_at").desc())
    return (
        seasons.filter(F.col("zona") == zone)
        .withColumn("_rank", F.row_number().over(w))
        .filter("_rank = 1")
        .select(F.col("temporada").alias("season"), "start_date", "end_date")
    )


def with_season_at_arrival(rows: DataFrame, seasons: DataFrame, zone: str = config.SEASON_ZONE) -> DataFrame:
    """``rows`` with the ``season`` that a run at their ``received_at`` would have used.

    That is the :func:`current_season` of what was published by then; NULL before the first
    publication.  Repeated publications count once, so the calendar is a short array on each row.
    """
    first = seasons.filter(F.col("zona") == zone).groupBy("start_date", "temporada").agg(F.min("published_at").alias("published_at"))
    calendar = first.agg(F.collect_list(F.struct("start_date", "temporada", "published_at")).alias("_calendar"))
    known = F.filter("_calendar", lambda s: s["published_at"] <= F.col("received_at"))
    latest = F.array_max(F.transform(known, lambda s: F.struct(s["start_date"], s["temporada"].alias("season"))))
    return attach(rows.drop("season"), calendar).withColumn("season", latest["season"]).drop("_calendar")
