"""Ledger files of an object store kept as files, read back into one table."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailledger import config
from mailledger.functions.csv_text import date_in, text_lines, unquoted
from mailledger.session import ship_package
from mailledger.sinks.files import filesystem, spread

STORED_COLUMNS = [
    "object_key", "line_no", "season", "sent_date", "report_date", "sent_time", "company", "status"
]
_BATCH_BYTES = 8 << 20


def company_folders(spark: SparkSession, root: str) -> DataFrame:
    """Entries (``folder``) right below each season's download folder, listed by the executors."""

    def list_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = filesystem(root)
        for batch in batches:
            for season in batch["season"]:
                inside = pafs.FileSelector(f"{base}/{config.ROOT_PREFIX}/{season}/{config.FOLDER}", allow_not_found=True)
                yield pd.DataFrame({"folder": [i.path[len(base) + 1:] for i in fs.get_file_info(inside)]}, dtype="str")

    fs, base = filesystem(root)
    top = fs.get_file_info(pafs.FileSelector(f"{base}/{config.ROOT_PREFIX}", allow_not_found=True))
    seasons = [(info.base_name,) for info in top if info.type == pafs.FileType.Directory]
    return spark.createDataFrame(seasons, "season string").mapInPandas(list_entries, "folder string")


def read_ledger_files(spark: SparkSession, root: str) -> DataFrame:
    """``(object_key, content)`` of every ledger file below the seasons' download folders, at any depth.

    Spark's own file readers skip folders that start with ``.`` or ``_``, which company names
    may do, so the executors walk the folders themselves, one company at a time.
    """

    def read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = filesystem(root)
        keys: list[str] = []
        contents: list[bytes] = []
        for batch in batches:
            waiting = list(batch["folder"])
            while waiting:
                path = f"{base}/{waiting.pop()}"
                info = fs.get_file_info(path)
                if info.type == pafs.FileType.Directory:
                    inside = fs.get_file_info(pafs.FileSelector(path))
                    waiting += [i.path[len(base) + 1:] for i in inside
                                if i.type == pafs.FileType.Directory or i.base_name == config.LEDGER_OBJECT_NAME]
                elif info.base_name == config.LEDGER_OBJECT_NAME:
                    with fs.open_input_stream(path) as source:
                        contents.append(source.read())
                    keys.append(path[len(base) + 1:])
                    if sum(map(len, contents)) > _BATCH_BYTES:
                        yield pd.DataFrame({"object_key": keys, "content": contents})
                        keys, contents = [], []
        yield pd.DataFrame({"object_key": pd.Series(keys, dtype="str"), "content": pd.Series(contents, dtype="object")})

    ship_package(spark)
    folders = spread(company_folders(spark, root), "folder")
    return folders.mapInPandas(read_files, "object_key string, content binary")


def ledger_lines(files: DataFrame) -> DataFrame:
    """Each non-empty line of ledger files, numbered from 1.

    A line is ``sent_date,report_date,sent_time,company,status``; it is cut at its first three
    commas and its last, as an unquoted company may hold commas.  Empty or ``None`` dates and
    times are NULL.  ``problem`` names the first field that does not fit, and ``line`` keeps such
    a line's text; both are NULL for the others.
    """
    lines = files.select("object_key", F.posexplode(text_lines(F.col("content"))).alias("at", "line"))
    cut = lines.filter("line != ''").withColumn("f", F.split("line", ",", -1))
    company = F.array_join(F.slice("f", 4, F.greatest(F.size("f") - 4, F.lit(0))), ",")
    named = cut.select(
        "object_key", (F.col("at") + 1).alias("line_no"), F.split("object_key", "/")[1].alias("season"), "line",
        F.size("f").alias("fields"), F.get("f", F.lit(0)).alias("sent"), F.get("f", F.lit(1)).alias("report"),
        F.get("f", F.lit(2)).alias("time"), unquoted(company).alias("company"), F.element_at("f", -1).alias("status"),
    )

    def day(name: str):
        return date_in(F.col(name), "[0-9]{4}-[0-9]{2}-[0-9]{2}", "yyyy-MM-dd")

    def blank(name: str):
        return F.col(name).isin("", "None")

    clock = F.col("time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    problem = (
        F.when(F.col("fields") < 5, "fields")
        .when(~blank("sent") & day("sent").isNull(), "sent_date")
        .when(~blank("report") & day("report").isNull(), "report_date")
        .when(~blank("time") & ~clock, "sent_time")
        .when(F.col("company") == "", "company")
        .when(~F.col("status").isin(config.STATUS_REPORT, config.STATUS_NO_REPORT), "status")
    )
    return named.select(
        "object_key", "line_no", "season", day("sent").alias("sent_date"), day("report").alias("report_date"),
        F.when(clock, F.col("time")).alias("sent_time"), "company", "status",
        problem.alias("problem"), F.when(problem.isNotNull(), F.col("line")).alias("line"),
    )
