"""Readers for an exported mailbox folder.

A folder holds one Parquet dataset per table (see :mod:`mailledger.config`
for the names).  Readers only declare the scan; Catalyst prunes columns and
pushes filters into it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailledger import config
from mailledger.schemas import SCHEMAS


def table_path(base: str, name: str, form: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{form}"


def read_table(spark: SparkSession, base: str, name: str, form: str = "parquet") -> DataFrame:
    """Scan one table, Parquet or JSON lines; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.format(form).load(table_path(base, name, form))


class MailTables:
    """Lazy handles on the tables of one exported mailbox folder.

    ``message_form`` is ``json`` where the messages were exported as JSON lines.
    """

    def __init__(self, spark: SparkSession, base: str, message_form: str = "parquet"):
        self.message_form = message_form
        self.spark = spark
        self.base = base

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def messages(self) -> DataFrame:
        return read_table(self.spark, self.base, config.MESSAGES, self.message_form)

    @cached_property
    def attachments(self) -> DataFrame:
        """Fetched blobs; ``blob_row`` is each row's place in the table's files."""
        place = F.struct("_metadata.file_path", "_metadata.row_index")
        return self._read(config.ATTACHMENTS).select("*", place.alias("blob_row"))

    @cached_property
    def directory(self) -> DataFrame:
        return self._read(config.DIRECTORY)

    @cached_property
    def seasons(self) -> DataFrame:
        return self._read(config.SEASONS)

    @cached_property
    def objects(self) -> DataFrame:
        return self._read(config.OBJECTS)

    @cached_property
    def delete_requests(self) -> DataFrame:
        return self._read(config.DELETE_REQUESTS)

    @cached_property
    def processed(self) -> DataFrame:
        return self._read(config.PROCESSED)
