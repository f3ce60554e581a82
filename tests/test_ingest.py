"""Ingestion into one output root: every message counts once, however the export is cut."""

from __future__ import annotations

import datetime as dt
import json
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mailledger.functions.encoding import is_valid_base64url
from mailledger.functions.mime import decode_sql
from mailledger.operators.attachments import neighbouring_blobs, with_contents
from mailledger.session import checkpoint_root
from mailledger.sources.tables import read_table


def folder_with(base: str, tmp_path, **tables) -> str:
    """A data folder with the given tables and links to the others of ``base``."""
    for name in os.listdir(base):
        if name.removesuffix(".parquet") not in tables:
            os.symlink(os.path.join(base, name), tmp_path / name)
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_malformed_body_does_not_stop_the_job(spark):
    rows = [("QQQQQ", None), ("QUJD", "ABC"), ("QQ", "A"), ("QQ==", "A"), ("w6k", "é"), (None, None)]
    found = spark.createDataFrame(rows, "data string, want string").selectExpr("want", f"{decode_sql('data')} AS got").collect()
    assert [r.got for r in found] == [r.want for r in found]
    assert spark.createDataFrame([("QUJD\n",)], "data string").select(is_valid_base64url(F.col("data"))).first()[0] is False


def test_a_batch_moves_only_blobs_near_its_own(spark, tmp_path):
    # Made-up files of 5,000 messages, of which a batch names three.
    spark.range(5000).selectExpr("concat('m', id) AS message_id", "'a' AS attachment_id", "'QUJD' AS data").coalesce(1).write.parquet(
        str(tmp_path / "blobs"))
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    blobs = spark.read.parquet(str(tmp_path / "blobs")).select("*", place.alias("blob_row"))
    rows = blobs.filter("message_id IN ('m7', 'm9', 'm4999')").drop("data")
    near = neighbouring_blobs(rows, blobs)
    assert near.columns == blobs.columns and near.count() == 1024 + 5000 - 4096
    assert {tuple(r) for r in with_contents(rows.select("message_id", "attachment_id", "blob_row"), near).select(
        "message_id", "content").collect()} == {(m, b"ABC") for m in ("m7", "m9", "m4999")}


def test_cluster_needs_a_shared_folder():
    nothing = SimpleNamespace(get=lambda *_: None)
    context = SimpleNamespace(getConf=lambda: nothing, getCheckpointDir=lambda: None, master="spark://host:7077")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf=nothing, sparkContext=context))


def without_nulls(value):
    if isinstance(value, dict):
        return {k: without_nulls(v) for k, v in value.items() if v is not None}
    return [without_nulls(v) for v in value] if isinstance(value, list) else value
