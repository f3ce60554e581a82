"""The whole pipeline on small tables that the test writes."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

#: Columns of their own whose names the operators use for theirs.
COLUMNS = "doc_id bigint, text string, lang string, source string, score int, size int, target string, copies int, lang_pred string"


def prose(seed: int, letters: str, words: int = 60) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), 5)) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    base = str(tmp_path_factory.mktemp("corpus"))
    item = prose(1, "abcdefgh", 12)
    rows = [(k, prose(100 + k, ("abcdefgh", "mnopqrst")[k % 2]), ("la", "lm")[k % 2], f"s{k % 2}") for k in range(60)]
    rows += [(100 + k, prose(5, "abcdefgh"), "la", "s0") for k in range(5)]  # copies
    rows += [(200, prose(6, "mnopqrst") + " " + item, "lm", "s1"), (201, None, "la", "s0"), (202, "", None, None), (203, "12 34", None, "s0")]
    spark.createDataFrame([(*r, 777, 888, "own", 5, "own") for r in rows], COLUMNS).repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_stages_and_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {r.doc_id for r in docs.collect()}
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:3], [{201, 202, 203}, {101, 102, 103, 104}, {200}], strict=True):
        docs = stage(spark, docs, folder)
        left -= gone
        assert {r.doc_id for r in docs.collect()} == left
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*spark.read.parquet(f"{folder}/documents.parquet").columns, "shard", "slot"]
    rows = found.collect()
    assert {tuple(r)[4:9] for r in rows} == {(777, 888, "own", 5, "own")}
    assert {r.doc_id for r in rows} <= left and max(Counter(r.doc_id for r in rows).values()) <= 3


def test_empty_table(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0 if name == "documents" else 1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
