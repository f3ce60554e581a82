"""Objects, attachments and bookkeeping of a run against brute-force Python over the same tables."""

from __future__ import annotations

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from mailledger.functions.encoding import decode_base64url, decoded_size
from mailledger.plans import audits, core
from mailledger.sources.tables import read_table
from tests import bruteforce as bf
from tests.test_ingest import folder_with


def _plain(rows):
    return bf.sorted_rows([bytes(v) if isinstance(v, bytearray) else v for v in r] for r in rows)


def test_objects_of_a_run(spark, folder, world):
    season = bf.current_season(world["seasons"])
    writes = bf.object_writes(world)
    latest = [(k, season, w[-1][3], w[-1][1], w[-1][4]) for k, w in writes.items()]
    assert _plain(core.latest_objects(spark, folder).collect()) == bf.sorted_rows(latest)

    lost = [(k, m, i, w[-1][1]) for k, w in writes.items() for _, m, i, *_ in w[:-1]]
    assert bf.sorted_rows(core.overwritten_objects(spark, folder).collect()) == bf.sorted_rows(lost)

    store = {r["object_key"]: (r["content"], False) for r in bf.load(folder, "bucket_objects")}
    store |= {k: (w[-1][4], True) for k, w in writes.items()}
    want = [(k, c, None if c is None else len(c), changed) for k, (c, changed) in store.items()]
    assert _plain(core.object_upsert(spark, folder).collect()) == bf.sorted_rows(want)


def test_attachment_inventory(spark, folder, world):
    groups = collections.defaultdict(list)
    for m, _, company, _, name, content in bf.filed(world):
        groups[company, name.rsplit(".", 1)[-1].lower() if "." in name else ""].append((m, name, len(content)))
    season = bf.current_season(world["seasons"])
    want = [(season, c, e, len(v), sum(x[2] for x in v), len({x[1] for x in v}), len({x[0] for x in v}))
            for (c, e), v in groups.items()]
    assert bf.sorted_rows(audits.attachment_inventory(spark, folder).collect()) == bf.sorted_rows(want)


def test_duplicate_attachments(spark, small, tmp_path):
    # Blobs made up for the test: every one holds the bytes "ABC" or "ABCD".
    blobs = read_table(spark, small, "mail_attachments").withColumn(
        "data", F.when(F.col("message_id") < "m", "QUJD").otherwise("QUJDRA")
    )
    folder = folder_with(small, tmp_path, mail_attachments=blobs)
    groups = collections.defaultdict(set)
    for r in core.attachment_decode(spark, folder).filter("ok").collect():
        groups[bytes(r["content"])].add((r["message_id"], r["part_index"], r["filename"]))
    want = [(hashlib.sha256(c).hexdigest(), len(v), len({x[0] for x in v}), len(c), sorted({x[2] for x in v}))
            for c, v in groups.items()]
    assert want
    assert bf.sorted_rows(audits.duplicate_attachments(spark, folder).collect()) == bf.sorted_rows(want)


@pytest.mark.parametrize("data", ["", "QQ", "QQ==", "QUI", "QUI=", "QUJD", "QUJDRA"])
def test_decoded_size(spark, data):
    row = spark.createDataFrame([(data,)], "v string").select(decoded_size(F.col("v")), decode_base64url(F.col("v"))).first()
    assert row[0] == len(row[1])


def test_labels_and_processed_ids(spark, folder, world):
    first = bf.first_rows(world["messages"])
    selected = {m for m, f in world["facts"].items() if f["selected"]}
    labels = [(m, [x for x in r["labels"] if x != "UNREAD"] if m in selected else r["labels"]) for m, r in first.items()]
    assert bf.sorted_rows(core.mark_read_update(spark, folder).collect()) == bf.sorted_rows(labels)
    old = {r["message_id"] for r in bf.load(folder, "processed_messages")}
    want = [(m, m not in old) for m in old | selected]
    assert bf.sorted_rows(core.processed_id_log(spark, folder).collect()) == bf.sorted_rows(want)


def test_mailbox_backlog(spark, folder, world):
    old = {r["message_id"] for r in bf.load(folder, "processed_messages")}
    now = max(r["exported_at"] for r in world["messages"])
    buckets = collections.defaultdict(list)
    for m, f in world["facts"].items():
        if f["selected"] and m not in old:
            age = (now - f["received_at"]).days
            name = next((n for top, n in ((1, "0-1"), (7, "2-7"), (30, "8-30"), (365, "31-365")) if age <= top), ">365")
            buckets[name].append(f["received_at"])
    want = [(b, len(v), min(v)) for b, v in buckets.items()]
    assert bf.sorted_rows(audits.mailbox_backlog(spark, folder).collect()) == bf.sorted_rows(want)


def test_stray_rows_fail_the_run(spark):
    ids = [spark.createDataFrame([(m,)], "message_id string") for m in ("a", "b")]
    rejects = ids[0].withColumn("reason", F.lit("bad_attachment"))
    audits.assert_consistent(audits.consistency_problems(ids[0], ids[0], rejects))
    with pytest.raises(RuntimeError, match="not_selected"):
        audits.assert_consistent(audits.consistency_problems(ids[0], ids[0].union(ids[1]), rejects))
