"""Shards of documents in random order, by a two-pass external shuffle.

Pass one scatters the rows over buckets small enough for a task's memory, by a
seeded hash of the id.  Pass two shuffles each bucket by Fisher-Yates.  A bucket
lies within one shard, and its rows follow those of the shard's buckets before it.

The shard depends on the id and the number of shards only: of one hash per shard
the largest wins.  With one shard more, rows move into the new one and nowhere else.

Repeated ids share a bucket, null ids count as one more id, and a null text takes
no bytes.  A column named ``shard`` or ``slot`` in the input is replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailledger.session import ship_package

#: UTF-8 bytes of text in a bucket, about.
BUCKET_BYTES = 16 << 20


def shard_of(id: str | Column, shards: int, seed: int = 42) -> Column:
    """The shard, from 0, of an id among ``shards`` shards."""
    own = F.col(id) if isinstance(id, str) else id
    tickets = [F.struct(F.xxhash64(F.lit(seed + k), own).alias("ticket"), F.lit(k).alias("shard")) for k in range(shards)]
    return F.array_max(F.array(*tickets))["shard"]


def shuffled_shards(
    docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text", seed: int = 42, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's place in its shard, gapless from 0."""
    ship_package(docs.sparkSession)
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = 1 + total // shards // bucket_bytes
    place = {
        "_shard": shard_of(id, shards, seed),
        "_bucket": F.pmod(F.xxhash64(F.lit(seed - 1), F.col(id)), F.lit(buckets)),
    }
    counts = docs.select(id).withColumns(place).groupBy("_shard", "_bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_shard", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    # Rows reach a task in any order; a hash of the whole row puts them in a fixed one first.
    scattered = docs.withColumns(place | {"_tie": F.xxhash64(F.col(id), F.col(text))})

    def shuffle(key: tuple[pa.Scalar, ...], rows: pa.Table, start: pa.Table) -> pa.Table:
        shard, bucket = (x.as_py() for x in key)
        fixed = np.argsort(rows["_tie"].to_numpy(), kind="stable")
        dealt = np.random.default_rng([seed, shard, bucket]).permutation(len(fixed))
        slots = start["start"][0].as_py() + np.arange(len(fixed))
        out = rows.drop_columns(["_shard", "_bucket", "_tie"]).take(pa.array(fixed[dealt]))
        return out.append_column("shard", pa.array(np.full(len(slots), shard, np.int32))).append_column("slot", pa.array(slots))

    schema = docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema
    keys = ["_shard", "_bucket"]
    return scattered.groupBy(keys).cogroup(starts.groupBy(keys)).applyInArrow(shuffle, schema)
