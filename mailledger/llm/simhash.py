"""Near-duplicate texts by SimHash: fingerprints joined over a binary trie.

1. Every text gets a 64-bit fingerprint of its word shingles.
2. Equal fingerprints collapse to one, so thousands of copies cost one node.
3. Fingerprints at ``distance`` or fewer differing bits agree on at least one of
   ``distance + 1`` bit blocks.  Each block in turn becomes the top of a binary
   trie; tasks hold neighbouring subtrees of bounded size.
4. A task walks pairs of trie nodes from the top, adds up differing bits and
   drops a pair once they exceed the distance, or once both subtrees already
   belong to one group.
5. The links form a graph whose connected components are the groups.

Null texts, empty texts and texts without words have fingerprint 0 and are
linked like any other.  Rows may repeat; a null id stays null and does not
count when a group's smallest id is taken.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailledger.llm.components import connected_components
from mailledger.session import ship_package, staged_table

#: Fingerprints that one task compares among each other, about.
TASK_FINGERPRINTS = 8192
#: Node pairs looked at together, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 17
#: The first bits of a block that number its subtrees; at most 2**12 subtrees a block.
SUBTREE_BITS = 12


def text_fingerprint(text: str | None, words: int = 4) -> int:
    """The fingerprint of one text, as a signed 64-bit number."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(found))
    spans = zip(starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(len(part), 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = 4, to: str = "fingerprint") -> DataFrame:
    """``docs`` with each text's fingerprint as a 64-bit number in column ``to``."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(x.as_py(), words) for x in texts], pa.int64())

    return docs.withColumn(to, fingerprint(F.col(text)))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group labels after linking the leaves ``a`` with the leaves ``b``; a label is the group's first leaf."""
    while True:
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            return label
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def trie_groups(prints: np.ndarray, shared: int, distance: int) -> np.ndarray:
    """Groups of distinct sorted fingerprints that agree on their first ``shared`` bits.

    Returns for each fingerprint the index of its group's first one.  Two
    fingerprints that agree on those bits and differ in at most ``distance``
    others end up in one group; a node of the trie is a range of the array.
    """
    size = len(prints)
    label = np.arange(size)
    near = np.flatnonzero(np.bitwise_count(prints[1:] ^ prints[:-1]) <= distance)
    label = _merge(label, near, near + 1)
    top = prints >> np.uint64(64 - shared)
    first = np.flatnonzero(np.concatenate(([True], top[1:] != top[:-1])))
    last = np.append(first[1:], size)
    ones: dict[int, np.ndarray] = {}

    def same_until(label: np.ndarray) -> np.ndarray:
        """Where the run of leaves with the same label ends, for each leaf."""
        ends = np.append(np.flatnonzero(label[1:] != label[:-1]) + 1, size)
        return np.repeat(ends, np.diff(ends, prepend=0))

    until = same_until(label)
    stack = [(shared, np.stack([first, last, first, last, np.zeros_like(first)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            stack += [(depth, pairs[:, PAIRS_AT_ONCE:]), (depth, pairs[:, :PAIRS_AT_ONCE])]
            continue
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= distance)]
        a, a_end, b, b_end, bits = pairs
        pairs = pairs[:, (until[a] < a_end) | (until[b] < b_end) | (label[a] != label[b])]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        if single.any():
            x, y = pairs[0, single], pairs[2, single]
            close = np.bitwise_count(prints[x] ^ prints[y]) <= distance
            close &= label[x] != label[y]
            if close.any():
                label = _merge(label, x[close], y[close])
                until = same_until(label)
            pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        if depth not in ones:
            bit = (prints >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate(([0], np.cumsum(bit, dtype=np.int64)))
        count = ones[depth]
        a, a_end, b, b_end, bits = pairs
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        other = a != b
        below = [
            np.stack([a, a_mid, b, b_mid, bits]),
            np.stack([a_mid, a_end, b_mid, b_end, bits]),
            np.stack([a, a_mid, b_mid, b_end, bits + 1]),
            np.stack([a_mid, a_end, b, b_mid, bits + 1])[:, other],
        ]
        stack.append((depth + 1, np.concatenate(below, axis=1)))
    return label


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` whose connected components are the groups of the distinct fingerprints in ``prints``."""
    widths = [64 // (distance + 1) + (k < 64 % (distance + 1)) for k in range(distance + 1)]
    starts = np.cumsum([0, *widths[:-1]]).tolist()
    bits = min(SUBTREE_BITS, min(widths))
    # Turned left so that the block comes first, as the task's trie wants it.
    turned = [
        F.struct(
            F.lit(k).alias("block"),
            (F.shiftleft("fingerprint", s).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - s)) if s else F.col("fingerprint")).alias("turned"),
        )
        for k, s in enumerate(starts)
    ]
    nodes = prints.select(F.inline(F.array(*turned))).withColumn("subtree", F.shiftrightunsigned("turned", 64 - bits))
    # At most (distance + 1) * 2**12 subtrees, however many rows there are: safe to broadcast.
    # Small ones are packed until a task is full; a large one is cut into parts, and each two parts meet in a task.
    counts = nodes.groupBy("block", "subtree").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("block").orderBy("subtree"))
    tasks = counts.select(
        "block",
        "subtree",
        F.ceil(F.col("n") / TASK_FINGERPRINTS).cast("int").alias("parts"),
        F.when(F.col("n") > TASK_FINGERPRINTS, -1 - F.col("subtree")).otherwise(F.floor(before / TASK_FINGERPRINTS)).alias("pack"),
    )
    part = F.pmod(F.xxhash64("turned"), F.col("parts")).cast("int")
    dealt = (
        nodes.join(F.broadcast(tasks), ["block", "subtree"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select("block", "pack", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "turned")
    )

    def links(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        block = key[0].as_py()
        own = np.unique(rows["turned"].to_numpy().view(np.uint64))
        group = trie_groups(own, widths[block], distance)
        linked = np.flatnonzero(group != np.arange(len(own)))
        back = lambda x: ((x >> np.uint64(starts[block])) | (x << np.uint64(64 - starts[block])) if starts[block] else x).view(np.int64)
        return pa.table({"a": back(own[linked]), "b": back(own[group[linked]])})

    return dealt.groupBy("block", "pack", "i", "j").applyInArrow(links, "a bigint, b bigint")


def fingerprint_groups(prints: DataFrame, distance: int) -> DataFrame:
    """``(fingerprint, root)`` of each fingerprint that is linked with another."""
    return connected_components(fingerprint_links(prints.select("fingerprint").distinct(), distance)).toDF("fingerprint", "root")


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the group's smallest id."""
    spark = docs.sparkSession
    own = with_fingerprints(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), words=words)
    own = staged_table(spark, own.select("id", "fingerprint"), "fingerprints")
    # Few fingerprints have a group; the smallest id is found per fingerprint first, so that copies never meet in one task.
    least = own.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = least.join(fingerprint_groups(own, distance), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    roots = staged_table(spark, roots, "fingerprint-roots")
    groups = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = staged_table(spark, roots.join(groups, "root").select("fingerprint", "component_id"), "fingerprint-labels")
    return own.join(labels, "fingerprint").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id, nulls last."""
    spark = docs.sparkSession
    own = staged_table(spark, with_fingerprints(docs, text, words, "_fingerprint"), "fingerprinted")
    prints = own.select(F.col("_fingerprint").alias("fingerprint"))
    groups = fingerprint_groups(prints, distance).toDF("_fingerprint", "_root")
    rooted = own.join(groups, "_fingerprint", "left").withColumn("_root", F.coalesce("_root", "_fingerprint"))
    # Spark keeps the first row of each group within a task before it shuffles, so a large group moves few rows.
    order = Window.partitionBy("_root").orderBy(F.col(id).asc_nulls_last(), "_fingerprint")
    return rooted.withColumn("_place", F.row_number().over(order)).where("_place = 1").select(*[F.col(f"`{c}`") for c in docs.columns])
