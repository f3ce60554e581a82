r"""How the sources of a language differ in their use of words, with the terms that set each apart.

Terms are runs of ASCII letters and all characters beyond ASCII; only A to Z are lower-cased.
Each language keeps the terms that enough of its documents have.  A group of texts (a
language, or a source within it) gives each kept term a smoothed probability in whole
billionths, so that all arithmetic is exact:

    p = 1 + floor(10**9 * (count + 5) / (N + 5 * V))

with N the group's occurrences of kept terms and V the number of kept terms.

* **Pairs.**  Two sources are as far apart as the sum of ``abs(p - q)`` over all kept terms.
  Each task sums up its own terms, for all pairs of sources at once.
* **Terms.**  The terms that a source uses more than its language does are ranked by ``p - q``.
  A term whose count in the source is no higher, whose count in the language is no lower and
  that comes later in UTF-8 order than another can't rank before it.  So each partition keeps
  only its dominance skyband, the terms that fewer than k others dominate; skybands are merged
  and only their terms are ranked.

A null text, language or source counts as ''.  Repeated rows are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailledger.llm.words import Words, byte_class, chunks
from mailledger.session import ship_package, staged_table

#: Bytes of a term: ASCII letters, and all of the characters beyond ASCII.
TERM = byte_class(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
#: Added to each count.
SMOOTHING = 5
#: Partitions whose skybands one task merges in the first of two steps.
MERGED = 32


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences, and documents that have the term, of ``docs`` (lang, source, text)."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (batch[c].dictionary_encode().indices.to_numpy().astype(np.int64) for c in ("lang", "source"))
            _, first_of, group = np.unique(lang * (len(batch) + 1) + source, return_index=True, return_inverse=True)
            at = 0
            for part in chunks(batch["text"]):
                words = Words(part, TERM, lower=True)
                text = words.text_of
                _, sample, word = np.unique(words.word_hashes(), return_index=True, return_inverse=True)
                # A document's own occurrences first, then those of its group.
                own, n = np.unique(text * len(sample) + word, return_counts=True)
                text, word = np.divmod(own, max(len(sample), 1))
                cell, slot = np.unique(group[at : at + len(part)][text] * len(sample) + word, return_inverse=True)
                at += len(part)
                cell_group, cell_word = np.divmod(cell, max(len(sample), 1))
                data, start, end = words.data.tobytes(), words.start[sample], words.end[sample]
                terms = pa.array([data[a:b].decode() for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.string())
                rows = first_of[cell_group]
                yield pa.RecordBatch.from_arrays([
                    batch["lang"].take(pa.array(rows)), batch["source"].take(pa.array(rows)), terms.take(pa.array(cell_word)),
                    pa.array(np.bincount(slot, n, len(cell)).astype(np.int64)), pa.array(np.bincount(slot, minlength=len(cell))),
                ], ["lang", "source", "term", "n", "docs"])

    found = docs.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, kept: Column) -> Column:
    """A term's probability in whole billionths; the division is done in steps that stay within 64 bits."""
    over = total + SMOOTHING * kept
    whole, rest = F.lit(0).cast("long"), (count + SMOOTHING).cast("long")
    for _ in range(3):
        whole, rest = whole * 1000 + F.call_function("div", rest * 1000, over), (rest * 1000) % over
    return whole + 1


def skyband(groups: np.ndarray, high: np.ndarray, low: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Places of the rows that fewer than ``k`` rows of their group dominate.

    A row dominates another if its ``high`` is no lower, its ``low`` no higher and its ``order`` earlier.
    """
    at = np.lexsort((order, low, -high, groups))
    cuts = np.flatnonzero(np.diff(groups[at])) + 1
    kept = []
    for own in np.split(at, cuts):
        band = np.zeros(0, dtype=np.int64)
        for first in range(0, len(own), 512):
            block = own[first : first + 512]
            # Whatever dominates a row stands before it, and k of those that do are in the band or the block.
            near = np.concatenate([band, block])[:, None]
            over = (high[near] >= high[block]) & (low[near] <= low[block]) & (order[near] < order[block])
            band = np.concatenate([band, block[over.sum(axis=0) < k]])
        kept.append(band)
    return np.sort(np.concatenate(kept)) if kept else np.zeros(0, np.int64)


def _band(rows: pa.Table | pa.RecordBatch, k: int) -> pa.Table | pa.RecordBatch:
    """The skybands of the (lang, source) groups among some rows."""
    codes = [pc.rank(rows[c], tiebreaker="dense").to_numpy() for c in ("lang", "source", "term")]
    return rows.take(pa.array(skyband(codes[0].astype(np.int64) * (len(rows) + 1) + codes[1], rows["n"].to_numpy(), rows["lang_n"].to_numpy(), codes[2], k)))


def leading_candidates(terms: DataFrame, k: int) -> DataFrame:
    """The rows of ``terms`` (lang, source, term, n, lang_n) that can be among the ``k`` first of their group."""
    terms = terms.select("lang", "source", "term", "n", "lang_n")
    schema = "lang string, source string, term string, n bigint, lang_n bigint"

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            band = _band(rows if band is None else pa.concat_tables([band, rows]).combine_chunks(), k)
        yield from band.to_batches() if band is not None else []

    merge = lambda rows: _band(rows.combine_chunks(), k)
    some = terms.mapInArrow(local, schema).withColumn("part", F.floor(F.spark_partition_id() / MERGED))
    some = some.groupBy("lang", "source", "part").applyInArrow(lambda rows: merge(rows.drop_columns("part")), schema)
    return some.groupBy("lang", "source").applyInArrow(merge, schema)


def _pair_sums(shares: DataFrame) -> DataFrame:
    """``(lang, i, j, value)``: over all rows of a language, the sum of abs(shares[i] - shares[j])."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            codes, width = langs.indices.to_numpy(), pc.list_value_length(batch["shares"]).to_numpy()
            ends = np.cumsum(width)
            flat = batch["shares"].flatten().to_numpy()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = np.flatnonzero(codes == code)
                size = width[rows[0]]
                own = flat[(ends[rows] - size)[:, None] + np.arange(size)]
                total = sums.setdefault(lang, np.zeros((size, size), dtype=np.int64))
                for i in range(size):
                    total[i] += np.abs(own - own[:, i : i + 1]).sum(axis=0)
        for lang, total in sums.items():
            i, j = np.nonzero(~np.eye(len(total), dtype=bool))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(i), pa.string()), pa.array(i), pa.array(j), pa.array(total[i, j])], ["lang", "i", "j", "value"])

    found = shares.select("lang", "shares").mapInArrow(add, "lang string, i bigint, j bigint, value bigint")
    return found.groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, documents: int = 30, first: int = 50, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``(lang, source, part, item, value, rank)``, in two parts for every source of a language.

    Part ``pair`` ranks its other sources by distance; part ``term`` ranks up to ``first`` terms that
    it uses more than the language does.  Terms are kept that at least ``documents`` of the language's
    documents have.  Equal values stand in UTF-8 order of their item.
    """
    spark = docs.sparkSession
    own = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = staged_table(spark, term_counts(own), "term-counts")
    # A row per term with all of its sources: as many entries as the language has sources.
    terms = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source")
    )
    terms = staged_table(spark, terms.where(F.col("docs") >= documents).drop("docs"), "kept-terms")

    kept = terms.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = own.select("lang", "source").distinct().join(kept, ["lang", "source"], "left").withColumn("total", F.coalesce("total", F.lit(0)))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    # A row per language, with its sources in order.
    langs = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("lang_total"))
    langs = langs.join(sizes, "lang", "left").withColumn("kept", F.coalesce("kept", F.lit(0)))
    langs = staged_table(spark, langs, "language-sources")

    in_lang = terms.join(langs, "lang")
    share = lambda s: _share(F.coalesce(F.element_at("by_source", s["source"]), F.lit(0)), s["total"], F.col("kept"))
    sums = _pair_sums(in_lang.select("lang", F.transform("sources", share).alias("shares")))
    ordered = langs.select("lang", F.posexplode("sources").alias("i", "s")).select("lang", "i", F.col("s.source").alias("source"))
    pairs = ordered.join(ordered.toDF("lang", "j", "item"), "lang").where("i <> j").join(sums, ["lang", "i", "j"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    used = terms.select("lang", "term", "lang_n", F.explode("by_source").alias("source", "n"))
    leading = leading_candidates(used, first).join(langs.select("lang", "lang_total", "kept"), "lang").join(groups, ["lang", "source"])
    above = _share(F.col("n"), F.col("total"), F.col("kept")) - _share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    leading = leading.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(leading.withColumn("rank", rank).where(F.col("rank") <= first))
