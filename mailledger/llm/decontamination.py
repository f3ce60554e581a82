"""Finds texts that hold benchmark items, by greedy string tiling.

Runs of ``words`` words are looked up in the texts.  A text and an item are compared if the runs
they share could cover enough of the item, so a phrase that many items have starts no
comparison by itself.  The longest run both share and that no earlier tile covers becomes a tile, again and again,
until no run of that length is left.  The share of the item's words under tiles is
its coverage, which reordered or interrupted passages don't lower.  Runs are found
by rolling hashes (Karp-Rabin) of whole texts.

Words are letters and digits in lower case; punctuation doesn't count.  An item of fewer than
``words`` words is found where a text has all of it in a row.  Null and empty texts hold
nothing, and items without a word are in no text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailledger.llm.words import LETTER_OR_DIGIT, Words, chunks
from mailledger.session import ship_package, staged_table

#: UTF-8 bytes of items handed to the tasks at once; a larger benchmark takes several passes over the texts.
BLOCK_BYTES = 8 << 20
FOUND = "array<struct<item_id:bigint,coverage:double,tiles:int,longest:int>>"


def _runs(texts: pa.Array, words: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of ``texts``, the places at which ``words`` words of one text begin, and their hashes."""
    found = Words(pc.utf8_lower(texts), LETTER_OR_DIGIT)
    hashes = found.word_hashes()
    count = max(0, len(hashes) - words + 1)
    rolled = np.zeros(count, dtype=np.uint64)
    for k in range(words):
        rolled = rolled * np.uint64(0x100000001B3) + hashes[k : k + count]
    text_of = found.text_of
    place = np.flatnonzero(text_of[:count] == text_of[words - 1 :]) if count else np.zeros(0, np.int64)
    return found, place, rolled[place]


def tile(matches: list[tuple[int, int, int]], item_size: int, text_size: int, words: int) -> list[int]:
    """Lengths of the tiles among ``matches`` (length, start in item, start in text), longest first."""
    item_free, text_free = np.ones(item_size, dtype=bool), np.ones(text_size, dtype=bool)
    heap = [(-size, a, b) for size, a, b in matches]
    heapq.heapify(heap)
    tiles = []
    while heap:
        size, a, b = heapq.heappop(heap)
        free = item_free[a : a - size] & text_free[b : b - size]
        if free.all():
            item_free[a : a - size] = text_free[b : b - size] = False
            tiles.append(-size)
            continue
        # Earlier tiles cover a part; what they leave comes back at its own length.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], free.view(np.int8), [0]))))
        for first, last in edges.reshape(-1, 2).tolist():
            if last - first >= words:
                heapq.heappush(heap, (first - last, a + first, b + first))
    return tiles


class Items:
    """A block of benchmark items, ready to be looked up by the hash of a run of words."""

    def __init__(self, ids: pa.Array, texts: pa.Array, words: int):
        found, place, hashes = _runs(texts, words)
        order = np.argsort(hashes, kind="stable")
        self.words, self.ids = words, ids.to_pylist()
        self.sizes = np.diff(found.first)
        self.hashes = hashes[order]
        self.item = found.text_of[place][order]
        self.start = (place - found.first[found.text_of[place]])[order]
        # Runs of each item, in order of their start.
        self.runs = np.split(hashes, np.searchsorted(found.text_of[place], np.arange(1, len(self.sizes))))
        # Most runs of a text are in no item; a table of the hashes' first bits tells so at once.
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.hashes >> np.uint64(42)] = True
        self.short = {}
        for size in range(1, words):
            own = np.flatnonzero(self.sizes == size)
            if len(own):
                hashes = _runs(texts.take(pa.array(own)), size)[2]
                order = np.argsort(hashes, kind="stable")
                self.short[size] = hashes[order], own[order]

    def _pairs(self, text: np.ndarray, hashes: np.ndarray, coverage: float) -> tuple[np.ndarray, np.ndarray]:
        """Texts and items whose shared runs could cover enough of the item, by text and item.

        ``text`` and ``hashes`` are the texts' runs; one that a text repeats counts once."""
        text, hashes = (x[_first_of_each(text, hashes)] for x in (text, hashes))
        text, seed = _occurrences(self.hashes, hashes, text)
        item, start = self.item[seed], self.start[seed]
        order = np.lexsort((start, item, text))
        text, item, start = text[order], item[order], start[order]
        if not len(text):
            return text, item
        same = (np.diff(text) == 0) & (np.diff(item) == 0)
        # A run covers as many words as lie before the next one of the same pair.
        covered = np.append(np.where(same, np.minimum(np.diff(start), self.words), self.words), self.words)
        first = np.flatnonzero(np.concatenate(([True], ~same)))
        enough = np.add.reduceat(covered, first) >= coverage * self.sizes[item[first]]
        return text[first][enough], item[first][enough]

    def found_in(self, texts: pa.Array, coverage: float) -> list[list[dict]]:
        """For each text the items it covers to at least ``coverage``."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for size, (hashes, item) in self.short.items():
            words, place, own = _runs(texts, size)
            text = words.text_of[place]
            fresh = _first_of_each(text, own)
            text, seed = _occurrences(hashes, own[fresh], text[fresh])
            for t, k in zip(text.tolist(), item[seed].tolist(), strict=True):
                out[t].append({"item_id": self.ids[k], "coverage": 1.0, "tiles": 1, "longest": size})
        found, place, hashes = _runs(texts, self.words)
        maybe = self.maybe[hashes >> np.uint64(42)]
        place, hashes = place[maybe], hashes[maybe]
        text = found.text_of[place]
        known = None
        for t, k in zip(*(x.tolist() for x in self._pairs(text, hashes, coverage)), strict=True):
            if t != known:
                known, (low, high) = t, np.searchsorted(text, [t, t + 1])
                order = np.argsort(hashes[low:high], kind="stable")
                own, at = hashes[low:high][order], (place[low:high] - found.first[t])[order]
            start, seed = _occurrences(own, self.runs[k], np.arange(len(self.runs[k])))
            tiles = tile(_joined(start, at[seed], self.words), int(self.sizes[k]), int(found.first[t + 1] - found.first[t]), self.words)
            if sum(tiles) >= coverage * self.sizes[k]:
                out[t].append({"item_id": self.ids[k], "coverage": sum(tiles) / int(self.sizes[k]), "tiles": len(tiles), "longest": tiles[0]})
        return out


def _first_of_each(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the runs without those that a text repeats, by text."""
    order = np.lexsort((hashes, text))
    again = (np.diff(text[order]) == 0) & (np.diff(hashes[order]) == 0)
    return order[np.concatenate(([True], ~again))] if len(order) else order


def _occurrences(known: np.ndarray, hashes: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place of each of ``hashes`` in the sorted ``known``: its ``label``, and the place."""
    low = np.searchsorted(known, hashes, "left")
    times = np.searchsorted(known, hashes, "right") - low
    return np.repeat(label, times), np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())


def _joined(start: np.ndarray, at: np.ndarray, words: int) -> list[tuple[int, int, int]]:
    """Matches (length, start in item, start in text): runs that follow each other in both are one."""
    order = np.lexsort((start, at - start))
    start, at = start[order], at[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(at - start) != 0) | (np.diff(start) != 1))))
    size = np.diff(np.append(first, len(start))) + words - 1
    return list(zip(size.tolist(), start[first].tolist(), at[first].tolist(), strict=True))


def _blocks(benchmark: DataFrame, id: str, text: str, words: int) -> Iterator[Broadcast]:
    """The items in blocks of bounded size, one at a time."""
    total = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = 1 + total // BLOCK_BYTES
    for k in range(count):
        own = benchmark.where(F.pmod(F.xxhash64(id, text), F.lit(count)) == k).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
        items = own.toArrow().combine_chunks()
        parts = [items[c].combine_chunks() if len(items) else pa.array([], kind) for c, kind in (("id", pa.int64()), ("text", pa.string()))]
        yield benchmark.sparkSession.sparkContext.broadcast(Items(*parts, words))


def _found(text: str, items: Broadcast, coverage: float) -> Column:
    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32()), ("longest", pa.int32())]))
        return pa.array([x for part in chunks(texts) for x in items.value.found_in(part, coverage)], kind)

    return found(F.col(text))


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, coverage: float = 0.8
) -> DataFrame:
    """A row per document and benchmark item it holds: ids, ``coverage``, number of ``tiles`` and words in the ``longest``."""
    ship_package(docs.sparkSession)
    own = docs.select(F.col(id), F.col(text).alias("text"))
    parts = [own.select(id, F.inline(_found("text", items, coverage))) for items in _blocks(benchmark, "item_id", "text", words)]
    return reduce(DataFrame.unionAll, parts)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", words: int = 5, coverage: float = 0.8) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item."""
    ship_package(docs.sparkSession)
    for k, items in enumerate(_blocks(benchmark, "item_id", "text", words)):
        docs = staged_table(docs.sparkSession, docs, "decontaminated") if k else docs
        docs = docs.where(F.size(_found(text, items, coverage)) == 0)
    return docs
