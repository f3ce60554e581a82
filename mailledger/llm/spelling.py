r"""Groups spelling variants of words: a rare word and a common one that differ by one letter.

The vocabulary is looked up, never compared with itself:

1. Words are counted over all texts.
2. The vocabulary goes into Bloom filters, one per word length, made of 64-bit blocks so that a
   look-up touches one block.  Their size has a limit, so they are safe to broadcast.
3. Every word's neighbourhood is generated: each letter left out, and each replaced by every
   letter before it in the alphabet.  (Letters put in, or replaced by later ones, are the same
   pairs seen from the other word.)  The filters sort out almost all of these edits.
4. Only the others are shuffled, to an exact join with the vocabulary that removes those that a
   filter let through by mistake.

In a vocabulary that outgrows the filters' limit more edits pass them, and the join has more to
remove; no pair is ever lost.

Words are runs of the letters A to Z, a to z and U+00C0 to U+00FF, of which only A to Z are
lower-cased.  Null texts have no words; repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailledger.session import ship_package, staged_table

LETTERS = r"A-Za-zÀ-ÿ"
#: Letters that a lower-cased word can have, by code point.
ALPHABET = np.array([*range(97, 123), *range(0xC0, 0x100)], dtype=np.uint32)
#: Bits of a filter per word, if the limit allows; bytes of all filters together, at most.
BITS, MOST_BYTES = 24, 1 << 26
#: Bits that a word sets in its block.
PROBES = 4
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def word_counts(docs: DataFrame, text: str, letters: int) -> DataFrame:
    """``(word, n)``: the words of at least ``letters`` letters and their occurrences."""
    runs = F.regexp_extract_all(text, F.lit(rf"([{LETTERS}]{{{letters},}})"), F.lit(1))
    spelled = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return spelled.groupBy(F.translate("word", upper, lower).alias("word")).agg(F.sum("n").alias("n"))


def _letters(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words by length: their places, and their code points as a matrix."""
    size = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(size).tolist():
        at = np.flatnonzero(size == length)
        yield at, np.array(words.take(pa.array(at)).to_pylist(), dtype=f"<U{length}").view(np.uint32).reshape(len(at), length)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _BASE, dtype=np.uint64), dtype=np.uint64)


def _hashes(points: np.ndarray) -> np.ndarray:
    """Sums of code points times powers of a base, one per word."""
    return (points.astype(np.uint64) * _powers(points.shape[-1])).sum(axis=-1, dtype=np.uint64)


class Filters:
    """Blocked Bloom filters, one per word length."""

    def __init__(self, sizes: dict[int, int]):
        """``sizes``: the number of words of each length."""
        bits = min(BITS, 8 * MOST_BYTES / max(sum(sizes.values()), 1))
        self.counts = {length: 64 + int(n * bits) // 64 for length, n in sizes.items()}
        self.blocks: dict[int, np.ndarray] = {}

    def places(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash, and the bits that it sets there."""
        mixed = (hashes ^ (hashes >> np.uint64(32))) * _MIX
        mixed ^= mixed >> np.uint64(29)
        bits = np.zeros(hashes.shape, dtype=np.uint64)
        for k in range(PROBES):
            bits |= np.uint64(1) << ((mixed >> np.uint64(6 * k)) & np.uint64(63))
        return ((mixed >> np.uint64(32)) * np.uint64(self.counts[length]) >> np.uint64(32)).astype(np.int64), bits

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Whether words with these hashes may be in the vocabulary; those in it always pass."""
        if length not in self.blocks:
            return np.zeros(hashes.shape, dtype=bool)
        block, bits = self.places(length, hashes)
        return (self.blocks[length][block] & bits) == bits


def vocabulary_filters(vocabulary: DataFrame) -> Filters:
    """Filters of the ``word`` column: each task works out its words' bits, which are then put together by block."""
    sizes = {row["length"]: row["n"] for row in vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    filters = Filters(sizes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, points in _letters(batch["word"]):
                block, bits = filters.places(points.shape[1], _hashes(points))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), points.shape[1], np.int32)), pa.array(block), pa.array(bits.view(np.int64))], ["length", "block", "bits"])

    blocks = vocabulary.select("word").mapInArrow(place, "length int, block bigint, bits bigint").groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))
    found = blocks.toArrow()  # a row per block in use, which the limit bounds
    length, block, bits = (found[c].to_numpy() for c in ("length", "block", "bits"))
    for own in np.unique(length).tolist():
        filters.blocks[own] = np.zeros(filters.counts[own], dtype=np.uint64)
        filters.blocks[own][block[length == own]] = bits[length == own].view(np.uint64)
    return filters


def _edits(points: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words (rows of ``points``) and edits of them that may be in the vocabulary, as code points."""
    size = points.shape[1]
    whole, powers = _hashes(points), _powers(size)
    before = np.zeros(len(points), dtype=np.uint64)
    for k in range(size):
        own = points[:, k]
        # The letters after the one left out move up by one place.
        after = (whole - before - own * powers[k]) * _INVERSE
        # Leaving out either of two equal neighbours gives the same word.
        fresh = own != points[:, k - 1] if k else np.ones(len(points), dtype=bool)
        hit = np.flatnonzero(fresh & filters.may_hold(size - 1, before + after))
        yield hit, np.delete(points[hit], k, axis=1)
        before += own * powers[k]
        changed = whole[:, None] + (ALPHABET.astype(np.uint64) - own.astype(np.uint64)[:, None]) * powers[k]
        row, letter = np.nonzero(ALPHABET < own[:, None])
        passed = filters.may_hold(size, changed[row, letter])
        row, letter = row[passed], letter[passed]
        other = points[row]
        other[:, k] = ALPHABET[letter]
        yield row, other


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, other)``: the pairs of words that differ by one letter put in, left out or replaced; each pair once."""
    spark = vocabulary.sparkSession
    ship_package(spark)
    filters = spark.sparkContext.broadcast(vocabulary_filters(vocabulary))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, points in _letters(batch["word"]):
                for row, other in _edits(points, filters.value):
                    if len(row):
                        edited = np.ascontiguousarray(other).view(f"<U{other.shape[1]}").ravel()
                        yield pa.RecordBatch.from_arrays([batch["word"].take(pa.array(at[row])), pa.array(edited.tolist(), pa.string())], ["word", "other"])

    edits = vocabulary.select("word").mapInArrow(probe, "word string, other string")
    # Both sides grow with the vocabulary, so this is a merge join at every size.
    return edits.join(vocabulary.select(F.col("word").alias("other")).hint("merge"), "other", "left_semi").select("word", "other")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the steps from word to ``form`` end.  Every round doubles the steps taken."""
    spark = forms.sparkSession
    moves = forms.select("word", F.col("form").alias("root"))
    while True:
        on = moves.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moves = staged_table(spark, moves.join(on.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if moves.where("moved").isEmpty():
            return moves.select("word", "root")
        moves = moves.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = 7, occurrences: int = 2, times: int = 10) -> DataFrame:
    """A row per word of ``letters`` letters or more that occurs ``occurrences`` times or more.

    ``n`` counts its occurrences and ``n_near`` the words near it, which differ by one letter.  ``form``
    is the near word with the most occurrences (the first in code-point order of several) if it has at
    least ``times`` as many, and ``form_n`` its occurrences; else both are null.  ``root`` is the
    last word that forms lead to, the word itself if it has none.
    """
    spark = docs.sparkSession
    vocabulary = staged_table(spark, word_counts(docs, text, letters).where(F.col("n") >= occurrences), "vocabulary")
    pairs = near_words(vocabulary)
    both = staged_table(spark, pairs.union(pairs.select("other", "word")), "near-words")
    counted = both.join(vocabulary.toDF("other", "other_n").hint("merge"), "other")
    best = counted.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    words = vocabulary.join(best.hint("merge"), "word", "left")
    common = -F.col("best.n") >= times * F.col("n")
    words = words.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n")
    )
    words = staged_table(spark, words, "word-forms")
    roots = _roots(words.where("form is not null"))
    return words.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
