"""Toxic passages of texts, found as maximum-scoring segments of word log-odds.

1. For each word, and for what words begin with, the labelled texts that have it are
   counted by label, in tables of fixed size.  A word's log-odds have a Dirichlet prior
   whose mean is the rate of its beginning, so a rare form leans on its stem.
2. Less a constant, typical words of clean texts score below zero.  One linear scan
   then finds every segment that no longer or shorter one around it outscores.
3. Scores of the best segments of clean texts follow an extreme-value distribution.
   Its parameters turn a segment's score into the number of such segments expected by
   chance in a text of that length; few expected means a significant passage.
4. A logistic curve over that figure gives the probability of the label.  Texts that it
   is fitted on are scored without their own share of the counts.

Null and empty texts have no passage and the score of the least suspicious text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailledger.llm.samples import distinct_texts, draw, lowest_draws
from mailledger.llm.words import LETTER_OR_DIGIT, Words, chunks
from mailledger.session import ship_package, staged_table

#: Buckets of words, and as many of word beginnings.
TABLE_BITS = 18
#: Bytes of a word's beginning.
STEM = 5
#: Weight of the prior in texts, and what every word's log-odds are lowered by.
PRIOR, DRIFT = 2.0, 1.5
#: Segments expected by chance, below which a passage is reported.
SIGNIFICANT = 0.01
#: Labelled texts that the distribution and the curve are fitted on, at most.
SAMPLE = 4000

Segment = tuple[int, int, float]


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """All maximal-scoring segments (start, end, score) of a sequence, from left to right, in linear time."""
    sums = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
    above = np.flatnonzero(scores > 0)
    if not len(above):
        return []
    cuts = np.flatnonzero(np.diff(above) > 1)
    starts, ends = above[np.append(0, cuts + 1)], above[np.append(cuts, len(above) - 1)] + 1
    # Each candidate: start, end, sum before it, sum up to its end, and the last candidate that began lower.
    found: list[tuple[int, int, float, float, int]] = []
    for a, b, low, high in zip(starts.tolist(), ends.tolist(), sums[starts].tolist(), sums[ends].tolist(), strict=True):
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                found.append((a, b, low, high, j))
                break
            a, low = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, high - low) for a, b, low, high, _ in found]


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    place = lambda hashes: (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return place(words.word_hashes()), place(words.hashes(words.start, np.minimum(words.start + STEM, words.end)))


@dataclass
class ToxicityModel:
    """Texts (toxic, clean) with each word and stem, parameters of the extreme-value distribution, and the logistic curve.

    Clean texts count ``weight`` each, as if both labels had as many."""

    words: np.ndarray
    stems: np.ndarray
    weight: float
    rate: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def segments(self, texts: pa.Array, counted_as: np.ndarray | None = None) -> Iterator[tuple[Words, int, int, list[Segment]]]:
        """For each text the words of its batch, its index there, its length, and its maximal segments.

        ``counted_as`` has the labels of texts that are in the counts, to leave each out of its own score."""
        at = 0
        for part in chunks(texts):
            words = Words(part, LETTER_OR_DIGIT, lower=True)
            own = np.zeros((len(part), 2), np.float32)
            if counted_as is not None:
                own = np.stack([counted_as[at : at + len(part)], 1 - counted_as[at : at + len(part)]], axis=1).astype(np.float32)
            own, at = own[words.text_of], at + len(part)
            word, stem = (np.maximum(table[bucket] - own, 0) for table, bucket in zip((self.words, self.stems), _buckets(words), strict=True))
            prior = (stem[:, 0] + PRIOR) / (stem[:, 0] + self.weight * stem[:, 1] + 2 * PRIOR)
            score = np.log((word[:, 0] + PRIOR * prior) / (self.weight * word[:, 1] + PRIOR * (1 - prior))) - DRIFT
            any_ = np.concatenate(([0], np.cumsum(score > 0)))
            for k, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                yield words, k, b - a, maximal_segments(score[a:b]) if any_[b] > any_[a] else []

    def evidence(self, length: int, found: list[Segment]) -> float:
        """Minus the log of the number of segments as good as the best one expected by chance."""
        best = max((s for *_, s in found), default=0.0)
        return self.rate * best - np.log(self.scale * max(length, 1))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small penalty."""
    both, at = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(both @ at, -30, 30)))
        slope = both.T @ (y - p) - 1e-2 * at
        at += np.clip(np.linalg.solve((both * (p * (1 - p))[:, None]).T @ both + 1e-2 * np.eye(2), slope), -2, 2)
    return float(at[0]), float(at[1])


def learn_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """A model of the texts whose ``label`` is 1 against those with 0; other rows are ignored."""
    own = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("text is not null and label in (0, 1)")
    return _learn(own, distinct_texts(own, SAMPLE // 2), own)


def learn_toxicity_by_id(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """As :func:`learn_toxicity`, with the labels in a table of their own.

    Whole texts are joined with their labels once, to count words.  Rates and the sample come from ids
    and hashes, and only the sample's texts are then fetched.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("text is not null")
    # Labels grow with the documents, so they are joined by a merge at every size and never broadcast.
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)").hint("merge")
    hashed = texts.select("id", draw("text").alias("_draw"))
    light = staged_table(spark, hashed.join(known, "id"), "labelled-ids")
    few = F.broadcast(lowest_draws(light, SAMPLE // 2))  # SAMPLE rows at most
    sample = texts.withColumn("_draw", draw("text")).join(few, ["id", "_draw"]).dropDuplicates(["label", "_draw"])
    return _learn(texts.join(known, "id").select("text", "label"), sample.orderBy("label", "_draw").select("text", "label"), light)


def _learn(own: DataFrame, examples: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of the words of ``own`` (text, label), its curve fitted on ``examples`` and moved to the rates of ``labels``."""
    ship_package(own.sparkSession)
    size = 1 << TABLE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 2 * size), dtype=np.int64)
        for batch in batches:
            at = 0
            for part in chunks(batch["text"]):
                words = Words(part, LETTER_OR_DIGIT, lower=True)
                label = batch["label"].to_numpy()[at : at + len(part)]
                for k, bucket in enumerate(_buckets(words)):
                    # A text counts once however often it has the word.
                    text, bucket = np.divmod(np.unique(words.text_of << TABLE_BITS | bucket), size)
                    for own_label in (0, 1):
                        total[own_label, k * size : (k + 1) * size] += np.bincount(bucket[label[text] == own_label], minlength=size)
                at += len(part)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, total[0, used], total[1, used])], ["bucket", "clean", "toxic"])

    # At most a row per bucket, however many texts there are.
    counts = own.mapInArrow(count, "bucket bigint, clean bigint, toxic bigint").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    clean, toxic = np.zeros(2 * size), np.zeros(2 * size)
    clean[counts["bucket"].to_numpy()], toxic[counts["bucket"].to_numpy()] = counts["clean"].to_numpy(), counts["toxic"].to_numpy()
    tables = np.stack([toxic, clean], axis=1).astype(np.float32)
    model = ToxicityModel(tables[:size], tables[size:], float(toxic[:size].sum() / max(clean[:size].sum(), 1)))

    sample = examples.toArrow()
    truth = sample["label"].to_numpy()
    if len(set(truth.tolist())) < 2:
        model.slope, model.offset = 0.0, 30.0 if len(truth) and truth[0] else -30.0
        return model
    found = [(length, segments) for _, _, length, segments in model.segments(sample["text"].combine_chunks(), truth)]
    # Best scores of clean texts: their spread gives the distribution's rate, their mean its scale.
    best = np.array([max((s for *_, s in segments), default=0.0) for _, segments in found])
    length = np.array([max(length, 1) for length, _ in found])
    usual = truth == 0
    model.rate = float(np.pi / np.sqrt(6) / max(best[usual].std(), 0.5))
    model.scale = float(np.exp(np.mean(model.rate * best[usual] - np.log(length[usual])) - np.euler_gamma))
    evidence = np.array([model.evidence(*x) for x in found])
    model.slope, model.offset = _fit_curve(evidence, truth)
    # The sample has about as many texts of either label; the curve is moved to the labels' true rates.
    rows = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    model.offset += float(np.log(rows[1] / rows[0]) - np.log(truth.sum() / usual.sum()))
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages``: start and end in bytes, score and number expected by chance."""
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("expected", pa.float64())])

    @F.arrow_udf("struct<toxicity:double,passages:array<struct<start:bigint,end:bigint,score:double,expected:double>>>")
    def score(texts: pa.Array) -> pa.Array:
        own, evidence, passages = held.value, [], []
        for words, k, length, found in own.segments(texts):
            evidence.append(own.evidence(length, found))
            first, start = words.first[k], words.bounds[k]
            expected = [own.scale * length * float(np.exp(-own.rate * s)) for *_, s in found]
            passages.append([
                {"start": int(words.start[first + a] - start), "end": int(words.end[first + b - 1] - start), "score": s, "expected": e}
                for (a, b, s), e in zip(found, expected, strict=True)
                if e < SIGNIFICANT
            ])
        return pa.StructArray.from_arrays([pa.array(own.probability(np.array(evidence, dtype=float))), pa.array(passages, pa.list_(passage))], ["toxicity", "passages"])

    scored = docs.drop("toxicity", "toxic_passages").withColumn("_found", score(F.col(text)))
    return scored.withColumns({"toxicity": F.col("_found.toxicity"), "toxic_passages": F.col("_found.passages")}).drop("_found")
