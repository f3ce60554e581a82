"""Language of texts, word by word, by a linear-chain conditional random field.

A word's features are its first and last letters, its inner n-grams, itself, and how
often documents of each language use it.  Those counts cover all labelled documents,
in a table of fixed size.  Transitions are learned too: they say how rarely a text
changes its language.  The field is fitted on a bounded sample whose passages are
mixed, as in code-switched text; forward-backward then gives each word's
probabilities, and their mean over a text's words gives the text's languages.

A text that is null or has no letter is ``und``.  Labels are read from ``lang`` only
in the rows given for learning; without any label all texts are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailledger.llm.crf import Chain, Features, slots
from mailledger.llm.samples import distinct_texts
from mailledger.llm.words import LETTER_OR_DIGIT, Words, chunks
from mailledger.session import ship_package

#: Labelled documents the field is fitted on, at most.
SAMPLE = 240
#: Buckets of words whose use by language is counted.
LEXICON_BITS = 15
#: Words of a passage in the mixed sample.
PASSAGE = 24


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: np.ndarray
    chain: Chain

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Each text's mean label probabilities over its words; all zero without words."""
        words = Words(texts, LETTER_OR_DIGIT, lower=True)
        first = np.zeros(len(words), dtype=bool)
        first[words.first[:-1][np.diff(words.first) > 0]] = True
        found, _ = self.chain.forward_backward(self.chain.emissions(_features(words, self.lexicon)), first)
        size = np.diff(words.first)
        sums = np.zeros((len(size), len(self.languages)))
        if len(words):
            sums[size > 0] = np.add.reduceat(found, words.first[:-1][size > 0], axis=0)
        return sums / np.maximum(size, 1)[:, None]


def _features(words: Words, lexicon: np.ndarray) -> Features:
    start, end = words.start, words.end
    hashes = words.word_hashes()
    affixes = [words.hashes(start, np.minimum(start + k, end)) for k in (1, 2, 3)]
    affixes += [words.hashes(np.maximum(end - k, start), end) for k in (1, 2, 3, 4)]
    inner = [words.hashes(np.minimum(start + k, end), np.minimum(start + k + 3, end)) for k in (1, 2, 4)]
    rows = [slots(x, k) for k, x in enumerate([hashes, *affixes, *inner])]
    return Features(rows, lexicon[hashes >> np.uint64(64 - LEXICON_BITS)])


def _lexicon(labelled: DataFrame, languages: list[str]) -> np.ndarray:
    """How much likelier than at random each bucket of words is in each language (log), from all labelled texts."""
    code = {language: k for k, language in enumerate(languages)}
    size = len(languages) << LEXICON_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            label = np.array([code[x] for x in batch["lang"].to_pylist()], dtype=np.int64)
            at = 0
            for part in chunks(batch["text"]):
                words = Words(part, LETTER_OR_DIGIT, lower=True)
                bucket = (words.word_hashes() >> np.uint64(64 - LEXICON_BITS)).astype(np.int64)
                total += np.bincount(label[at : at + len(part)][words.text_of] << LEXICON_BITS | bucket, minlength=size)
                at += len(part)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    # At most a row per language and bucket, however many documents there are.
    counts = labelled.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    uses = np.zeros(size)
    uses[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    uses = uses.reshape(len(languages), -1).T
    share = uses / np.maximum(uses.sum(axis=0), 1)
    unseen = 5 / np.maximum(uses.sum(), 1)
    return np.log((share + unseen) / (share.mean(axis=1, keepdims=True) + unseen)).astype(np.float32)


def _mixed_passages(texts: list[str], labels: np.ndarray, seed: int = 42) -> tuple[pa.Array, np.ndarray]:
    """Texts put together from passages of several of the given ones, and the label of each text's passages in order."""
    passages = []
    for text, label in zip(texts, labels.tolist(), strict=True):
        words = text.split()
        passages += [(" ".join(words[k : k + PASSAGE]), label) for k in range(0, len(words), PASSAGE)]
    order = np.random.default_rng(seed).permutation(len(passages))
    return pa.array([passages[k][0] for k in order], pa.string()), np.array([passages[k][1] for k in order], dtype=np.int64)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """A model of the languages in ``lang``; None if no row has both a label and a text."""
    ship_package(labelled.sparkSession)
    own = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    languages = sorted(row["lang"] for row in own.select("lang").distinct().collect())
    if not languages:
        return None
    lexicon = _lexicon(own, languages)
    # Each language gives the same number of distinct documents, chosen by a hash of the text.
    sample = distinct_texts(own.withColumnRenamed("lang", "label"), max(1, SAMPLE // len(languages))).toArrow()
    code = {language: k for k, language in enumerate(languages)}
    labels = np.array([code[x] for x in sample["label"].to_pylist()], dtype=np.int64)
    passages, labels = _mixed_passages(sample["text"].to_pylist(), labels)
    words = Words(passages, LETTER_OR_DIGIT, lower=True)
    chain = Chain(len(languages))
    if len(words):
        # A chain of eight passages on average, so that moves between languages are seen but rare.
        first = np.zeros(len(words), dtype=bool)
        first[np.minimum(words.first[:-1:8], len(words) - 1)] = True
        first[0] = True
        chain.fit(_features(words, lexicon), first, labels[words.text_of])
    return LanguageModel(languages, lexicon, chain)


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` (0 to 1) and ``lang_shares``, the share of each language's words."""
    ship_package(docs.sparkSession)
    kind = "map<string,double>"
    if model is None:
        shares = F.lit(None).cast(kind)
    else:
        held = docs.sparkSession.sparkContext.broadcast(model)

        @F.arrow_udf(kind)
        def share(texts: pa.Array) -> pa.Array:
            found = [held.value.shares(part) for part in chunks(texts)]
            found = np.concatenate(found) if found else np.zeros((0, 1))
            size = len(held.value.languages)
            keys = pa.array(held.value.languages * len(found), pa.string())
            return pa.MapArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * size), keys, pa.array(found.ravel()))

        shares = F.when(F.col(text).rlike(r"\p{L}"), share(F.col(text)))
    best = F.array_max(F.transform(F.map_entries("lang_shares"), lambda x: F.struct(x["value"].alias("score"), x["key"].alias("lang"))))
    out = docs.drop("lang_pred", "score", "lang_shares").withColumn("lang_shares", shares).withColumn("_best", best)
    return out.withColumns(
        {"lang_pred": F.coalesce("_best.lang", F.lit("und")), "score": F.least(F.coalesce("_best.score", F.lit(0.0)), F.lit(1.0))}
    ).drop("_best")
