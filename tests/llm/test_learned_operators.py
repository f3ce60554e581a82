"""Learned operators: exact inference, and accuracy on rows kept out of the learning."""

from __future__ import annotations

import itertools
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mailledger.llm import embeddings, language, toxicity
from mailledger.llm.crf import Chain
from mailledger.llm.samples import distinct_texts


@pytest.mark.parametrize("size", [1, 2, 6])
def test_chain_against_all_labelings(size):
    rng = np.random.default_rng(size)
    chain = Chain(3)
    chain.moves, chain.start = rng.normal(size=(3, 3)).astype("f4"), rng.normal(size=3).astype("f4")
    scores, first = rng.normal(size=(size, 3)).astype("f4"), rng.random(size) < 0.3
    first[0] = True
    weights = {
        way: np.exp(sum(scores[t, y] + (chain.start[y] if first[t] else chain.moves[way[t - 1], y]) for t, y in enumerate(way)))
        for way in itertools.product(range(3), repeat=size)
    }
    want = np.zeros((size, 3))
    for way, weight in weights.items():
        want[range(size), way] += weight / sum(weights.values())
    assert np.allclose(chain.forward_backward(scores, first)[0], want, atol=1e-4)
    assert tuple(chain.best_labels(scores, first)) == max(weights, key=weights.get)


def invented(language_: int, seed: int, words: int) -> str:
    """Words of one of three invented languages, told apart by their syllables."""
    rng = np.random.default_rng(1000 * language_ + seed)
    sounds = [["ka", "to", "mi"], ["schr", "en", "ung"], ["eau", "ille", "ment"]][language_]
    return " ".join("".join(rng.choice(sounds, rng.integers(1, 4))) for _ in range(words))


def test_language(spark):
    rows = [(k, invented(k % 3, k, 50), "abc"[k % 3]) for k in range(90)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 60"))
    odd = [(100, None, None), (101, "", None), (102, "12 — 34", None), (103, invented(0, 500, 60) + " " + invented(1, 501, 20), "a")]
    found = {r.doc_id: r for r in language.with_language(docs.where("doc_id >= 60").union(spark.createDataFrame(odd, docs.schema)), model).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows[60:])
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (100, 101, 102))
    assert found[103].lang_pred == "a" and found[103].lang_shares["b"] == pytest.approx(0.25, abs=0.05)
    assert language.learn_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in language.with_language(docs, None).collect()} == {"und"}


def test_texts_in_several_languages_are_kept(spark):
    rows = [(k, invented(k % 3, k, 50), "abc"[k % 3]) for k in range(60)]
    rows += [(100, " ".join(invented(k, 700, 40) for k in range(3)), None), (101, "12 34", None), (102, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(60), 100}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == len(rows)


def test_maximal_segments():
    rng = np.random.default_rng(1)
    for _ in range(200):
        scores = rng.integers(-3, 4, rng.integers(1, 14)).astype(float)
        found = toxicity.maximal_segments(scores)
        sums = np.concatenate(([0], np.cumsum(scores)))
        best = max(sums[b] - sums[a] for a in range(len(scores)) for b in range(a, len(scores) + 1))
        assert max((s for *_, s in found), default=0) == best
        assert all(s == sums[b] - sums[a] > 0 for a, b, s in found)
        assert all(x[1] <= y[0] for x, y in itertools.pairwise(found))


def test_toxicity(spark):
    # "grumok" stands for an insult; it and its forms are made up.
    text = lambda k: invented(0, k, 80) + (f" grumok{'ae'[k % 2]} grumok " if k % 4 == 0 else " ") + invented(0, k + 5000, 80)
    docs = spark.createDataFrame([(k, text(k), int(k % 4 == 0)) for k in range(400)], "doc_id int, text string, toxic int")
    model = toxicity.learn_toxicity(docs.where("doc_id < 300"))
    found = toxicity.with_toxicity(docs.where("doc_id >= 300").union(spark.createDataFrame([(900, None, 0), (901, "", 0)], docs.schema)), model).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in found)
    passages = [(r.text.encode()[p.start : p.end], r.toxic) for r in found for p in r.toxic_passages]
    assert passages and all(b"grumok" in words and toxic for words, toxic in passages)
    assert {r.toxicity < 0.5 for r in toxicity.with_toxicity(docs, toxicity.learn_toxicity(docs.limit(0))).collect()} == {True}


def test_rare_label_among_many_texts(spark, monkeypatch):
    # "grumok" stands for an insult; it is made up.
    monkeypatch.setattr(toxicity, "SAMPLE", 60)
    text = lambda k: invented(0, k, 20) + (" grumok grumok grumok " if k % 500 == 0 else " ") + invented(0, k + 9000, 20)
    docs = spark.createDataFrame([(k, text(k), int(k % 500 == 0)) for k in range(3000)], "doc_id int, text string, toxic int")
    found = toxicity.with_toxicity(docs, toxicity.learn_toxicity(docs)).collect()
    assert min(r.toxicity for r in found if r.toxic) > max(r.toxicity for r in found if not r.toxic)


def test_samples_have_every_label_and_count_copies_once(spark):
    rows = [("copy", "a")] * 3000 + [(f"text {k}", "a") for k in range(2000)] + [("rare", "b"), ("rare", "b")]
    found = [tuple(r) for r in distinct_texts(spark.createDataFrame(rows, "text string, label string"), 50).collect()]
    assert len(set(found)) == len(found) == 51 and ("rare", "b") in found


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 24))
    vectors = np.concatenate([base, np.repeat(base[:4], 30, axis=0) + 0.12 * rng.normal(size=(120, 24)), np.repeat(base[5:6], 50, axis=0)])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(500, None), (501, [0.0] * 24), (502, [float("nan")] * 24), (503, [None] * 24), (504, [1.0, 2.0]), (None, base[0].tolist()), (3, base[3].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    own = rows + odd[-2:]
    unit = np.array([v for _, v in own])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    reach = near.copy()
    for _ in range(8):
        reach = reach @ reach
    ids = np.array([10**6 if k is None else k for k, _ in own])
    want = [(int(ids[k]), int(near[k].sum()) - 1, int(ids[reach[k]].min())) for k in range(len(own))] + [(k, 0, k) for k, _ in odd[:5]]
    found = embeddings.near_duplicate_vectors(table).collect()
    assert sorted((10**6 if r.vec_id is None else r.vec_id, r.n_links, r.component_id) for r in found) == sorted(want)
    assert embeddings.near_duplicate_vectors(table.limit(0)).collect() == []


@pytest.mark.parametrize("part", [2048, 100])
def test_vectors_of_several_lengths(spark, monkeypatch, part):
    """Each length links among itself, whether it is compared in full or has an index."""
    monkeypatch.setattr(embeddings, "PART", part)
    rng = np.random.default_rng(6)
    rows = []
    for width, count in ((8, 300), (5, 150), (1, 3)):
        base = rng.normal(size=(count // 3, width))
        rows += [(len(rows) + k, v) for k, v in enumerate(np.concatenate([base, base * 2, base + 0.1 * rng.normal(size=base.shape)]))]
    unit = [v / np.linalg.norm(v) for _, v in rows]
    want = {id: sum(len(v) == len(u) and v @ u >= 0.9 for u in unit) - 1 for (id, _), v in zip(rows, unit, strict=True)}
    table = spark.createDataFrame([(k, v.tolist()) for k, v in rows], "vec_id bigint, embedding array<double>")
    assert {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(table).collect()} == want


def test_links_of_evenly_spread_vectors(spark):
    """Near copies among vectors in all directions: few visits find nearly all links."""
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(6000, 32))
    vectors[3000:] = vectors[:3000] + rng.uniform(0.1, 0.5, size=(3000, 1)) * rng.normal(size=(3000, 32))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = sum(r.n_links for r in embeddings.near_duplicate_vectors(table).collect())
    assert 0.98 * ((unit @ unit.T >= 0.9).sum() - 6000) <= found <= (unit @ unit.T >= 0.9).sum() - 6000


def test_index_of_many_lists_takes_little_memory(spark, monkeypatch):
    """The driver never holds a distance for every pair of a sampled vector and a list."""
    monkeypatch.setattr(embeddings, "LIST_SIZE", 4)
    rng = np.random.default_rng(9)
    base = rng.normal(size=(3000, 8))
    vectors = np.concatenate([base, base + 0.01 * rng.normal(size=base.shape)])
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    tracemalloc.start()
    try:
        found = embeddings.near_duplicate_vectors(table)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.where("n_links > 0").count() == len(vectors)
    assert peak < 8 * len(vectors) * (len(vectors) // 4)


def test_links_in_a_dense_cluster_of_few_directions(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=16) + 1.5 * rng.normal(size=(3000, 3)) @ rng.normal(size=(3, 16))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(table).collect()}
    assert [found[k] for k in range(len(vectors))] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
