"""Conversation formatting, source divergence and spelling variants against plain Python, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mailledger.llm import chat_format, divergence, spelling
from mailledger.llm.chat_digests import conversation_digests

TURNS = "conv_id bigint, turn bigint, role string, text string, formatted string"


def test_texts_with_control_strings_round_trip():
    # All made up for the test.
    template = chat_format.Template()
    parts = ["[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "[SAYS]", "[/TURN]", "\\", " ", "a", "\n", "<", "é"]
    rng = np.random.default_rng(1)
    turns = [(str(rng.choice(["user", "assistant", "system", "", "[SAYS] x", "tool"])), "".join(rng.choice(parts, rng.integers(0, 7)))) for _ in range(3000)]
    formatted = [template.format(*t) for t in turns]
    back = template.turns("".join(f for f, *_ in formatted))
    assert [(t.role, t.text) for t in back] == turns
    assert [template.unescape(f[a:b]) for f, a, b in formatted] == [t for _, t in turns]
    assert template.turns("[INST] a </s>") is None and template.turns("x") is None and template.turns("") == []
    assert template.format("user", "plain")[0] == "[INST] plain [/INST]"


@pytest.mark.parametrize("piece", [chat_format.PIECE, 40])
def test_conversation_digests(spark, monkeypatch, piece):
    # All made up for the test.
    rows = [(1, 2, "assistant", "b </s>"), (1, 1, "user", "a"), (1, 0, "system", None), (2, None, None, "x"), (2, 0, "assistant", ""), (2, 0, "assistant", "")]
    rows += [(3, k, ("user", "assistant")[k % 2], f"turn {k} " + "é\n" * k) for k in range(60)] + [(4, 0, "tool", "[/TURN]"), (5, 0, "assistant", "w " * 50_000)]
    turns = spark.createDataFrame([(*r, "other") for r in rows], TURNS).repartition(5)
    monkeypatch.setattr(chat_format, "PIECE", piece)
    want = {}
    for id, own in itertools.groupby(sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")), lambda r: r[0]):
        own = [(r[2] or "", r[3] or "") for r in own]
        loss = "".join(t for role, t in own if role == "assistant")
        want[id] = (len(own), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    found = conversation_digests(turns).collect()
    assert {r[0]: tuple(r)[1:5] for r in found} == want and len(found) == len(want)
    formatted = chat_format.formatted_conversations(turns).collect()
    assert sum(r.formatted_chars for r in found) == sum(len(r.formatted) for r in formatted)
    assert (len(formatted) > len(want)) == (piece == 40)
    assert conversation_digests(turns.limit(0)).count() == 0


def plain_divergence(docs, documents, first):
    """The definition, term by term and pair by pair."""
    counts, having = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    out = []
    for lang in having:
        kept = [t for t, n in having[lang].items() if n >= documents]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        groups = {s: c for (own, s), c in counts.items() if own == lang}
        p = {s: share(c) for s, c in groups.items()}
        q = share(sum(groups.values(), Counter()))
        for s in groups:
            pair = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in groups if o != s]
            term = [(q[t] - p[s][t], t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pair)), ("term", sorted(term)[:first])):
                out += [(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(ranked)]
    return sorted(out)


def test_source_divergence(spark, monkeypatch):
    monkeypatch.setattr(divergence, "MERGED", 2)
    rng = np.random.default_rng(3)
    words = [f"{a}{b}{c}" for a in "aBé" for b in "xyz" for c in ("", "q", "ß", "Ü")]
    docs = [(f"l{k % 3 // 2}", f"s{k % 5}" if k % 7 else None, " ".join(rng.choice(words, 30, p=np.roll(np.arange(1, 37) / 666, k % 5)).tolist())) for k in range(160)]
    docs += [(None, "s0", "once 12 twice"), ("l1", "silent", None), ("l1", "silent", ""), ("l0", "s0", "long-" * 30_000)] + docs[:3]
    table = spark.createDataFrame([(*d, 7) for d in docs], "lang string, source string, text string, value int").repartition(6)
    for documents, first in ((10, 5), (1, 50)):
        found = divergence.source_divergence(table, documents, first)
        assert sorted(map(tuple, found.collect())) == plain_divergence(docs, documents, first)
    assert divergence.source_divergence(table.limit(0)).count() == 0


def test_skyband_against_all_pairs():
    rng = np.random.default_rng(5)
    n, k = 3000, 4
    group, high, low, order = rng.integers(0, 2, n), rng.integers(0, 9, n), rng.integers(0, 9, n), rng.permutation(n)
    over = (group[:, None] == group) & (high[:, None] >= high) & (low[:, None] <= low) & (order[:, None] < order)
    assert divergence.skyband(group, high, low, order, k).tolist() == np.flatnonzero(over.sum(axis=0) < k).tolist()


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(texts):
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: c for w, c in Counter(runs).items() if len(w) >= 7 and c >= 2}
    close = {w: [o for o in n if near(w, o)] for w in n}
    best = {w: min(close[w], key=lambda o: (-n[o], o)) for w in n if close[w]}
    form = {w: o for w, o in best.items() if n[o] >= 10 * n[w]}
    root = lambda w: root(form[w]) if w in form else w
    return sorted((w, form.get(w), root(w), n[w], len(close[w]), n.get(form.get(w))) for w in n)


@pytest.mark.parametrize("bits", [24, 0.01])
def test_spelling_variants(spark, monkeypatch, bits):
    monkeypatch.setattr(spelling, "BITS", bits)  # nearly all edits pass the smaller filters
    rng = np.random.default_rng(4)
    words = []
    for base in ("aaaaaaa", "paralelo", "Épreuveß", "zzyzzyzzy"):
        words += [base] * 300
        for k in range(60):
            at, new = rng.integers(0, len(base)), str(rng.choice(list("azyéÉÿ")))
            edit = [base[:at] + base[at + 1 :], base[:at] + new + base[at:], base[:at] + new + base[at + 1 :]][k % 3]
            words += [edit] * int(rng.choice([1, 2, 3, 25]))
            words += [edit[:1] + edit] * int(rng.choice([0, 2]))
    rng.shuffle(words)
    texts = [" ".join(words[k : k + 50]) for k in range(0, len(words), 50)] + [None, "", "12-3", "x" * 5000 + " " + "x" * 5000 + " " + "x" * 5001 + "." + "x" * 5001]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = spelling.spelling_variants(docs).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_variants(texts), key=str)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
