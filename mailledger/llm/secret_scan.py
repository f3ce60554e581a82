"""Secrets in texts: fixed patterns, and a conditional random field for those that no pattern knows.

The patterns are always reported:

* ``assign``: a name such as "password" or "api_key", a sign, and a value of 6 or more characters;
* ``access``: an access key id, "AKIA" and at least 16 capitals or digits;
* ``hex``: 24 or more hexadecimal digits.

The field tags every word as the begin, the inside or the outside of a secret, by its
shape, the words beside it and how the whole text looks, and takes the likeliest tags of
a text as a whole (Viterbi).  What it finds beside the patterns' spans is ``tagged``.
It learns from a bounded sample of texts into which made-up secrets are put.

Places are in code points, ends exclusive.  A null text counts as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailledger.llm.crf import Chain, Features, slots
from mailledger.llm.samples import distinct_texts
from mailledger.llm.words import Words, byte_class, chunks
from mailledger.session import ship_package

#: Texts the field is fitted on, at most.
SAMPLE = 200
KINDS = ("assign", "access", "hex")

_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HEX_DIGIT = byte_class(b"0123456789abcdef")
_DIGIT, _UPPER = byte_class(b"0123456789"), byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = byte_class(bytes(range(97, 123)) + bytes(range(128, 256)))
OUTSIDE, BEGIN, INSIDE = 0, 1, 2

Span = tuple[str, int, int]


def known_secrets(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _suspects(words: Words) -> np.ndarray:
    """Indexes of the texts that may match a pattern: they hold a name, "akia" or a long run of hex digits."""
    data = np.where(_UPPER[words.data], words.data + 32, words.data).astype(np.uint8).tobytes()
    places = []
    for name in (*_NAMES, b"akia"):
        at = data.find(name)
        while at >= 0:
            places.append(at)
            at = data.find(name, at + 1)
    # A run ends at every other character and at the borders between texts.
    cut = np.zeros(len(words.data) + 1, dtype=bool)
    cut[words.bounds] = True
    cut[:-1] |= ~_HEX_DIGIT[words.data]
    cut[1:] |= ~_HEX_DIGIT[words.data]
    cuts = np.flatnonzero(cut)
    places += cuts[:-1][np.diff(cuts) >= 24].tolist()
    return np.unique(np.searchsorted(words.bounds, places, side="right") - 1).astype(np.int64)


def _features(words: Words) -> Features:
    count = lambda table: np.concatenate(([0], np.cumsum(table, dtype=np.int32)))
    kind = (_DIGIT[words.data] + 2 * _UPPER[words.data] + 3 * _LOWER[words.data]).astype(np.int8)
    start, end = words.start, words.end
    size = end - start
    within = lambda sums: sums[end] - sums[start]
    digits, upper, lower = (within(count(kind == k)) for k in (1, 2, 3))
    changes = count(np.concatenate(([False], kind[1:] != kind[:-1])))
    changes = changes[end] - changes[np.minimum(start + 1, end)]
    eighth = lambda part: 8 * part // np.maximum(size, 1)
    length = np.minimum(np.log2(np.maximum(size, 1)) * 2, 15).astype(np.int64)
    mix = (eighth(digits) * 9 + eighth(upper)) * 9 + eighth(lower)
    shape = ((length * 1000 + mix) * 16 + np.minimum(changes, 15)).astype(np.uint64)
    # The text as a whole: the share of its words that mix letters and digits, as in code or settings.
    text_of = words.text_of
    mixed = np.bincount(text_of[(digits > 0) & (digits < size)], minlength=len(words.bounds) - 1)
    look = np.minimum(16 * mixed // np.maximum(np.diff(words.first), 1), 15)[text_of].astype(np.uint64)
    hashes = words.word_hashes()
    ends = words.hashes(np.maximum(end - 1, start), end)
    # Words of the texts before and after don't count, so a text's tags don't depend on its neighbours.
    first = _chain_starts(words)
    last = np.append(first[1:], True)[: len(first)]
    before = lambda x: np.where(first, np.uint64(0), np.concatenate((x[:1], x[:-1])))
    after = lambda x: np.where(last, np.uint64(0), np.concatenate((x[1:], x[-1:])))
    values = [hashes, before(hashes), after(hashes), before(before(hashes)), shape, before(shape), after(shape)]
    values += [length.astype(np.uint64), np.minimum(changes, 15).astype(np.uint64), mix.astype(np.uint64), ends, shape * np.uint64(16) + look]
    return Features([slots(x, k) for k, x in enumerate(values)])


def _chain_starts(words: Words) -> np.ndarray:
    first = np.zeros(len(words), dtype=bool)
    first[words.first[:-1][np.diff(words.first) > 0]] = True
    return first


def _with_made_up_secrets(texts: list[str], seed: int = 42) -> tuple[pa.Array, np.ndarray]:
    """Texts with invented secrets put between their words, and every word's tag."""
    rng = np.random.default_rng(seed)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
    alphabets = [letters, letters[:62], letters[26:62], letters[:26] + letters[52:62], "0123456789abcdef", "0123456789ABCDEF"]
    names = ["password", "passwd", "secret", "token", "api_key", "apikey", "auth", "credential", "private_key", "access_key", "client_secret", "bearer"]
    out, tags = [], []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = [OUTSIDE] * len(words)
        for at in sorted(rng.integers(0, len(words) + 1, 1 + len(words) // 200), reverse=True):
            alphabet = alphabets[rng.integers(len(alphabets))]
            value = "".join(alphabet[k] for k in rng.integers(0, len(alphabet), rng.integers(16, 65)))
            name, quote = names[rng.integers(len(names))], ["", '"', "'"][rng.integers(3)]
            value = quote + value + quote
            made = [[value], [name, "=", value], [name + ":", value], [name + "=" + value]][rng.integers(4)]
            words[at:at], own[at:at] = made, [BEGIN] + [INSIDE] * (len(made) - 1)
        out.append(" ".join(words))
        tags += own
    return pa.array(out, pa.string()), np.array(tags, dtype=np.int64)


def learn_secrets(docs: DataFrame, text: str = "text") -> Chain:
    """A field fitted on a sample of the texts, with made-up secrets in them."""
    ship_package(docs.sparkSession)
    own = docs.select(F.col(text).alias("text"), F.lit(0).alias("label")).where("text is not null")
    sample = distinct_texts(own, SAMPLE).toArrow()["text"].to_pylist()
    # Texts with secrets of their own would teach that those are none.
    texts, tags = _with_made_up_secrets([x for x in sample if not known_secrets(x)])
    chain, words = Chain(3), Words(texts)
    return chain.fit(_features(words), _chain_starts(words), tags) if len(words) else chain


def _tagged(words: Words, chain: Chain) -> dict[int, list[tuple[int, int]]]:
    """Spans in bytes of what the field takes for secrets, by text."""
    tags = chain.best_labels(chain.emissions(_features(words)), _chain_starts(words))
    text_of, found = words.text_of, {}
    inside = np.flatnonzero(tags != OUTSIDE)
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (np.diff(inside) > 1) | (np.diff(text_of[inside]) > 0) | (tags[inside[1:]] == BEGIN)
    first = np.flatnonzero(new)
    for a, b in zip(inside[first].tolist(), inside[np.append(first[1:], len(inside)) - 1].tolist(), strict=True) if len(inside) else ():
        text = int(text_of[a])
        found.setdefault(text, []).append((int(words.start[a] - words.bounds[text]), int(words.end[b] - words.bounds[text])))
    return found


def secrets_in(texts: pa.Array, chain: Chain) -> Iterator[list[Span]]:
    """Each text's spans, by start and kind."""
    for part in chunks(texts):
        words = Words(part)
        known = {k: known_secrets(part[k].as_py()) for k in _suspects(words).tolist()}
        tagged = _tagged(words, chain)
        for k in range(len(part)):
            found = known.get(k, [])
            if k in tagged:
                raw = part[k].as_py().encode()
                spans = [(len(raw[:a].decode()), len(raw[:b].decode())) for a, b in tagged[k]]
                more = [("tagged", a, b) for a, b in spans if all(b <= start or end <= a for _, start, end in found)]
                found = sorted(found + more, key=lambda s: (s[1], (*KINDS, "tagged").index(s[0])))
            yield found


def with_secrets(docs: DataFrame, chain: Chain, text: str = "text", to: str = "secrets") -> DataFrame:
    """``docs`` with an array of spans (kind, start, end)."""
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(chain)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found] for found in secrets_in(texts, held.value)]
        return pa.array(rows, pa.list_(span))

    return docs.withColumn(to, scan(F.col(text)))
