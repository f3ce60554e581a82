"""Near-duplicate vectors by cosine, over an inverted index with product quantisation.

1. Equal vectors collapse to one that counts as many.
2. A bounded sample gives centroids for coarse lists, and codebooks for the parts of
   what is left after a vector's centroid is taken off.  Every vector is indexed.
3. A bounded number of vectors of each list is compared with all others, in blocks.  This
   tells how far across the borders of that list neighbours lie.
4. A vector visits the lists that can hold a neighbour: those whose border with its
   own list is as near as that.
5. In a list, tables of distances between a vector's parts and the codebooks give
   its distance to every coded vector.  As each code's own error is stored, this
   bounds the true distance from below, and only pairs that may be near go on.
6. The exact cosine, in double precision, decides.

A list's pairs are split among tasks of bounded size.  Tasks return counts of links and
the edges of a spanning forest, never all pairs, so large groups stay small.

Vectors link with others of their length only.  Lengths that few vectors have are compared
in full, others have an index each.

Vectors that are null, zero or hold null or non-finite components link with nothing.
Rows may repeat; null ids don't count for the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailledger.llm.components import connected_components
from mailledger.session import ship_package, staged_table

#: Vectors in a list, about, up to a number of lists that a task can hold.
LIST_SIZE, MOST_LISTS = 256, 4096
#: Distinct vectors for each list that the index is fitted on; every vector is then indexed.
FITTED = 16
#: Vectors of a list whose neighbours are looked up in full.
ASKED = 8
#: Neighbours across borders that tell a list's reach; with fewer, those of all lists do, but for the farthest few.
TELLING, COVERED = 50, 0.995
#: Steps in which reaches are measured, up to the distance at which vectors still link, and steps added.
STEPS, SPARE = 64, 8
#: Vectors that a task compares with each other, at most about.
PART = 2048
#: Codewords of a part of the residual, and components in a part.
CODES, PART_WIDTH = 256, 8
#: Distances held at a time: vectors are taken in blocks, so memory doesn't grow with vectors times lists.
BLOCK = 1 << 21


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of each point's nearest centre."""
    half = (centres**2).sum(axis=1) / 2
    step = max(1, BLOCK // len(centres))
    return np.concatenate([np.argmin(half - points[k : k + step] @ centres.T, axis=1) for k in range(0, max(1, len(points)), step)])


def _centres(points: np.ndarray, count: int, seed: int, rounds: int = 8) -> np.ndarray:
    """k-means centres; a centre that loses its points stays where it was."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        order = np.argsort(own, kind="stable")
        found, first, size = np.unique(own[order], return_index=True, return_counts=True)
        centres[found] = np.add.reduceat(points[order], first, axis=0) / size[:, None]
    return centres


@dataclass
class Index:
    """Coarse ``lists`` (centres) and ``books`` of codewords for each part of the residual."""

    lists: np.ndarray
    books: list[np.ndarray]
    #: How near a border must be to a vector of each list, for the vector to visit the list behind it.
    reach: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, seed: int = 42) -> Index:
        centres = _centres(sample, lists, seed)
        residual = sample - centres[_nearest(sample, centres)]
        width = sample.shape[1]
        books = [_centres(residual[:, k : k + PART_WIDTH], CODES, seed + 1 + k) for k in range(0, width, PART_WIDTH)]
        return cls(centres, books, np.full(len(centres), np.inf))

    def codes(self, residual: np.ndarray) -> np.ndarray:
        """One codeword per part, for each residual."""
        parts = range(0, residual.shape[1], PART_WIDTH)
        return np.stack([_nearest(residual[:, k : k + PART_WIDTH], book) for k, book in zip(parts, self.books, strict=True)], axis=1)

    def own(self, unit: np.ndarray) -> np.ndarray:
        """Each vector's own list."""
        # In double precision, as centres of a dense cluster are close to each other.
        return _nearest(unit, self.lists.astype(np.float64))

    def borders(self, unit: np.ndarray, own: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Distances of vectors, whose lists are ``own``, from the borders with the lists ``behind``."""
        home, other = self.lists[own].astype(np.float64), self.lists[behind].astype(np.float64)
        home_size, other_size = (home**2).sum(axis=1), (other**2).sum(axis=1)
        apart = np.sqrt(np.maximum(home_size[:, None] + other_size - 2 * home @ other.T, 1e-12))
        far = other_size - 2 * unit @ other.T
        return (far - (home_size - 2 * np.einsum("ij,ij->i", unit, home))[:, None]) / (2 * apart)

    def visits(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the lists they visit: their own, and later ones whose border is within reach."""
        own, lists = self.own(unit), np.arange(len(self.lists))
        near = self.borders(unit, own, lists) <= self.reach[own][:, None]
        return np.nonzero((near & (lists > own[:, None])) | (lists == own[:, None]))

    def near_pairs(self, centre: int, seekers: np.ndarray, members: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (seeker, member) with a cosine of at least ``least``; ``members`` are in the list of ``centre``."""
        codes = self.codes((members - self.lists[centre]).astype(np.float32))
        coded = self.lists[centre] + np.concatenate([book[codes[:, k]] for k, book in enumerate(self.books)], axis=1)
        error = np.sqrt(((members - coded) ** 2).sum(axis=1))
        bound = (np.sqrt(2 - 2 * least) + error + 1e-5) ** 2
        found = []
        for k in range(0, len(seekers), 512):
            left = (seekers[k : k + 512] - self.lists[centre]).astype(np.float32)
            distance = np.zeros((len(left), len(members)), dtype=np.float32)
            for part, book in enumerate(self.books):
                own = left[:, part * PART_WIDTH : (part + 1) * PART_WIDTH]
                table = (own**2).sum(axis=1)[:, None] + (book**2).sum(axis=1) - 2 * own @ book.T
                distance += table[:, codes[:, part]]
            a, b = np.nonzero(distance <= bound)
            a += k
            for m in range(0, len(a), 1 << 16):
                x, y = a[m : m + (1 << 16)], b[m : m + (1 << 16)]
                close = np.einsum("ij,ij->i", seekers[x], members[y]) >= least
                found.append((x[close], y[close]))
        return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found, strict=True) if found else ((), ())))


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision."""
    rows = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    out = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    out = out / np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.sqrt((out**2).sum(axis=1, keepdims=True))


def _first_of(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the first one that the links ``a``-``b`` connect it with."""
    label = np.arange(size)
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def _measured_reach(classes: DataFrame, index: Index, asked: np.ndarray, width: int, least: float) -> np.ndarray:
    """Per list, how near a border must be for a vector to visit the list behind it.

    The ``asked`` vectors are compared with all.  Each neighbour in another list asks for a reach,
    and a list has the farthest that its neighbours ask for, with some steps to spare.
    """
    link = np.sqrt(2 - 2 * least)
    known = classes.sparkSession.sparkContext.broadcast((index, asked, index.own(asked)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, asked, asked_own = known.value
        found = np.zeros((len(index.lists), STEPS + 1), dtype=np.int64)
        rows = max(1, BLOCK // max(1, len(asked)))
        for batch in batches:
            for k in range(0, len(batch), rows):
                unit = _matrix(batch["vector"].slice(k, rows), width)
                a, b = np.nonzero(unit @ asked.T >= least)
                (near, a), (met, b) = np.unique(a, return_inverse=True), np.unique(b, return_inverse=True)
                own, met_own = index.own(unit[near]), asked_own[met]
                (lists, at), (met_lists, met_at) = np.unique(own, return_inverse=True), np.unique(met_own, return_inverse=True)
                # The vector of the earlier list visits the later one.
                first = own[a] < met_own[b]
                there, back = index.borders(unit[near], own, met_lists), index.borders(asked[met], met_own, lists)
                needed = np.where(first, there[a, met_at[b]], back[b, at[a]]) / link
                across = own[a] != met_own[b]
                np.add.at(found, (np.where(first, own[a], met_own[b])[across], np.clip(needed[across] * STEPS, 0, STEPS).astype(np.int64)), 1)
        at, step = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(step), pa.array(found[at, step])], ["list", "step", "n"])

    # At most a row per list and step.
    steps = classes.select("vector").mapInArrow(measure, "list bigint, step bigint, n bigint").groupBy("list", "step").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros((len(index.lists), STEPS + 1))
    found[steps["list"].to_numpy(), steps["step"].to_numpy()] = steps["n"].to_numpy()
    farthest = (np.arange(STEPS + 1) * (found > 0)).max(axis=1)
    usual = np.searchsorted(np.cumsum(found.sum(axis=0)), COVERED * found.sum())
    farthest = np.where(found.sum(axis=1) < TELLING, np.maximum(farthest, usual), farthest)
    return np.minimum(farthest + 1 + SPARE, STEPS) / STEPS * link


def _links(classes: DataFrame, width: int, least: float) -> DataFrame:
    """``(key, links, other)``: links found in one task to a vector, and a vector it is connected with."""
    spark = classes.sparkSession
    size = classes.count()
    lists = int(np.clip(size // LIST_SIZE, 1, MOST_LISTS))
    fitted_on, draw = FITTED * max(lists, LIST_SIZE), F.xxhash64("key")
    # Somewhat more draws than asked for pass, so that one task doesn't get as many from every partition.
    below = int(2**64 * min(1.0, (1.2 * fitted_on + 1000) / max(size, 1))) - 2**63
    few = classes.where(draw <= min(below, 2**63 - 1))
    sample = few.orderBy(draw, "key").limit(fitted_on).select("vector").toArrow()
    sample = _matrix(sample["vector"], width)
    index = Index.fit(sample.astype(np.float32), lists)
    own = index.own(sample)
    order = np.argsort(own, kind="stable")
    place = np.arange(len(own)) - np.searchsorted(own[order], own[order])
    index.reach = _measured_reach(classes, index, sample[order[place < ASKED]], width, least)
    fitted = spark.sparkContext.broadcast(index)

    @F.arrow_udf("array<int>")
    def visited(vectors: pa.Array) -> pa.Array:
        """The lists to visit, the own one first."""
        out = []
        step = max(1, BLOCK // lists)
        for k in range(0, len(vectors), step):
            unit = _matrix(vectors.slice(k, step), width)
            rows, found = fitted.value.visits(unit)
            out += np.split(found.astype(np.int32), np.searchsorted(rows, np.arange(1, len(unit))))
        return pa.array(out, pa.list_(pa.int32()))

    seen = classes.select("key", "n", "vector", F.posexplode(visited("vector")).alias("visit", "list"))
    seen = staged_table(spark, seen.withColumn("home", F.col("visit") == 0).drop("visit"), "vector-lists")
    # A row per list: at most MOST_LISTS, safe to broadcast.
    parts = seen.groupBy("list").agg(
        F.ceil(F.count_if("home") / PART).cast("int").alias("home_parts"), F.ceil(F.count("*") / PART).cast("int").alias("seek_parts")
    )
    dealt = seen.join(F.broadcast(parts), "list").where("home_parts > 0")
    part = lambda count: F.pmod(F.xxhash64(F.lit(7), F.col("key")), F.col(count)).cast("int")
    seekers = dealt.select("*", F.explode(F.expr("sequence(0, home_parts - 1)")).alias("i"), part("seek_parts").alias("j"), F.lit(True).alias("seeks"))
    members = dealt.where("home").select("*", part("home_parts").alias("i"), F.explode(F.expr("sequence(0, seek_parts - 1)")).alias("j"), F.lit(False).alias("seeks"))

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        seeks, home = (rows[c].to_numpy() for c in ("seeks", "home"))
        keys, n, unit = rows["key"].to_numpy(), rows["n"].to_numpy(), _matrix(rows["vector"], width)
        left, right = np.flatnonzero(seeks), np.flatnonzero(~seeks)
        if not len(left) or not len(right):
            return pa.table({"key": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
        a, b = fitted.value.near_pairs(key[0].as_py(), unit[left], unit[right], least)
        a, b = left[a], right[b]
        # Two vectors of one list meet twice, and a vector meets itself.
        once = ~home[a] | (keys[a] < keys[b])
        a, b = a[once], b[once]
        # A vector may be there as a seeker and as a member; it is one node.
        nodes, node = np.unique(keys, return_inverse=True)
        links = np.bincount(node[a], n[b], len(nodes)) + np.bincount(node[b], n[a], len(nodes))
        linked = np.flatnonzero(links)
        first = _first_of(node[a], node[b], len(nodes))
        return pa.table({"key": nodes[linked], "links": links[linked].astype(np.int64), "other": nodes[first[linked]]})

    return seekers.unionByName(members).groupBy("list", "i", "j").applyInArrow(compare, "key bigint, links bigint, other bigint")


def _links_in_full(classes: DataFrame, least: float) -> DataFrame:
    """Links as :func:`_links` gives them, between all vectors of each ``width``; for few of a width."""

    def compare(rows: pa.Table) -> pa.Table:
        unit, n, keys = _matrix(rows["vector"], rows["width"][0].as_py()), rows["n"].to_numpy(), rows["key"].to_numpy()
        near = unit @ unit.T >= least
        np.fill_diagonal(near, False)
        linked, first = near.any(axis=1), _first_of(*np.nonzero(near), len(keys))
        return pa.table({"key": keys[linked], "links": (near @ n)[linked], "other": keys[first[linked]]})

    return classes.groupBy("width").applyInArrow(compare, "key bigint, links bigint, other bigint")


def near_duplicate_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """A row per vector: its id, ``n_links`` (others with a cosine of ``least`` or more), ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable by links; ``kept`` marks the vector that has it.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    own = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(~F.exists("vector", odd) & F.exists("vector", lambda x: x != 0), F.lit(False))
    own = own.withColumn("key", F.when(usable, F.xxhash64("vector")))
    classes = own.where("key is not null").groupBy("key").agg(F.first("vector").alias("vector"), F.count("*").alias("n"), F.min("id").alias("least"))
    classes = staged_table(spark, classes.withColumn("width", F.size("vector")), "vector-classes")
    widths = classes.groupBy("width").count().orderBy(F.desc("count"), "width")
    # The most common length always has an index, others if they have more vectors than a task compares.
    indexed = [row["width"] for row in widths.where(F.col("count") > PART).union(widths.limit(1)).distinct().collect()]
    found = [_links(classes.where(F.col("width") == width).drop("width"), width, least) for width in indexed]
    few = classes.where(~F.col("width").isin(indexed)) if indexed else classes
    links = _links_in_full(few, least)
    for more in found:
        links = links.unionByName(more)
    links = staged_table(spark, links, "vector-links")
    roots = connected_components(links.select("key", "other")).toDF("key", "root")
    rooted = classes.select("key", "n", "least").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    rooted = staged_table(spark, rooted, "vector-roots")
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    least_id = rooted.groupBy("root").agg(F.min("least").alias("component"))
    labels = rooted.join(least_id, "root").join(counts, "key", "left")
    labels = labels.select("key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), "component")
    labels = staged_table(spark, labels, "vector-labels")
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component"))
    return own.select("id", "key").join(labels, "key", "left").select(
        F.col("id").alias(id),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
