"""Near-duplicate embeddings by product quantisation.

Some coarse centroids divide the space into lists.  A unit vector enters the list of its nearest
centroid and all lists whose centroid is hardly further away.  Two near vectors then meet if any of
their lists is the same, which takes only a few lists for each, however many there are.  How much
further counts as hardly is measured: vectors of a sample are moved to the least cosine that links,
in directions in which the sample varies, and nearly all of them have to meet their old selves.

A list is large, so that vectors are shuffled to few of them, and its task divides it again in the same
way.  There a vector is kept as a code: the nearest codeword of each part of its difference from the
centroid.  The distances between a vector's own parts and all codewords are looked up once and added
up by code, and only vectors that may lie near enough are compared exactly.  Nothing near enough is
missed there: the looked-up distance is off by at most the length of the vector's coding error, which
is stored with its code.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shelfwise.llm.components import connected_components, merge_labels
from shelfwise.llm.storage import saved

#: Vectors that the centroids and codewords are fitted to, for all vectors and within a list.
SAMPLE, LIST_SAMPLE = 20_000, 8192
CODEWORDS = 256
PART = 8
#: There is one list for so many vectors, but at least ``FEWEST_LISTS``.
LIST_ROWS, FEWEST_LISTS = 50_000, 32
#: The share of vectors moved to the least cosine that have to meet their old selves, among all vectors and within a list.
MEETING, MEETING_INSIDE = 0.97, 0.985
#: Lists with more vectors are dealt to several tasks; those with fewer than ``SHORT_LIST`` aren't divided again.
LIST_CHUNK, SHORT_LIST = 262_144, 1024
QUERIES_AT_ONCE, PAIRS_AT_ONCE, ROWS_AT_ONCE = 128, 100_000, 512
#: With so many near pairs in the sample, vectors are also moved in the directions of these.
ENOUGH_PAIRS = 100


def _centres(x: np.ndarray, number: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, min(number, len(x))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        counts = np.bincount(nearest, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of x and y."""
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ y.T + (y * y).sum(1)[None], 0)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each row, a few rows at a time."""
    return np.concatenate([_distances(x[at:at + ROWS_AT_ONCE], centres).argmin(axis=1) for at in range(0, len(x), ROWS_AT_ONCE)])


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype("f8")
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


class Lists:
    """Centroids, and which of them a vector has to be kept with so that near vectors meet."""

    def __init__(self, sample: np.ndarray, number: int, cosine: float, meeting: float) -> None:
        # The margin is measured on vectors that the centroids weren't fitted to, as most vectors are such.
        unseen = np.arange(len(sample)) % 5 == 4
        if unseen.sum() < ENOUGH_PAIRS:
            unseen[:] = True
        self.centres = _centres(sample if unseen.all() else sample[~unseen], number)
        self.margin = self._margin(sample[unseen], sample, cosine, meeting)
        #: The share of all vectors that enters each list.
        self.shares = self.entered(sample[unseen]).mean(axis=0)

    def _excess(self, x: np.ndarray) -> np.ndarray:
        """How much further each centroid is than the nearest, in squared distance."""
        to = _distances(x, self.centres)
        return to - to.min(axis=1, keepdims=True)

    def _margin(self, x: np.ndarray, sample: np.ndarray, cosine: float, meeting: float) -> float:
        """The excess up to which vectors have to enter lists, so that those with this cosine meet."""
        draw = np.random.default_rng(0)
        moves = [(x, sample[draw.integers(0, len(sample), len(x))] - sample[draw.integers(0, len(sample), len(x))])]
        near = []
        for at in range(0, min(len(x), 4 * ROWS_AT_ONCE), ROWS_AT_ONCE):
            similar = x[at:at + ROWS_AT_ONCE] @ sample.T
            i, j = np.nonzero((similar >= cosine) & (similar < 1 - 1e-6))
            kept = draw.permutation(len(i))[:ROWS_AT_ONCE]
            near.append((x[at + i[kept]], sample[j[kept]] - x[at + i[kept]]))
        if sum(len(old) for old, _ in near) >= ENOUGH_PAIRS:
            moves.append(tuple(map(np.concatenate, zip(*near, strict=True))))
        margin = 0.0
        for old, step in moves:
            step = step - (step * old).sum(axis=1, keepdims=True) * old
            length = np.sqrt((step * step).sum(axis=1, keepdims=True))
            new = cosine * old + math.sqrt(1 - cosine * cosine) * step / np.maximum(length, 1e-12)
            needed = [np.maximum(self._excess(old[at:at + ROWS_AT_ONCE]), self._excess(new[at:at + ROWS_AT_ONCE])).min(axis=1)
                      for at in range(0, len(old), ROWS_AT_ONCE)]
            margin = max(margin, float(np.quantile(np.concatenate(needed), meeting)))
        return margin

    def entered(self, x: np.ndarray) -> np.ndarray:
        """Whether each vector enters each list."""
        return np.concatenate([self._excess(x[at:at + ROWS_AT_ONCE]) <= self.margin + 1e-6 for at in range(0, len(x), ROWS_AT_ONCE)])


class ProductQuantiser:
    def __init__(self, sample: np.ndarray, centres: np.ndarray) -> None:
        self.centres = centres
        rest = sample - centres[_nearest(sample, centres)]
        self.parts = [slice(a, a + PART) for a in range(0, sample.shape[1], PART)]
        self.words = [_centres(rest[:, p], CODEWORDS) for p in self.parts]

    def encode(self, x: np.ndarray, home: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes, and the length of what they leave out."""
        rest, left = x - self.centres[home], 0.0
        codes = np.stack([_nearest(rest[:, p], w) for p, w in zip(self.parts, self.words, strict=True)])
        for p, w, c in zip(self.parts, self.words, codes, strict=True):
            left = left + ((rest[:, p] - w[c]) ** 2).sum(axis=1)
        return codes, np.sqrt(left)

    def looked_up(self, query: np.ndarray, codes: np.ndarray, home: int) -> np.ndarray:
        """Approximate squared distances of coded vectors (rows) to queries (columns), added up from tables."""
        rest, total = query - self.centres[home], np.zeros((codes.shape[1], len(query)), "f4")
        for p, w, c in zip(self.parts, self.words, codes, strict=True):
            total += _distances(w, rest[:, p]).astype("f4")[c]
        return total


def _earlier_lists(lists: pd.Series, home: int) -> np.ndarray:
    """Which lists before ``home`` each vector enters, as rows of bits."""
    entered, owner = np.concatenate(lists.to_list()), np.repeat(np.arange(len(lists)), lists.map(len))
    known, place = np.unique(entered[entered < home], return_inverse=True)
    bits = np.zeros((len(lists), len(known) // 8 + 1), "u1")
    np.bitwise_or.at(bits, (owner[entered < home], place // 8), (1 << place % 8).astype("u1"))
    return bits


def _search(group: pd.DataFrame, quantiser: ProductQuantiser, cosine: float, number: str) -> pd.DataFrame:
    """``a, b, links``: how many vectors each one links to (a = b), and edges that connect them.

    A pair that meets in many lists counts in the first.  If the list is dealt to several tasks, this one
    compares the shares ``row`` and ``column``.
    """
    home, row, column = (int(group[c].iloc[0]) for c in ("list", "row", "column"))
    reach, share = math.sqrt(2 - 2 * cosine), group["share"].to_numpy()
    ids, copies = group["first"].to_numpy(), group["copies"].to_numpy()
    unit = _unit(np.frombuffer(b"".join(group["vector"]), number).reshape(len(group), -1))
    rough = unit.astype("f4")
    codes, missing = quantiser.encode(rough, home)
    limit = ((reach + missing + 1e-3) ** 2)[:, None]
    if len(unit) < SHORT_LIST:
        entered = np.ones((len(unit), 1), bool)
    else:
        some = rough[np.linspace(0, len(unit) - 1, min(len(unit), LIST_SAMPLE)).astype(int)]
        entered = Lists(some, math.isqrt(len(unit)), cosine, MEETING_INSIDE).entered(rough)
    earlier = _earlier_lists(group["lists"], home)
    met = np.concatenate([earlier, np.zeros((len(unit), entered.shape[1] // 8 + 1), "u1")], axis=1)
    nodes, node = np.unique(ids, return_inverse=True)
    labels, links = np.arange(len(nodes)), np.zeros(len(nodes), "i8")
    for n in range(entered.shape[1]):
        inside = np.flatnonzero(entered[:, n])
        coded, near_enough = codes[:, inside], limit[inside]
        for at in range(0, len(inside), QUERIES_AT_ONCE):
            # Each pair is looked at once, from its earlier vector.
            j, i = np.nonzero(quantiser.looked_up(rough[inside[at:at + QUERIES_AT_ONCE]], coded[:, at:], home) <= near_enough[at:])
            i, j = inside[at + i[i < j]], inside[at + j[i < j]]
            for k in range(0, len(i), PAIRS_AT_ONCE):
                a, b = i[k:k + PAIRS_AT_ONCE], j[k:k + PAIRS_AT_ONCE]
                near = (np.einsum("nd,nd->n", unit[a], unit[b]) >= cosine) & (ids[a] != ids[b]) & ((row == column) | (share[a] != share[b]))
                a, b = a[near], b[near]
                new = ~(met[a] & met[b]).any(axis=1)
                a, b = a[new], b[new]
                np.add.at(links, node[a], copies[b])
                np.add.at(links, node[b], copies[a])
                merge_labels(labels, node[a], node[b])
        met[inside, earlier.shape[1] + n // 8] |= 1 << n % 8
    joined, counted = np.flatnonzero(labels != np.arange(len(nodes))), np.flatnonzero(links)
    return pd.DataFrame({"a": np.concatenate([nodes[joined], nodes[counted]]),
                         "b": np.concatenate([nodes[labels[joined]], nodes[counted]]),
                         "links": np.concatenate([np.zeros(len(joined), "i8"), links[counted]])})


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other rows with at least this cosine, and ``component_id`` is the smallest
    ``vec_id`` that links lead to.  A vector that is null, zero, or holds null or non-finite numbers
    links with nothing.  Vectors of different lengths don't link; each length is searched by itself.
    Equal vectors are searched once.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(sound & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    # Two hashes stand for a vector wherever its numbers aren't needed, so that these are shuffled only for the search.
    key = [F.when(sound & F.col("vec_id").isNotNull(), h) for h in (F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))]
    rows = vectors.select("vec_id", key[0].alias("key"), key[1].alias("key2"))
    sizes = usable.groupBy(F.size("embedding").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(F.xxhash64("embedding")).alias("count")).where("rows > 1").orderBy("size").collect()
    found = vectors.sparkSession.createDataFrame([], "a long, b long, links long")
    for row in sizes:
        found = found.union(_search_all(usable.where(F.size("embedding") == row["size"]), row["count"], cosine))
    links = found.where("a = b").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("a <> b").select("a", "b")).withColumnRenamed("node", "first")
    distinct = rows.where("key is not null").groupBy("key", "key2").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    known = distinct.join(links, "first", "left").join(roots, "first", "left").select(
        "key", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "first").alias("component_id"))
    return rows.join(known, ["key", "key2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _search_all(vectors: DataFrame, count: int, cosine: float) -> DataFrame:
    """``a, b, links`` among about ``count`` different vectors (``vec_id, embedding``) of the same length (see ``_search``)."""
    number = "f8" if vectors.schema["embedding"].dataType.elementType == DoubleType() else "f4"
    order = F.xxhash64("embedding")
    some = vectors.where(F.pmod(order, F.lit(1 << 30)) <= int((1 << 30) * min(1.0, 1.2 * SAMPLE / max(count, 1))))
    sample = some.select("embedding").distinct().orderBy(order).limit(SAMPLE).toPandas()
    known = _unit(np.stack(sample["embedding"].to_numpy())).astype("f4")
    lists = Lists(known, max(FEWEST_LISTS, count // LIST_ROWS), cosine, MEETING)
    quantiser = ProductQuantiser(known, lists.centres)

    @F.pandas_udf("vector binary, lists array<int>")
    def place(x: pd.Series) -> pd.DataFrame:
        parts = []
        for at in range(0, len(x), ROWS_AT_ONCE):
            given = np.stack(x.iloc[at:at + ROWS_AT_ONCE].to_numpy()).astype(number)
            parts.append(pd.DataFrame({"vector": [v.tobytes() for v in given],
                                       "lists": [np.flatnonzero(n).astype("i4") for n in lists.entered(_unit(given).astype("f4"))]}))
        return pd.concat(parts, ignore_index=True)

    distinct = vectors.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    placed = distinct.select("first", "copies", place("embedding").alias("p")).select("first", "copies", "p.*")
    # A long list is dealt into shares, and each two shares meet in a task of their own.
    shares = F.array(*[F.lit(max(1, math.ceil(share * count / LIST_CHUNK))) for share in lists.shares.tolist()])
    entered = placed.select("*", F.explode("lists").alias("list")).withColumn("shares", F.get(shares, F.col("list")))
    dealt = entered.withColumn("share", F.pmod(F.xxhash64("first"), F.col("shares")).cast("int"))
    meeting = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).select(
        "list", F.least("share", "other").alias("row"), F.greatest("share", "other").alias("column"), "share", "first", "copies", "vector", "lists")
    return saved(meeting.groupBy("list", "row", "column").applyInPandas(
        lambda group: _search(group, quantiser, cosine, number), "a long, b long, links long"), "vector-links")
