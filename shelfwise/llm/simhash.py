"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Fingerprints link if they differ in at most three of their 64 bits.  Fifteen masks choose about half
of the bits each.  Every bit position has a non-zero code of four bits, and the mask of a non-zero
vector v keeps the positions whose code has an odd number of ones in common with v.  Any three codes
leave some v that has an even number in common with each, and that v's mask hides all three
positions.  So two fingerprints within three bits always agree under some mask.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components, merge_labels
from shelfwise.llm.storage import saved

BITS, RADIUS = 64, 3
SHINGLE = 3
#: Buckets with more fingerprints are split by masks over the bits that their own mask leaves free.
CROWDED = 2048
BLOCK = 512


def covering_masks(free: list[int]) -> list[int]:
    """15 masks over the bit positions ``free``; any three positions are hidden by one of them."""
    codes = {bit: 1 + n % 15 for n, bit in enumerate(free)}
    return [sum(1 << bit for bit, code in codes.items() if (code & v).bit_count() % 2) for v in range(1, 16)]


MASKS = covering_masks(list(range(BITS)))
FINER_MASKS = [[mask | finer for finer in covering_masks([b for b in range(BITS) if not mask >> b & 1])] for mask in MASKS]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def text_fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    A-Z count as lower case.  A shorter text is one shingle; without words the fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(
        starts[:count].tolist(), ends[size - 1:].tolist(), strict=True)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, fingerprint`` of every row."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def _links(key: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect, inside each run of equal keys, what links within ``radius`` connect."""
    labels = np.arange(len(values))
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))[:len(key)])
    ends = np.append(starts[1:], len(key))
    group_end = np.repeat(ends, ends - starts)
    small = np.repeat(ends - starts, ends - starts) <= 32
    rows = np.flatnonzero(small)
    for step in range(1, 32):
        rows = rows[rows + step < group_end[rows]]
        near = np.bitwise_count(values[rows] ^ values[rows + step]) <= radius
        merge_labels(labels, rows[near], rows[near] + step)
    for start, end in zip(starts[ends - starts > 32], ends[ends - starts > 32], strict=True):
        for at in range(start, end, BLOCK):
            block = values[at:min(at + BLOCK, end), None]
            i, j = np.nonzero(np.bitwise_count(block ^ values[None, at:end]) <= radius)
            merge_labels(labels, i + at, j + at)
    joined = np.flatnonzero(labels != np.arange(len(values)))
    return values[joined], values[labels[joined]]


def close_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints linked within ``radius`` (3 at most) bits.

    A bucket holds the fingerprints that agree under one mask.  Crowded buckets are split by finer
    masks, which leave at most 15 bits free and so bound what one group can hold.  From each bucket
    come only as many edges as connect it, not all its pairs.
    """
    if radius > RADIUS:
        raise ValueError(f"the masks cover at most {RADIUS} differing bits")
    table = F.explode(F.array(*[F.struct(F.lit(n).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("part"))
                                for n, m in enumerate(MASKS)]))
    buckets = distinct.select("fingerprint", table.alias("bucket")).select("fingerprint", "bucket.*")
    crowded = buckets.groupBy("table", "part").count().where(F.col("count") > CROWDED).select("table", "part", F.lit(True).alias("crowded"))
    finer = F.element_at(F.array(*[F.array(*[F.lit(_signed(m)) for m in masks]) for masks in FINER_MASKS]), F.col("table") + 1)
    split = buckets.join(crowded, ["table", "part"], "left").select(
        "fingerprint", F.explode(F.when(F.col("crowded"), F.transform(finer, lambda m, n: F.struct(
            (F.col("table") * 16 + n + 1).cast("int").alias("table"), F.col("fingerprint").bitwiseAND(m).alias("part"))))
            .otherwise(F.array(F.struct((F.col("table") * 16).cast("int").alias("table"), "part")))).alias("bucket")).select("fingerprint", "bucket.*")

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in (f for f in frames if len(f)):
            frame = frame if rest is None else pd.concat([rest, frame])
            last = (frame["table"] == frame["table"].iloc[-1]) & (frame["part"] == frame["part"].iloc[-1])
            yield edges(frame[~last])
            rest = frame[last]
        if rest is not None:
            yield edges(rest)

    def edges(frame: pd.DataFrame) -> pd.DataFrame:
        key = np.rec.fromarrays([frame["table"].to_numpy(), frame["part"].to_numpy()])
        a, b = _links(key, frame["fingerprint"].to_numpy(), radius)
        return pd.DataFrame({"a": a, "b": b})

    return (split.repartition("table", "part").sortWithinPartitions("table", "part")
            .mapInPandas(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to.  Null and wordless texts have
    fingerprint zero and link like any other; rows without a ``doc_id`` are kept and never name a
    component that has another row.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select(
        "fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` of each group of near-duplicates.

    Of rows that repeat a ``doc_id`` one stays; rows without a ``doc_id`` all stay.  Only the ids of
    rows to drop are joined to the texts.
    """
    found = saved(near_duplicates(docs, shingle, radius), "near-duplicates")
    surplus = found.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(saved(surplus.union(repeated), "dropped"), "doc_id", "left_anti")
    again = docs.join(saved(repeated, "repeated"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.select(*docs.columns).unionByName(again.select(*docs.columns))
