"""Removing long passages that occur more than once, exactly and byte by byte.

A run-length index finds the repeats: the Burrows-Wheeler transform of the text, cut into runs of
equal characters, with the text positions of the runs' ends.  Inside a run, a suffix and its
neighbour in sorted order are preceded by the same byte, so their match is the rest of a longer
one that starts a byte earlier.  Only matches at the ends of runs have to be measured; the others
follow by streaming through the text, where each loses one byte per step.

An index over a whole corpus would not fit a task, so the texts are first brought together by what
they share.  Of all 32-byte sequences in a passage of the wanted length, the one with the smallest
hash is its anchor, and equal passages have equal anchors.  Passages around an anchor that occurs
once are unique.  Where all surroundings of an anchor are equal, they are repeats.  Only texts
around the other anchors are indexed, and those of one anchor always together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import own_names, row_key, saved, with_group_size

LENGTH = 400
ANCHOR = 32
#: An index takes in anchors up to this many bytes of text.
INDEX_BYTES = 1_000_000
#: An anchor with more different surroundings is settled by hashes of whole passages instead.
CROWDED = 8192
LOW_HALF = np.uint64(0xFFFFFFFF)
BYTE_HASHES = np.random.default_rng(7).integers(1, 2**64, 256, "u8")


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` neighbouring bytes, put together from powers of two."""
    level, width, total, covered = BYTE_HASHES[data], 1, None, 0
    while True:
        if size & width:
            part = level[covered:]
            total = part if total is None else total[:len(part)] * np.uint64(0x9E3779B97F4A7C15) + part
            covered += width
        if covered == size:
            total = total[:len(data) - size + 1]
            total = (total ^ total >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            return total ^ total >> np.uint64(32)
        level = level[:-width] * np.uint64(2 * width + 0x5851F42D4C957F2D) + level[width:]
        width *= 2


def anchors(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``hash, first, last``: the anchors, and which passages (by start) have each."""
    hashes = rolling_hashes(data, ANCHOR)
    low = hashes & ~LOW_HALF | LOW_HALF - np.arange(len(hashes), dtype="u8")  # the last place wins a tie
    width, span = 1, length - ANCHOR + 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if span > width:
        low = np.minimum(low[:width - span], low[span - width:])
    place = LOW_HALF - (low & LOW_HALF)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return hashes[place[first].astype("i8")].view("i8"), first, np.append(first[1:], len(place)) - 1


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """The suffix array of ``text``, whose last symbol occurs once, by doubling the compared length."""
    size = len(text)
    order = np.argsort(text, kind="stable").astype("i4")  # an index has a few million places at most
    rank, width = np.empty(size, "i4"), 1
    key, slots = text[order], np.arange(size, dtype="i4")
    while True:
        start = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        length = np.diff(np.append(start, len(key)))
        rank[order[slots]] = np.repeat(slots[start], length)
        slots = slots[np.repeat(length > 1, length)]
        if not len(slots):
            return order
        open_ = order[slots]
        key = rank[open_].astype("i8") * size + rank[np.minimum(open_ + width, size - 1)]
        by_key = np.argsort(key, kind="stable")
        order[slots], key = open_[by_key], key[by_key]
        width *= 2


def matching_statistics(texts: list[bytes]) -> np.ndarray:
    """For every byte of the joined ``texts``: how far the text from there on also stands elsewhere."""
    data = np.frombuffer(b"".join(t + b"\0" for t in texts) + b"\0" * 8, "u1")
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    size = int(ends[-1]) + 1
    text = data[:size].astype("i4") + len(texts)
    text[ends] = np.arange(len(texts))  # every text ends in a symbol of its own
    order = sort_suffixes(text)
    before = text[order - 1]
    run = np.flatnonzero(before[1:] != before[:-1])
    a, b = order[run], order[run + 1]  # the end of a run and the start of the next
    del text, order, before
    end = np.repeat(ends.astype("i4"), np.diff(np.concatenate(([-1], ends))))
    most = np.minimum(end[a] - a, end[b] - b)
    match, open_ = np.zeros(len(run), "i4"), np.arange(len(run))
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    words = np.ascontiguousarray(eight).view("<u8")[:, 0]
    while len(open_):
        at = match[open_]
        differ = words[a[open_] + at] ^ words[b[open_] + at]
        low = differ & (~differ + np.uint64(1))
        match[open_] += np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8).astype("i4")
        open_ = open_[(differ == 0) & (match[open_] < most[open_])]
    match = np.minimum(match, most)
    reach = np.arange(size, dtype="i4")
    np.maximum.at(reach, a, a + match)
    np.maximum.at(reach, b, b + match)
    return np.maximum.accumulate(reach) - np.arange(size, dtype="i4")


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of true values."""
    edge = np.diff(np.concatenate(([0], flags.astype("i1"), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def _once_per_text(found: pd.DataFrame) -> pd.DataFrame:
    """Keep equal surroundings once per text, with their number as ``times``.

    A text that goes on repeating one phrase has the same surroundings at every turn.  All their
    passages are repeats, whatever other texts hold: rows with zero ``times`` give their ranges.
    """
    same = ["key", "anchor", "content"]
    again = found.duplicated(same, keep=False).to_numpy()
    once = found[~again].assign(times=1)
    if not again.any():
        return once
    found = found[again]
    kept = found.drop_duplicates(same).merge(found.groupby(same).size().rename("times").reset_index(), on=same)
    key, first, last = (found[c].to_numpy() for c in ("key", "first", "last"))
    start = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (first[1:] != last[:-1] + 1))))
    end = np.append(start[1:], len(key)) - 1
    ranges = pd.DataFrame({"key": key[start], "anchor": 0, "content": 0, "first": first[start], "last": last[end], "times": 0})
    return pd.concat([once, kept, ranges])


def _occurrences(docs: DataFrame, length: int) -> DataFrame:
    """``key, anchor, content, first, last, times`` of every anchor; ``content`` hashes its surroundings."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [[np.empty(0, "i8")] for _ in range(5)]
            for key, text in zip(frame["key"], frame["text"], strict=True):
                data = text.encode()
                if len(data) < length:
                    continue
                anchor, first, last = anchors(np.frombuffer(data, "u1"), length)
                content = np.fromiter((xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(
                    first.tolist(), (last + length).tolist(), strict=True)), "u8", len(first)).view("i8")
                for column, values in zip(rows, (np.full(len(first), key), anchor, content, first, last), strict=True):
                    column.append(values)
            yield _once_per_text(pd.DataFrame(dict(zip(("key", "anchor", "content", "first", "last"), map(np.concatenate, rows), strict=True))))

    return docs.where(F.octet_length("text") >= length).select("key", "text").mapInPandas(
        find, "key long, anchor long, content long, first long, last long, times long")


def _surroundings(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes around each wanted anchor, or a hash of each passage if the anchor is crowded."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["anchor", "key", "first", "alone", "bytes"]
        for frame in frames:
            for text, key, places in zip(frame["text"], frame["key"], frame["places"], strict=True):
                data, rows = text.encode(), []
                for place in places:
                    first, part = place["first"], data[place["first"]:place["last"] + length]
                    if place["crowded"]:
                        hashes = rolling_hashes(np.frombuffer(part, "u1"), length).view("i8")
                        rows += [(h, key, first + n, True, None) for n, h in enumerate(hashes.tolist())]
                    else:
                        rows.append((place["anchor"], key, first, place["alone"], part))
                yield pd.DataFrame(rows, columns=names)

    places = wanted.groupBy("key").agg(F.collect_set(F.struct("anchor", "first", "last", "alone", "crowded")).alias("places"))
    return docs.select("key", "text").join(places, "key").mapInPandas(
        cut, "anchor long, key long, first long, alone boolean, bytes binary")


def _indexed(around: DataFrame, length: int) -> DataFrame:
    """``key, first, last``: repeated passages among the surroundings that occur once as a whole."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for frame in (f for f in frames if len(f)):
            cuts = np.flatnonzero(frame["anchor"].to_numpy()[1:] != frame["anchor"].to_numpy()[:-1]) + 1
            for part in np.split(np.arange(len(frame)), cuts):
                rows = frame.iloc[part]
                if size > INDEX_BYTES and waiting[-1]["anchor"].iloc[-1] != rows["anchor"].iloc[0]:
                    yield repeated(pd.concat(waiting))
                    waiting, size = [], 0
                waiting.append(rows)
                size += sum(map(len, rows["bytes"]))
        if waiting:
            yield repeated(pd.concat(waiting))

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        starts = np.cumsum([0, *(len(b) + 1 for b in rows["bytes"])])
        first, last = _ranges(matching_statistics(rows["bytes"].tolist()) >= length)
        row = np.searchsorted(starts, first, side="right") - 1  # no passage crosses the end of a text
        shift = rows["first"].to_numpy()[row] - starts[row]
        found = pd.DataFrame({"key": rows["key"].to_numpy()[row], "first": first + shift, "last": last + shift})
        return found[rows["alone"].to_numpy(bool)[row]]

    return around.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(search, "key long, first long, last long")


def repeated_passages(keyed: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key, first, last``: ranges of byte positions at which a repeated passage of ``length`` starts."""
    found = saved(_occurrences(keyed, length), "anchors")
    within = found.where("times = 0").select("key", "first", "last")
    seen = found.where("times > 0")
    by_content = seen.groupBy("anchor", "content").agg(
        F.sum("times").alias("copies"), F.min(F.struct("key", "first", "last")).alias("at"))
    copied = by_content.where("copies > 1").select("anchor", "content")
    equal = seen.join(copied, ["anchor", "content"], "left_semi").select("key", "first", "last")
    # An anchor may have very many surroundings, and a passage around it very many places.
    wanted = with_group_size(by_content, ["anchor"], "content", "contents").where("contents > 1").select(
        "anchor", "at.*", (F.col("copies") == 1).alias("alone"), (F.col("contents") > CROWDED).alias("crowded"))
    around = saved(_surroundings(keyed, wanted, length), "surroundings")
    passages = with_group_size(around.where("bytes is null"), ["anchor"], "key", "count")
    single = passages.where("count > 1").select("key", "first", F.col("first").alias("last"))
    return within.union(equal).union(_indexed(around.where("bytes is not null"), length)).union(single)


@own_names
def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``removed`` (byte ranges ``start, end``, end exclusive) and ``kept`` (the other bytes).

    A byte goes if a passage of ``length`` bytes that covers it also starts anywhere else, in another
    row or the same.  All copies go, repeated rows included.  ``docs`` needs ``doc_id`` and ``text``;
    a null text counts as empty.  Existing columns of the new names are replaced.
    """
    docs = docs.drop("removed", "kept")
    keyed = docs.withColumn("_key", row_key("doc_id", "text"))
    starts = saved(repeated_passages(keyed.select(F.col("_key").alias("key"), "text"), length), "repeats")
    by_row = starts.groupBy(F.col("key").alias("_key")).agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("_starts"))

    @F.pandas_udf("removed array<struct<start:bigint,end:bigint>>, kept binary")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, starts in zip(texts, ranges, strict=True):
            data, spans = (text or "").encode(), []
            for r in starts if starts is not None else ():
                first, end = r["first"], r["last"] + length
                if spans and first <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": first, "end": end})
            kept, at = [], 0
            for span in spans:
                kept.append(data[at:span["start"]])
                at = span["end"]
            rows.append((spans, b"".join([*kept, data[at:]])))
        return pd.DataFrame(rows, columns=["removed", "kept"])

    return (keyed.join(by_row, "_key", "left").withColumn("_cut", cut("text", "_starts"))
            .select(*docs.columns, F.col("_cut.removed").alias("removed"), F.col("_cut.kept").alias("kept")))
