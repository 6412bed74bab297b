"""Packing tokenised documents into training sequences.

Documents are cut at the sequence length, so every piece has one of a few thousand lengths, and the
number of pieces of each length is all that a packing depends on.  Pieces over a third of the
capacity pair up first, the longest with the longest that fits, as no sequence holds three of them.
The shorter ones then go, longest first, where they leave the smallest gap.  The plan is made for
all pieces of a length at once, and every piece finds its place by its number among its length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.numbering import number_within
from shelfwise.llm.storage import own_names

CAPACITY = 4096
END_ID = 1
#: Texts between spaces whose token ids a worker remembers.
REMEMBERED = 800_000
MARKS = ".,;:!?"
#: Byte-level vocabularies write the bytes without a visible sign as the characters from 256 on.
BYTE_SIGNS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}
TEXTS_AT_ONCE = 64


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, ids``: every document's token ids, cut into pieces of ``capacity``.

    ``ids`` are little-endian unsigned 32-bit integers; ``end_id`` closes each document, so that a
    null or empty text has one token.  The tokenizer has to be one that lower-cases, drops white space
    and encodes each word by itself; then what stands between spaces is encoded once and remembered.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer, known = Tokenizer.from_str(model.value), {}

        def encode(new: set[str]) -> None:
            """Remember the ids of ``new`` texts; a word's ids don't depend on marks that follow it."""
            parts = {text: text.rstrip(MARKS) for text in new}
            parts = {text: word if word[-1:].isalpha() else text for text, word in parts.items()}
            needed = {p for text, word in parts.items() for p in (word, text[len(word):]) if p not in known}
            plain = {p for p in needed if p.isalpha() and "Σ" not in p}  # its lower case depends on what follows
            for word in plain:
                low = word.lower() if word.isascii() else normalize("NFC", word).lower().encode().decode("latin-1").translate(BYTE_SIGNS)
                known[word] = np.array([t.id for t in tokenizer.model.tokenize(low)], "<u4").tobytes()
            rest = list(needed - plain)
            for part, code in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
                known[part] = np.array(code.ids, "<u4").tobytes()
            for text, word in parts.items():
                known[text] = known[word] + known[text[len(word):]] if word != text else known[word]

        end = np.array([end_id], "<u4").tobytes()
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                part = frame.iloc[at:at + TEXTS_AT_ONCE]
                split = [(text or "").replace("\n", " ").split(" ") for text in part["text"]]
                if len(known) > REMEMBERED:
                    known.clear()
                encode({chunk for chunks in split for chunk in chunks if chunk not in known})
                rows = []
                for doc_id, chunks in zip(part["doc_id"], split, strict=True):
                    ids = b"".join([known[c] for c in chunks]) + end
                    rows += [(doc_id, n, n * capacity, ids[b:b + 4 * capacity])
                             for n, b in enumerate(range(0, len(ids), 4 * capacity))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "ids"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, "doc_id long, piece int, start long, ids binary")


def token_count() -> Column:
    """The ``length`` in tokens of a piece's ``ids``."""
    return (F.octet_length("ids") / 4).cast("long").alias("length")


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``length, first, last, each, sequence, offset``.

    Pieces ``first`` to ``last`` of a length fill neighbouring sequences from ``sequence`` on,
    ``each`` of them one after another from ``offset``.  The plan's size depends on the number of
    lengths, not of pieces.
    """
    left, plan, used, sequences = dict(counts), [], defaultdict(int), 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by gap: first sequence, number of sequences
    open_gaps: list[int] = []

    def place(length: int, each: int, sequence: int, number: int, gap: int, pieces: int | None = None) -> None:
        pieces = each * number if pieces is None else pieces
        plan.append((length, used[length], used[length] + pieces - 1, each, sequence, capacity - gap))
        used[length] += pieces
        left[length] -= pieces

    def leave(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if not gaps[gap]:
                insort(open_gaps, gap)
            gaps[gap].append((sequence, number))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        fits = bisect_right(large, capacity - length) - 1
        if fits == len(large) - 1 and left[length] == 1:
            fits -= 1
        partner = large[fits] if fits >= 0 else None
        number = left[length] // 2 if partner == length else min(left[length], left.get(partner, left[length]))
        place(length, 1, sequences, number, capacity)
        if partner is not None:
            place(partner, 1, sequences, number, capacity - length)
        leave(capacity - length - (partner or 0), sequences, number)
        sequences += number
        large = [n for n in large if left[n]]
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                number = -(-left[length] // (capacity // length))
                leave(capacity, sequences, number)
                sequences += number
                continue
            gap = open_gaps[at]
            sequence, number = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps.pop(at)
            each = gap // length
            full = min(number, left[length] // each)
            if full:
                place(length, each, sequence, full, gap)
                leave(gap - each * length, sequence, full)
            else:
                full, each = 1, left[length]
                place(length, each, sequence, 1, gap)
                leave(gap - each * length, sequence, 1)
            leave(gap, sequence + full, number - full)
    return plan


@own_names
def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id, piece, length``; 1 to ``capacity``).

    ``pieces`` is read more than once, so it should be a stored table.  Only the number of pieces of
    each length comes to the driver, at most ``capacity`` numbers, and the plan that is broadcast
    has a few rows for each length.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {int(r["length"]): r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        pd.DataFrame(packing_plan(counts, capacity), columns=["_length", "_first", "_last", "_each", "_sequence", "_offset"], dtype="int64"),
        "_length long, _first long, _last long, _each long, _sequence long, _offset long")
    ranked = number_within(pieces, "length", ["doc_id", "piece"], "_rank", slices=64)
    nth = F.col("_rank") - F.col("_first")
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_first"), F.col("_last")))
            .withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_each")))
            .withColumn("offset", F.col("_offset") + nth % F.col("_each") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))
