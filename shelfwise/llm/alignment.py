"""Aligning the tokens that two tokenizers make of the same text.

The places where a token of both ends cut a text into groups, and every token of one side is linked
to the tokens of the other side in its group.  The cuts are found by divide and conquer: of a stretch
of text, a shared end near the middle is looked up by bisection, and both halves are cut the same
way.  A stretch without a shared end is a group.

Neither tokenizer joins a letter to a mark or space after it, or anything visible to a space or line
break after it, so these places are shared ends in every text.  What stands between them is encoded
and aligned once and remembered.
"""

from __future__ import annotations

import base64
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import saved

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space and a word of Latin letters, or all up to the next space or line break after something visible.
CHUNK = re.compile(r"\s*[A-Za-zÀ-ÖØ-öø-ɏ]+(?!\w)|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
TEXTS_AT_ONCE = 64
#: Chunks up to ``SHORT`` characters that a worker remembers.
REMEMBERED, SHORT = 300_000, 64
#: Linked pairs that are looked up in every task; the rarer ones are joined.
FREQUENT = 500_000


def shared_cuts(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups ``(a from, a to, b from, b to)`` between the ends that ``a`` and ``b`` share.

    Both list the ascending ends of a text's tokens, and their last ends are equal.
    """
    groups, stretches = [], [(0, len(a), 0, len(b))]
    while stretches:
        a0, a1, b0, b1 = stretch = stretches.pop()
        inner = a1 - a0 - 1
        if not inner or b1 - b0 == 1:
            groups.append(stretch)
            continue
        middle = a0 + (inner - 1) // 2
        for step in range(inner):
            at = middle + (step + 1) // 2 if step % 2 else middle - step // 2
            found = bisect_left(b, a[at], b0, b1 - 1)
            if found < b1 - 1 and b[found] == a[at]:
                stretches.append((at + 1, a1, found + 1, b1))
                stretches.append((a0, at + 1, b0, found + 1))
                break
        else:
            groups.append(stretch)
    return groups


def align_tokens(docs: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """``doc_id, groups, n_a, n_b, n_groups, pairs, times`` for every row of ``docs`` (``doc_id, text``).

    A is the byte-level tokenizer of ``ranks_file`` (tokens in base64 with their ids) and reads the text
    after a space; B is the SentencePiece model of ``pieces_file``, which adds that space itself.
    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``.  ``pairs`` are the distinct linked
    ids, ``a * 2**32 + b``, and ``times`` says how often each is linked.  The strings of special tokens
    are plain text.  A null or empty text has no groups, nor has one whose bytes a tokenizer changes.
    Other columns of ``docs`` are left out, and repeated rows are aligned each.
    """
    context = docs.sparkSession.sparkContext
    with open(ranks_file, "rb") as ranks, open(pieces_file, "rb") as pieces:
        models = context.broadcast((ranks.read(), pieces.read()))

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, models.value[0].splitlines())}
        a_model = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        b_model = sentencepiece.SentencePieceProcessor(model_proto=models.value[1])
        b_bytes = [bytes([int(piece[3:5], 16)]) if b_model.is_byte(n) else piece.replace("▁", " ").encode()
                   for n, piece in enumerate(map(b_model.id_to_piece, range(b_model.get_piece_size())))]
        a_size, b_size = {rank: len(token) for token, rank in ranks.items()}.__getitem__, [*map(len, b_bytes)].__getitem__
        known: dict[str, tuple | None] = {}

        def aligned(chunk: str, a: list[int], b: list[int]) -> tuple | None:
            if b"".join(map(b_bytes.__getitem__, b)) != chunk.encode():
                return None
            a_ends, b_ends = [*accumulate(map(a_size, a))], [*accumulate(map(b_size, b))]
            groups, pairs = [], []
            for a0, a1, b0, b1 in shared_cuts(a_ends, b_ends):
                if a1 - a0 == b1 - b0 == 1:
                    groups.append(f"{a[a0]}|{b[b0]}")
                    pairs.append((a[a0] << 32) + b[b0])
                    continue
                left, right = a[a0:a1], b[b0:b1]
                groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
                pairs += [(m << 32) + n for m in left for n in right]
            return ";".join(groups), len(a), len(b), len(groups), array("q", pairs).tobytes()

        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                part = frame.iloc[at:at + TEXTS_AT_ONCE]
                split = [CHUNK.findall(" " + text) if text else [] for text in part["text"]]
                new = list({chunk for chunks in split for chunk in chunks if chunk not in known})
                # The model puts a space before every text.  Behind a null character it stands apart.
                coded = b_model.encode(["\0" + chunk for chunk in new], num_threads=1)
                fresh = {chunk: aligned(chunk, a_model.encode_ordinary(chunk), b[2:]) for chunk, b in zip(new, coded, strict=True)}
                known.update(fresh)
                rows = []
                for doc_id, chunks in zip(part["doc_id"], split, strict=True):
                    found = [known[chunk] for chunk in chunks]
                    if not found or None in found:
                        rows.append((doc_id, None, 0, 0, 0, [], []))
                        continue
                    groups, n_a, n_b, n_groups, pairs = zip(*found, strict=True)
                    pairs, times = np.unique(np.frombuffer(b"".join(pairs), "i8"), return_counts=True)
                    rows.append((doc_id, ";".join(groups), sum(n_a), sum(n_b), sum(n_groups), pairs, times))
                yield pd.DataFrame(rows, columns=["doc_id", "groups", "n_a", "n_b", "n_groups", "pairs", "times"]).astype({"doc_id": "Int64"})
                if len(known) > REMEMBERED:
                    known = {chunk: known[chunk] for chunks in split for chunk in chunks}  # the common ones are among them
                for chunk in fresh:
                    if len(chunk) > SHORT:
                        del known[chunk]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        align, "doc_id long, groups string, n_a long, n_b long, n_groups long, pairs array<long>, times array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: how many rows of ``aligned`` link the pair, and whether no pair of its A id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    counts = saved(counts.withColumn("a", F.shiftright("pair", 32)), "link-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return saved(counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "links")


def score_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_links``, ``n_best`` and ``count_sum``.

    ``aligned`` is a stored table.  ``count_sum`` adds up, over all links of a row, how many rows link
    the same pair; ``n_best`` counts the links that no other pair of their A id beats.  Up to
    ``frequent`` of the commonest pairs go to every task, so that only rows of rare pairs are shuffled.
    """
    spark = aligned.sparkSession
    links = link_counts(aligned)
    size = F.floor(F.log2("count")).cast("int")
    least, taken = 0, 0
    for row in links.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("pairs")).orderBy(F.desc("size")).collect():
        taken += row["pairs"]
        if taken > frequent:
            least = row["size"] + 1
            break
    common = links.where(size >= least).toPandas().sort_values("pair")
    table = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "count", "best")))

    @F.pandas_udf("n_best long, count_sum long, rare array<struct<pair:long,times:long>>")
    def look_up(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, counts, best = table.value
        rows = []
        for pair, n in zip(pairs, times, strict=True):
            at = np.searchsorted(known, pair)
            hit = at < len(known)
            hit[hit] = known[at[hit]] == pair[hit]
            at, often = at[hit], n[hit]
            rare = [{"pair": p, "times": t} for p, t in zip(pair[~hit].tolist(), n[~hit].tolist(), strict=True)]
            rows.append((int(often[best[at]].sum()), int((often * counts[at]).sum()), rare))
        return pd.DataFrame(rows, columns=["n_best", "count_sum", "rare"])

    others = [c for c in aligned.columns if c not in ("pairs", "times")]
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n)
    scored = saved(aligned.select(*others, n_links.alias("n_links"), look_up("pairs", "times").alias("found"),
                                  F.monotonically_increasing_id().alias("row")), "scored-links")
    rare = scored.select("row", F.inline("found.rare")).join(links, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("best"), F.sum(F.col("times") * F.col("count")).alias("sum"))
    return scored.join(rare, "row", "left").select(
        *others, "n_links", (F.col("found.n_best") + F.coalesce("best", F.lit(0))).alias("n_best"),
        (F.col("found.count_sum") + F.coalesce("sum", F.lit(0))).alias("count_sum"))
