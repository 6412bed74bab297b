"""Mixing the sources of a corpus to target weights.

The mix has as many words as the corpus.  It is cut into blocks of equally many words, and the
Sainte-Laguë method hands the blocks to the sources: each goes to the source with the highest quotient
of its target and twice its blocks so far plus one.  As the method only ever adds blocks, the first
part of them fills the first training shard, the next the second, and every shard has whole blocks in
the right proportions.

A source's documents are put in an order that depends on a seed and read round and round.  Its blocks
are cut from that stream one after another, so a source that has to give more than it has repeats all
its documents equally often before any comes once more.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import saved

#: A source gives at most so many times its own words.
MOST_REPEATS = 3
SLICES = 4096


def word_count(text: str = "text"):
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
                   most: int = MOST_REPEATS) -> dict[str | None, Fraction]:
    """Share the sum of ``sizes`` by weight.  No target is above ``most`` times its source's size; the
    others share what is left over, again by weight."""
    left, open_, targets = Fraction(sum(sizes.values())), dict(sizes), {}
    while open_:
        total = sum(Fraction(weights[s]) for s in open_)
        share = {s: left * Fraction(weights[s]) / total for s in open_}
        full = [s for s in open_ if share[s] > most * sizes[s]]
        if not full:
            return targets | share
        for s in full:
            targets[s] = Fraction(most * open_.pop(s))
            left -= targets[s]
    return targets


def apportion(targets: list[Fraction], blocks: int, most: list[int]) -> list[int]:
    """Whole blocks for each target by the highest quotients ``target / (2 * blocks + 1)``.

    A target takes at most ``most`` blocks.  Of equal quotients the earlier one wins.
    """
    total = sum(targets)
    if not total:
        return [0] * len(targets)
    given = [min(m, int(t * blocks / total + Fraction(1, 2))) for t, m in zip(targets, most, strict=True)]
    while sum(given) > blocks:
        last = min((n for n in range(len(given)) if given[n]), key=lambda n: (targets[n] / (2 * given[n] - 1), -n))
        given[last] -= 1
    while sum(given) < blocks:
        room = [n for n in range(len(given)) if given[n] < most[n] and targets[n]]
        if not room:
            break
        given[max(room, key=lambda n: (targets[n] / (2 * given[n] + 1), -n))] += 1
    return given


def mix_sources(docs: DataFrame, weights, shards: int = 8, block: int | None = None, most: int = MOST_REPEATS,
                seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, parts`` for every row of ``docs`` (``doc_id, source, text``).

    ``weights`` gets the sources, sorted with null last, and returns a weight for each.  ``parts`` lists
    what the mix takes of a document: ``shard`` and the words from ``start`` up to ``end``, counted from
    0; a word that it takes twice is in two parts.  ``block`` is the number of words in a block, by
    default a thousandth of the smallest target.  The same rows and seed give the same mix.  Null and
    empty texts have size 0 and no parts, a null source is a source, repeated rows count each, and other
    columns of ``docs`` are left out.  One row per source comes to the driver.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = saved(docs.select("doc_id", "source", word_count().alias("size"), order.alias("order")), "sizes")
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = source_targets(sizes, dict(zip(sources, weights(sources), strict=True)), most)
    if block is None:
        block = max(1, int(min((t for t in targets.values() if t), default=0)) // 1000)
    blocks, limits = sum(sizes.values()) // block, [most * sizes[s] // block for s in sources]
    quotas = [apportion([targets[s] for s in sources], blocks * n // shards, limits) for n in range(shards + 1)]
    plan = spark.createDataFrame(
        [(n, s, sizes[s], float(targets[s]), [q[n] * block for q in quotas]) for n, s in enumerate(sources)],
        "nth int, source string, source_size long, target double, shard_ends array<long>")

    # A source's documents are numbered by words, slice by slice, so that no task gets a whole source.
    sliced = (rows.withColumnRenamed("source", "of").join(F.broadcast(plan), F.col("of").eqNullSafe(F.col("source"))).drop("of")
              .withColumn("slice", F.shiftright("order", 64 - SLICES.bit_length() + 1)))
    earlier = Window.partitionBy("nth").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    first = (sliced.groupBy("nth", "slice").agg(F.sum("size").alias("words"))
             .select("nth", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("first")))
    inside = Window.partitionBy("nth", "slice").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sliced.withColumn("end", F.sum("size").over(inside)).join(first, ["nth", "slice"]).withColumn(
        "start", F.col("first") + F.col("end") - F.col("size"))

    def taken(reading, shard):
        """What a shard takes of the document while the source is read for the nth time."""
        offset = reading * F.col("source_size") + F.col("start")
        return F.struct(shard.cast("int").alias("shard"), F.greatest(F.lit(0), F.get("shard_ends", shard) - offset).alias("start"),
                        F.least("size", F.get("shard_ends", shard + 1) - offset).alias("end"))

    parts = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda reading: F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: taken(reading, shard))))
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         F.filter(parts, lambda p: p["start"] < p["end"]).alias("parts"))
