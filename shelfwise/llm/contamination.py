"""Finding benchmark passages in documents by winnowing.

Words are hashed in overlapping groups of five.  Of every six neighbouring hashes the smallest is
kept (the last one on ties).  Ten shared words hold six shared groups, so document and benchmark
keep the same one of them, at the same place.  Joining the kept hashes gives the alignments worth
checking; along each, the words themselves are compared, which extends the hit to all it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import bound, own_names, row_key, saved

GROUP, NEIGHBOURS = 5, 6
WINDOW = GROUP + NEIGHBOURS - 1
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOW_HALF = 0xFFFFFFFF


def words(text: Column) -> Column:
    """Runs of digits, Latin letters and all characters beyond ASCII; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS, -1), "")


def folded(text: Column) -> Column:
    """Lower case in all alphabets: equal wherever texts with lower-cased A-Z are, and fast.

    The capital sigma goes first, as its lower case depends on what stands around the word.
    """
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def fingerprints(tokens: Column, short: list[int]) -> Column:
    """``place, hash`` of the kept word groups, and of all groups of each length in ``short``.

    ``short`` has the lengths of benchmark items under ten words, which winnowing does not promise
    to find.
    """
    count = F.size(tokens)
    # The hash's upper half, then the place counted down: the minimum is the smallest hash's last place.
    groups = F.transform(F.sequence(F.lit(1), count - GROUP + 1), lambda i: F.shiftleft(F.shiftright(
        F.xxhash64(F.slice(tokens, i, GROUP)), 32), 32) + (F.lit(LOW_HALF) - i))
    kept = bound(groups, lambda g: F.array_distinct(F.transform(
        F.sequence(F.lit(1), count - WINDOW + 1),
        lambda i: (F.lit(LOW_HALF) - F.array_min(F.slice(g, i, NEIGHBOURS)).bitwiseAND(F.lit(LOW_HALF))).cast("int"))))

    def hashed(places: Column, length: int) -> Column:
        return F.transform(places, lambda i: F.struct((i - 1).alias("place"), F.xxhash64(F.slice(tokens, i, length)).alias("hash")))

    none = F.array().cast("array<struct<place:int,hash:bigint>>")
    return F.concat(F.when(count >= WINDOW, hashed(kept, GROUP)).otherwise(none), *[
        F.when(count >= n, hashed(F.sequence(F.lit(1), count - n + 1), n)).otherwise(none) for n in short])


def _hits(tokens: Column, match: Column) -> Column:
    """``item_id, places``: the document's words inside the item's windows on one alignment."""
    item, shift = match["words"], match["shift"]
    window = F.least(F.lit(WINDOW), F.size(item))
    same = F.transform(item, lambda w, j: F.coalesce(F.translate(F.get(tokens, shift + j), UPPER, LOWER) == w, F.lit(False)))
    starts = bound(same, lambda e: F.filter(F.sequence(F.lit(0), F.size(e) - window),
                                            lambda s: ~F.array_contains(F.slice(e, s + 1, window), False)))
    return F.struct(match["item_id"].alias("item_id"), F.array_distinct(F.flatten(F.transform(
        starts, lambda s: F.sequence(shift + s, shift + s + window - 1)))).alias("places"))


@own_names
def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (places of the words inside benchmark windows) and ``items``.

    A window is ten consecutive words of an item, or a whole item of fewer.  ``docs`` needs
    ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``.  Null or wordless texts
    match nothing; repeated rows and items count like others; an item without an id marks words
    but is not listed in ``items``.  Columns of the new names are replaced.
    """
    docs = docs.drop("n_words", "hit_words", "items")
    items = benchmark.select("item_id", words(F.translate("text", UPPER, LOWER)).alias("words"),
                             words(folded(F.col("text"))).alias("folded")).where(F.size("words") > 0)
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    short = sorted(r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())
    known = items.select("item_id", "words", F.explode(fingerprints(F.col("folded"), short)).alias("f")).where(
        (F.size("words") >= WINDOW) | (F.col("f.place") == 0)).select(
        "item_id", "words", F.col("f.place").alias("item_place"), F.col("f.hash").alias("hash"))
    keyed = docs.withColumn("_key", row_key("doc_id", "text"))
    seen = (keyed.select("_key", words(folded(F.col("text"))).alias("folded"))
            .select("_key", F.explode(fingerprints(F.col("folded"), short)).alias("f"))
            .select("_key", F.col("f.place").alias("place"), F.col("f.hash").alias("hash")))
    matches = saved(
        seen.join(known, "hash")
        .groupBy("_key").agg(F.collect_set(F.struct(
            "item_id", "words", (F.col("place") - F.col("item_place")).alias("shift"))).alias("_matches")),
        "benchmark-matches")
    hits = F.filter(F.transform("_matches", lambda m: _hits(F.col("_words"), m)), lambda h: F.size(h["places"]) > 0)
    # The same plan at every size: the matches grow with the documents and are not for broadcasting.
    return (keyed.join(matches.hint("merge"), "_key", "left")
            .withColumn("_words", words(F.col("text")))
            .withColumn("_hits", F.coalesce(hits, F.array().cast(f"array<struct<item_id:{id_type},places:array<int>>>")))
            .select(*docs.columns, F.size("_words").cast("long").alias("n_words"),
                    F.array_distinct(F.flatten("_hits.places")).alias("hit_words"),
                    F.array_compact(F.array_distinct("_hits.item_id")).alias("items")))
