"""The corpus operators applied to whole tables, each reduced to a digest that is easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    alignment, contamination, language, mixing, packing, quality, repeats, reputation, secrets, sharding, simhash, vectors,
)
from shelfwise.llm.storage import read_table, saved

SHARDS = 24


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, and where they stand."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("secrets")).alias("spans"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents dealt to 24 shards by key, with the shard each would have among 25."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.shard_records(docs, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = contamination.find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL, by rule or else by its host's reputation."""
    return reputation.filter_urls(read_table(spark, sf_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "bad_share")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens, with a checksum of its token ids in place of the ids."""
    pieces = packing.token_pieces(read_table(spark, sf_dir, "documents"), tokenizer_file(tokenizer_dir))
    return packing.pack(saved(pieces.select("doc_id", "piece", "start", packing.token_count(), F.crc32("ids").alias("ids_crc32")), "pieces"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, which no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from heuristics that vote."""
    return quality.score_quality(read_table(spark, sf_dir, "documents")).select("doc_id", "quality", "kept")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's number of links, its group, and whether it stays as the group's first."""
    return vectors.near_vectors(read_table(spark, sf_dir, "embeddings")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur more than once."""
    found = repeats.remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"))


def aligned_tokenizers(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with a digest in place of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokens(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                     os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.coalesce(F.sha2("groups", 256), F.lit("")).alias("groups_sha256")
    stored = saved(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times"), "aligned")
    return alignment.score_links(stored).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def repeating_weights(sources: list[str | None]) -> list[int]:
    """Every first source weighs 5, every second 2, every third 1."""
    return [(5, 2, 1)[n % 3] for n in range(len(sources))]


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"), repeating_weights).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"))
