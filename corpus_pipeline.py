"""Turning raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with their columns
unchanged; the last returns each document's token ids and their place in the training sequences.
Every stage's result is written to the shared folder, so that a lost executor never costs more than
the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import contamination, language, packing, queries, secrets, simhash
from shelfwise.llm.storage import read_table, saved

#: Documents whose language is less certain than this are not used.
LEAST_CERTAINTY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, or in which no language stands out."""
    model = language.train_language_model(docs.where(~queries.held_out(F.col("doc_id"))))
    judged = language.identify_language(docs, model)
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_CERTAINTY)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage."""
    found = contamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hit_words") == 0).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mask; every document stays."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, piece, start, ids, length, sequence_id, offset``: all tokens and where they go.

    A training sequence is the ``ids`` of its pieces, joined in the order of their ``offset``.
    """
    pieces = packing.token_pieces(docs, queries.tokenizer_file())
    return packing.pack(saved(pieces.withColumn("length", packing.token_count()), "pieces"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
