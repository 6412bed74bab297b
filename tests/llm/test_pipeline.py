"""Every stage of the corpus pipeline by itself, and all of them together, with odd rows among the documents."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm import packing, queries

# Made up for the test, the credential included.
PASSAGE = "seven grey ferries crossed the narrow strait before dawn while nobody on the pier was counting them"
ODD = {-1: None, -2: "", -3: "12345 !?", -4: "A letter from the coast says that " + PASSAGE + ", and more.",
       -5: "The password: hunter2hunter2 was written on the wall of the old mill near the river and the road."}


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """A thousand documents, with odd ones and a repeated row, and a benchmark of one passage."""
    out = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    odd = spark.createDataFrame([(n, t, None, None, None) for n, t in [*ODD.items(), (-5, ODD[-5])]], docs.schema)
    docs.union(odd).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def read(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def odd_ids(frame):
    return sorted(r["doc_id"] for r in frame.where("doc_id < 0").select("doc_id").collect())


def test_language_stage_drops_texts_without_a_language(spark, folder):
    docs = read(spark, folder)
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert kept.columns == docs.columns and not set(odd_ids(kept)) & {-1, -2, -3}
    with_text = docs.where("doc_id >= 0 and text rlike '[a-z]{3}'").count()
    assert kept.where("doc_id >= 0").count() >= 0.95 * with_text


def test_near_duplicate_stage_keeps_one_of_each_group(spark, folder):
    docs = read(spark, folder)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns and odd_ids(kept) == [-5, -4, -3, -2]  # null and empty texts are alike
    assert kept.select("text").distinct().count() == kept.count()


def test_decontamination_stage_drops_the_passage(spark, folder):
    docs = read(spark, folder)
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns and odd_ids(kept) == [-5, -5, -3, -2, -1]
    assert kept.where("doc_id >= 0").count() == docs.where("doc_id >= 0").count()


def test_secret_stage_masks_and_keeps_all(spark, folder):
    docs = read(spark, folder)
    kept = corpus_pipeline.redact_secrets(spark, docs, folder)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    masked = kept.where("doc_id = -5").first()
    assert "hunter2" not in masked["text"] and masked["n_chars"] == len(masked["text"])


def test_all_stages_together(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    rows = packed.orderBy("doc_id", "piece").collect()
    assert {r["doc_id"] for r in rows if r["doc_id"] < 0} <= {-5}
    ids = {}
    for r in rows:
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    tokenizer, texts = Tokenizer.from_file(queries.tokenizer_file()), {}
    for r in corpus_pipeline.redact_secrets(spark, read(spark, folder).dropDuplicates(["doc_id"]), folder).where(F.col("doc_id").isin([*ids])).collect():
        texts[r["doc_id"]] = [*tokenizer.encode(r["text"], add_special_tokens=False).ids, packing.END_ID]
    assert ids == texts and len(ids) > 50
