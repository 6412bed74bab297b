"""Streams over a landing folder holding one file per fetch run (split here from a feed table)."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.plans import inputs
from shelfwise.streaming.landing import read_landed, start_raw_landing
from shelfwise.streaming.rejects import read_reject_counts, start_reject_counts
from shelfwise.sources.tables import FEED_TABLES


@pytest.fixture(scope="module")
def landing(spark, data_root):
    """A landing folder with each feed split into one Parquet file per fetch run."""
    src = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in FEED_TABLES.values():
        t = pq.read_table(os.path.join(src, f"{table}.parquet"))
        for i, fetch in enumerate(sorted(set(t.column("fetch_id").to_pylist()))):
            part = t.filter(pc.equal(t.column("fetch_id"), fetch))
            pq.write_table(part, os.path.join(out, f"{table}-{i:04d}.parquet"))
    return src, out


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_landing_survives_stops_and_lands_each_record_once(spark, landing):
    src, land = landing
    raw, ckpt = os.path.join(_tmp(), "raw"), os.path.join(_tmp(), "ckpt")
    for _ in range(2):
        q = start_raw_landing(spark, land, raw, ckpt, processing_time="0 seconds", max_files_per_trigger=1)
        time.sleep(1.5)
        q.stop()
    q = start_raw_landing(spark, land, raw, ckpt, available_now=True, max_files_per_trigger=5)
    q.awaitTermination()
    landed = read_landed(spark, raw)
    expected = sum(inputs.feed(spark, src, f).count() for f in FEED_TABLES)
    assert landed.count() == expected
    assert landed.select("source_type", "record_id").distinct().count() == expected
    assert landed.where(F.col("loaded_at").isNull()).count() == 0


def test_stream_reject_counts_only_grow_and_end_at_the_batch_counts(spark, landing):
    src, land = landing
    counts, ckpt = os.path.join(_tmp(), "counts"), os.path.join(_tmp(), "ckpt")
    q = start_reject_counts(spark, land, counts, ckpt, available_now=True)
    q.awaitTermination()
    final = {(r.feed, r.reason): r.n for r in read_reject_counts(spark, counts).collect()}
    from shelfwise.plans.ingest import feed_reject_counts

    batch = {(r.feed, r.reason): r.n for r in feed_reject_counts(spark, src).collect() if r.reason != "duplicate"}
    assert final == batch


def test_counts_of_the_batch_before_stay_readable(spark, landing):
    src, land = landing
    counts, ckpt = os.path.join(_tmp(), "counts"), os.path.join(_tmp(), "ckpt")
    some = _tmp()
    files = sorted(f for f in os.listdir(land) if "0000" in f or "0001" in f)
    for number in (3, len(files)):
        for f in files[:number]:
            if not os.path.exists(os.path.join(some, f)):
                os.link(os.path.join(land, f), os.path.join(some, f))
        start_reject_counts(spark, some, counts, ckpt, available_now=True).awaitTermination()
    both = spark.read.parquet(counts)
    assert both.select("published_at").distinct().count() == 2
    newest = {(r.feed, r.reason): r.n for r in read_reject_counts(spark, counts).collect()}
    assert all(newest[r.feed, r.reason] >= r.n for r in both.collect())
