"""Continuous raw landing of the three feeds, each record exactly once.

The landing stream writes through Spark's file sink, whose commit log in the output folder
records which files each micro-batch committed.  Together with the query checkpoint this
makes the landing exactly-once: a batch cut off mid-write is redone after a restart, and
its half-written files are never visible to readers of the layer.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.plans import inputs
from shelfwise.session import configure
from shelfwise.sources.workspace import new_workspace
from shelfwise.streaming.sources import all_feeds_stream


def start_raw_landing(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str = "30 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start landing every arriving record in ``raw_dir``, partitioned by feed.

    Rows: ``source_type, record_id, payload, loaded_at`` (the micro-batch time).
    """
    records = all_feeds_stream(spark, landing_dir, max_files_per_trigger).select(
        "source_type", "record_id", "payload", F.current_timestamp().alias("loaded_at"))
    writer = (records.writeStream.format("parquet")
              .option("path", raw_dir)
              .option("checkpointLocation", checkpoint_dir)
              .partitionBy("source_type")
              .queryName(f"raw_landing_{os.path.basename(raw_dir.rstrip('/'))}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_landed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The committed rows of the streamed raw layer."""
    return spark.read.parquet(raw_dir).select("source_type", "record_id", "payload", "loaded_at")


def streamed_raw_layer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land the feeds found in ``landing_dir`` as a stream until all have arrived; the layer."""
    configure(spark)
    root = new_workspace(spark, "raw_landing_stream")
    q = start_raw_landing(spark, landing_dir, f"{root}/raw", f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    return read_landed(spark, f"{root}/raw")


def restarted_landing_counts(spark: SparkSession, landing_dir: str, stops: int = 2,
                             run_seconds: float = 1.0) -> DataFrame:
    """Stop the landing stream while it runs, restart it from its checkpoint, repeat, then let
    it finish; count how many raw rows hold each record (exactly one when correct)."""
    configure(spark)
    root = new_workspace(spark, "stream_restart")
    raw, ckpt = f"{root}/raw", f"{root}/checkpoint"
    for _ in range(stops):
        q = start_raw_landing(spark, landing_dir, raw, ckpt, processing_time="0 seconds",
                              max_files_per_trigger=1)
        time.sleep(run_seconds)
        q.stop()  # may interrupt a micro-batch while it writes
    q = start_raw_landing(spark, landing_dir, raw, ckpt, available_now=True)
    q.awaitTermination()
    landed = read_landed(spark, raw).groupBy("source_type", "record_id").agg(
        F.count(F.lit(1)).alias("n_landed"))
    expected = inputs.union_all([
        spark.read.parquet(p).select(F.lit(feed).alias("source_type"), "record_id")
        for feed, p in _feed_files(landing_dir).items()])
    return expected.join(landed, ["source_type", "record_id"], "full_outer").select(
        "source_type", "record_id", F.coalesce(F.col("n_landed"), F.lit(0)).cast("bigint").alias("n_landed"))


def _feed_files(landing_dir: str) -> dict[str, str]:
    from shelfwise.streaming.sources import feed_pattern

    return {feed: feed_pattern(landing_dir, feed) for feed in ("orders", "sales", "stocks")}
