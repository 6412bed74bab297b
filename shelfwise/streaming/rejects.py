"""Running counts of rejected feed records while the feeds stream in.

Every arriving record contributes one row per reason of its feed (1 when it fails that
reason, 0 otherwise), so every reason shows up with its count, zeros included.  The state
of the aggregation lives in the checkpoint.  Each micro-batch publishes the complete counts as one
file in one of two folders in turn, so the counts of the batch before stay readable meanwhile.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.clean import bound_ok, parse_records
from shelfwise.operators.validate import is_structurally_valid, with_payload_map
from shelfwise.session import configure
from shelfwise.sources.workspace import new_workspace
from shelfwise.specs import FEEDS
from shelfwise.streaming.current_tables import STREAM_RULES
from shelfwise.streaming.sources import feed_stream


def reject_flags(records: DataFrame, feed: str) -> DataFrame:
    """``feed, reason, failed`` (0 or 1) for every record and every reason of its feed."""
    spec = FEEDS[feed]
    rules = STREAM_RULES[feed]
    parsed = with_payload_map(records).withColumn("_valid", is_structurally_valid(spec))
    typed = parse_records(parsed, list(rules), keep=("record_id", "_valid"))
    flags = [F.struct(F.lit("structure").alias("reason"), (~F.col("_valid")).cast("int").alias("failed"))]
    flags += [F.struct(F.lit(f"bound:{f}").alias("reason"),
                       (F.col("_valid") & ~bound_ok(f)).cast("int").alias("failed")) for f in rules]
    return typed.select(F.lit(feed).alias("feed"), F.explode(F.array(*flags)).alias("r")).select(
        "feed", "r.reason", "r.failed")


def start_reject_counts(spark: SparkSession, landing_dir: str, counts_dir: str, checkpoint_dir: str,
                        available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    flags = None
    for feed in ("orders", "sales", "stocks"):
        f = reject_flags(feed_stream(spark, landing_dir, feed), feed)
        flags = f if flags is None else flags.unionByName(f)
    counts = flags.groupBy("feed", "reason").agg(F.sum("failed").cast("bigint").alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        published = batch.withColumn("published_at", F.lit(datetime.now(timezone.utc)))
        published.coalesce(1).write.mode("overwrite").parquet(f"{counts_dir}/turn={batch_id % 2}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_reject_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The newest complete counts: ``feed, reason, n``."""
    counts = spark.read.option("ignoreMissingFiles", "true").parquet(counts_dir).drop("turn")
    newest = counts.agg(F.max("published_at")).first()[0]
    return counts.where(F.col("published_at") == F.lit(newest)).drop("published_at")


def streamed_reject_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reject counts once every landed record has streamed in."""
    configure(spark)
    root = new_workspace(spark, "stream_reject_counts")
    q = start_reject_counts(spark, landing_dir, f"{root}/counts", f"{root}/checkpoint", available_now=True)
    q.awaitTermination()
    return read_reject_counts(spark, f"{root}/counts")
