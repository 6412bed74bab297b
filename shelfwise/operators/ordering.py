"""A global, gap-free row number computed without funnelling rows through one task.

Rows are range-sorted across partitions, tagged with their partition and position, and
materialized with a reliable checkpoint so every later pass sees the same partitioning.
Per-partition row counts (one row per partition) give each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Number rows 1, 2, ... in ``order``; the order must be total (unique) to be repeatable."""
    tagged = (df.sort(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint())
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    # One row per partition: the running total over partitions is tiny.
    offsets = per_part.select(
        "_part", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1).drop(
        "_part", "_pos", "_first", "_offset")
