"""Reading the input tables: the three API feeds, the cost sheet and the staging tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from shelfwise.functions.dates import ntz_as_utc

FEED_TABLES = {"orders": "order_feed", "sales": "sale_feed", "stocks": "stock_feed"}
STAGING_TABLES = {"orders": "staged_orders", "sales": "staged_sales", "stocks": "staged_stocks"}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def utc_timestamps(df: DataFrame) -> DataFrame:
    """Wall-clock (TIMESTAMP_NTZ) columns become UTC timestamps; other columns are untouched."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    return df.withColumns({c: ntz_as_utc(F.col(c)) for c in ntz}) if ntz else df


# Inputs read in fewer splits than this (each at most spark.sql.files.maxPartitionBytes) count
# as small; spreading them shuffles a few GB at most.
SMALL_INPUT_SPLITS = 64
SPREAD_PARTITIONS = 1024


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a small input, read in fewer splits than there are cores, over all cores.

    A small table stored as one row group is read by one task, which would then parse every
    payload alone.  Only inputs of fewer than ``SMALL_INPUT_SPLITS`` splits are spread, so
    the extra shuffle is bounded whatever the cluster size; large inputs keep their splits.
    The round-robin repartition is sorted first (Spark's default), so a recomputed partition
    gets the same rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < min(cores, SMALL_INPUT_SPLITS):
        return df.repartition(min(cores, SPREAD_PARTITIONS))
    return df


def read_feed(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """A feed as fetched: ``record_id, fetch_id, fetched_at, payload``."""
    return utc_timestamps(spark.read.parquet(table_path(base_dir, FEED_TABLES[feed])))


def read_cost_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "cost_sheet"))


def read_staged(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """A staging table exactly as stored (date columns may be text); load stamps in UTC."""
    return spread_small_input(utc_timestamps(spark.read.parquet(table_path(base_dir, STAGING_TABLES[feed]))))
