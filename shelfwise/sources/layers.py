"""The storage layers: raw landing, staging tables, feed cursors and the quality log.

Every layer is a Parquet table partitioned by its load.  Writing the same load again replaces it
instead of adding rows: a job retried after a failure, or resumed after a stop, never stages a row
twice, and rows of other loads are never touched.  Once a load is written completely, a small file
marks it as committed.  A resumed run sees by these files what a stopped attempt had finished, so half
of a load never counts as one, on an object store neither.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from shelfwise.functions.dates import parse_iso_utc
from shelfwise.operators.clean import key_parts, reject_reasons
from shelfwise.operators.validate import PAYLOAD_MAP, with_payload_map
from shelfwise.sources.tables import spread_small_input
from shelfwise.specs import FEEDS

RAW = "raw"
STAGING = "stg"
QUARANTINE = "quarantine"
CURSORS = "_cursors"
VERSIONS = "_versions"
COMMITS = "_commits"
TAKEN = "_taken"
QUALITY_LOG = "quality_log"


def load_id(loaded_at: datetime, run: str = "") -> str:
    """Partition value naming one load, e.g. '20260701T060000000000Z'.

    Loads that share a load time are told apart by ``run``.
    """
    return loaded_at.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + (run and f"-{run}")


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


# --------------------------------------------------------------------------- loads

def _load_path(spark: SparkSession, root: str, layer: str, feed: str, loaded_at: datetime, run: str) -> str:
    """The folder of one load of a feed in a layer."""
    name = f"load_id={load_id(loaded_at, run)}"
    if layer == STAGING:
        return os.path.join(staging_path(spark, root, feed), name)
    return os.path.join(root, layer, f"source_type={feed}", name)


def _write_load(rows: DataFrame, root: str, layer: str, feed: str, loaded_at: datetime, run: str) -> None:
    """Write a load, then mark it as committed by a file of its own."""
    spark = rows.sparkSession
    path = _load_path(spark, root, layer, feed, loaded_at, run)
    rows.write.mode("overwrite").parquet(path)
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(_commit_path(root, path))


def _commit_path(root: str, load_path: str) -> str:
    return os.path.join(root, COMMITS, os.path.relpath(load_path, root).replace("=", "-"))


def read_load(spark: SparkSession, root: str, layer: str, feed: str, loaded_at: datetime, run: str = "") -> DataFrame | None:
    """One load of a feed in a layer ('raw', 'stg' or '_taken'), or None if it isn't completely written."""
    path = _load_path(spark, root, layer, feed, loaded_at, run)
    return None if read_if_exists(spark, _commit_path(root, path)) is None else spark.read.parquet(path)


def store_taken(records: DataFrame, root: str, feed: str, loaded_at: datetime, run: str = "") -> None:
    """Note down which records of a feed a run takes (``record_id``)."""
    _write_load(records.select("record_id"), root, TAKEN, feed, loaded_at, run)


def read_taken(spark: SparkSession, root: str, feed: str) -> DataFrame | None:
    """The ``record_id`` of all records that any run took, or None before the first."""
    return read_if_exists(spark, os.path.join(root, TAKEN, f"source_type={feed}"))


# --------------------------------------------------------------------------- raw layer

def land_raw(records: DataFrame, root: str, source_type: str, loaded_at: datetime, run: str = "") -> None:
    """Land fetched records, valid or not: ``record_id, fetched_at, loaded_at, changed_at, fields, faults, business_key, payload``.

    The payload text is kept exactly as fetched (truncated JSON and non-ASCII included).  ``changed_at``
    is its lastChangeDate, null when unusable, and ``fields`` lists its keys, null when it is no JSON
    object.  ``faults`` says what is wrong with it by any rule of the feed, so that rejects are found
    without parsing it again.  ``business_key`` holds the parts of its key, so that older versions of a record are
    found likewise.  Files are sorted by ``changed_at``, so that Spark skips the parts without recent changes.
    """
    parsed = with_payload_map(spread_small_input(records))
    fetched_at = F.col("fetched_at") if "fetched_at" in records.columns else F.lit(None).cast(TimestampType()).alias("fetched_at")
    out = parsed.select(
        "record_id", fetched_at, F.lit(loaded_at).cast(TimestampType()).alias("loaded_at"),
        parse_iso_utc(F.element_at(PAYLOAD_MAP, F.lit("lastChangeDate"))).alias("changed_at"),
        F.map_keys(PAYLOAD_MAP).alias("fields"),
        reject_reasons(FEEDS[source_type], FEEDS[source_type].bound_rules).alias("faults"),
        key_parts(FEEDS[source_type]).alias("business_key"), "payload")
    _write_load(out.sortWithinPartitions("changed_at"), root, RAW, source_type, loaded_at, run)


def read_raw(spark: SparkSession, root: str, source_type: str | None = None,
             loaded_at: datetime | None = None) -> DataFrame:
    """The raw layer, optionally one feed and one load (partition-pruned)."""
    df = spark.read.parquet(os.path.join(root, RAW))
    if source_type is not None:
        df = df.where(F.col("source_type") == source_type)
    if loaded_at is not None:
        df = df.where(F.col("load_id").startswith(load_id(loaded_at)))
    return df


# --------------------------------------------------------------------------- staging

def staging_path(spark: SparkSession, root: str, feed: str) -> str:
    """The folder that holds a staging table's current version."""
    versions = read_if_exists(spark, os.path.join(root, VERSIONS, feed))
    folder = feed if versions is None else versions.agg(F.max_by("folder", "version")).first()[0]
    return os.path.join(root, STAGING, folder)


def replace_staging(rows: DataFrame, root: str, feed: str, by_load: bool = True) -> None:
    """Replace the contents of a staging table as one commit, partitioned by load unless told otherwise.

    The rows are written to a folder of their own.  One small file then names it as the newest
    version, so readers find the old contents or the new ones, never a mix.
    """
    spark = rows.sparkSession
    versions = read_if_exists(spark, os.path.join(root, VERSIONS, feed))
    version = 1 if versions is None else versions.agg(F.max("version")).first()[0] + 1
    folder = f"{feed}-{version}-{uuid.uuid4().hex[:12]}"
    writer = with_load_id(rows).write.partitionBy("load_id") if by_load else rows.write
    writer.parquet(os.path.join(root, STAGING, folder))
    (spark.createDataFrame([(version, folder)], "version bigint, folder string").coalesce(1)
     .write.mode("append").parquet(os.path.join(root, VERSIONS, feed)))


def with_load_id(rows: DataFrame, *run: str) -> DataFrame:
    """Name each row's load by its ``stg_loaded_at`` and the columns ``run``."""
    stamp = F.date_format("stg_loaded_at", "yyyyMMdd'T'HHmmssSSSSSS'Z'")
    return rows.withColumn("load_id", F.concat_ws("-", stamp, *run))


def stage(batch: DataFrame, root: str, feed: str, loaded_at: datetime, run: str = "") -> None:
    """Append one load of a feed's staged rows, stamped ``stg_loaded_at = loaded_at``.

    Timestamps are stored as timestamps.  Rewriting the same load and run replaces it; a batch
    under another ``run`` is added, even with the same load time.
    """
    _write_load(batch.withColumn("stg_loaded_at", F.lit(loaded_at).cast(TimestampType())), root, STAGING, feed, loaded_at, run)


def stage_loads(rows: DataFrame, root: str, feed: str, run: str) -> None:
    """Append many loads at once: one for each ``stg_loaded_at`` and value of the column ``run``."""
    _overwrite_partitions(with_load_id(rows, run), staging_path(rows.sparkSession, root, feed), ["load_id"])


def rewrite_loads(rows: DataFrame, root: str, feed: str) -> None:
    """Replace the loads that ``rows`` belong to, which may be read from them; other loads stay untouched."""
    stored = with_load_id(rows).checkpoint()
    _overwrite_partitions(stored, staging_path(rows.sparkSession, root, feed), ["load_id"])


def read_staging(spark: SparkSession, root: str, feed: str, loaded_at: datetime | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """All loads of a staging table (merging schemas across loads), or one load.

    A table that may be empty needs its ``schema``.
    """
    reader = spark.read.option("mergeSchema", "true")
    if schema:
        reader = reader.schema(StructType([*schema, StructField("load_id", StringType())]))
    df = reader.parquet(staging_path(spark, root, feed))
    if loaded_at is not None:
        df = df.where(F.col("load_id").startswith(load_id(loaded_at)))
    return df.drop("load_id")


# --------------------------------------------------------------------------- cursors

def store_cursors(spark: SparkSession, root: str, cursors: dict[str, datetime], run: int = 0) -> None:
    """Store each feed's next cursor and the number of the run that got there.

    There is one partition per feed, replaced on each store.
    """
    rows = [(feed, ts, run) for feed, ts in cursors.items()]
    df = spark.createDataFrame(rows, "feed string, cursor timestamp, run bigint")
    _overwrite_partitions(df, os.path.join(root, CURSORS), ["feed"])


def read_cursors(spark: SparkSession, root: str) -> dict[str, datetime]:
    df = read_if_exists(spark, os.path.join(root, CURSORS))
    if df is None:
        return {}
    return {r["feed"]: r["cursor"] for r in df.collect()}


def finished_runs(spark: SparkSession, root: str) -> int:
    """The number of the last run that stored its cursors; 0 before the first."""
    df = read_if_exists(spark, os.path.join(root, CURSORS))
    return 0 if df is None else df.agg(F.max("run")).first()[0]


# --------------------------------------------------------------------------- quarantine

def quarantine(rejects: DataFrame, root: str, kind: str, loaded_at: datetime, run: str = "") -> None:
    """Set rejected records aside in ``quarantine/<kind>``, one partition per feed and load."""
    out = rejects.withColumn("load_id", F.lit(load_id(loaded_at, run)))
    _overwrite_partitions(out, os.path.join(root, QUARANTINE, kind), ["feed", "load_id"])


def read_quarantine(spark: SparkSession, root: str, kind: str, schema: StructType) -> DataFrame:
    """The quarantine table; empty with ``schema`` when nothing was ever set aside."""
    df = read_if_exists(spark, os.path.join(root, QUARANTINE, kind))
    return spark.createDataFrame([], schema) if df is None else df.drop("load_id")


def rejected_rows(spark: SparkSession, root: str, feed: str, loaded_at: datetime, run: str = "") -> tuple[int, int]:
    """How many records of a load were set aside for their structure, and for a bound."""
    df = read_if_exists(spark, os.path.join(root, QUARANTINE, "rejects", f"feed={feed}", f"load_id={load_id(loaded_at, run)}"))
    if df is None:
        return 0, 0
    structure = F.array_contains("reasons", "structure")
    return tuple(df.agg(F.count_if(structure), F.count_if(~structure)).first())


# --------------------------------------------------------------------------- quality log

def append_quality_log(entry: DataFrame, root: str) -> None:
    """Append one log entry (``checked_at, report``); earlier entries stay, whatever their check time."""
    entry.write.mode("append").parquet(os.path.join(root, QUALITY_LOG))


def read_quality_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, QUALITY_LOG))
