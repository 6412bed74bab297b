"""Catalogue queries that run the preprocessing job and write the raw and staging layers.

Each run writes into a fresh workspace under the session's checkpoint directory and returns
what it wrote, read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import inputs, params
from shelfwise.plans.preprocess import (
    FeedRun, incremental_run, prepare_feed, run_feed, run_preprocessing, staged_table,
)
from shelfwise.sources import layers
from shelfwise.sources.workspace import new_workspace
from shelfwise.specs import FEEDS, STAGED_COLUMNS


def _stage_one(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    root = new_workspace(spark, f"{name}_preprocess")
    reference = inputs.reference_or_none(spark, base_dir) if FEEDS[name].costed else None
    run_feed(spark, inputs.feed(spark, base_dir, name), FEEDS[name], reference, root,
             params.LOADED_AT, stages=("stage",))
    return staged_table(spark, root, name, params.LOADED_AT).select(*STAGED_COLUMNS[name])


def staged_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order feed -> staged order rows (appended to the order staging table)."""
    return _stage_one(spark, base_dir, "orders")


def staged_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales feed -> staged sale and return rows (appended to the sales staging table)."""
    return _stage_one(spark, base_dir, "sales")


def staged_stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock feed -> staged stock rows (appended to the stock staging table)."""
    return _stage_one(spark, base_dir, "stocks")


def _run_rows(spark: SparkSession, runs: list[FeedRun], with_since: bool = False) -> DataFrame:
    if with_since:
        rows = [(r.feed, r.since, r.next_cursor, r.rows_extracted, r.rows_staged) for r in runs]
        return spark.createDataFrame(
            rows, "feed string, since timestamp, next_cursor timestamp, rows_extracted bigint, rows_staged bigint")
    rows = [(r.feed, r.rows_extracted, r.rows_valid, r.rows_clean, r.rows_staged, params.LOADED_AT) for r in runs]
    return spark.createDataFrame(
        rows, "feed string, rows_extracted bigint, rows_valid bigint, rows_clean bigint, "
              "rows_staged bigint, loaded_at timestamp")


def full_preprocessing_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole job over every record: row counts per feed after each step."""
    root = new_workspace(spark, "preprocess_run")
    runs = run_preprocessing(spark, inputs.feeds(spark, base_dir), inputs.reference_or_none(spark, base_dir),
                             root, params.LOADED_AT, since=None)
    return _run_rows(spark, runs)


def cursor_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """One incremental run from the stored cursors (first run: the initial cursor)."""
    root = new_workspace(spark, "incremental_run")
    runs = incremental_run(spark, inputs.feeds(spark, base_dir), inputs.reference_or_none(spark, base_dir),
                           root, params.LOADED_AT, params.SINCE)
    return _run_rows(spark, runs, with_since=True)


def written_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row a load wrote: ``target`` ('raw' or the feed) and ``record_id``."""
    frames = [layers.read_raw(spark, root, loaded_at=params.LOADED_AT).select(
        F.lit("raw").alias("target"), "record_id")]
    for name in inputs.FEED_NAMES:
        frames.append(staged_table(spark, root, name, params.LOADED_AT).select(
            F.lit(name).alias("target"), "record_id"))
    return inputs.union_all(frames)


def resumed_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """A run stopped after landing all feeds and staging orders, then started again.

    The second start recognises the committed load partitions and redoes only the rest;
    the result equals one uninterrupted run.
    """
    root = new_workspace(spark, "preprocess_restart")
    feeds = inputs.feeds(spark, base_dir)
    reference = inputs.reference_or_none(spark, base_dir)
    # First attempt: stops after the order staging append, before sales and stocks are staged.
    run_preprocessing(spark, feeds, reference, root, params.LOADED_AT, only=("orders",), all_fields=False)
    for name in ("sales", "stocks"):
        run_feed(spark, feeds[name], FEEDS[name], reference, root, params.LOADED_AT, stages=("raw",))
    # Restart with the same parameters.
    run_preprocessing(spark, feeds, reference, root, params.LOADED_AT, all_fields=False)
    return written_rows(spark, root)


def record_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of every landed record: which load took it, and whether it was rejected, staged or superseded."""
    landed = layers.read_raw(spark, root).select(F.col("source_type").alias("feed"), "record_id", "loaded_at", F.lit(None).cast("string").alias("outcome"))
    no_time = F.lit(None).cast("timestamp")
    reason = F.when(F.array_contains("reasons", "structure"), "structure").otherwise("bounds")
    rejects = layers.read_quarantine(spark, root, "rejects", "feed string, record_id bigint, reasons array<string>").select(
        "feed", "record_id", no_time, reason)
    staged = [staged_table(spark, root, n).select(F.lit(n), "record_id", no_time, F.lit("staged")) for n in inputs.FEED_NAMES]
    # A record has one outcome at most, so one aggregate brings everything together.
    return reduce(DataFrame.union, [landed, rejects, *staged]).groupBy("feed", "record_id").agg(
        F.max("loaded_at").alias("loaded_at"), F.coalesce(F.max("outcome"), F.lit("superseded")).alias("outcome"))


def runs_between_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two runs that between them take every record once, though records arrive while the first is stopped.

    The first run stops after staging the orders.  Before it is started again, all other records arrive.
    It finishes with what it first took, and the second run takes the rest.
    """
    root = new_workspace(spark, "runs_between_arrivals")
    feeds, reference = inputs.feeds(spark, base_dir), inputs.reference_or_none(spark, base_dir)
    first, second = params.EARLIER_LOADED_AT, params.LOADED_AT
    arrived = {n: df.where(F.col("fetched_at") <= F.lit(first)) for n, df in feeds.items()}
    run_preprocessing(spark, arrived, reference, root, first, only=("orders",), untaken=True)
    for loaded_at in (first, second):
        run_preprocessing(spark, feeds, reference, root, loaded_at, untaken=True)
    return record_outcomes(spark, root)


def landed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fetched record appended to the raw layer with its feed and the load time."""
    root = new_workspace(spark, "raw_append")
    feeds = inputs.feeds(spark, base_dir)
    inputs.per_feed(lambda name: layers.land_raw(feeds[name], root, name, params.LOADED_AT))
    return layers.read_raw(spark, root, loaded_at=params.LOADED_AT).select(
        "source_type", "record_id", "loaded_at", "payload")


def rebuilt_from_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows of all feeds rebuilt from the raw layer alone (plus the cost sheet)."""
    root = new_workspace(spark, "reprocess_from_raw")
    feeds = inputs.feeds(spark, base_dir)
    inputs.per_feed(lambda name: layers.land_raw(feeds[name], root, name, params.LOADED_AT))
    reference = inputs.reference_or_none(spark, base_dir)
    prepared = inputs.per_feed(lambda name: prepare_feed(
        layers.read_raw(spark, root, source_type=name), FEEDS[name], reference if FEEDS[name].costed else None))
    frames = []
    for name in inputs.FEED_NAMES:
        rows = prepared[name]
        frames.append(rows.select(
            F.lit(name).alias("source_type"),
            (F.col("srid") if "srid" in rows.columns else F.lit(None).cast("string")).alias("srid"),
            "nmId",
            (F.col("saleID") if name == "sales" else F.lit(None).cast("string")).alias("saleID"),
            (F.col("warehouseName") if name == "stocks" else F.lit(None).cast("string")).alias("warehouseName"),
            "lastChangeDate",
            (F.col("cost_price") if "cost_price" in rows.columns else F.lit(None).cast("double")).alias("cost_price"),
        ))
    return inputs.union_all(frames)


def sales_with_all_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged sales with every field that their records carry; orders and stocks are staged likewise."""
    root = new_workspace(spark, "all_fields")
    reference = inputs.reference_or_none(spark, base_dir)
    inputs.per_feed(lambda name: run_feed(
        spark, inputs.feed(spark, base_dir, name), FEEDS[name], reference if FEEDS[name].costed else None, root,
        params.LOADED_AT, stages=("stage",), all_fields=True))
    return staged_table(spark, root, "sales", params.LOADED_AT)
