"""Rebuilding staging history: every past fetch run processed as a load of its own, all in one pass.

A run sees only its own records, so everything that a single run decides about its batch (which
bounds apply, which version is the newest) is decided here per ``fetch_id``.  The number of Spark
jobs does not depend on the number of runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.asof import asof_cost_join
from shelfwise.operators.clean import bound_ok, clean_feed, reject_reasons
from shelfwise.operators.dedup import dedup_latest
from shelfwise.operators.validate import PAYLOAD_MAP, is_structurally_valid, with_payload_map
from shelfwise.plans import inputs
from shelfwise.sources import layers
from shelfwise.sources.tables import spread_small_input
from shelfwise.sources.workspace import new_workspace
from shelfwise.specs import FEEDS, FeedSpec


def backfill_feed(records: DataFrame, stamps: DataFrame, spec: FeedSpec, reference: DataFrame | None, root: str) -> DataFrame:
    """Stage every run of one feed under its own load time; one row per run with what it added.

    ``stamps`` gives each ``fetch_id`` its ``loaded_at``.  ``new_keys`` counts the business keys that
    no earlier run staged.
    """
    spark = records.sparkSession
    parsed = with_payload_map(spread_small_input(records)).withColumn("_valid", is_structurally_valid(spec))

    def fails(field: str) -> Column:
        return ~bound_ok(field, F.element_at(PAYLOAD_MAP, F.lit(field)))

    # Records of a run that fail the same rules are counted together, so one parse gives both which
    # rules apply to a run and how many of its records pass them.
    alike = parsed.select("fetch_id", reject_reasons(spec, spec.bound_rules).alias("faults"), *[
        (F.col("_valid") & F.map_contains_key(PAYLOAD_MAP, F.lit(f))).alias(f"_has_{f}") for f in spec.bound_rules]).groupBy(
        "fetch_id", "faults").agg(F.count(F.lit(1)).alias("n"), *[
            F.coalesce(F.bool_or(f"_has_{f}"), F.lit(False)).alias(f"_has_{f}") for f in spec.bound_rules])
    valid = ~F.array_contains("faults", "structure")
    runs = alike.groupBy("fetch_id").agg(
        F.sum("n").alias("rows_extracted"), F.coalesce(F.sum(F.when(valid, F.col("n"))), F.lit(0)).alias("rows_valid"),
        F.collect_list(F.struct("faults", "n")).alias("_alike"), *[F.bool_or(f"_has_{f}").alias(f"_has_{f}") for f in spec.bound_rules])
    # One row per run, written down so that Spark knows its size when it joins it.
    applying = F.array_compact(F.array(F.lit("structure"), *[F.when(F.col(f"_has_{f}"), F.lit(f"bound:{f}")) for f in spec.bound_rules]))
    passed = F.filter("_alike", lambda a: ~F.arrays_overlap(a["faults"], applying))
    runs.withColumn("rows_clean", F.aggregate(passed, F.lit(0).cast("long"), lambda n, a: n + a["n"])).drop("_alike").join(
        stamps, "fetch_id").write.parquet(f"{root}/runs/{spec.name}")
    runs = spark.read.parquet(f"{root}/runs/{spec.name}")

    rejected = reduce(Column.__or__, [F.col(f"_has_{f}") & fails(f) for f in spec.bound_rules])
    accepted = parsed.where("_valid").join(runs, "fetch_id").where(~rejected)
    clean = clean_feed(accepted, spec, (), validated=True, keep=("record_id", "fetch_id", "loaded_at"))
    rows = dedup_latest(clean, ("fetch_id", *spec.business_key), spec.version_column)
    if spec.costed:
        rows = asof_cost_join(rows, reference)
    layers.stage_loads(rows.withColumnRenamed("loaded_at", "stg_loaded_at"), root, spec.name, "fetch_id")

    staged = layers.read_staging(spark, root, spec.name, schema=rows.withColumnRenamed("loaded_at", "stg_loaded_at").schema)
    added = staged.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("rows_staged"))
    new = (staged.groupBy(*spec.business_key).agg(F.min("fetch_id").alias("fetch_id"))
           .groupBy("fetch_id").agg(F.count(F.lit(1)).alias("new_keys")))
    counts = runs.join(added, "fetch_id", "left").join(new, "fetch_id", "left")
    return counts.fillna(0, ["rows_staged", "new_keys"]).select(
        "fetch_id", F.lit(spec.name).alias("feed"), "loaded_at", "rows_extracted", "rows_valid", "rows_clean",
        "rows_staged", "new_keys")


def staging_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every past fetch run staged as its own load, and what each added per feed.

    A run's load time is the latest fetch time among its records in all feeds.
    """
    root = new_workspace(spark, "staging_history")
    feeds, reference = inputs.feeds(spark, base_dir), inputs.reference_or_none(spark, base_dir)
    stamps = inputs.union_all([df.select("fetch_id", "fetched_at") for df in feeds.values()]).groupBy("fetch_id").agg(
        F.max("fetched_at").alias("loaded_at"))
    counts = inputs.per_feed(lambda name: backfill_feed(feeds[name], stamps, FEEDS[name], reference, root))
    return inputs.union_all([counts[name] for name in inputs.FEED_NAMES])
