"""Following the staging tables load by load: overlap, unusual numbers, quality, and compaction.

What a load adds is kept in a form that can be merged (sketches, partial counts, hashes of keys), so a
new load is compared with all earlier ones without reading their rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import to_utc_timestamp_column
from shelfwise.functions.text import product_id
from shelfwise.operators.quality import date_columns, finite_value, out_of_range
from shelfwise.plans import inputs
from shelfwise.sources import bucketed, layers
from shelfwise.sources.workspace import new_workspace
from shelfwise.specs import AUDIT_BOUNDS, FEEDS, FeedSpec

#: Size of the key sketches: 2**15 hashes, an error of about 0.6 %.
KEY_SKETCH = 15
#: Size of the number sketches; ranks are off by about 0.4 %.
NUMBER_SKETCH = 800
#: A load is unusual if its median is so many times above or below the earlier one.
FAR_OFF = 10


def key_hashes(df: DataFrame, spec: FeedSpec) -> list[Column]:
    """Two 64-bit hashes that stand for a row's business key; null parts are equal."""
    parts = [p for k in spec.business_key if k in df.columns for p in (F.col(k), F.col(k).isNull())]
    return [F.xxhash64(F.lit(n), *parts).alias(name) for n, name in enumerate(("key_a", "key_b"))]


def shared_keys(staged: DataFrame, spec: FeedSpec) -> DataFrame:
    """How many keys each load has, and how many of them the load before it has too, both estimated."""
    keyed = staged.withColumn("nmId", product_id(F.col("nmId")))
    loads = keyed.select("stg_loaded_at", key_hashes(keyed, spec)[0]).groupBy("stg_loaded_at").agg(
        F.theta_sketch_agg("key_a", KEY_SKETCH).alias("keys"))
    order = Window.partitionBy(F.lit(spec.name)).orderBy("stg_loaded_at")  # one row per load
    return loads.select(
        F.lit(spec.name).alias("source"), "stg_loaded_at", F.lag("stg_loaded_at").over(order).alias("previous_loaded_at"),
        F.theta_sketch_estimate("keys").cast("double").alias("n_keys_est"),
        F.theta_sketch_estimate(F.theta_intersection("keys", F.lag("keys").over(order))).cast("double").alias("n_shared_est"),
    ).where("previous_loaded_at is not null")


def load_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keys that neighbouring loads share, for each staging table."""
    return inputs.union_all([shared_keys(inputs.staged(spark, base_dir, n), FEEDS[n]) for n in inputs.FEED_NAMES])


def load_medians(staged: DataFrame, spec: FeedSpec) -> DataFrame:
    """Each load's median per bounded column beside that of all earlier loads."""
    types = {f.name: f.dataType for f in staged.schema.fields}
    numbers = [F.struct(F.lit(c).alias("column"), finite_value(F.col(c), types[c]).alias("value")) for c in AUDIT_BOUNDS if c in types]
    values = staged.select("stg_loaded_at", F.inline(F.array(*numbers))).where("value is not null")
    loads = values.groupBy("stg_loaded_at", "column").agg(
        F.count(F.lit(1)).alias("n_values"), F.kll_sketch_agg_double("value", NUMBER_SKETCH).alias("numbers"))
    earlier = Window.partitionBy("column").orderBy("stg_loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    merged = loads.withColumns({"seen": F.sum("n_values").over(earlier), "earlier": F.kll_merge_agg_double("numbers").over(earlier)})
    return merged.select(
        F.lit(spec.name).alias("source"), "stg_loaded_at", "column", "n_values",
        F.kll_sketch_get_quantile_double("numbers", F.lit(0.5)).alias("median"),
        F.when(F.col("seen") > 0, F.kll_sketch_get_quantile_double("earlier", F.lit(0.5))).alias("earlier_median"))


def unusual_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads whose numbers are far from those of all earlier loads, though each may be within its bounds."""
    medians = inputs.union_all([load_medians(inputs.staged(spark, base_dir, n), FEEDS[n]) for n in inputs.FEED_NAMES])
    now, before = F.col("median"), F.col("earlier_median")
    far = (before > 0) & ((now > FAR_OFF * before) | (now < before / FAR_OFF))
    return medians.withColumn("unusual", F.coalesce(far, F.lit(False)))


# --------------------------------------------------------------------------- quality

def audit_new_loads(staged: DataFrame, spec: FeedSpec, root: str) -> None:
    """Audit the loads that are later than the last one audited under ``root``.

    Earlier loads are not read again.  Their counts are stored, and of their rows only the hashes of
    the business keys, which tell whether a new load repeats one.  An audit that stopped halfway is
    done again.
    """
    spark = staged.sparkSession
    profiles, keys = f"{root}/profiles/{spec.name}", f"{root}/keys/{spec.name}"
    audited = layers.read_if_exists(spark, profiles)
    last = None if audited is None else audited.agg(F.max("stg_loaded_at")).first()[0]
    new = staged if last is None else staged.where(F.col("stg_loaded_at") > F.lit(last))
    until = new.agg(F.max("stg_loaded_at")).first()[0]
    if until is None:
        return
    batch = f"until={layers.load_id(until)}"
    seen = new.select("stg_loaded_at", *key_hashes(new, spec)).groupBy("key_a", "key_b").agg(F.min("stg_loaded_at").alias("stg_loaded_at"))
    known = layers.read_if_exists(spark, keys)
    if known is not None and last is not None:
        seen = seen.join(known.where(F.col("stg_loaded_at") <= F.lit(last)), ["key_a", "key_b"], "left_anti")
    seen.write.mode("overwrite").parquet(f"{keys}/{batch}")

    types = {f.name: f.dataType for f in new.schema.fields}

    def total(flags: list[Column]) -> Column:
        return F.sum(reduce(Column.__add__, [f.cast("bigint") for f in flags], F.lit(0).cast("bigint")))

    counts = new.groupBy("stg_loaded_at").agg(
        F.count(F.lit(1)).alias("n_loaded"),
        total([F.col(c).isNotNull() for c in spec.analytics_required if c in types]).alias("n_filled"),
        total([F.coalesce(out_of_range(c, types[c]), F.lit(False)) for c in AUDIT_BOUNDS if c in types]).alias("n_out_of_range"),
        total([to_utc_timestamp_column(F.col(c), types[c]).isNull() for c in date_columns(new)]).alias("n_invalid_dates"))
    first_seen = spark.read.parquet(f"{keys}/{batch}").groupBy("stg_loaded_at").agg(F.count(F.lit(1)).alias("n_new_keys"))
    counts.join(first_seen, "stg_loaded_at", "left").fillna(0, ["n_new_keys"]).write.mode("overwrite").parquet(f"{profiles}/{batch}")


def audited_loads(spark: SparkSession, spec: FeedSpec, root: str) -> DataFrame:
    """The quality of a staging table after each load, from the stored counts."""
    order = Window.partitionBy(F.lit(spec.name)).orderBy("stg_loaded_at")  # one row per load

    def so_far(name: str) -> Column:
        return F.sum(name).over(order)

    total, duplicates = so_far("n_loaded"), so_far("n_loaded") - so_far("n_new_keys")
    return spark.read.parquet(f"{root}/profiles/{spec.name}").select(
        F.lit(spec.name).alias("source"), "stg_loaded_at", "n_loaded", total.alias("total"),
        (so_far("n_filled") / (total * len(spec.analytics_required))).alias("k_completeness"), duplicates.alias("n_duplicates"),
        (1 - duplicates / total).alias("k_uniqueness"), so_far("n_out_of_range").alias("n_out_of_range"),
        so_far("n_invalid_dates").alias("n_invalid_dates"))


def quality_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every staging table after each of its loads.

    First all loads but the newest are audited, then the newest, as on the day it came.
    """
    root = new_workspace(spark, "quality_history")

    def audit(name: str) -> DataFrame | None:
        staged = inputs.staged(spark, base_dir, name)
        newest = staged.agg(F.max("stg_loaded_at")).first()[0]
        if newest is None:
            return None
        audit_new_loads(staged.where(F.col("stg_loaded_at") < F.lit(newest)), FEEDS[name], root)
        audit_new_loads(staged, FEEDS[name], root)
        return audited_loads(spark, FEEDS[name], root)

    found = [df for df in inputs.per_feed(audit).values() if df is not None]
    schema = "source string, stg_loaded_at timestamp, n_loaded bigint, total bigint, k_completeness double, " \
             "n_duplicates bigint, k_uniqueness double, n_out_of_range bigint, n_invalid_dates bigint"
    return inputs.union_all([spark.createDataFrame([], schema), *found])


# --------------------------------------------------------------------------- current state

def bucketed_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current row of every order, sale and stock, from staging tables bucketed by business key.

    First all loads but the newest are written, then the newest, as on the day it came.  Product ids are
    made canonical, so that a product has one bucket however a load spelt it.  The tables stay in the
    catalog under names of this run, as the result is read from them.
    """
    root = new_workspace(spark, "bucketed")

    def run(name: str) -> DataFrame:
        spec, table = FEEDS[name], f"staged_{name}_{root.rpartition('-')[2]}"
        staged = inputs.staged(spark, base_dir, name).withColumn("nmId", product_id(F.col("nmId")))
        rows, newest = staged.agg(F.count(F.lit(1)), F.max("stg_loaded_at")).first()
        buckets = bucketed.buckets_for(rows)
        bucketed.create_table(staged, table, f"{root}/{name}", spec.business_key, buckets)
        for load in (F.col("stg_loaded_at") < F.lit(newest), F.col("stg_loaded_at") == F.lit(newest)):
            bucketed.write_loads(staged.where(load), table, spec.business_key, buckets)
        current = bucketed.current_rows(spark, table, spec.business_key)
        changed = to_utc_timestamp_column(F.col("lastChangeDate"), current.schema["lastChangeDate"].dataType)
        return current.select(F.lit(name).alias("source"), *_key_texts(spec), changed.alias("lastChangeDate"), "stg_loaded_at")

    tables = inputs.per_feed(run)
    return inputs.union_all([tables[n] for n in inputs.FEED_NAMES])


def _key_texts(spec: FeedSpec) -> list[Column]:
    """The business key's columns as text; those of other feeds' keys are null."""
    return [(F.col(c) if c in spec.business_key else F.lit(None)).cast("string").alias(c)
            for c in ("srid", "saleID", "nmId", "date", "warehouseName")]


# --------------------------------------------------------------------------- compaction

def compact(staged: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row for each version of each record: that of the latest load holding it, with all its columns.

    ``first_loaded_at`` and ``n_rows`` tell which loads and how many rows it stands for.  Rows that were
    compacted before bring theirs along, so compacting again changes nothing.
    """
    rows = staged.withColumn("nmId", product_id(F.col("nmId")))
    for name, value in (("first_loaded_at", F.col("stg_loaded_at")), ("n_rows", F.lit(1).cast("bigint"))):
        if name not in rows.columns:
            rows = rows.withColumn(name, value)
    version = to_utc_timestamp_column(F.col("lastChangeDate"), staged.schema["lastChangeDate"].dataType)
    copies = Window.partitionBy(*spec.business_key, version)
    newest = copies.orderBy(F.col("stg_loaded_at").desc())
    return rows.withColumns({
        "first_loaded_at": F.min("first_loaded_at").over(copies), "n_rows": F.sum("n_rows").over(copies),
        "_place": F.row_number().over(newest)}).where("_place = 1").drop("_place")


def compacted_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """The versions left in the staging tables after compaction, which replaces each table's contents."""
    root = new_workspace(spark, "compaction")

    def run(name: str) -> DataFrame:
        rows = compact(inputs.staged(spark, base_dir, name), FEEDS[name])
        layers.replace_staging(rows, root, name)
        kept = layers.read_staging(spark, root, name, schema=rows.schema)
        changed = to_utc_timestamp_column(F.col("lastChangeDate"), kept.schema["lastChangeDate"].dataType)
        return kept.select(F.lit(name).alias("source"), *_key_texts(FEEDS[name]), changed.alias("lastChangeDate"), "first_loaded_at", "stg_loaded_at", "n_rows")

    tables = inputs.per_feed(run)
    return inputs.union_all([tables[n] for n in inputs.FEED_NAMES])
