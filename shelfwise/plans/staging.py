"""Catalogue queries over staging tables: scans, current views, appends and merges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from shelfwise.functions.dates import to_utc_timestamp_column
from shelfwise.functions.text import product_id
from shelfwise.operators.asof import asof_cost_join, join_intervals
from shelfwise.operators.cost import corrected_sheet, cost_reference
from shelfwise.operators.dedup import dedup_latest
from shelfwise.plans import inputs, params
from shelfwise.plans.preprocess import prepare_feed
from shelfwise.sources import layers
from shelfwise.sources.tables import read_cost_sheet
from shelfwise.sources.workspace import new_workspace
from shelfwise.specs import FEEDS


def scan_all_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """All loads of the three staging tables as one row set naming the source."""
    cols = ["nmId", "supplierArticle", "warehouseName", "lastChangeDate", "stg_loaded_at"]
    return inputs.union_all([
        inputs.staged(spark, base_dir, n).select(F.lit(n).alias("source"), *[
            F.col(c) if c != "lastChangeDate" else F.col(c).cast("string") for c in cols])
        for n in inputs.FEED_NAMES
    ])


def _parsed_dates(df: DataFrame) -> DataFrame:
    """Stored date texts ('NaT' included) as UTC timestamps."""
    types = dict(df.dtypes)
    return df.withColumns({
        c: to_utc_timestamp_column(F.col(c), df.schema[c].dataType)
        for c in ("date", "lastChangeDate") if c in types
    })


def current_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest version per sales key across all loads; the later load wins ties."""
    staged = inputs.staged(spark, base_dir, "sales")
    version = to_utc_timestamp_column(F.col("lastChangeDate"), staged.schema["lastChangeDate"].dataType)
    return dedup_latest(staged, FEEDS["sales"].business_key, version,
                        tiebreak=[F.col("stg_loaded_at").desc_nulls_last()])


SALES_TABLE_COLUMNS = [
    "srid", "date", "lastChangeDate", "warehouseName", "nmId", "supplierArticle", "saleID",
    "priceWithDisc", "discountPercent", "forPay", "operation_type", "cost_price", "stg_loaded_at",
]


def _sales_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_feed(inputs.feed(spark, base_dir, "sales"), FEEDS["sales"],
                        inputs.reference_or_none(spark, base_dir))


def appended_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales staging table after appending a new batch as one more load.

    Only the batch is written.  Date texts of existing loads are parsed as they are read.
    """
    root = new_workspace(spark, "staging_append")
    existing = _parsed_dates(inputs.staged(spark, base_dir, "sales"))
    batch = _sales_batch(spark, base_dir)
    layers.stage(batch, root, "sales", params.LOADED_AT, run=uuid.uuid4().hex)
    schema = StructType([*batch.schema, StructField("stg_loaded_at", TimestampType())])
    added = layers.read_staging(spark, root, "sales", schema=schema)
    table = existing.unionByName(added, allowMissingColumns=True)
    return table.select(*[F.col(c) if c in table.columns else F.lit(None).alias(c) for c in SALES_TABLE_COLUMNS])


UPSERT_COLUMNS = [
    "srid", "nmId", "saleID", "date", "lastChangeDate", "supplierArticle", "warehouseName",
    "operation_type", "priceWithDisc", "discountPercent", "cost_price", "stg_loaded_at", "record_id",
]


def merge_batch(current: DataFrame, batch: DataFrame, keys: tuple[str, ...],
                version: str = "lastChangeDate") -> DataFrame:
    """One row per key over current and batch rows: newest version, a batch row winning a
    tie with a current row, then the latest load."""
    both = current.withColumn("_from_batch", F.lit(False)).unionByName(
        batch.withColumn("_from_batch", F.lit(True)), allowMissingColumns=True)
    return dedup_latest(both, keys, version, tiebreak=[
        F.col("_from_batch").desc(), F.col("stg_loaded_at").desc_nulls_last()]).drop("_from_batch")


def upserted_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales staging table after merging a new batch by business key (one row per key).

    The merged rows replace the table's contents as one commit.
    """
    current = _parsed_dates(inputs.staged(spark, base_dir, "sales"))
    if "record_id" not in current.columns:
        current = current.withColumn("record_id", F.lit(None).cast("bigint"))
    batch = _sales_batch(spark, base_dir).withColumn(
        "stg_loaded_at", F.lit(params.LOADED_AT).cast(TimestampType()))
    merged = merge_batch(current, batch, FEEDS["sales"].business_key).select(*UPSERT_COLUMNS)
    root = new_workspace(spark, "staging_upsert")
    layers.replace_staging(merged, root, "sales")
    return layers.read_staging(spark, root, "sales", schema=merged.schema)


def staged_product_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged row with the product id it was stored with and the product that stands for."""
    def part(name: str) -> DataFrame:
        df = inputs.staged(spark, base_dir, name)
        texts = [(F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c)
                 for c in ("srid", "saleID", "date", "warehouseName")]
        return df.select(F.lit(name).alias("source"), *texts, F.col("nmId").alias("stored_nmId"),
                         product_id(F.col("nmId")).alias("nmId"), "stg_loaded_at")

    return inputs.union_all([part(n) for n in inputs.FEED_NAMES])


def restate_costs(staged: DataFrame, reference: DataFrame) -> DataFrame:
    """Staged rows with the cost in force by ``reference`` beside ``old_cost_price``.

    All other columns stay as they are.  An empty reference leaves the costs as well.
    """
    columns = [c for c in staged.columns if c != "cost_price"]
    facts = staged.withColumnRenamed("cost_price", "old_cost_price").withColumns({
        "_product": product_id(F.col("nmId")),
        "_date": to_utc_timestamp_column(F.col("date"), staged.schema["date"].dataType)})
    if reference.isEmpty():
        restated = facts.withColumn("cost_price", F.col("old_cost_price"))
    else:
        restated = asof_cost_join(facts, reference, key="_product", period="_date", salt_column="srid")
    return restated.select(*columns, "old_cost_price", "cost_price")


def restated_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """All staged orders and sales with their costs by the present cost sheet, old and new.

    The restated rows replace each staging table's contents.
    """
    root = new_workspace(spark, "restated_costs")
    reference = inputs.reference(spark, base_dir)

    def restate(name: str) -> DataFrame:
        rows = restate_costs(inputs.staged(spark, base_dir, name), reference)
        layers.replace_staging(rows.drop("old_cost_price"), root, name)
        return rows.select(
            F.lit(name).alias("source"), "srid", (F.col("saleID") if name == "sales" else F.lit(None).cast("string")).alias("saleID"),
            "nmId", "date", "stg_loaded_at", "old_cost_price", "cost_price",
            (~F.col("old_cost_price").eqNullSafe(F.col("cost_price"))).alias("changed"))

    restated = inputs.per_feed(restate, ("orders", "sales"))
    return restated["orders"].unionByName(restated["sales"])


def cost_corrections(staged: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """The staged rows whose cost differs between two cost references, with ``old_cost_price`` and ``cost_price``.

    Only rows in a cost interval that the references don't share are looked up at all.
    """
    before, after = join_intervals(old), join_intervals(new)
    if old.isEmpty() or new.isEmpty():
        # Without any reference a row keeps its own cost, so every row may change.
        touched = staged
    else:
        changed = before.exceptAll(after).union(after.exceptAll(before)).distinct()
        day = to_utc_timestamp_column(F.col("date"), staged.schema["date"].dataType)
        inside = F.when(day.isNull(), F.col("_ref_last")).otherwise(
            (day >= F.col("_ref_from")) & (F.col("_ref_to").isNull() | (day < F.col("_ref_to"))))
        touched = staged.join(changed, (product_id(F.col("nmId")) == F.col("_ref_nm_id")) & inside, "left_semi")
    first = restate_costs(touched, old).drop("old_cost_price")
    return restate_costs(first, new).where(~F.col("old_cost_price").eqNullSafe(F.col("cost_price")))


def corrected_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged orders and sales whose cost changes when the sheet's commas and dotted dates are corrected.

    The tables hold the costs of the sheet as it was.  Only loads with a changed row are written anew.
    """
    root = new_workspace(spark, "corrected_costs")
    old, new = inputs.reference(spark, base_dir), cost_reference(corrected_sheet(read_cost_sheet(spark, base_dir)))

    def correct(name: str) -> DataFrame:
        given = inputs.staged(spark, base_dir, name)
        layers.replace_staging(restate_costs(given, old).drop("old_cost_price"), root, name)
        staged = layers.read_staging(spark, root, name, schema=given.schema)
        changes = cost_corrections(staged, old, new).checkpoint()
        loads = [r[0] for r in changes.select("stg_loaded_at").distinct().collect()]
        layers.rewrite_loads(restate_costs(staged.where(F.col("stg_loaded_at").isin(loads)), new).drop("old_cost_price"), root, name)
        return changes.select(F.lit(name).alias("source"), "srid", (F.col("saleID") if name == "sales" else F.lit(None).cast("string")).alias("saleID"),
                              "nmId", "date", "stg_loaded_at", "old_cost_price", "cost_price")

    corrected = inputs.per_feed(correct, ("orders", "sales"))
    return corrected["orders"].unionByName(corrected["sales"])


def load_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How overlapping and repeated loads duplicated keys in each staging table."""
    frames = []
    for n in inputs.FEED_NAMES:
        df = inputs.staged(spark, base_dir, n)
        keys = [k for k in FEEDS[n].business_key if k in df.columns]
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        key_stats = per_key.agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.count_if(F.col("_n") > 1).alias("n_repeated_keys"),
            F.sum("_n").alias("n_rows"))
        loads = df.agg(F.count_distinct("stg_loaded_at").alias("n_loads"))
        frames.append((n, key_stats.first(), loads.first()))
    rows = [(n, k["n_rows"] or 0, l["n_loads"], k["n_keys"], k["n_repeated_keys"],
             (k["n_rows"] or 0) - k["n_keys"]) for n, k, l in frames]
    return spark.createDataFrame(
        rows, "source string, n_rows bigint, n_loads bigint, n_keys bigint, n_repeated_keys bigint, "
              "n_extra_rows bigint")


def approx_key_uniqueness(spark: SparkSession, base_dir: str, lg_config_k: int = 16,
                          buckets: int = 64) -> DataFrame:
    """Uniqueness estimated from an HLL sketch of the distinct keys (exact row count).

    Keys are hashed with a null marker per part, so null parts compare equal and
    ('a', null) differs from (null, 'a').  With ``lg_config_k`` 16 the relative standard
    error is about 0.4%.  Every task makes one sketch, and sketches are merged in two levels, so
    that no task receives one from every other task of a very large table.
    """
    frames = []
    for n in inputs.FEED_NAMES:
        df = inputs.staged(spark, base_dir, n)
        keys = [k for k in FEEDS[n].business_key if k in df.columns]
        parts = []
        for k in keys:
            parts += [F.col(k), F.col(k).isNull()]
        h = F.xxhash64(*parts) if parts else F.lit(0)
        per_bucket = df.groupBy((F.spark_partition_id() % buckets).alias("_bucket")).agg(
            F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg(h, lg_config_k).alias("_sketch"))
        frames.append(per_bucket.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_sketch")), F.lit(0)).cast("double").alias("n_keys_est"),
        ).select(F.lit(n).alias("source"), "n_rows", "n_keys_est"))
    out = inputs.union_all(frames)
    return out.withColumn("k_uniqueness_est",
                          F.when(F.col("n_rows") > 0, F.col("n_keys_est") / F.col("n_rows")).otherwise(1.0))
