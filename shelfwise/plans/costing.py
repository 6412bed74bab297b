"""Catalogue queries around unit cost: the cost reference, deduplication and the as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cost as cost_ops
from shelfwise.operators.asof import asof_cost_join
from shelfwise.operators.clean import clean_feed
from shelfwise.operators.dedup import dedup_latest
from shelfwise.plans import inputs
from shelfwise.plans.preprocess import prepare_feed
from shelfwise.sources.tables import read_cost_sheet
from shelfwise.specs import ORDERS, SALES


def clean_cost_reference(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.reference(spark, base_dir)


def cost_sheet_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs.reference(spark, base_dir)  # applies the job settings
    return cost_ops.cost_quarantine(read_cost_sheet(spark, base_dir))


def cost_validity_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return cost_ops.cost_intervals(inputs.reference(spark, base_dir))


def ambiguous_cost_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cost_ops.cost_date_conflicts(inputs.reference(spark, base_dir))


def latest_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest cleaned sales row per (srid, nmId, saleID)."""
    clean = clean_feed(inputs.feed(spark, base_dir, "sales"), SALES)
    return dedup_latest(clean, SALES.business_key).select(
        "record_id", "srid", "nmId", "saleID", "date", "lastChangeDate", "supplierArticle",
        "operation_type", "priceWithDisc", "quantity")


def sales_with_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated sales with the unit cost in force on their date."""
    clean = clean_feed(inputs.feed(spark, base_dir, "sales"), SALES)
    rows = dedup_latest(clean, SALES.business_key)
    return asof_cost_join(rows, inputs.reference(spark, base_dir)).select(
        "record_id", "nmId", "date", "cost_price")


def _prepared(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    spec = ORDERS if name == "orders" else SALES
    return prepare_feed(inputs.feed(spark, base_dir, name), spec, inputs.reference_or_none(spark, base_dir))


def staged_cost_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the order and sales batches and how many carry a unit cost."""
    prepared = inputs.per_feed(lambda name: _prepared(spark, base_dir, name), ("orders", "sales"))
    frames = []
    for name in ("orders", "sales"):
        rows = prepared[name]
        has_cost = F.col("cost_price").isNotNull() & ~F.isnan("cost_price")
        frames.append(rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(has_cost).alias("n_with_cost"))
                      .select(F.lit(name).alias("feed"), "n_rows", "n_with_cost"))
    out = inputs.union_all(frames)
    return out.withColumn(
        "pct_with_cost",
        F.when(F.col("n_rows") > 0, F.col("n_with_cost") * 100.0 / F.col("n_rows")).otherwise(F.lit(0.0)))


def sales_cost_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged sales and returns per operation type and how many have a known cost."""
    rows = _prepared(spark, base_dir, "sales")
    return rows.groupBy("operation_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("cost_price").alias("n_with_cost"))


def products_without_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose staged sales lack a cost, and whether the cost sheet knows them."""
    rows = _prepared(spark, base_dir, "sales")
    per_product = rows.groupBy("nmId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("cost_price").isNull()).alias("n_without_cost"),
    ).where(F.col("n_without_cost") > 0)
    known = inputs.reference(spark, base_dir).select(F.col("nm_id")).distinct().withColumn("_known", F.lit(True))
    return per_product.join(known, per_product["nmId"] == known["nm_id"], "left").select(
        "nmId", "n_rows", "n_without_cost", F.coalesce(F.col("_known"), F.lit(False)).alias("in_reference"))
