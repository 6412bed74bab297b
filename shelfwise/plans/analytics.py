"""Weekly profit per product: the analytics the readiness check gates.

Built on the current state of staged sales: product ids are first made canonical (earlier
loads stored '61000017.0' or the text 'None'), then the newest version per key across loads
is kept, and the unit cost is re-attached from the cost sheet by the as-of join, so costs
typed in after a load are used.  A sale adds its price to revenue and its unit cost to cost; a return subtracts
both; rows of unknown type are counted but not summed.  Weeks start on Monday (UTC).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import to_utc_timestamp_column
from shelfwise.functions.text import product_id
from shelfwise.operators.asof import asof_cost_join
from shelfwise.operators.clean import clean_feed
from shelfwise.operators.dedup import dedup_latest
from shelfwise.plans import inputs, params
from shelfwise.specs import ORDERS, SALES, STOCKS, FeedSpec


def current_sales_by_product(staged: DataFrame) -> DataFrame:
    """Newest version per sales key across loads, keys compared on canonical product ids."""
    canon = staged.withColumn("nmId", product_id(F.col("nmId")))
    version = to_utc_timestamp_column(F.col("lastChangeDate"), staged.schema["lastChangeDate"].dataType)
    return dedup_latest(canon, SALES.business_key, version,
                        tiebreak=[F.col("stg_loaded_at").desc_nulls_last()])


def weekly_profit_by_product(sales: DataFrame, reference: DataFrame | None) -> DataFrame:
    """``nmId, week_start`` -> counts, revenue, cost, profit over rows with a known cost.

    Sales without a readable date have a null ``week_start``, so that the totals cover all sales.
    """
    dated = sales.withColumn("date", to_utc_timestamp_column(F.col("date"), sales.schema["date"].dataType))
    costed = asof_cost_join(dated.drop("cost_price"), reference, salt_column="srid")
    sign = (F.when(F.col("operation_type") == "sale", F.lit(1.0))
            .when(F.col("operation_type") == "return", F.lit(-1.0)))
    with_cost = F.col("cost_price").isNotNull() & sign.isNotNull()
    return (
        costed.withColumn("week_start", F.date_trunc("week", F.col("date")))
        .groupBy("nmId", "week_start")
        .agg(
            F.count_if(F.col("operation_type") == "sale").alias("n_sales"),
            F.count_if(F.col("operation_type") == "return").alias("n_returns"),
            F.count_if(sign.isNull()).alias("n_unknown"),
            F.count_if(sign.isNotNull() & F.col("cost_price").isNull()).alias("n_without_cost"),
            F.sum(sign * F.col("priceWithDisc")).alias("revenue"),
            F.sum(F.when(with_cost, sign * F.col("priceWithDisc"))).alias("revenue_with_cost"),
            F.sum(F.when(with_cost, sign * F.col("cost_price"))).alias("cost"),
        )
        .withColumn("profit", F.col("revenue_with_cost") - F.col("cost"))
    )


def weekly_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = current_sales_by_product(inputs.staged(spark, base_dir, "sales"))
    return weekly_profit_by_product(sales, inputs.reference_or_none(spark, base_dir))


def weeks_below_cost(sales: DataFrame, reference: DataFrame | None) -> DataFrame:
    """The weeks in which a product was sold below the unit cost in force, with what that lost.

    ``n_sales`` counts the week's sales with a known price and cost, ``n_below`` those below cost, which
    ``loss`` adds up; ``worst_price`` and ``worst_cost`` are those of the sale that lost most.  Returns are
    left out.  Sales without a readable date have a null ``week_start``.
    """
    dated = sales.where("operation_type = 'sale'").withColumn("date", to_utc_timestamp_column(F.col("date"), sales.schema["date"].dataType))
    costed = asof_cost_join(dated.drop("cost_price"), reference, salt_column="srid")
    loss = F.col("cost_price") - F.col("priceWithDisc")
    worst = F.max(F.struct(loss.alias("loss"), F.col("priceWithDisc").alias("price"), F.col("cost_price").alias("cost")))
    return (costed.where(loss.isNotNull() & ~F.isnan(loss))
            .groupBy("nmId", F.date_trunc("week", "date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_sales"), F.count_if(loss > 0).alias("n_below"),
                 F.sum(F.when(loss > 0, loss)).alias("loss"), worst["price"].alias("worst_price"), worst["cost"].alias("worst_cost"))
            .where("n_below > 0"))


def cost_margin_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products sold below their unit cost, by week, from the current staged sales."""
    return weeks_below_cost(current_sales_by_product(inputs.staged(spark, base_dir, "sales")), inputs.reference_or_none(spark, base_dir))


def stock_by_day(staged: DataFrame) -> DataFrame:
    """Stock per product and warehouse at the end of each UTC day that the loads span.

    A row counts from its change time on, or from its load if it has none.  The newest change
    among the counting rows gives the day's stock, which is repeated until the next change.
    """
    changed = to_utc_timestamp_column(F.col("lastChangeDate"), staged.schema["lastChangeDate"].dataType)
    key = ["nmId", "warehouseName"]
    first, last = staged.agg(F.to_date(F.min("stg_loaded_at")), F.to_date(F.max("stg_loaded_at"))).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    version = F.struct(changed.alias("lastChangeDate"), "stg_loaded_at", F.col("quantity").cast("long").alias("quantity"))
    newest = (staged.select(product_id(F.col("nmId")).alias("nmId"), "warehouseName", version.alias("version"),
                            F.greatest(F.to_date(F.coalesce(changed, "stg_loaded_at")), first).alias("day"))
              .where(F.col("day") <= last)
              .groupBy(*key, "day").agg(F.max("version").alias("version")))
    days = Window.partitionBy(*key).orderBy("day")
    return (newest.select(
                *key, F.max("version").over(days).alias("version"), "day",
                F.coalesce(F.date_sub(F.lead("day").over(days), 1), last).alias("until"))
            .select(F.explode(F.sequence("day", "until")).alias("snapshot_date"), *key, "version.quantity", "version.lastChangeDate"))


def daily_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock per product and warehouse at the end of each day, from all staged loads."""
    return stock_by_day(inputs.staged(spark, base_dir, "stocks"))


def follow_orders(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per ``srid`` of cleaned orders and sales: what became of the order.

    Whether it was cancelled is what its newest record says; of records equally new, one that says so is enough.
    """
    newest = F.max(F.struct("lastChangeDate", "is_cancel"))
    ordered = orders.where("srid is not null").groupBy("srid").agg(newest["is_cancel"].alias("is_cancel"))
    sold = (sales.where("srid is not null").select("srid", "saleID", "operation_type").distinct()
            .groupBy("srid").agg(F.count_if(F.col("operation_type") == "sale").alias("n_sales"),
                                 F.count_if(F.col("operation_type") == "return").alias("n_returns")))
    both = ordered.join(sold, "srid", "full").fillna(0, ["n_sales", "n_returns"])
    return both.withColumn("outcome", F.when(F.col("is_cancel").isNull(), "no_order")
                           .when(F.col("n_returns") > 0, "returned").when(F.col("n_sales") > 0, "sold")
                           .when(F.col("is_cancel"), "cancelled").otherwise("open"))


def order_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order followed to its sales and returns, and the sales that have no order."""
    return follow_orders(clean_feed(inputs.feed(spark, base_dir, "orders"), ORDERS),
                         clean_feed(inputs.feed(spark, base_dir, "sales"), SALES))


def order_versions(orders: DataFrame) -> DataFrame:
    """Every version of every cleaned order with the time it was valid.

    Records of an order with the same change time are one version; the greatest ``record_id`` speaks for
    it.  A version without a change time is the oldest.
    """
    key = list(ORDERS.business_key)
    # Dealt by order once, which serves both windows.
    versions = dedup_latest(orders.repartition(*key), [*key, "lastChangeDate"], None, [F.col("record_id").desc()])
    later = F.lead("lastChangeDate").over(Window.partitionBy(*key).orderBy(F.col("lastChangeDate").asc_nulls_first()))
    return versions.select(*key, F.col("lastChangeDate").alias("valid_from"), later.alias("valid_to"), later.isNull().alias("is_current"),
                           "record_id", "priceWithDisc", "warehouseName", "is_cancel")


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of all orders, to look up a price or cancellation at any moment."""
    return order_versions(clean_feed(inputs.feed(spark, base_dir, "orders"), ORDERS))


def weeks_of_cover(stocks: DataFrame, sales: DataFrame, week_end: datetime) -> DataFrame:
    """How many weeks each product's stock lasts at the sales of the week before ``week_end``."""
    def newest(rows: DataFrame, spec: FeedSpec) -> DataFrame:
        return dedup_latest(rows, spec.business_key, spec.version_column, [F.col("record_id").desc()]).where("nmId is not null")

    week = F.col("date").between(F.lit(week_end - timedelta(days=7)), F.lit(week_end - timedelta(microseconds=1)))
    stock = newest(stocks, STOCKS).groupBy("nmId").agg(F.sum("quantity").alias("stock"))
    sold = newest(sales, SALES).where((F.col("operation_type") == "sale") & week).groupBy("nmId").agg(F.sum("quantity").alias("units_sold"))
    return stock.join(sold, "nmId", "full").fillna(0, ["units_sold"]).withColumn(
        "weeks_of_cover", F.when(F.col("units_sold") != 0, F.col("stock") / F.col("units_sold")))


def stock_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product's stock in weeks of last week's sales."""
    return weeks_of_cover(clean_feed(inputs.feed(spark, base_dir, "stocks"), STOCKS),
                          clean_feed(inputs.feed(spark, base_dir, "sales"), SALES), params.CHECKED_AT)
