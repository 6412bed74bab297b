"""The cost reference: unit cost per product from a date on, as typed into a sheet.

Cleaning trims the product id, reads the cost as a decimal number written with a point and
parses the start date with the feeds' date rule.  Rows without an id or a cost are dropped and
can be listed with their reason.  Intervals turn the versions of a product into
``[valid_from, valid_to)`` ranges for the as-of join.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from shelfwise.functions.dates import parse_iso_utc
from shelfwise.functions.numbers import lenient_double
from shelfwise.functions.text import strip_unicode_space

# The start date given to every row of a sheet that has no valid_from column at all.
DEFAULT_VALID_FROM = datetime(2000, 1, 1, tzinfo=timezone.utc)

REFERENCE_SCHEMA = StructType([
    StructField("nm_id", StringType()),
    StructField("cost_price", DoubleType()),
    StructField("valid_from", TimestampType()),
])


def _typed_sheet(sheet: DataFrame) -> DataFrame:
    missing = {"nm_id", "cost_price"} - set(sheet.columns)
    if missing:
        raise ValueError(f"cost sheet lacks required columns: {sorted(missing)}")
    nm = strip_unicode_space(F.col("nm_id"))
    valid_from = (parse_iso_utc(F.col("valid_from")) if "valid_from" in sheet.columns
                  else F.lit(DEFAULT_VALID_FROM).cast(TimestampType()))
    return sheet.withColumns({
        "_nm_id": F.when(nm != "", nm),
        "_cost_price": lenient_double(F.col("cost_price")),
        "_valid_from": valid_from,
    })


def cost_reference(sheet: DataFrame) -> DataFrame:
    """Clean reference rows: ``nm_id`` string, ``cost_price`` double, ``valid_from`` timestamp."""
    t = _typed_sheet(sheet)
    return t.where(F.col("_nm_id").isNotNull() & F.col("_cost_price").isNotNull()).select(
        F.col("_nm_id").alias("nm_id"),
        F.col("_cost_price").alias("cost_price"),
        F.col("_valid_from").alias("valid_from"),
    )


def corrected_sheet(sheet: DataFrame) -> DataFrame:
    """The sheet with decimal commas read as points, and dates such as 31.12.2025 as 2025-12-31.

    All other cells stay as they are, dates that don't exist included.
    """
    comma = r"^(\s*-?\d+),(\d+\s*)\z"
    cells = {"cost_price": F.regexp_replace("cost_price", comma, "$1.$2")}
    if "valid_from" in sheet.columns:
        dotted = F.col("valid_from").rlike(r"^\d{2}\.\d{2}\.\d{4}\z")
        day = F.date_format(F.try_to_timestamp("valid_from", F.lit("dd.MM.yyyy")), "yyyy-MM-dd")
        cells["valid_from"] = F.when(dotted, F.coalesce(day, "valid_from")).otherwise(F.col("valid_from"))
    return sheet.withColumns(cells)


def cost_quarantine(sheet: DataFrame) -> DataFrame:
    """Sheet rows the reference drops, with the raw texts and 'no_id' or 'bad_cost'."""
    t = _typed_sheet(sheet)
    reason = (F.when(F.col("_nm_id").isNull(), F.lit("no_id"))
              .when(F.col("_cost_price").isNull(), F.lit("bad_cost")))
    valid_from = F.col("valid_from").cast("string") if "valid_from" in sheet.columns else F.lit(None).cast("string")
    return t.where(reason.isNotNull()).select(
        F.col("nm_id").cast("string").alias("nm_id"),
        F.col("cost_price").cast("string").alias("cost_price"),
        valid_from.alias("valid_from"),
        reason.alias("reason"),
    )


def cost_intervals(reference: DataFrame) -> DataFrame:
    """Every version with ``valid_to`` (next greater start of the product) and ``is_last``.

    ``is_last`` marks the one version an undated fact takes: the last by ``valid_from``
    ascending with nulls last, the higher cost winning a tie.
    """
    by_product = Window.partitionBy("nm_id")
    later = (by_product.orderBy(F.unix_micros("valid_from"))
             .rangeBetween(1, Window.unboundedFollowing))
    last = by_product.orderBy(F.col("valid_from").desc_nulls_first(), F.col("cost_price").desc_nulls_last())
    return reference.select(
        "nm_id", "cost_price", "valid_from",
        F.when(F.col("valid_from").isNotNull(), F.min("valid_from").over(later)).alias("valid_to"),
        (F.row_number().over(last) == 1).alias("is_last"),
    )


def cost_date_conflicts(reference: DataFrame) -> DataFrame:
    """Products whose sheet gives different costs from the same start date."""
    return (
        reference.groupBy("nm_id", "valid_from")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("cost_price").alias("n_prices"),
            F.min("cost_price").alias("min_cost"),
            F.max("cost_price").alias("max_cost"),
        )
        .where(F.col("n_prices") >= 2)
    )
