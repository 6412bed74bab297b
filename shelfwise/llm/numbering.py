"""Gap-free numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 512


def number_within(df: DataFrame, group: str, order: list[str], name: str, slices: int = SLICES) -> DataFrame:
    """Number the rows of each ``group`` 0, 1, 2, ... without bringing a group into one task.

    Every group is cut into ``slices`` by a hash of the ``order`` columns.  The slices' row counts
    give each slice its first number, and rows are numbered inside their slice.  ``df`` is read
    twice and must give the same rows both times.  Equal rows get different numbers.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    first = (sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
             .select(F.col(group).alias("_group"), F.col("_slice").alias("_part"),
                     F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")))
    inside = Window.partitionBy(group, "_slice").orderBy(*order)
    return (sliced.withColumn("_place", F.row_number().over(inside) - 1)
            .join(first, (F.col(group) == F.col("_group")) & (F.col("_slice") == F.col("_part")))
            .withColumn(name, (F.col("_first") + F.col("_place")).cast("long"))
            .drop("_slice", "_place", "_group", "_part", "_first"))


def hash_fraction(*columns: Column) -> Column:
    """A number strictly between 0 and 1 that depends only on the columns' values."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 0.5) / float(1 << 53)
