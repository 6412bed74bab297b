"""Backward as-of join of facts to the cost in force on their date.

For a dated fact the cost is the product's version with the greatest ``valid_from <= date``;
an undated fact takes the product's last version (ascending by ``valid_from``, nulls last,
so an undated version wins when one exists).  A version without a date never matches a
dated fact.  Versions sharing a start date are first reduced to the highest cost, which makes
the intervals disjoint: every fact matches at most one interval and the join adds no rows.

Physical strategy: the join is an equi-join on the product id plus a range condition.  The
reference side is sized first; when its row count is within ``broadcast_max_rows`` it is
broadcast and the facts are never shuffled.  Beyond that bound it is a shuffle join where
facts carry a deterministic salt and the reference is replicated per salt, so one product
holding a large share of all facts is spread over ``salt_buckets`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shelfwise.functions.text import exact_column

# Reference rows up to which the intervals are broadcast (about 40 bytes per row).
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
DEFAULT_SALT_BUCKETS = 16


def join_intervals(reference: DataFrame) -> DataFrame:
    """One interval per (product, start date): ``[valid_from, valid_to)`` and ``is_last``.

    Partitioning by product once serves both the tie reduction and the window, so the
    reference is shuffled a single time.
    """
    versions = (reference.repartition("nm_id")
                .groupBy("nm_id", "valid_from").agg(F.max("cost_price").alias("cost_price")))
    ordered = Window.partitionBy("nm_id").orderBy(F.col("valid_from").asc_nulls_last())
    return versions.select(
        F.col("nm_id").alias("_ref_nm_id"),
        F.col("valid_from").alias("_ref_from"),
        F.when(F.col("valid_from").isNotNull(), F.lead("valid_from").over(ordered)).alias("_ref_to"),
        F.lead(F.lit(1)).over(ordered).isNull().alias("_ref_last"),
        F.col("cost_price").alias("_ref_cost"),
    )


def asof_cost_join(
    facts: DataFrame,
    reference: DataFrame | None,
    key: str = "nmId",
    period: str = "date",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    salt_column: str = "record_id",
) -> DataFrame:
    """Set ``cost_price`` on every fact from the cost in force; one output row per fact.

    With no reference, or facts without ``key``, facts come back unchanged except that
    ``cost_price`` is null (an existing value is always replaced).
    """
    columns = [exact_column(c) for c in facts.columns if c != "cost_price"]
    if reference is None or key not in facts.columns:
        return facts.select(*columns, F.lit(None).cast(DoubleType()).alias("cost_price"))

    intervals = join_intervals(reference)
    has_period = period in facts.columns
    fact_date = F.col(period) if has_period else F.lit(None).cast("timestamp")
    dated = (fact_date >= F.col("_ref_from")) & (
        F.col("_ref_to").isNull() | (fact_date < F.col("_ref_to")))
    match = F.when(fact_date.isNull(), F.col("_ref_last")).otherwise(dated)

    n_ref = intervals.count()
    if n_ref == 0:
        return facts.select(*columns, F.lit(None).cast(DoubleType()).alias("cost_price"))
    if n_ref <= broadcast_max_rows:
        joined = facts.join(
            F.broadcast(intervals), (F.col(key) == F.col("_ref_nm_id")) & match, "left")
    else:
        salt_src = F.col(salt_column) if salt_column in facts.columns else F.col(key)
        salted = facts.withColumn("_salt", F.pmod(F.xxhash64(salt_src), F.lit(salt_buckets)))
        replicated = intervals.withColumn(
            "_ref_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        # Past the counted bound, no broadcast from size estimates: sort-merge on (product, salt).
        joined = salted.join(
            replicated.hint("merge"),
            (F.col(key) == F.col("_ref_nm_id")) & (F.col("_salt") == F.col("_ref_salt")) & match,
            "left",
        )
    return joined.select(*columns, F.col("_ref_cost").alias("cost_price"))
