"""Reading the corpus tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.workspace import new_workspace


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not a recomputation, and it
    gives Spark the table's true size: a later join broadcasts it only if it is small enough.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content; equal rows share it, and users of it verify exactly."""
    return F.xxhash64(*[F.col(c) for c in columns])


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` needs it.

    An expression named inside a lambda function would otherwise be computed for every element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def own_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``operator`` name columns with a leading underscore, whatever its table has.

    Such columns of the table get other names meanwhile and come back as they were.
    """
    @wraps(operator)
    def run(table: DataFrame, *args, **kwargs) -> DataFrame:
        given, prefix = [c for c in table.columns if c.startswith("_")], "given"
        while any(c.lower().startswith(prefix) for c in table.columns):
            prefix += "_"
        aside = {c: prefix + c for c in given}
        result = operator(table.withColumnsRenamed(aside), *[aside.get(a, a) if isinstance(a, str) else a for a in args], **kwargs)
        return result.withColumnsRenamed({other: c for c, other in aside.items()})

    return run


def with_group_size(rows: DataFrame, group: list[str], by: str, name: str, shares: int = 64) -> DataFrame:
    """Add the number of rows in each ``group``, which may hold any part of all rows.

    Groups are dealt to tasks in shares by a hash of the column ``by``, and only their counts meet.
    ``rows`` is read twice and must be the same both times.
    """
    dealt = rows.withColumn("share", F.pmod(F.xxhash64(by), F.lit(shares)))
    parts = dealt.groupBy(*group, "share").agg(F.count(F.lit(1)).alias(name))
    sizes = parts.drop(name).join(parts.groupBy(*group).agg(F.sum(name).alias(name)), group)
    return dealt.join(sizes, [*group, "share"]).drop("share")
