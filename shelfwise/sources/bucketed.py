"""Staging tables in Spark's catalog, bucketed by business key.

Every load puts a record in the bucket that the hash of its business key gives.  All versions of a
record therefore lie together, however many loads hold it, and the current row of each key is found
where the data are: only a new load is shuffled once, never the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import to_utc_timestamp_column
from shelfwise.operators.dedup import dedup_latest
from shelfwise.sources.layers import read_if_exists, with_load_id

#: Rows that one task can sort in memory with ease.
ROWS_PER_BUCKET = 4_000_000
FEWEST_BUCKETS = 8


def buckets_for(rows: int) -> int:
    """A number of buckets for a table expected to hold ``rows``.

    It is a power of two, so that tables of different sizes can still be joined bucket by bucket.
    """
    return max(FEWEST_BUCKETS, 1 << max(0, (rows - 1) // ROWS_PER_BUCKET).bit_length())


def create_table(rows: DataFrame, table: str, path: str, keys: Sequence[str], buckets: int) -> None:
    """Enter a staging table with the columns of ``rows`` in the catalog, unless it is there.

    ``path`` is the folder of its data, with one partition for each load.  Loads that are there already,
    from a session with another catalog, belong to the table.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "load_id")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} ({columns}, load_id string) USING parquet
        OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (load_id)
        CLUSTERED BY ({", ".join(f"`{k}`" for k in keys)}) INTO {buckets} BUCKETS LOCATION '{path}'""")
    if read_if_exists(spark, path) is not None:
        spark.catalog.recoverPartitions(table)


def write_loads(rows: DataFrame, table: str, keys: Sequence[str], buckets: int) -> None:
    """Write the loads that ``rows`` belong to by their ``stg_loaded_at``; writing one again replaces it.

    A load keeps one row for each key, the newest.  So no key has more rows in its bucket than there
    are loads, also one that most records of a feed share.
    """
    newest = _newest(with_load_id(rows), [*keys, "load_id"])
    # Dealt like the buckets, so that each load has one file in each.
    dealt = newest.repartition(buckets, *keys)
    dealt.select(*rows.columns, "load_id").write.insertInto(table, overwrite=True)


def current_rows(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key over all loads, the later load winning ties; nothing is shuffled."""
    return _newest(spark.table(table), keys).drop("load_id")


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    version = to_utc_timestamp_column(F.col("lastChangeDate"), rows.schema["lastChangeDate"].dataType)
    return dedup_latest(rows, keys, version, [F.col("stg_loaded_at").desc_nulls_last()])
