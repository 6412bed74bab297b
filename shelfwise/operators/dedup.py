"""Keep the newest version of each record.

One row per business key: greatest version first, null versions last, then caller-given
tie-breaks.  Null key parts compare equal (window partitions group nulls together).  Spark
plans ``row_number() == 1`` as a window-group limit on both sides of the shuffle, so each map
task forwards only its newest row per key: a key holding a third of all rows shuffles one row
per map task, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_version_rank"


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    version: str | Column | None = "lastChangeDate",
    tiebreak: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep, per key, the row with the greatest ``version`` (nulls last).

    Only key columns present in ``df`` are used; with none, ``df`` is returned unchanged.
    ``tiebreak`` orders rows that share the greatest version; by default the smallest
    ``record_id`` (the first arrival) wins when that column exists.
    """
    present = [k for k in keys if k in df.columns]
    if not present:
        return df
    order: list[Column] = []
    if isinstance(version, Column):
        order.append(version.desc_nulls_last())
    elif version is not None and version in df.columns:
        order.append(F.col(version).desc_nulls_last())
    if tiebreak is not None:
        order.extend(tiebreak)
    elif "record_id" in df.columns:
        order.append(F.col("record_id").asc_nulls_last())
    if not order:
        order.append(F.lit(0))
    w = Window.partitionBy(*[F.col(k) for k in present]).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
