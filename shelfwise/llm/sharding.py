"""Dealing records to shards by weighted rendezvous hashing.

Every record scores every shard by a hash of its key and the shard's number, and goes to the shard
with the highest score.  A new shard can only win records for itself, so growing from n to n + 1
shards moves about one record in n + 1 and never one between two old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.numbering import hash_fraction, number_within
from shelfwise.llm.storage import own_names


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to n - 1) that ``key`` belongs to; shard i gets a share in proportion to ``weights[i]``.

    The key is hashed as text, so that an integer key gives the same shard whatever its width.
    A null key is a key like any other.
    """
    text = F.coalesce(key.cast("string"), F.lit("\0"))
    scores = [F.struct((-F.lit(float(w)) / F.log(hash_fraction(text, F.lit(n)))).alias("score"), F.lit(n).alias("shard"))
              for n, w in enumerate(weights) if w > 0]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


@own_names
def shard_records(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gap-free place in its shard from 0.

    Columns of these names are replaced.  Records with equal keys share a shard and take
    neighbouring slots in any order.
    """
    dealt = records.drop("shard", "slot").withColumn("shard", rendezvous_shard(F.col(key), weights))
    return number_within(dealt, "shard", [key], "slot")
