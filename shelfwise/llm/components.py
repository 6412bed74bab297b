"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); ``root`` is the component's smallest node.

    Two steps alternate until nothing changes.  First every node links its larger neighbours to the
    smallest node it knows, then it links itself and its smaller neighbours to it.  The edges never
    grow in number, and chains shorten by about half each time.  Every round is written to the shared
    folder; only a count and a checksum come to the driver.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("high")).join(least, "a").select(
            F.col("high").alias("a"), F.least("a", "low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = saved(smaller.union(lowest.select("a", "low")).distinct(), "edges")


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of ``i[k]`` and ``j[k]`` for all k, in place; a group's label is its smallest index."""
    while len(i):
        low, high = np.minimum(labels[i], labels[j]), np.maximum(labels[i], labels[j])
        apart = low < high
        i, j = i[apart], j[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
