"""Loading the catalogue's inputs from a folder of tables, with the job settings applied."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.cost import cost_reference
from shelfwise.session import configure
from shelfwise.sources.tables import read_cost_sheet, read_feed, read_staged

FEED_NAMES = ("orders", "sales", "stocks")
T = TypeVar("T")


def feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_feed(spark, base_dir, name)


def feeds(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {n: feed(spark, base_dir, n) for n in FEED_NAMES}


def reference(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return cost_reference(read_cost_sheet(spark, base_dir))


def reference_or_none(spark: SparkSession, base_dir: str) -> DataFrame | None:
    """The cost reference, or None when the sheet is missing (profit analytics then unavailable)."""
    try:
        return reference(spark, base_dir)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def staged(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_staged(spark, base_dir, name)


def per_feed(fn: Callable[[str], T], names: Iterable[str] = FEED_NAMES) -> dict[str, T]:
    """Apply ``fn`` to each feed name side by side (Spark runs jobs from several threads), for
    steps such as writes or rule probes that are independent per feed."""
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        futures = {n: pool.submit(fn, n) for n in names}
        return {n: f.result() for n, f in futures.items()}


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
