"""Jobs that follow staging tables load by load, on small made-up tables."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.clean import present_keys
from shelfwise.operators.cost import corrected_sheet, cost_reference
from shelfwise.operators.feed_metrics import field_changes
from shelfwise.plans import analytics, inputs, loads, staging
from shelfwise.sources import bucketed
from shelfwise.specs import FEEDS, ORDERS, STOCKS

STOCK = "nmId string, warehouseName string, quantity bigint, lastChangeDate string, stg_loaded_at timestamp"


def day(n):
    return datetime(2026, 1, n, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_medians_are_within_their_error(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no tables in {folder}")
    found = loads.unusual_loads(spark, base).collect()
    groups = 0
    for source in FEEDS:
        path = f"{base}/staged_{source}.parquet"
        for column in {r["column"] for r in found if r["source"] == source}:
            values = {}
            for at, x in duckdb.sql(f"SELECT stg_loaded_at, {column}::DOUBLE FROM '{path}' WHERE isfinite({column}::DOUBLE)").fetchall():
                values.setdefault(at, []).append(x)
            earlier = []
            for at in sorted(values):
                row = next(r for r in found if (r["source"], r["column"], r["stg_loaded_at"]) == (source, column, at))
                groups += 1
                assert row["n_values"] == len(values[at])
                for median, xs in ((row["median"], values[at]), (row["earlier_median"], earlier)):
                    assert (median is None) == (not xs)
                    assert not xs or max(sum(x < median for x in xs), sum(x > median for x in xs)) <= 0.51 * len(xs)
                earlier += values[at]
    assert groups == len(found) > 0


def test_prices_a_hundred_times_too_high_are_reported(spark):
    rows = [(f"p{n}", "w", q, None, day(d)) for d, factor in ((1, 1), (2, 1), (3, 100), (4, 1)) for n, q in enumerate(range(1 * factor, 9 * factor, factor))]
    found = loads.load_medians(spark.createDataFrame(rows, STOCK), STOCKS)
    far = {r["stg_loaded_at"].day: r["median"] / r["earlier_median"] for r in found.where("earlier_median is not null").collect()}
    assert far[3] > 10 > far[2] and 0.1 < far[4]


def test_a_new_load_is_audited_without_the_earlier_rows(spark):
    rows = [("1", "w", 5, "2026-01-01", day(1)), ("1", "w", None, "x", day(1)), (None, "w", 200_000, None, day(1)),
            ("1", "w", 1, "2026-01-02", day(2)), ("2", None, 1, "2026-01-02", day(2)), (None, "w", -1, "2026-01-02", day(3))]
    staged = spark.createDataFrame(rows, STOCK)
    whole, stepwise = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    loads.audit_new_loads(staged, STOCKS, whole)
    for n in (1, 2, 3, 3):
        # Only the new load is there to be read.
        loads.audit_new_loads(staged.where(F.col("stg_loaded_at") == F.lit(day(n))), STOCKS, stepwise)
    a, b = (sorted(map(tuple, loads.audited_loads(spark, STOCKS, root).collect())) for root in (whole, stepwise))
    assert a == b and [r[3:] for r in a] == [(3, 7 / 9, 1, 1 - 1 / 3, 1, 2), (5, 12 / 15, 2, 1 - 2 / 5, 1, 2), (6, 14 / 18, 3, 0.5, 2, 2)]


def test_compacting_again_changes_nothing(spark, data_root):
    for name, spec in FEEDS.items():
        staged = inputs.staged(spark, os.path.join(data_root, "sf0.001"), name)
        once = loads.compact(staged, spec)
        twice = loads.compact(once, spec)
        assert sorted(map(str, once.collect())) == sorted(map(str, twice.select(once.columns).collect()))
        assert once.agg(F.sum("n_rows")).first()[0] == staged.count() and set(staged.columns) < set(once.columns)


def test_a_corrected_cost_touches_only_its_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    staged = inputs.staged(spark, base, "sales")
    sheet = spark.read.parquet(f"{base}/cost_sheet.parquet")
    old = cost_reference(sheet)
    product = staged.where("cost_price is not null and nmId not like '%.0'").first()["nmId"]
    new = old.withColumn("cost_price", F.when(F.col("nm_id") == product, F.col("cost_price") + 1).otherwise(F.col("cost_price")))
    changes = staging.cost_corrections(staged, old, new)
    assert {r["nmId"].removesuffix(".0") for r in changes.collect()} == {product}
    key = ["srid", "saleID", "nmId", "date", "stg_loaded_at"]
    before, after = (staging.restate_costs(staged, r).select(*key, "cost_price") for r in (old, new))
    assert changes.count() == before.exceptAll(after).count() > 0
    assert staging.cost_corrections(staged, old, old).isEmpty()


def test_corrected_sheet(spark):
    # Cells as people type them, made up for the test.
    rows = [("1", " -12,50 ", "31.12.2025"), ("2", "1,2,3", "31.02.2025"), ("3", "1.5", " 01.01.2026"), ("4", None, None)]
    found = corrected_sheet(spark.createDataFrame(rows, "nm_id string, cost_price string, valid_from string")).collect()
    assert [tuple(r) for r in found] == [("1", " -12.50 ", "2025-12-31"), *rows[1:]]


def test_field_changes(spark):
    # Payloads made up for the test; the fetch without any JSON object doesn't count.
    rows = [(1, '{"a": 1, "b": "x", "n": null}'), (1, '{"a": "1"}'), (2, "{}"), (3, "[1]"), (4, '{"a": 2, "B": [1], "n": null}'), (4, '{"a": 2}')]
    found = field_changes(spark.createDataFrame(rows, "fetch_id long, payload string"), "sales")
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (2, "a", "vanished", ["number", "string"], []), (2, "b", "vanished", ["string"], []),
        (4, "B", "appeared", [], ["array"]), (4, "a", "appeared", [], ["number"])]


def test_an_absent_key_is_searched_but_not_parsed(spark, data_root):
    records = inputs.feed(spark, os.path.join(data_root, "sf0.01"), "orders")
    assert present_keys(records, ORDERS.bound_rules, ORDERS) == ["priceWithDisc", "totalPrice", "discountPercent"]
    assert records.where(F.col("payload").contains('"quantity"') | F.col("payload").rlike(r"\\u00[4-7]")).isEmpty()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], STOCK)
    assert loads.compact(empty, STOCKS).isEmpty() and loads.load_medians(empty, STOCKS).isEmpty() and loads.shared_keys(empty, STOCKS).isEmpty()
    loads.audit_new_loads(empty, STOCKS, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_repeated_rows_are_one_key(spark):
    rows = [(n, "w", 1, None, day(1) + timedelta(days=d)) for d in range(2) for n in ("1", "1", "1.0", None, str(2 + d))]
    found = loads.shared_keys(spark.createDataFrame(rows, STOCK), STOCKS).collect()
    assert [tuple(r)[3:] for r in found] == [(3.0, 2.0)]


def test_current_rows_of_a_bucketed_table_need_no_shuffle(spark):
    key, path = STOCKS.business_key, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stocks"
    rows = [("1", "w", 1, "2026-01-01", day(1)), ("1", "w", 2, "2026-01-02", day(1)), (None, None, 3, "x", day(1)),
            ("1", "w", 4, "2026-01-02", day(2)), (None, None, 5, None, day(2)), ("2", "w", 6, "2026-01-01", day(2)), ("2", "w", 7, None, day(3))]
    staged = spark.createDataFrame(rows, STOCK)
    bucketed.create_table(staged, "bucketed_stocks", path, key, 4)
    try:
        for n in (1, 2, 2, 3):
            bucketed.write_loads(staged.where(F.col("stg_loaded_at") == F.lit(day(n))), "bucketed_stocks", key, 4)
        bucketed.write_loads(staged.limit(0), "bucketed_stocks", key, 4)
        current = bucketed.current_rows(spark, "bucketed_stocks", key)
        assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["quantity"] for r in current.collect()) == [4, 5, 6] and current.columns == staged.columns
        assert spark.table("bucketed_stocks").count() == 6  # one row for each key and load
        spark.sql("DROP TABLE bucketed_stocks")
        bucketed.create_table(staged, "bucketed_stocks", path, key, 4)
        assert spark.table("bucketed_stocks").count() == 6
    finally:
        spark.sql("DROP TABLE IF EXISTS bucketed_stocks")


def test_number_of_buckets():
    assert [bucketed.buckets_for(n) for n in (0, 1, 32_000_000, 33_000_000, 10**12)] == [8, 8, 8, 16, 262_144]


def test_weeks_below_cost(spark):
    sales = spark.createDataFrame([
        ("a", "1", "sale", "2026-01-05", 90.0), ("b", "1", "sale", "2026-01-11T23:59:59", 70.0), ("c", "1", "sale", "2026-01-12", 100.0),
        ("d", "1", "return", "2026-01-12", 1.0), ("e", "1", "sale", "NaT", 99.0), ("f", "1", "sale", "2026-01-06", None),
        ("g", "2", "sale", "2026-01-06", 1.0), ("h", "1", "sale", "2026-01-06", 150.0)],
        "srid string, nmId string, operation_type string, date string, priceWithDisc double").withColumn("cost_price", F.lit(0.0))
    costs = spark.createDataFrame([("1", 100.0, None), ("1", 100.0, day(1))], "nm_id string, cost_price double, valid_from timestamp")
    found = {r["week_start"] and r["week_start"].day: tuple(r)[2:] for r in analytics.weeks_below_cost(sales, costs).collect()}
    assert found == {5: (3, 2, 40.0, 70.0, 100.0), None: (1, 1, 1.0, 99.0, 100.0)}
    assert analytics.weeks_below_cost(sales, None).isEmpty()
