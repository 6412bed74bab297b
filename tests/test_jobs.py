"""The preprocessing job's writes: counts, idempotent re-runs, cursors and resume."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import inputs
from shelfwise.plans.jobs import written_rows
from shelfwise.plans.preprocess import incremental_run, prepare_feed, run_feed, run_preprocessing, select_changed, staged_table
from shelfwise.plans.staging import merge_batch
from shelfwise.session import configure
from shelfwise.sources import layers
from shelfwise.specs import FEEDS, SALES, STAGED_COLUMNS

LOADED_AT = datetime(2026, 7, 1, 6, 0, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_counts_shrink_through_the_steps_and_match_the_writes(spark, small):
    root = _root()
    runs = run_preprocessing(spark, inputs.feeds(spark, small), inputs.reference(spark, small), root, LOADED_AT)
    for r in runs:
        assert r.rows_extracted >= r.rows_valid >= r.rows_clean >= r.rows_staged > 0
        assert layers.read_staging(spark, root, r.feed, LOADED_AT).count() == r.rows_staged
        assert layers.read_raw(spark, root, source_type=r.feed).count() == r.rows_extracted
    staged = layers.read_staging(spark, root, "sales")
    assert dict(staged.dtypes)["date"] == "timestamp"
    assert staged.select("stg_loaded_at").distinct().count() == 1


def test_running_the_same_load_again_writes_nothing_twice(spark, small):
    root = _root()
    feeds, ref = inputs.feeds(spark, small), inputs.reference(spark, small)
    run_preprocessing(spark, feeds, ref, root, LOADED_AT)
    first = sorted(written_rows(spark, root).collect(), key=repr)
    # A second attempt of the same load finds every load partition committed and skips it.
    run_preprocessing(spark, feeds, ref, root, LOADED_AT)
    assert sorted(written_rows(spark, root).collect(), key=repr) == first
    # Writing a load again replaces its partition instead of appending.
    run_feed(spark, feeds["sales"], SALES, ref, _root(), LOADED_AT)
    other = _root()
    # A one-row batch made up for the test.
    for _ in range(2):
        layers.stage(spark.createDataFrame([(1, "a")], "record_id bigint, srid string"), other, "sales", LOADED_AT)
    assert layers.read_staging(spark, other, "sales").count() == 1


def test_resume_after_a_stop_equals_one_run(spark, small):
    feeds, ref = inputs.feeds(spark, small), inputs.reference(spark, small)
    whole = _root()
    run_preprocessing(spark, feeds, ref, whole, LOADED_AT)
    resumed = _root()
    run_preprocessing(spark, feeds, ref, resumed, LOADED_AT, only=("orders",))
    run_feed(spark, feeds["sales"], FEEDS["sales"], ref, resumed, LOADED_AT, stages=("raw",))
    run_preprocessing(spark, feeds, ref, resumed, LOADED_AT)
    a = written_rows(spark, whole)
    b = written_rows(spark, resumed)
    assert a.count() == b.count() == b.distinct().count()
    assert sorted(a.groupBy("target").count().collect()) == sorted(b.groupBy("target").count().collect())


def test_incremental_runs_advance_and_reuse_cursors(spark, small):
    root = _root()
    feeds, ref = inputs.feeds(spark, small), inputs.reference(spark, small)
    start = datetime(2026, 6, 1, tzinfo=timezone.utc)
    first = {r.feed: r for r in incremental_run(spark, feeds, ref, root, LOADED_AT, start)}
    assert all(r.since == start for r in first.values())
    stored = layers.read_cursors(spark, root)
    for feed, r in first.items():
        assert stored[feed].replace(tzinfo=None) == r.next_cursor.replace(tzinfo=None)
    later = datetime(2026, 7, 2, 6, 0, tzinfo=timezone.utc)
    second = {r.feed: r for r in incremental_run(spark, feeds, ref, root, later, start)}
    for feed, r in second.items():
        assert r.since.replace(tzinfo=None) == first[feed].next_cursor.replace(tzinfo=None)
        # Records at exactly the cursor, and records without a usable change time, come again.
        assert 0 < r.rows_extracted <= first[feed].rows_extracted


def test_upsert_is_idempotent_and_keeps_one_row_per_key(spark):
    # The sales rows below are made up for the test.
    def ts(d):
        return datetime(2026, 1, d)

    current = spark.createDataFrame(
        [("s1", "p", "S1", ts(1), 10.0, ts(2)), ("s2", "p", "S2", ts(5), 20.0, ts(6))],
        "srid string, nmId string, saleID string, lastChangeDate timestamp, priceWithDisc double, stg_loaded_at timestamp")
    batch = spark.createDataFrame(
        [("s1", "p", "S1", ts(3), 11.0, ts(9)), ("s2", "p", "S2", ts(4), 19.0, ts(9)), ("s3", None, "S3", None, 1.0, ts(9))],
        "srid string, nmId string, saleID string, lastChangeDate timestamp, priceWithDisc double, stg_loaded_at timestamp")
    once = merge_batch(current, batch, SALES.business_key)
    got = {r.srid: r.priceWithDisc for r in once.collect()}
    assert got == {"s1": 11.0, "s2": 20.0, "s3": 1.0}
    twice = merge_batch(once, batch, SALES.business_key)
    assert sorted(map(tuple, twice.select(*once.columns).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    assert once.groupBy(*SALES.business_key).count().where(F.col("count") > 1).count() == 0


def test_runs_with_one_load_time_all_stay(spark, small):
    root = _root()
    feeds, ref = inputs.feeds(spark, small), inputs.reference(spark, small)
    start = datetime(2026, 6, 1, tzinfo=timezone.utc)
    first = incremental_run(spark, feeds, ref, root, LOADED_AT, start)
    second = incremental_run(spark, feeds, ref, root, LOADED_AT, start)
    for a, b in zip(first, second, strict=True):
        assert b.since.replace(tzinfo=None) == a.next_cursor.replace(tzinfo=None) and b.rows_extracted < a.rows_extracted
        assert layers.read_staging(spark, root, a.feed).count() == a.rows_staged + b.rows_staged


def test_quality_log_keeps_entries_with_the_same_check_time(spark):
    root = _root()
    entry = spark.sql("select timestamp'2026-07-01 06:00:00' as checked_at, '{}' as report")
    for _ in range(2):
        layers.append_quality_log(entry, root)
    assert layers.read_quality_log(spark, root).count() == 2


def test_an_empty_feed_stages_an_empty_table(spark, small):
    root, feeds = _root(), {}
    for name, frame in inputs.feeds(spark, small).items():
        frame.where("record_id < 0").write.parquet(f"{root}/empty/{name}")
        feeds[name] = spark.read.schema(frame.schema).parquet(f"{root}/empty/{name}")
    runs = run_preprocessing(spark, feeds, inputs.reference(spark, small), root, LOADED_AT)
    assert [(r.rows_extracted, r.rows_staged) for r in runs] == [(0, 0)] * 3
    for name in feeds:
        assert staged_table(spark, root, name, LOADED_AT).select(*STAGED_COLUMNS[name]).count() == 0


def test_rejected_records_are_kept_with_their_reasons(spark, small):
    root = _root()
    runs = run_preprocessing(spark, inputs.feeds(spark, small), inputs.reference(spark, small), root, LOADED_AT)
    kept = layers.read_quarantine(spark, root, "rejects", None)
    counts = {r.feed: r["count"] for r in kept.groupBy("feed").count().collect()}
    assert counts == {r.feed: r.rows_extracted - r.rows_clean for r in runs}
    assert kept.where("size(reasons) = 0 or payload is null").isEmpty()


def test_new_fields_become_columns_of_the_staging_table(spark):
    root = _root()
    # The sales below are made up for the test.
    base = '"srid": "s%d", "date": "2026-06-01", "nmId": 7, "supplierArticle": "a", "priceWithDisc": 5, "saleID": "S%d"'
    for day, extra in ((1, '"barcode": " 007 "'), (2, '"barcode": null, "giftDate": "2026-06-02", "weight": 12502535.25')):
        records = spark.createDataFrame([(day, "{" + base % (day, day) + ", " + extra + "}")], "record_id long, payload string")
        run_feed(spark, records, SALES, None, root, LOADED_AT.replace(day=day), stages=("stage",), all_fields=True)
    rows = layers.read_staging(spark, root, "sales").orderBy("record_id").select("barcode", "giftDate", "weight").collect()
    assert [tuple(r) for r in rows] == [(" 007 ", None, None), (None, datetime(2026, 6, 2), "12502535.25")]


def test_a_replaced_table_takes_further_loads(spark):
    root = _root()
    # One-row batches made up for the test.
    row = spark.sql("select 'a' as srid, timestamp'2026-06-01 00:00:00' as stg_loaded_at")
    layers.stage(row, root, "sales", LOADED_AT)
    before = layers.read_staging(spark, root, "sales")
    layers.replace_staging(row.withColumn("srid", F.lit("b")), root, "sales")
    assert [r.srid for r in before.collect()] == ["a"]
    layers.stage(row.withColumn("srid", F.lit("c")), root, "sales", LOADED_AT)
    assert sorted(r.srid for r in layers.read_staging(spark, root, "sales").collect()) == ["b", "c"]
    layers.replace_staging(row.limit(0), root, "sales")
    assert layers.read_staging(spark, root, "sales", schema=row.schema).isEmpty()


class Stopped(Exception):
    """A run that ends before its next write."""


@pytest.mark.parametrize("writes", range(1, 9))
def test_records_arriving_between_a_stop_and_the_restart_are_taken_once(spark, monkeypatch, writes):
    # The sales and stock records are made up for the test.
    def sale(n, day):
        return (n, datetime(2026, 6, day), '{"srid": "s%d", "date": "2026-06-01", "nmId": 7, "supplierArticle": "a", "priceWithDisc": 5, '
                '"saleID": "S%d", "lastChangeDate": "2026-06-%02dT00:00:00"}' % (n, n, day))

    schema = "record_id long, fetched_at timestamp, payload string"
    stock = spark.createDataFrame([(9, datetime(2026, 6, 2), '{"nmId": 7, "supplierArticle": "a", "quantity": 3, "warehouseName": "w"}')], schema)
    early = spark.createDataFrame([sale(1, 2), sale(2, 10)], schema)
    # What arrives later changed before and after the newest record that the run saw.
    late = early.union(spark.createDataFrame([sale(3, 12), sale(4, 20), sale(5, 10)], schema))
    root, start, left = _root(), datetime(2026, 6, 1, tzinfo=timezone.utc), [writes]

    def counted(write):
        def stopping(*args, **kwargs):
            if not left[0]:
                raise Stopped
            left[0] -= 1
            return write(*args, **kwargs)

        return stopping

    names = ("_write_load", "quarantine", "store_cursors")
    originals = {name: getattr(layers, name) for name in names}
    for name, write in originals.items():
        monkeypatch.setattr(layers, name, counted(write))
    with pytest.raises(Stopped):
        incremental_run(spark, {"sales": early, "stocks": stock}, None, root, LOADED_AT, start)
    for name, write in originals.items():
        monkeypatch.setattr(layers, name, write)
    for day in (2, 3):
        incremental_run(spark, {"sales": late, "stocks": stock}, None, root, LOADED_AT.replace(day=day) if day == 3 else LOADED_AT, start)
    staged = layers.read_staging(spark, root, "sales").groupBy("record_id").count().collect()
    # Record 2 stands exactly at the cursor, so the second run takes it again.
    assert {r["record_id"] for r in staged} == {1, 2, 3, 4, 5}
    assert all(r["count"] == 1 for r in staged if r["record_id"] in (1, 3, 4))


def test_a_recent_change_is_read_without_the_rest_of_the_layer(spark, small):
    root, since = _root(), datetime(2026, 6, 20, tzinfo=timezone.utc)
    layers.land_raw(inputs.feed(spark, small, "sales"), root, "sales", LOADED_AT)
    layer = layers.read_raw(spark, root, "sales")
    changed = select_changed(layer, since)
    plan = changed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(IsNull(changed_at),GreaterThanOrEqual(changed_at,2026-06-20" in plan and "from_json" not in plan
    parsed = select_changed(inputs.feed(spark, small, "sales"), since)
    assert sorted(r[0] for r in changed.select("record_id").collect()) == sorted(r[0] for r in parsed.select("record_id").collect())
    # Within a file, records stand in the order of their changes, those without one first.
    order = layer.select("changed_at", F.input_file_name().alias("file")).collect()
    for file in {r["file"] for r in order}:
        times = [r["changed_at"] or datetime.min for r in order if r["file"] == file]
        assert times == sorted(times)


def test_any_key_becomes_a_column_in_every_run(spark):
    # The sale below is made up for the test.
    payload = """{"srid": "s", "date": "2026-06-01", "nmId": 7, "supplierArticle": "a", "priceWithDisc": 5, "saleID": "S",
        "price.net": 4.50, "forPay": 3, "Barcode": "x", "barcode": "007", "SRID": "other", "a`b": 1}"""
    root, feeds = _root(), {"sales": spark.createDataFrame([(1, payload)], "record_id long, payload string")}
    reference = spark.createDataFrame([("7", 2.5, datetime(2026, 1, 1))], "nm_id string, cost_price double, valid_from timestamp")
    run_preprocessing(spark, feeds, reference, root, LOADED_AT)
    row = layers.read_staging(spark, root, "sales").first().asDict()
    assert (row["price.net"], row["forPay"], row["a`b"], row["cost_price"], row["Barcode"]) == ("4.50", 3.0, "1", 2.5, "x")
    assert row["other_fields"] == {"barcode": "007", "SRID": "other"}


def test_landed_faults_tell_the_rejects_without_a_parse(spark):
    # The sales records are made up for the test; none has a quantity or a discount.
    head = '{"srid": "s", "date": "2026-06-01", "nmId": 7, "supplierArticle": "a", "saleID": "S1"'
    payloads = [f'{head}, "priceWithDisc": 5, "totalPrice": 6}}', f'{head}, "priceWithDisc": -1}}', "[1]", '{"srid": "s"}']
    records = spark.createDataFrame(list(enumerate(payloads)), "record_id long, payload string")
    root = _root()
    run = run_feed(spark, records, SALES, None, root, LOADED_AT)
    assert (run.rows_extracted, run.rows_valid, run.rows_clean, run.rows_staged) == (4, 2, 1, 1)
    landed = {r["record_id"]: r["faults"] for r in layers.read_raw(spark, root).collect()}
    assert landed[0] == ["bound:quantity", "bound:discountPercent"] and landed[2] == landed[3] == ["structure"]
    kept = layers.read_quarantine(spark, root, "rejects", None).collect()
    assert {r["record_id"]: r["reasons"] for r in kept} == {
        1: ["bound:priceWithDisc", "bound:totalPrice"], 2: ["structure"], 3: ["structure"]}


def test_typing_all_fields_needs_no_method_too_large_to_compile(spark):
    configure(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_staging_from_the_raw_layer_keeps_the_records_that_the_feed_itself_gives(spark, small):
    schema = "record_id long, fetched_at timestamp, payload string"

    # The sales below are made up for the test: one key written in several ways, and records that are rejected.
    def sale(n, nm_id, change, price="5", sale_id='"S1"'):
        return (n, None, '{"srid": "s", "date": "2026-06-01", "nmId": %s, "supplierArticle": "a", "priceWithDisc": %s, '
                '"saleID": %s, "lastChangeDate": %s}' % (nm_id, price, sale_id, change))

    odd = spark.createDataFrame([
        sale(1, "7", '"2026-06-02"'), sale(2, '" 7 "', '"2026-06-04T00:00:00+01:00"'), sale(3, "7.0", '"2026-06-03"'),
        sale(4, "7", '"2026-06-09"', price="-1"), sale(5, "7", "null"), sale(6, "null", "null"), sale(7, "null", '"no date"'),
        sale(8, "7", '"2026-06-01"', sale_id="null"), (9, None, '{"srid": "s"'), (10, None, None)], schema)
    for name, records in [("sales", odd), *inputs.feeds(spark, small).items()]:
        root, spec = _root(), FEEDS[name]
        run_feed(spark, records, spec, None, root, LOADED_AT)
        staged = layers.read_staging(spark, root, name).drop("stg_loaded_at")
        expected = prepare_feed(records, spec, None).select(*staged.columns)
        assert sorted(map(repr, staged.collect())) == sorted(map(repr, expected.collect()))
        if records is odd:
            assert {r["record_id"] for r in staged.collect()} == {2, 6, 8}
            keys = {r["record_id"]: r["business_key"] for r in layers.read_raw(spark, root, name).collect()}
            assert keys[1] == keys[2] == keys[3] == ["s", "7", "S1"] and keys[6] == ["s", None, "S1"]
