"""Edge cases of the operators, on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_iso_utc
from shelfwise.functions.json import payload_map
from shelfwise.operators.validate import with_payload_map
from shelfwise.operators import quality as Q
from shelfwise.operators.asof import asof_cost_join
from shelfwise.operators.clean import clean_feed, normalize_dates, normalize_ids, present_keys
from shelfwise.operators.cost import cost_intervals, cost_quarantine, cost_reference
from shelfwise.operators.dedup import dedup_latest
from shelfwise.operators.validate import structure_quarantine, validate_structure
from shelfwise.plans.preprocess import select_changed
from shelfwise.specs import ORDERS, SALES, STOCKS

UTC = timezone.utc


def feed_of(spark, payloads, start_id=1):
    rows = [(start_id + i, 20260101, datetime(2026, 1, 1, tzinfo=UTC),
             p if isinstance(p, str) or p is None else json.dumps(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "record_id bigint, fetch_id bigint, fetched_at timestamp, payload string")


def sale(**kw):
    base = {"srid": "a", "date": "2026-01-05T10:00:00", "lastChangeDate": "2026-01-05T11:00:00",
            "nmId": 1, "supplierArticle": "x", "priceWithDisc": 10.0, "saleID": "S1"}
    base.update(kw)
    return {k: v for k, v in base.items() if v != "<absent>"}


def test_structure_keeps_null_values_rejects_absent_keys_and_bad_json(spark):
    df = feed_of(spark, [sale(srid=None), sale(srid="<absent>"), '{"srid": "a", "date"', "[1, 2]"])
    assert [r.record_id for r in validate_structure(df, SALES).collect()] == [1]
    rej = {r.record_id: (r.reason, r.missing) for r in structure_quarantine(df, SALES).collect()}
    assert rej == {2: ("missing_keys", ["srid"]), 3: ("malformed", None), 4: ("malformed", None)}


def test_ids_are_trimmed_text_and_null_stays_null(spark):
    df = spark.createDataFrame([(1, "123"), (2, "\t123  "), (3, None), (4, " a b ")], "id int, nmId string")
    out = {r.id: r.nmId for r in normalize_ids(df, ["nmId"]).collect()}
    assert out == {1: "123", 2: "123", 3: None, 4: "a b"}


@pytest.mark.parametrize("text, expected", [
    ("2024-03-01T10:00:00", datetime(2024, 3, 1, 10, 0)),
    ("2024-03-01T10:00:00+03:00", datetime(2024, 3, 1, 7, 0)),
    ("2024-03-01 10:00:00.123456Z", datetime(2024, 3, 1, 10, 0, 0, 123456)),
    ("2024-03-01", datetime(2024, 3, 1)),
    ("2024-02-30T10:00:00", None),
    ("0001-01-01T00:00:00", None),
    ("31.12.2025", None),
    ("n/a", None),
    ("", None),
    ("2024-3-1", None),
    (" 2024-03-01", None),
    ("2024-03-01T10:00:00.1234567", None),
])
def test_dates_follow_the_strict_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "someDate string")
    got = normalize_dates(df).first().someDate
    assert got == expected


def test_bounds_skip_absent_fields_and_drop_bad_values(spark):
    prices = [0, 10000000, "12.5", -0.01, None, "x", "NaN"]
    df = feed_of(spark, [sale(priceWithDisc=p) for p in prices])
    kept = clean_feed(df, SALES).orderBy("record_id").select("record_id", "priceWithDisc").collect()
    assert [(r.record_id, r.priceWithDisc) for r in kept] == [(1, 0.0), (2, 10000000.0), (3, 12.5)]


def test_bound_rule_applies_when_one_record_has_the_key(spark):
    df = feed_of(spark, [sale(totalPrice=5.0), sale(), sale()])
    assert [r.record_id for r in clean_feed(df, SALES).collect()] == [1]


def test_cancel_flag_and_operation_type(spark):
    orders = feed_of(spark, [
        {"srid": "a", "date": None, "nmId": 1, "supplierArticle": "x", "priceWithDisc": 1, "isCancel": v}
        for v in (True, None, " TRUE ", "false", "yes")] + [
        {"srid": "a", "date": None, "nmId": 1, "supplierArticle": "x", "priceWithDisc": 1}])
    flags = [r.is_cancel for r in clean_feed(orders, ORDERS).orderBy("record_id").collect()]
    assert flags == [True, False, True, False, False, False]
    sales = feed_of(spark, [sale(saleID=s) for s in ("S1", "R1", "s1", " S1", None, "D7")])
    types = [r.operation_type for r in clean_feed(sales, SALES).orderBy("record_id").collect()]
    assert types == ["sale", "return", "unknown", "unknown", "unknown", "unknown"]


def test_empty_feed_gives_empty_typed_frame(spark):
    empty = feed_of(spark, []).limit(0)
    out = clean_feed(empty, STOCKS)
    assert out.count() == 0
    assert dict(out.dtypes)["quantity"] == "bigint"


def test_dedup_keeps_newest_and_null_keys_are_equal(spark):
    rows = [(1, "k", datetime(2026, 1, 1)), (2, "k", datetime(2026, 1, 2)), (3, "k", None),
            (4, None, datetime(2026, 1, 1)), (5, None, datetime(2026, 1, 3))]
    df = spark.createDataFrame(rows, "record_id bigint, key string, lastChangeDate timestamp")
    out = {r.key: r.record_id for r in dedup_latest(df, ["key"]).collect()}
    assert out == {"k": 2, None: 5}
    again = dedup_latest(dedup_latest(df, ["key"]), ["key"])
    assert sorted(again.collect()) == sorted(dedup_latest(df, ["key"]).collect())


def test_dedup_does_not_depend_on_partitioning(spark):
    rows = [(i, f"k{i % 7}", datetime(2026, 1, 1) + timedelta(hours=i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "record_id bigint, key string, lastChangeDate timestamp")
    a = sorted(dedup_latest(df.repartition(1), ["key"]).collect())
    b = sorted(dedup_latest(df.repartition(13), ["key"]).collect())
    assert a == b and len(a) == 7


def _reference(spark, rows):
    return spark.createDataFrame(rows, "nm_id string, cost_price double, valid_from timestamp")


def test_asof_join_picks_cost_in_force(spark):
    facts = spark.createDataFrame(
        [(1, "p", datetime(2025, 12, 31)), (2, "p", datetime(2026, 1, 15)),
         (3, "p", datetime(2026, 2, 1)), (4, "p", None), (5, None, datetime(2026, 2, 1)), (6, "q", None)],
        "record_id bigint, nmId string, date timestamp")
    ref = _reference(spark, [("p", 10.0, datetime(2026, 1, 1)), ("p", 20.0, datetime(2026, 2, 1))])
    got = {r.record_id: r.cost_price for r in asof_cost_join(facts, ref).collect()}
    assert got == {1: None, 2: 10.0, 3: 20.0, 4: 20.0, 5: None, 6: None}
    ref2 = ref.unionByName(_reference(spark, [("p", 21.0, datetime(2026, 2, 1)), ("p", 99.0, None)]))
    got2 = {r.record_id: r.cost_price for r in asof_cost_join(facts, ref2).collect()}
    assert got2 == {1: None, 2: 10.0, 3: 21.0, 4: 99.0, 5: None, 6: None}


def test_asof_join_salted_path_equals_broadcast_path(spark):
    facts = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"p{i % 11}", datetime(2026, 1, 1) + timedelta(days=i % 60)) for i in range(300)],
        "record_id bigint, nmId string, date timestamp")
    ref = _reference(spark, [(p, float(10 * j + 1), datetime(2026, 1, 1) + timedelta(days=20 * j))
                             for p in ["hot"] + [f"p{k}" for k in range(11)] for j in range(3)])
    broadcast = sorted(asof_cost_join(facts, ref).collect())
    salted = sorted(asof_cost_join(facts, ref, broadcast_max_rows=0, salt_buckets=4).collect())
    assert broadcast == salted and len(salted) == 300


def test_cost_reference_rules_and_quarantine(spark):
    sheet = spark.createDataFrame(
        [(" 7 ", "700", "2026-01-01"), ("7", "n/a", "2026-02-01"), (None, "5", None), ("  ", "5", ""),
         ("8", "12,5", "2026-01-01"), ("9", "-3", "01.02.2026"), ("9", " 4.5 ", "")],
        "nm_id string, cost_price string, valid_from string")
    ref = sorted(cost_reference(sheet).collect(), key=lambda r: (r.nm_id, r.cost_price))
    assert [(r.nm_id, r.cost_price, r.valid_from) for r in ref] == [
        ("7", 700.0, datetime(2026, 1, 1)), ("9", -3.0, None), ("9", 4.5, None)]
    reasons = sorted(r.reason for r in cost_quarantine(sheet).collect())
    assert reasons == ["bad_cost", "bad_cost", "no_id", "no_id"]
    no_dates = cost_reference(sheet.drop("valid_from")).first()
    assert no_dates.valid_from == datetime(2000, 1, 1)
    with pytest.raises(ValueError):
        cost_reference(sheet.drop("cost_price"))


def test_cost_intervals_share_ties_and_mark_one_last(spark):
    ref = _reference(spark, [("p", 1.0, datetime(2026, 1, 1)), ("p", 2.0, datetime(2026, 1, 1)),
                             ("p", 3.0, datetime(2026, 2, 1)), ("p", 4.0, None)])
    rows = {r.cost_price: r for r in cost_intervals(ref).collect()}
    assert rows[1.0].valid_to == rows[2.0].valid_to == datetime(2026, 2, 1)
    assert rows[3.0].valid_to is None and rows[4.0].valid_to is None
    assert [c for c, r in rows.items() if r.is_last] == [4.0]


def test_completeness_and_uniqueness_figures(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("b", "d", 2.0)], "srid string, nmId string, priceWithDisc double")
    p = Q.profile_source(df, ORDERS, None)
    assert (p.k_completeness, p.n_filled, p.n_required) == (0.625, 5, 8)
    keys = spark.createDataFrame([("a", None), ("a", None), ("a", "1"), ("b", "1")], "srid string, nmId string")
    u = Q.profile_source(keys, ORDERS, None)
    assert (u.k_uniqueness, u.n_duplicates) == (0.75, 1)
    empty = Q.profile_source(keys.limit(0), ORDERS, None)
    assert (empty.k_uniqueness, empty.n_duplicates) == (1.0, 0)


def test_schema_findings_and_range_and_dates(spark):
    df = spark.createDataFrame([("2026-01-01", 1, "true")], "date string, priceWithDisc bigint, is_cancel string")
    assert ("date", "not_datetime") in Q.schema_findings(df, ORDERS)
    assert ("priceWithDisc", "not_numeric") not in Q.schema_findings(df, ORDERS)
    vals = spark.createDataFrame([(-1.0,), (None,), (float("nan"),), (10000001.0,), (5.0,)], "priceWithDisc double")
    assert Q.profile_source(vals, SALES, None).out_of_range["priceWithDisc"] == 2
    dates = spark.createDataFrame([(None,), ("x",), ("2024-01-01",)], "date string")
    assert Q.profile_source(dates, SALES, None).invalid_dates["date"] == 2


def test_future_dates_only_for_sales(spark):
    now = datetime(2026, 7, 1, tzinfo=UTC)
    df = spark.createDataFrame([(now,), (now + timedelta(seconds=1),)], "date timestamp")
    assert Q.profile_source(df, SALES, now).n_future == 1
    assert Q.profile_source(df, ORDERS, now).n_future is None
    only = Q.profile_source(df, SALES, now, frozenset({"future"}))
    assert (only.n_future, only.n_keys, only.span_days, only.invalid_dates) == (1, None, None, {})


@pytest.mark.parametrize("span, coverage, issues", [
    (timedelta(days=6, hours=23), 1.0, ["short_span:6"]),
    (timedelta(days=7), 1.0, []),
    (timedelta(days=7), 0.49, ["low_cost_coverage"]),
    (timedelta(days=7), 0.5, []),
])
def test_readiness_thresholds(spark, span, coverage, issues):
    start = datetime(2026, 1, 1, tzinfo=UTC)
    n = 100
    rows = [("s", start + (span if i == 0 else timedelta(0)), "1", 1.0, "S1", "sale",
             1.0 if i < coverage * n else None) for i in range(n)]
    sales = spark.createDataFrame(rows, "srid string, date timestamp, nmId string, priceWithDisc double, "
                                        "saleID string, operation_type string, cost_price double")
    orders = spark.createDataFrame([], "srid string, date timestamp, nmId string, priceWithDisc double")
    stocks = spark.createDataFrame([], "nmId string, quantity bigint, warehouseName string")
    profiles = {"orders": Q.profile_source(orders, ORDERS, None), "sales": Q.profile_source(sales, SALES, None),
                "stocks": Q.profile_source(stocks, STOCKS, None)}
    assert Q.readiness_issues(profiles, reference_rows=5) == issues
    assert Q.readiness_issues(profiles, reference_rows=0)[-1] == "no_cost_reference"


def test_round_half_up_matches_spark(spark):
    for x in (1 / 32, 3 / 160, 0.12345, 0.99995):
        assert Q.round_half_up(x) == spark.range(1).select(F.round(F.lit(x), 4)).first()[0]


def test_incremental_selection_keeps_unusable_cursors(spark):
    since = datetime(2026, 6, 1, tzinfo=UTC)
    df = feed_of(spark, [sale(lastChangeDate="2026-06-01T00:00:00"), sale(lastChangeDate="2026-05-31T23:59:59"),
                         sale(lastChangeDate=None), "not json"])
    assert sorted(r.record_id for r in select_changed(df, since).collect()) == [1, 3, 4]


def test_older_valid_version_survives_invalid_newest(spark):
    df = feed_of(spark, [sale(lastChangeDate="2026-01-01T00:00:00", priceWithDisc=5.0),
                         sale(lastChangeDate="2026-01-02T00:00:00", priceWithDisc=-5.0)])
    staged = dedup_latest(clean_feed(df, SALES), SALES.business_key)
    assert [(r.record_id, r.priceWithDisc) for r in staged.collect()] == [(1, 5.0)]


def test_one_complete_json_object_is_asked_for(spark):
    # Payloads made up for the test: several are deliberately corrupted.
    good = ['{"a": 1, "b": null}', ' {"a": "]"} ', '{"a": {"c": [1]}}']
    bad = ['{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1}],[{"a": 2}', '{"a": NaN}', "[1]", "1", "", '{"a": 1', None,
           '{"a": 1},{}]', '{"a": 1}, null]']
    rows = spark.createDataFrame([(p,) for p in good + bad], "payload string").select(payload_map(F.col("payload")).alias("m")).collect()
    assert [r.m is not None for r in rows] == [True] * len(good) + [False] * len(bad)
    assert rows[0].m == {"a": "1", "b": None}


def test_a_line_end_after_a_date_is_no_date(spark):
    row = spark.sql("select '2026-01-05T10:00:00\\n' as a, '2026-01-05T10:00:00' as b")
    assert row.select(parse_iso_utc(F.col("a")).isNull(), parse_iso_utc(F.col("b")).isNotNull()).first() == (True, True)


def test_bounds_rules_do_not_depend_on_the_order_of_records(spark):
    # One record of many carries the key, written with an escape; made up for the test.
    payloads = ['{"quantity": 1}'] * 300 + ['{"total\\u0050rice": 5}']
    for order in (payloads, payloads[::-1]):
        frame = spark.createDataFrame([(p,) for p in order], "payload string")
        assert present_keys(frame, ["quantity", "totalPrice", "discountPercent"]) == ["quantity", "totalPrice"]


def test_numbers_keep_their_text_and_ids_their_digits(spark):
    # Payloads made up for the test.
    payloads = ['{"nmId": 100000621.0, "a": 1.50, "b": 12502535.10, "c": 1e5, "d": -0.0}',
                '{"nmId":"61000017.0","a":"x: 1.50, \\" 2.50, ", "b" : [1.0], "c":null,"d":true}',
                '{"nmId": 07, "a": 1}', '{"nmId": 7, 5: 1}', '{"nmId": 7.0', '{"nmId": 1.00000621E8, "supplierArticle": 1.5e0, "a": 1E2}']
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string")
    as_written, plain = [[r[0] for r in with_payload_map(rows, literal_numbers=w).select("_payload").collect()] for w in (True, False)]
    assert as_written[0] == {"nmId": "100000621.0", "a": "1.50", "b": "12502535.10", "c": "1e5", "d": "-0.0"}
    assert as_written[1]["a"] == plain[1]["a"] == 'x: 1.50, " 2.50, ' and as_written[1]["c"] is None
    assert [r and r["nmId"] for r in plain[:5]] == ["100000621", "61000017.0", None, None, None]
    assert plain[5] == {"nmId": "100000621", "supplierArticle": "1.5", "a": "100.0"}
    assert as_written[2:5] == [None] * 3
    long = '{"a": "' + "1, \\n" * 200_000 + '", "b": 1.50}'
    assert with_payload_map(spark.createDataFrame([(long,)], "payload string"), literal_numbers=True).first()["_payload"]["b"] == "1.50"
